"""geomart: a Spark-native lakehouse that measures how often two independent
feeds of geolocated records corroborate each other.

Incident reports (JSON pages) and satellite thermal detections (CSV payloads)
are landed into append-only bronze tables, deduplicated and conformed into
silver tables, assigned to first-level regions with a distributed
point-in-polygon join, and rolled up into daily and weekly regional marts.
On top of the marts sit data-quality profiles, corroboration rates, rank and
lagged correlations and bootstrap intervals.

Every operator takes and returns a ``pyspark.sql.DataFrame``; column names and
parameters are explicit arguments.  ``geomart.jobs`` wires the operators into
runnable jobs over a folder of input tables.
"""

__version__ = "0.1.0"

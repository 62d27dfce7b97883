"""Reference SQL for the jobs, written for DuckDB over the input tables.

Each constant states in plain SQL what one job returns, with the input
tables registered as views under their own names.  The point-in-polygon
step is a brute-force even-odd test against every edge, sharing nothing
with the grid index the Spark jobs use.  Tests run these and compare.
"""

# Shared building blocks -------------------------------------------------

_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]+)?'"

_REGIONS = """
regions AS (
  SELECT feature_index, shape_name, shape_iso,
         json_extract_string(geometry, '$.type') AS gtype,
         CASE json_extract_string(geometry, '$.type')
           WHEN 'Polygon' THEN [TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
           ELSE TRY_CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS polys
  FROM boundary_features),
rings AS (SELECT feature_index, unnest(flatten(polys)) AS ring FROM regions),
edges AS (
  SELECT feature_index, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
  FROM rings, range(1, len(ring)) t(i))"""


def _located(points: str) -> str:
    """CTEs ``hits`` and ``located`` over a CTE ``points(px, py)`` of distinct positions."""
    return f"""
hits AS (
  SELECT p.px, p.py, e.feature_index,
         bool_or((x2 - x1) * (p.py - y1) - (y2 - y1) * (p.px - x1) = 0
                 AND p.px BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_border,
         sum(CASE WHEN ((y1 > p.py) <> (y2 > p.py))
                   AND (((x2 - x1) * (p.py - y1) - (y2 - y1) * (p.px - x1) > 0) = (y2 > y1))
                  THEN 1 ELSE 0 END) AS crossings
  FROM {points} p JOIN edges e ON p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
  GROUP BY p.px, p.py, e.feature_index),
winner AS (
  SELECT px, py, min(feature_index) AS feature_index FROM hits
  WHERE on_border OR crossings % 2 = 1 GROUP BY px, py),
located AS (
  SELECT p.px, p.py, w.feature_index, r.shape_name AS oblast_name, r.shape_iso AS oblast_pcode
  FROM {points} p LEFT JOIN winner w ON p.px = w.px AND p.py = w.py
  LEFT JOIN regions r ON r.feature_index = w.feature_index)"""


def _strict_date(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(substr({col}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime(substr({col}, 1, 10), '%Y-%m-%d') AS DATE) END")


def _decimal(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_DECIMAL}) THEN CAST({col} AS DOUBLE) END"


_EVENTS_PART = f"""
latest_inc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id_cnty ORDER BY _ingested_at DESC) AS rn
    FROM incident_landed) WHERE rn = 1),
typed_inc AS (
  SELECT event_id_cnty, {_strict_date('event_date')} AS event_date, event_type, sub_event_type, actor1, actor2,
         admin1, location, {_decimal('latitude')} AS latitude, {_decimal('longitude')} AS longitude,
         COALESCE(TRY_CAST(trunc({_decimal('fatalities')}) AS BIGINT), 0) AS fatalities, notes
  FROM latest_inc),
inc_points AS (SELECT DISTINCT longitude AS px, latitude AS py FROM typed_inc
               WHERE longitude IS NOT NULL AND latitude IS NOT NULL),
{_located('inc_points').strip().replace('hits AS', 'inc_hits AS').replace('FROM hits', 'FROM inc_hits')
 .replace('winner AS', 'inc_winner AS').replace('JOIN winner', 'JOIN inc_winner')
 .replace('located AS', 'inc_located AS')},
silver_events AS (
  SELECT t.*, l.oblast_name, l.oblast_pcode
  FROM typed_inc t LEFT JOIN inc_located l ON t.longitude = l.px AND t.latitude = l.py)"""

_FIRE_TIME = "COALESCE(acq_time, 0)"

_FIRES_PART = f"""
latest_fire AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY latitude, longitude, acq_date, acq_time, sensor_source
      ORDER BY _ingested_at DESC, bright_ti4 DESC NULLS LAST, scan DESC NULLS LAST, track DESC NULLS LAST,
               satellite DESC NULLS LAST, instrument DESC NULLS LAST, confidence DESC NULLS LAST,
               version DESC NULLS LAST, bright_ti5 DESC NULLS LAST, frp DESC NULLS LAST,
               daynight DESC NULLS LAST, _source DESC NULLS LAST, ingest_date DESC NULLS LAST) AS rn
    FROM fire_landed) WHERE rn = 1),
typed_fire AS (
  SELECT latitude, longitude,
         CASE WHEN {_FIRE_TIME} BETWEEN 0 AND 9999 AND {_FIRE_TIME} // 100 <= 23 AND {_FIRE_TIME} % 100 <= 59
                   AND {_strict_date('acq_date')} IS NOT NULL
              THEN CAST({_strict_date('acq_date')} AS TIMESTAMP)
                   + to_minutes(CAST(({_FIRE_TIME} // 100) * 60 + {_FIRE_TIME} % 100 AS BIGINT)) END AS acq_datetime,
         acq_date,
         CASE WHEN CAST(bright_ti4 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE bright_ti4 END AS bright_ti4,
         CASE WHEN CAST(frp AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE frp END AS frp,
         confidence, daynight, satellite, sensor_source
  FROM latest_fire),
fire_points AS (SELECT DISTINCT longitude AS px, latitude AS py FROM typed_fire),
{_located('fire_points').strip().replace('hits AS', 'fire_hits AS').replace('FROM hits', 'FROM fire_hits')
 .replace('winner AS', 'fire_winner AS').replace('JOIN winner', 'JOIN fire_winner')
 .replace('located AS', 'fire_located AS')},
silver_fires AS (
  SELECT t.*, l.oblast_name, l.oblast_pcode
  FROM typed_fire t LEFT JOIN fire_located l ON t.longitude = l.px AND t.latitude = l.py)"""

SILVER_EVENTS_CTES = _REGIONS + "," + _EVENTS_PART
SILVER_FIRES_CTES = _REGIONS + "," + _FIRES_PART
SILVER_CTES = _REGIONS + "," + _EVENTS_PART + "," + _FIRES_PART

MART_CTES = SILVER_CTES + """,
ev_daily AS (
  SELECT oblast_name, event_date AS day, count(*) AS n_events, sum(fatalities) AS fatalities
  FROM silver_events
  WHERE oblast_name IS NOT NULL AND event_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
  GROUP BY 1, 2),
fire_daily AS (
  SELECT oblast_name, CAST(acq_datetime AS DATE) AS day, count(*) AS n_detections,
         COALESCE(sum(CAST(frp AS DECIMAL(38, 12)))::DOUBLE, 0.0) AS total_frp
  FROM silver_fires WHERE oblast_name IS NOT NULL AND acq_datetime IS NOT NULL GROUP BY 1, 2),
mart AS (
  SELECT COALESCE(e.oblast_name, f.oblast_name) AS oblast_name, COALESCE(e.day, f.day) AS day,
         CAST(COALESCE(e.n_events, 0) AS BIGINT) AS n_events, CAST(COALESCE(e.fatalities, 0) AS BIGINT) AS fatalities,
         CAST(COALESCE(f.n_detections, 0) AS BIGINT) AS n_detections, CAST(COALESCE(f.total_frp, 0) AS DOUBLE) AS total_frp,
         COALESCE(e.n_events, 0) > 0 AS has_events, COALESCE(f.n_detections, 0) > 0 AS has_detections,
         COALESCE(e.n_events, 0) > 0 AND COALESCE(f.n_detections, 0) > 0 AS corroborated
  FROM ev_daily e FULL OUTER JOIN fire_daily f ON e.oblast_name = f.oblast_name AND e.day = f.day),
weekly AS (
  SELECT oblast_name, oblast_pcode, CAST(isoyear(event_date) AS BIGINT) AS iso_year,
         CAST(week(event_date) AS BIGINT) AS iso_week, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
         CAST(count(*) AS BIGINT) AS n_events, CAST(sum(fatalities) AS BIGINT) AS fatalities
  FROM silver_events
  WHERE oblast_name IS NOT NULL AND oblast_pcode IS NOT NULL AND event_date IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5),
region_sum AS (
  SELECT oblast_name, CAST(sum(n_events) AS BIGINT) AS events, CAST(sum(n_detections) AS BIGINT) AS detections,
         CAST(sum(fatalities) AS BIGINT) AS fatalities, avg(CAST(corroborated AS DOUBLE)) AS corroboration_rate,
         CAST(count(DISTINCT day) AS BIGINT) AS days,
         CASE WHEN sum(n_events) = 0 THEN NULL ELSE sum(n_detections) / sum(n_events) END AS det_per_event
  FROM mart GROUP BY oblast_name),
daily_tot AS (
  SELECT day, CAST(sum(n_events) AS BIGINT) AS events, CAST(sum(n_detections) AS BIGINT) AS detections
  FROM mart GROUP BY day)"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select.strip()}\n"


# Bronze and landing -----------------------------------------------------

DEDUP_LATEST_INCIDENTS = _with("""
x AS (SELECT *, row_number() OVER (PARTITION BY event_id_cnty ORDER BY _ingested_at DESC) AS rn FROM incident_landed)""",
                               "SELECT * EXCLUDE (rn) REPLACE (timezone('UTC', _ingested_at) AS _ingested_at) "
                               "FROM x WHERE rn = 1")

DEDUP_LATEST_FIRES = _with(_FIRES_PART.split("typed_fire AS")[0].rstrip().rstrip(","),
                           "SELECT * REPLACE (timezone('UTC', _ingested_at) AS _ingested_at) FROM latest_fire")

DEDUP_FUNNEL = """
SELECT 'incident_landed' AS table_name, CAST(count(*) AS BIGINT) AS n_before,
       CAST(count(DISTINCT event_id_cnty) AS BIGINT) AS n_after,
       CAST(count(*) - count(DISTINCT event_id_cnty) AS BIGINT) AS n_removed
FROM incident_landed
UNION ALL
SELECT 'fire_landed', CAST(count(*) AS BIGINT), CAST((SELECT count(*) FROM (SELECT DISTINCT latitude, longitude,
       acq_date, acq_time, sensor_source FROM fire_landed)) AS BIGINT),
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT latitude, longitude, acq_date, acq_time,
       sensor_source FROM fire_landed)) AS BIGINT)
FROM fire_landed
"""

BRONZE_LOAD_HISTORY = """
WITH loads AS (
  SELECT 'incident_landed' AS table_name, _ingested_at, _source, count(*) AS n_rows FROM incident_landed GROUP BY 2, 3
  UNION ALL
  SELECT 'fire_landed', _ingested_at, _source, count(*) FROM fire_landed GROUP BY 2, 3)
SELECT table_name, CAST(row_number() OVER (PARTITION BY table_name ORDER BY _ingested_at, _source) - 1 AS BIGINT)
       AS version, timezone('UTC', _ingested_at) AS _ingested_at, _source, CAST(n_rows AS BIGINT) AS n_rows
FROM loads
"""

BRONZE_AS_OF = ("SELECT * REPLACE (timezone('UTC', _ingested_at) AS _ingested_at) FROM incident_landed "
                "WHERE _ingested_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'")

INGEST_LAG_PROFILE = _with(f"""
firsts AS (
  SELECT event_id_cnty, arg_min_null(ingest_date, _ingested_at) AS landed, arg_min_null(event_date, _ingested_at) AS ev
  FROM incident_landed GROUP BY event_id_cnty),
lags AS (SELECT landed - {_strict_date('ev')} AS lag FROM firsts)""", """
SELECT CASE WHEN lag IS NULL THEN 'unknown' WHEN lag < 0 THEN 'negative' WHEN lag <= 7 THEN '0-7'
            WHEN lag <= 30 THEN '8-30' WHEN lag <= 90 THEN '31-90' WHEN lag <= 365 THEN '91-365' ELSE '>365' END
       AS lag_bucket, CAST(count(*) AS BIGINT) AS n_events
FROM lags GROUP BY 1""")

REVISION_AUDIT = """
WITH per AS (
  SELECT event_id_cnty, count(*) AS n_deliveries, count(DISTINCT _ingested_at) AS n_loads,
         count(DISTINCT (event_date, year, time_precision, disorder_type, event_type, sub_event_type, actor1, actor2,
                         country, admin1, admin2, location, latitude, longitude, geo_precision, source, notes,
                         fatalities, tags, "timestamp")) AS n_versions,
         arg_min_null(fatalities, _ingested_at) AS first_fatalities, arg_max_null(fatalities, _ingested_at) AS last_fatalities
  FROM incident_landed GROUP BY event_id_cnty)
SELECT event_id_cnty, CAST(n_deliveries AS BIGINT) AS n_deliveries, CAST(n_loads AS BIGINT) AS n_loads,
       CAST(n_versions AS BIGINT) AS n_versions, first_fatalities, last_fatalities
FROM per WHERE n_versions >= 2
"""

_PAGE_FIELDS = ["event_id_cnty", "event_date", "year", "time_precision", "disorder_type", "event_type",
                "sub_event_type", "actor1", "actor2", "country", "admin1", "admin2", "location", "latitude",
                "longitude", "geo_precision", "source", "notes", "fatalities", "tags", "timestamp"]

_RECORDS = """
recs AS (
  SELECT page_id, pull_id, unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS rec FROM incident_pages
  WHERE json_type(json_extract(body, '$.data')) = 'ARRAY')"""

FLATTEN_INCIDENT_PAGES = _with(_RECORDS, "SELECT page_id, " + ", ".join(
    f"CASE WHEN json_type(rec, '$.\"{f}\"') IN ('NULL') THEN NULL ELSE json_extract_string(rec, '$.\"{f}\"') END "
    f"AS \"{f}\"" for f in _PAGE_FIELDS + ["civilian_targeting"]) + " FROM recs")

FILTER_INCIDENT_FEED = _with(_RECORDS + f""",
flat AS (SELECT page_id, json_extract_string(rec, '$.event_id_cnty') AS event_id_cnty,
                json_extract_string(rec, '$.country') AS country, json_extract_string(rec, '$.event_date') AS d
         FROM recs)""", f"""
SELECT page_id, event_id_cnty, country, {_strict_date('d')} AS event_date FROM flat
WHERE country IN ('Valdoria') AND {_strict_date('d')} >= DATE '2022-02-24'""")

_EXPECTED = "[" + ", ".join(f"'{f}'" for f in _PAGE_FIELDS) + "]"

CHECK_PAGE_SCHEMA = _with(_RECORDS + """,
keys AS (SELECT pull_id, unnest(json_keys(rec)) AS k, rec FROM recs),
per_pull AS (
  SELECT pull_id, list_sort(list_distinct(list(k))) AS fields,
         list_sort(list_distinct(list(k) FILTER (WHERE json_type(rec, '$."' || k || '"') NOT IN ('VARCHAR', 'NULL'))))
           AS nontext
  FROM keys GROUP BY pull_id),
counts AS (SELECT pull_id, count(*) AS n FROM recs GROUP BY pull_id),
pulls AS (SELECT DISTINCT pull_id FROM incident_pages)""", f"""
SELECT p.pull_id, CAST(COALESCE(c.n, 0) AS BIGINT) AS n_records,
       array_to_string(list_sort(list_filter(COALESCE(f.fields, []), lambda x: NOT list_contains({_EXPECTED}, x))), ',')
         AS extra_fields,
       array_to_string(list_sort(list_filter({_EXPECTED}, lambda x: NOT list_contains(COALESCE(f.fields, []), x))), ',')
         AS missing_fields,
       array_to_string(COALESCE(f.nontext, []), ',') AS non_text_fields,
       len(list_filter(COALESCE(f.fields, []), lambda x: NOT list_contains({_EXPECTED}, x))) = 0
         AND len(list_filter({_EXPECTED}, lambda x: NOT list_contains(COALESCE(f.fields, []), x))) = 0
         AND len(COALESCE(f.nontext, [])) = 0 AS accepted
FROM pulls p LEFT JOIN counts c USING (pull_id) LEFT JOIN per_pull f USING (pull_id)""")

TILE_BACKFILL_REQUESTS = f"""
WITH r AS (SELECT *, {_strict_date('start_date')} AS s FROM backfill_requests
           WHERE chunk_days > 0 AND total_days > 0)
SELECT request_id, sensor_source, CAST(k AS INTEGER) AS chunk_no, CAST(s + CAST(k * chunk_days AS INTEGER) AS DATE)
       AS chunk_start, CAST(least(chunk_days, total_days - k * chunk_days) AS INTEGER) AS span_days
FROM r, range(0, CAST(ceil(total_days / chunk_days) AS BIGINT)) t(k)
WHERE s IS NOT NULL
"""

_FIRE_COLS = [("latitude", "DOUBLE"), ("longitude", "DOUBLE"), ("bright_ti4", "DOUBLE"), ("scan", "DOUBLE"),
              ("track", "DOUBLE"), ("acq_date", None), ("acq_time", "BIGINT"), ("satellite", None),
              ("instrument", None), ("confidence", None), ("version", None), ("bright_ti5", "DOUBLE"),
              ("frp", "DOUBLE"), ("daynight", None), ("type", "INTEGER")]


def _csv_field(name: str, typ: str | None) -> str:
    raw = f"NULLIF(vals[list_position(hdr, '{name}')], '')"
    return f"TRY_CAST({raw} AS {typ}) AS {name}" if typ else f"{raw} AS {name}"


_PARSED = """
bodies AS (SELECT payload_id, request_id, chunk_no, sensor_source, string_split_regex(body, '\\r?\\n') AS lines
           FROM fire_payloads WHERE contains(lower(body), 'latitude')),
lines AS (SELECT payload_id, request_id, chunk_no, sensor_source, list_transform(string_split(lines[1], ','), lambda h: trim(h)) AS hdr,
                 unnest(lines[2:]) AS line FROM bodies),
split AS (SELECT *, string_split(line, ',') AS vals FROM lines WHERE length(trim(line)) > 0),
parsed AS (SELECT payload_id, request_id, chunk_no, sensor_source, """ + ", ".join(
    _csv_field(n, t) for n, t in _FIRE_COLS) + " FROM split)"

PARSE_FIRE_PAYLOADS = _with(_PARSED, "SELECT payload_id, sensor_source, " + ", ".join(n for n, _ in _FIRE_COLS)
                            + " FROM parsed")

_TILES = TILE_BACKFILL_REQUESTS.strip()

FIRES_IN_BBOX = _with(_PARSED + f""",
tiles AS ({_TILES}),
j AS (SELECT p.*, t.chunk_start, t.span_days FROM parsed p
      LEFT JOIN tiles t ON p.request_id = t.request_id AND p.chunk_no = t.chunk_no),
per AS (SELECT payload_id, count(*) AS n_lines,
               count(*) FILTER (WHERE longitude BETWEEN 14.0 AND 32.5 AND latitude BETWEEN 41.0 AND 49.5
                                AND {_strict_date('acq_date')} BETWEEN chunk_start
                                    AND CAST(chunk_start + CAST(span_days - 1 AS INTEGER) AS DATE)) AS n_kept
        FROM j GROUP BY payload_id)""", """
SELECT f.payload_id, CAST(COALESCE(n_lines, 0) AS BIGINT) AS n_lines, CAST(COALESCE(n_kept, 0) AS BIGINT) AS n_kept
FROM fire_payloads f LEFT JOIN per USING (payload_id)""")

READ_BOUNDARIES = _with(_REGIONS.split("rings AS")[0].rstrip().rstrip(","), """
SELECT feature_index, shape_name, shape_iso, gtype AS geometry_type, CAST(len(polys) AS INTEGER) AS n_polygons,
       CAST(len(flatten(polys)) AS INTEGER) AS n_rings, CAST(len(flatten(flatten(polys))) AS INTEGER) AS n_vertices,
       list_min(list_transform(flatten(flatten(polys)), lambda p: p[1])) AS min_lon,
       list_min(list_transform(flatten(flatten(polys)), lambda p: p[2])) AS min_lat,
       list_max(list_transform(flatten(flatten(polys)), lambda p: p[1])) AS max_lon,
       list_max(list_transform(flatten(flatten(polys)), lambda p: p[2])) AS max_lat
FROM regions""")

ISO_WEEK_CALENDAR = _with(f"d AS (SELECT DISTINCT {_strict_date('event_date')} AS day FROM incident_landed)", """
SELECT day, CAST(isoyear(day) AS INTEGER) AS iso_year, CAST(week(day) AS INTEGER) AS iso_week,
       CAST(date_trunc('week', day) AS DATE) AS week_start, CAST(isodow(day) AS INTEGER) AS day_of_week
FROM d WHERE day IS NOT NULL""")

# Spatial ----------------------------------------------------------------

LOCATE_INCIDENTS = _with(f"""
pos AS (SELECT {_decimal('longitude')} AS px, {_decimal('latitude')} AS py FROM incident_landed),
points AS (SELECT px, py, count(*) AS n_rows FROM pos WHERE px IS NOT NULL AND py IS NOT NULL GROUP BY 1, 2),
{_REGIONS.strip()},
{_located('points').strip()}""", """
SELECT l.px AS longitude, l.py AS latitude, CAST(p.n_rows AS BIGINT) AS n_rows, CAST(l.feature_index AS INTEGER)
       AS feature_index, l.oblast_name, l.oblast_pcode
FROM located l JOIN points p ON l.px = p.px AND l.py = p.py""")

LOCATE_FIRES = _with(f"""
points AS (SELECT longitude AS px, latitude AS py, count(*) AS n_rows FROM fire_landed GROUP BY 1, 2),
{_REGIONS.strip()},
{_located('points').strip()}""", """
SELECT l.px AS longitude, l.py AS latitude, CAST(p.n_rows AS BIGINT) AS n_rows, CAST(l.feature_index AS INTEGER)
       AS feature_index, l.oblast_name, l.oblast_pcode
FROM located l JOIN points p ON l.px = p.px AND l.py = p.py""")

# Marts and reports ------------------------------------------------------

DAILY_INCIDENT_COUNTS = _with(MART_CTES, "SELECT oblast_name, day, CAST(n_events AS BIGINT) AS n_events, "
                                         "CAST(fatalities AS BIGINT) AS fatalities FROM ev_daily")
DAILY_FIRE_COUNTS = _with(MART_CTES, "SELECT oblast_name, day, CAST(n_detections AS BIGINT) AS n_detections, "
                                     "CAST(total_frp AS DOUBLE) AS total_frp FROM fire_daily")
CORROBORATION_MART_ROWS = _with(MART_CTES, "SELECT * FROM mart")
WEEKLY_REGION_MART_ROWS = _with(MART_CTES, "SELECT * FROM weekly")
SILVER_INCIDENTS_ROWS = _with(SILVER_EVENTS_CTES, "SELECT * FROM silver_events")
SILVER_FIRES_ROWS = _with(SILVER_FIRES_CTES, "SELECT * FROM silver_fires")

CORROBORATION_RATE = _with(MART_CTES, """
SELECT CAST(count(*) FILTER (WHERE has_events) AS BIGINT) AS event_days,
       CAST(count(*) FILTER (WHERE corroborated) AS BIGINT) AS corroborated_days,
       CAST(count(*) FILTER (WHERE corroborated) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE has_events), 0) AS rate
FROM mart""")

PRESENCE_STATES = _with(MART_CTES, """
SELECT oblast_name, day, CASE WHEN has_events AND has_detections THEN 'both' WHEN has_events THEN 'event only'
       WHEN has_detections THEN 'detection only' ELSE 'neither' END AS state FROM mart""")

STATE_COMPOSITION = _with(MART_CTES + """,
s AS (SELECT CASE WHEN has_events AND has_detections THEN 'both' WHEN has_events THEN 'event only'
                  WHEN has_detections THEN 'detection only' ELSE 'neither' END AS state FROM mart)""", """
SELECT state, CAST(count(*) AS BIGINT) AS n, round_even(count(*) / sum(count(*)) OVER (), 3) AS share
FROM s GROUP BY state""")

REGION_SUMMARY = _with(MART_CTES, "SELECT * FROM region_sum")
DAILY_TOTALS = _with(MART_CTES, "SELECT * FROM daily_tot")

CATEGORY_SUMMARY = _with(SILVER_EVENTS_CTES, """
SELECT event_type, CAST(count(*) AS BIGINT) AS n, CAST(sum(fatalities) AS BIGINT) AS fatalities
FROM silver_events GROUP BY event_type""")

FRONT_LINE_CORROBORATION = _with(MART_CTES + """,
wanted AS (SELECT unnest(['Dolvitsa Oblast', 'Chervan Oblast', 'Marovsk Oblast']) AS oblast_name),
per AS (SELECT w.oblast_name, count(*) FILTER (WHERE m.has_events) AS e, count(*) FILTER (WHERE m.corroborated) AS c
        FROM wanted w LEFT JOIN mart m USING (oblast_name) GROUP BY w.oblast_name),
allr AS (SELECT oblast_name, e, c FROM per UNION ALL SELECT 'ALL', sum(e), sum(c) FROM per)""", """
SELECT oblast_name, CAST(e AS BIGINT) AS event_days, CAST(c AS BIGINT) AS corroborated_days,
       CAST(c AS DOUBLE) / NULLIF(e, 0) AS rate FROM allr""")

CORROBORATION_BY_SENSOR = _with(MART_CTES + """,
seen AS (SELECT DISTINCT sensor_source, oblast_name, CAST(acq_datetime AS DATE) AS day FROM silver_fires
         WHERE oblast_name IS NOT NULL AND acq_datetime IS NOT NULL),
sensors AS (SELECT DISTINCT sensor_source FROM silver_fires WHERE sensor_source IS NOT NULL),
hits AS (SELECT s.sensor_source, count(*) AS c FROM seen s JOIN ev_daily e USING (oblast_name, day) GROUP BY 1),
n AS (SELECT count(*) AS e FROM ev_daily)""", """
SELECT s.sensor_source, CAST(n.e AS BIGINT) AS event_days, CAST(COALESCE(h.c, 0) AS BIGINT) AS corroborated_days,
       CAST(COALESCE(h.c, 0) AS DOUBLE) / NULLIF(n.e, 0) AS rate
FROM sensors s CROSS JOIN n LEFT JOIN hits h USING (sensor_source)""")

WEEKLY_CORROBORATION = _with(SILVER_CTES + """,
ev AS (SELECT oblast_name, CAST(isoyear(event_date) AS INTEGER) AS iso_year, CAST(week(event_date) AS INTEGER) AS iso_week,
              count(*) AS n FROM silver_events WHERE oblast_name IS NOT NULL AND event_date IS NOT NULL GROUP BY 1, 2, 3),
fi AS (SELECT oblast_name, CAST(isoyear(CAST(acq_datetime AS DATE)) AS INTEGER) AS iso_year,
              CAST(week(CAST(acq_datetime AS DATE)) AS INTEGER) AS iso_week, count(*) AS n
       FROM silver_fires WHERE oblast_name IS NOT NULL AND acq_datetime IS NOT NULL GROUP BY 1, 2, 3)""", """
SELECT COALESCE(ev.oblast_name, fi.oblast_name) AS oblast_name, COALESCE(ev.iso_year, fi.iso_year) AS iso_year,
       COALESCE(ev.iso_week, fi.iso_week) AS iso_week, CAST(COALESCE(ev.n, 0) AS BIGINT) AS n_events,
       CAST(COALESCE(fi.n, 0) AS BIGINT) AS n_detections, COALESCE(ev.n, 0) > 0 AND COALESCE(fi.n, 0) > 0 AS corroborated
FROM ev FULL OUTER JOIN fi ON ev.oblast_name = fi.oblast_name AND ev.iso_year = fi.iso_year
     AND ev.iso_week = fi.iso_week""")

ADMIN1_MISMATCH = _with(SILVER_EVENTS_CTES, """
SELECT oblast_name, CAST(count(*) AS BIGINT) AS n_events,
       CAST(count(*) FILTER (WHERE admin1 IS NULL OR trim(admin1) = ''
                             OR lower(trim(admin1)) <> lower(oblast_name)) AS BIGINT) AS n_mismatch,
       count(*) FILTER (WHERE admin1 IS NULL OR trim(admin1) = '' OR lower(trim(admin1)) <> lower(oblast_name))
         / count(*) AS share_mismatch
FROM silver_events WHERE oblast_name IS NOT NULL GROUP BY oblast_name""")

UNMATCHED_COVERAGE = _with(SILVER_CTES, """
SELECT 'events' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE oblast_name IS NULL) AS BIGINT) AS n_unmatched,
       count(*) FILTER (WHERE oblast_name IS NULL) / NULLIF(count(*), 0) AS share_unmatched FROM silver_events
UNION ALL
SELECT 'detections', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE oblast_name IS NULL) AS BIGINT),
       count(*) FILTER (WHERE oblast_name IS NULL) / NULLIF(count(*), 0) FROM silver_fires""")

RATE_VS_VOLUME = _with(MART_CTES, """
SELECT oblast_name, replace(oblast_name, ' Oblast', '') AS label, events,
       CASE WHEN events > 0 THEN log10(events) END AS log10_events, corroboration_rate FROM region_sum""")

CONFOUND_RANKING = _with(MART_CTES, """
SELECT oblast_name, CAST(row_number() OVER (ORDER BY det_per_event DESC NULLS LAST, oblast_name) AS INTEGER) AS rank,
       events, detections, det_per_event, corroboration_rate FROM region_sum WHERE events >= 50""")

EXPORT_DAILY_CSV = _with(MART_CTES + """,
mapped AS (SELECT CASE WHEN oblast_name = 'Karsk' THEN 'Karsk Oblast' ELSE oblast_name END AS oblast_name, day,
                  n_events, fatalities, n_detections, total_frp FROM mart),
g AS (SELECT oblast_name, day, CAST(sum(n_events) AS BIGINT) AS n_events, CAST(sum(fatalities) AS BIGINT) AS fatalities,
             CAST(sum(n_detections) AS BIGINT) AS n_detections, CAST(sum(total_frp) AS DOUBLE) AS total_frp
      FROM mapped GROUP BY 1, 2)""", """
SELECT *, n_events > 0 AS has_events, n_detections > 0 AS has_detections, n_events > 0 AND n_detections > 0
       AS corroborated FROM g""")

EXPORT_WEEKLY_CSV = _with(MART_CTES + """,
mapped AS (SELECT CASE WHEN oblast_name = 'Karsk' THEN 'Karsk Oblast' ELSE oblast_name END AS oblast_name,
                  oblast_name AS orig, * EXCLUDE (oblast_name) FROM weekly)""", """
SELECT oblast_name, iso_year, iso_week, week_start,
       arg_min(oblast_pcode, orig) FILTER (WHERE oblast_pcode IS NOT NULL) AS oblast_pcode,
       CAST(sum(n_events) AS BIGINT) AS n_events, CAST(sum(fatalities) AS BIGINT) AS fatalities
FROM mapped GROUP BY 1, 2, 3, 4""")

# Profiles ---------------------------------------------------------------

_MART_COLS = ["oblast_name", "day", "n_events", "fatalities", "n_detections", "total_frp", "has_events",
              "has_detections", "corroborated"]
_WEEK_COLS = ["oblast_name", "oblast_pcode", "iso_year", "iso_week", "week_start", "n_events", "fatalities"]


def _null_rows(table: str, cte: str, cols: list[str], floating: set[str]) -> str:
    parts = []
    for c in cols:
        cond = f"{c} IS NULL OR isnan({c})" if c in floating else f"{c} IS NULL"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                     f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS n_null FROM {cte}")
    return "\nUNION ALL\n".join(parts)


MART_NULL_COUNTS = _with(MART_CTES, _null_rows("thermal_event_corroboration", "mart", _MART_COLS, {"total_frp"})
                         + "\nUNION ALL\n" + _null_rows("events_by_oblast_week", "weekly", _WEEK_COLS, set())
                         + "\nUNION ALL SELECT 'thermal_event_corroboration', '_built_at', CAST(0 AS BIGINT)"
                         + "\nUNION ALL SELECT 'events_by_oblast_week', '_built_at', CAST(0 AS BIGINT)")

MART_DATE_COVERAGE = _with(MART_CTES, """
SELECT 'thermal_event_corroboration' AS table_name, min(day) AS min_date, max(day) AS max_date FROM mart
UNION ALL SELECT 'events_by_oblast_week', min(week_start), max(week_start) FROM weekly""")

MART_NEGATIVE_COUNTS = _with(MART_CTES, """
SELECT 'thermal_event_corroboration' AS table_name,
       CAST(count(*) FILTER (WHERE n_events < 0) + count(*) FILTER (WHERE n_detections < 0)
            + count(*) FILTER (WHERE fatalities < 0) + count(*) FILTER (WHERE total_frp < 0) AS BIGINT) AS n_negative
FROM mart
UNION ALL
SELECT 'events_by_oblast_week', CAST(count(*) FILTER (WHERE n_events < 0) + count(*) FILTER (WHERE fatalities < 0)
       AS BIGINT) FROM weekly""")

MART_DISTINCT_REGIONS = _with(MART_CTES, """
SELECT 'thermal_event_corroboration' AS table_name, CAST(count(DISTINCT oblast_name) AS BIGINT) AS n_regions FROM mart
UNION ALL SELECT 'events_by_oblast_week', CAST(count(DISTINCT oblast_name) AS BIGINT) FROM weekly""")

_MEASURES = ["n_events", "n_detections", "fatalities", "total_frp"]
_LONG = " UNION ALL ".join(f"SELECT '{m}' AS measure, CAST({m} AS DOUBLE) AS v FROM mart" for m in _MEASURES)

MART_HISTOGRAM = _with(MART_CTES + f""",
long AS ({_LONG}),
rng0 AS (SELECT measure, min(v) AS lo0, max(v) AS hi0 FROM long WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY measure),
rng AS (SELECT measure, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rng0),
bins AS (SELECT measure, lo, (hi - lo) / 40 AS w, hi, b FROM rng, range(1, 41) t(b)),
cnt AS (SELECT bins.measure, b, count(l.v) AS n FROM bins LEFT JOIN long l ON l.measure = bins.measure
        AND l.v >= lo + (b - 1) * w AND (l.v < lo + b * w OR (b = 40 AND l.v <= hi))
        GROUP BY bins.measure, b)""", """
SELECT bins.measure, CAST(bins.b AS INTEGER) AS bin, lo + (bins.b - 1) * w AS bin_lo, lo + bins.b * w AS bin_hi,
       CAST(n AS BIGINT) AS n
FROM bins JOIN cnt ON bins.measure = cnt.measure AND bins.b = cnt.b""")

MART_SKEWNESS = _with(MART_CTES + f""",
long AS ({_LONG}),
g AS (SELECT measure, count(*) AS n, avg(v) AS mean, min(v) AS lo, max(v) AS hi FROM long
      WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY measure),
m AS (SELECT l.measure, avg((v - mean) ^ 2) AS m2, avg((v - mean) ^ 3) AS m3 FROM long l JOIN g USING (measure)
      WHERE v IS NOT NULL GROUP BY l.measure)""", """
SELECT g.measure, CAST(n AS BIGINT) AS n,
       CASE WHEN n < 3 THEN NULL WHEN lo = hi OR m2 <= 0 THEN 0.0
            ELSE m3 / pow(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skewness
FROM g JOIN m USING (measure)""")

_DESC_MART = " UNION ALL ".join(f"SELECT 'thermal_event_corroboration' AS table_name, '{c}' AS column_name, "
                                f"CAST({c} AS DOUBLE) AS v FROM mart"
                                for c in ["n_events", "fatalities", "n_detections", "total_frp"])
_DESC_WEEK = " UNION ALL ".join(f"SELECT 'events_by_oblast_week', '{c}', CAST({c} AS DOUBLE) FROM weekly"
                                for c in ["iso_year", "iso_week", "n_events", "fatalities"])

MART_DESCRIBE = _with(MART_CTES + f""",
long AS ({_DESC_MART} UNION ALL {_DESC_WEEK})""", """
SELECT table_name, column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY table_name, column_name""")

# Statistics -------------------------------------------------------------

LOGLOG_FIT = _with(MART_CTES + """,
pts AS (SELECT ln(n_events) AS lx, ln(n_detections) AS ly FROM mart WHERE n_events > 0 AND n_detections > 0)""", """
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND min(lx) < max(lx) THEN regr_slope(ly, lx) END AS slope,
       CASE WHEN count(*) >= 2 AND min(lx) < max(lx) THEN regr_intercept(ly, lx) END AS intercept,
       CASE WHEN count(*) >= 2 AND min(lx) < max(lx) THEN regr_r2(ly, lx) END AS r2
FROM pts""")


_MAT_COLS = ["n_events", "fatalities", "n_detections", "total_frp"]
_MAT_LONG = " UNION ALL ".join(f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST({a} AS DOUBLE) AS x, "
                               f"CAST({b} AS DOUBLE) AS y FROM mart" for a in _MAT_COLS for b in _MAT_COLS)

SPEARMAN_MATRIX = _with(MART_CTES + f""",
long AS (SELECT * FROM ({_MAT_LONG}) WHERE x IS NOT NULL AND y IS NOT NULL),
ranked AS (SELECT col_a, col_b, x, y,
                  rank() OVER (PARTITION BY col_a, col_b ORDER BY x)
                    + (count(*) OVER (PARTITION BY col_a, col_b, x) - 1) / 2.0 AS rx,
                  rank() OVER (PARTITION BY col_a, col_b ORDER BY y)
                    + (count(*) OVER (PARTITION BY col_a, col_b, y) - 1) / 2.0 AS ry
           FROM long)""", """
SELECT col_a, col_b, CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)
                          THEN greatest(-1.0, least(1.0, corr(rx, ry))) END AS rho
FROM ranked GROUP BY col_a, col_b""")

LAGGED_CORRELATION = _with(MART_CTES + """,
s AS (SELECT day, events, detections, row_number() OVER (ORDER BY day) AS pos FROM daily_tot),
lags AS (SELECT unnest([-3, -2, -1, 0, 1, 2, 3]) AS lag),
pairs AS (SELECT l.lag, a.events AS x, b.detections AS y FROM lags l JOIN s a ON true
          JOIN s b ON b.pos = a.pos + l.lag),
ranked AS (SELECT lag, x, y,
                  rank() OVER (PARTITION BY lag ORDER BY x) + (count(*) OVER (PARTITION BY lag, x) - 1) / 2.0 AS rx,
                  rank() OVER (PARTITION BY lag ORDER BY y) + (count(*) OVER (PARTITION BY lag, y) - 1) / 2.0 AS ry
           FROM pairs),
r AS (SELECT lag, count(*) AS n, CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)
                                     THEN greatest(-1.0, least(1.0, corr(rx, ry))) END AS rho
      FROM ranked GROUP BY lag)""", """
SELECT CAST(l.lag AS INTEGER) AS lag, CAST(COALESCE(r.n, 0) AS BIGINT) AS n_pairs, r.rho
FROM lags l LEFT JOIN r USING (lag)""")

CORROBORATION_WINDOW_SENSITIVITY = _with(SILVER_CTES + """,
lens AS (SELECT unnest([7, 14, 30, 45]) AS window_days),
ev AS (SELECT DISTINCT oblast_name, event_date AS day FROM silver_events
       WHERE oblast_name IS NOT NULL AND event_date BETWEEN DATE '2025-06-01' AND DATE '2025-07-15'),
seen AS (SELECT DISTINCT oblast_name, CAST(acq_datetime AS DATE) AS day FROM silver_fires
         WHERE oblast_name IS NOT NULL AND acq_datetime IS NOT NULL),
per AS (SELECT l.window_days, count(*) AS e, count(s.day) AS c
        FROM lens l JOIN ev ON ev.day < DATE '2025-06-01' + l.window_days
        LEFT JOIN seen s ON s.oblast_name = ev.oblast_name AND s.day = ev.day
        GROUP BY l.window_days)""", """
SELECT CAST(l.window_days AS INTEGER) AS window_days, CAST(DATE '2025-06-01' + CAST(l.window_days - 1 AS INTEGER) AS DATE)
       AS window_end, CAST(COALESCE(p.e, 0) AS BIGINT) AS event_days, CAST(COALESCE(p.c, 0) AS BIGINT) AS corroborated_days,
       CAST(p.c AS DOUBLE) / NULLIF(p.e, 0) AS rate
FROM lens l LEFT JOIN per p USING (window_days)""")

CALENDAR_LAG_CORRELATION = _with(MART_CTES + """,
lags AS (SELECT unnest([-3, -2, -1, 0, 1, 2, 3]) AS lag),
pairs AS (SELECT l.lag, a.events AS x, b.detections AS y FROM lags l JOIN daily_tot a ON true
          JOIN daily_tot b ON b.day = a.day + l.lag),
ranked AS (SELECT lag, x, y,
                  rank() OVER (PARTITION BY lag ORDER BY x) + (count(*) OVER (PARTITION BY lag, x) - 1) / 2.0 AS rx,
                  rank() OVER (PARTITION BY lag ORDER BY y) + (count(*) OVER (PARTITION BY lag, y) - 1) / 2.0 AS ry
           FROM pairs),
r AS (SELECT lag, count(*) AS n, CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)
                                     THEN greatest(-1.0, least(1.0, corr(rx, ry))) END AS rho
      FROM ranked GROUP BY lag)""", """
SELECT CAST(l.lag AS INTEGER) AS lag, CAST(COALESCE(r.n, 0) AS BIGINT) AS n_pairs, r.rho
FROM lags l LEFT JOIN r USING (lag)""")

_MART_TYPES = [("oblast_name", "string"), ("day", "date"), ("n_events", "bigint"), ("fatalities", "bigint"),
               ("n_detections", "bigint"), ("total_frp", "double"), ("has_events", "boolean"),
               ("has_detections", "boolean"), ("corroborated", "boolean"), ("_built_at", "timestamp")]
_WEEK_TYPES = [("oblast_name", "string"), ("oblast_pcode", "string"), ("iso_year", "bigint"),
               ("iso_week", "bigint"), ("week_start", "date"), ("n_events", "bigint"), ("fatalities", "bigint"),
               ("_built_at", "timestamp")]


def _profile_rows(table: str, cte: str, cols: list[tuple[str, str]]) -> str:
    parts = []
    for i, (c, t) in enumerate(cols):
        non_null = "count(*)" if c == "_built_at" else f"count({c})"
        parts.append(f"SELECT '{table}' AS table_name, CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, "
                     f"'{t}' AS data_type, CAST(count(*) AS BIGINT) AS n_rows, CAST({non_null} AS BIGINT) AS non_null "
                     f"FROM {cte}")
    return "\nUNION ALL\n".join(parts)


MART_PROFILE = _with(MART_CTES, _profile_rows("thermal_event_corroboration", "mart", _MART_TYPES) + "\nUNION ALL\n"
                     + _profile_rows("events_by_oblast_week", "weekly", _WEEK_TYPES))


def _text_field(f: str) -> str:
    return (f"CASE WHEN json_type(rec, '$.\"{f}\"') IN ('NULL') THEN NULL "
            f"ELSE json_extract_string(rec, '$.\"{f}\"') END AS \"{f}\"")


_ACCEPTED_PULLS = CHECK_PAGE_SCHEMA.replace("WITH ", "", 1).rsplit("SELECT p.pull_id", 1)
LAND_INCIDENT_PAGES = (
    "WITH " + _ACCEPTED_PULLS[0].rstrip() + """,
check_rows AS (SELECT p.pull_id""" + _ACCEPTED_PULLS[1].rstrip() + """),
latest AS (SELECT max(_ingested_at) AS latest FROM incident_landed),
pull_times AS (SELECT pull_id, max(fetched_at) AS fetched,
                      row_number() OVER (ORDER BY max(fetched_at), pull_id) AS ord
               FROM incident_pages GROUP BY pull_id),
instants AS (SELECT pull_id, CASE WHEN latest IS NULL OR fetched > latest THEN fetched
                                  ELSE latest + to_microseconds(ord) END AS t
             FROM pull_times, latest),
flat AS (SELECT pull_id, """ + ", ".join(_text_field(f) for f in _PAGE_FIELDS) + """ FROM recs)
SELECT """ + ", ".join(f'f."{x}"' for x in _PAGE_FIELDS) + """, 'incidents' AS _source,
       timezone('UTC', i.t) AS _ingested_at, CAST(timezone('UTC', i.t) AS DATE) AS ingest_date
FROM flat f JOIN check_rows c ON c.pull_id = f.pull_id AND c.accepted JOIN instants i ON i.pull_id = f.pull_id
WHERE f.country IN ('Valdoria') AND """ + _strict_date('f.event_date') + """ >= DATE '2022-02-24'
""")

MEND_REJECTED_PULLS = (
    LAND_INCIDENT_PAGES.replace("c.accepted", "NOT c.accepted")
    .replace("flat AS (SELECT pull_id, ", f"""flat AS (SELECT pull_id,
  CASE WHEN len(list_filter(json_keys(rec), lambda k: NOT list_contains({_EXPECTED}, k))) > 0
       THEN '{{' || array_to_string(list_transform(
              list_filter(json_keys(rec), lambda k: NOT list_contains({_EXPECTED}, k)),
              lambda k: to_json(k) || ':' || json_extract(rec, '$."' || k || '"')), ',') || '}}' END AS other_fields, """)
    .replace("'incidents' AS _source", "f.other_fields, 'incidents' AS _source"))

LAND_FIRE_PAYLOADS = _with(_PARSED + f""",
tiles AS ({_TILES}),
kept AS (SELECT p.* FROM parsed p JOIN tiles t ON p.request_id = t.request_id AND p.chunk_no = t.chunk_no
         WHERE p.longitude BETWEEN 14.0 AND 32.5 AND p.latitude BETWEEN 41.0 AND 49.5
           AND {_strict_date('p.acq_date')} BETWEEN t.chunk_start
               AND CAST(t.chunk_start + CAST(t.span_days - 1 AS INTEGER) AS DATE)),
latest AS (SELECT max(_ingested_at) AS latest FROM fire_landed),
run AS (SELECT max(fetched_at) AS fetched FROM fire_payloads),
instant AS (SELECT CASE WHEN latest IS NULL OR fetched > latest THEN fetched
                        ELSE latest + to_microseconds(1) END AS t FROM run, latest)""", """
SELECT latitude, longitude, bright_ti4, scan, track, acq_date, acq_time, satellite, instrument, confidence, version,
       bright_ti5, frp, daynight, sensor_source, 'thermal' AS _source, timezone('UTC', t) AS _ingested_at,
       CAST(timezone('UTC', t) AS DATE) AS ingest_date
FROM kept, instant""")

ADHOC_SQL = "SELECT _source, CAST(COUNT(*) AS BIGINT) AS n_rows FROM incident_landed GROUP BY _source"

def _upsert(landed_sql: str, bronze: str, part: str, final: str) -> str:
    """Silver over the stored bronze table plus the rows a landing adds."""
    landed = landed_sql.strip()
    head, select = landed.rsplit("\nSELECT ", 1)
    body = head[len("WITH "):] if head.startswith("WITH ") else head
    ctes = (body.rstrip() + ",\nnew_rows AS (SELECT " + select.strip() + "),\n"
            + f"bronze_all AS (SELECT * FROM {bronze} UNION ALL BY NAME SELECT * FROM new_rows),\n"
            + _REGIONS.strip() + ",\n" + part.replace(f"FROM {bronze})", "FROM bronze_all)").strip())
    return f"WITH {ctes}\n{final}\n"


UPSERT_SILVER_INCIDENTS = _upsert(LAND_INCIDENT_PAGES, "incident_landed", _EVENTS_PART,
                                  "SELECT * FROM silver_events")
UPSERT_SILVER_FIRES = _upsert(LAND_FIRE_PAYLOADS, "fire_landed", _FIRES_PART, "SELECT * FROM silver_fires")

MEDALLION_REBUILD = f"""
WITH landed_incidents AS ({LAND_INCIDENT_PAGES}), landed_fires AS ({LAND_FIRE_PAYLOADS}),
silver_events AS ({UPSERT_SILVER_INCIDENTS}), silver_fires AS ({UPSERT_SILVER_FIRES}),
{MART_CTES[len(SILVER_CTES) + 1:].strip()}
SELECT 'bronze' AS layer, 'incident_landed' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM landed_incidents
UNION ALL SELECT 'bronze', 'fire_landed', CAST(count(*) AS BIGINT) FROM landed_fires
UNION ALL SELECT 'silver', 'events', CAST(count(*) AS BIGINT) FROM silver_events
UNION ALL SELECT 'silver', 'detections', CAST(count(*) AS BIGINT) FROM silver_fires
UNION ALL SELECT 'gold', 'events_by_oblast_week', CAST(count(*) AS BIGINT) FROM weekly
UNION ALL SELECT 'gold', 'thermal_event_corroboration', CAST(count(*) AS BIGINT) FROM mart"""


def _t_p(r: str, n: str) -> str:
    """Two-sided p-value of a correlation r over n pairs from the finite Student-t series.

    With c = 1 - r^2 and df = n - 2: even df gives 1 - |r| sum_k C_k c^k over k < df / 2, odd df
    gives 1 - 2 / pi (asin|r| + |r| sqrt(c) sum_k D_k c^k) over k < (df - 1) / 2, where
    C_k = G(k + 1/2) / (sqrt(pi) G(k + 1)) and D_k = sqrt(pi) G(k + 1) / (2 G(k + 3/2)).
    """
    c = f"(1 - ({r}) * ({r}))"
    even = (f"abs({r}) * COALESCE(list_sum(list_transform(range(0, CAST(({n} - 2) // 2 AS BIGINT)), lambda k: "
            f"exp(lgamma(k + 0.5) - lgamma(k + 1) - 0.5 * ln(pi()) + k * ln({c})))), 0)")
    odd = (f"2 / pi() * (asin(abs({r})) + abs({r}) * sqrt({c}) * COALESCE(list_sum(list_transform("
           f"range(0, CAST(({n} - 3) // 2 AS BIGINT)), lambda k: exp(0.5 * ln(pi()) + lgamma(k + 1) - ln(2) "
           f"- lgamma(k + 1.5) + k * ln({c})))), 0))")
    return (f"CASE WHEN ({r}) IS NULL OR {n} < 3 THEN NULL WHEN abs({r}) >= 1 THEN 0.0 "
            f"WHEN ({n} - 2) % 2 = 0 THEN 1 - {even} ELSE 1 - {odd} END")


_PAIRS_STATS = """
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y)
            THEN greatest(-1.0, least(1.0, corr(x, y))) END AS r
FROM pairs"""

PEARSON_EVENTS_FIRES = _with(MART_CTES + """,
pairs AS (SELECT CAST(n_events AS DOUBLE) AS x, CAST(n_detections AS DOUBLE) AS y FROM mart),
st AS (""" + _PAIRS_STATS + ")", f"SELECT n, r, {_t_p('r', 'n')} AS p FROM st")

SPEARMAN_EVENTS_FIRES = _with(MART_CTES + """,
raw AS (SELECT CAST(n_events AS DOUBLE) AS a, CAST(n_detections AS DOUBLE) AS b FROM mart),
pairs AS (SELECT rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2.0 AS x,
                 rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2.0 AS y FROM raw),
st AS (""" + _PAIRS_STATS + ")", f"SELECT n, r AS rho, {_t_p('r', 'n')} AS p FROM st")

LAG_SIGNIFICANCE = _with(MART_CTES + """,
s AS (SELECT day, events, detections, row_number() OVER (ORDER BY day) AS pos FROM daily_tot),
lags AS (SELECT unnest([2, 3]) AS lag),
pairs AS (SELECT l.lag, a.events AS x, b.detections AS y FROM lags l JOIN s a ON true
          JOIN s b ON b.pos = a.pos + l.lag),
ranked AS (SELECT lag, x, y,
                  rank() OVER (PARTITION BY lag ORDER BY x) + (count(*) OVER (PARTITION BY lag, x) - 1) / 2.0 AS rx,
                  rank() OVER (PARTITION BY lag ORDER BY y) + (count(*) OVER (PARTITION BY lag, y) - 1) / 2.0 AS ry
           FROM pairs),
r AS (SELECT lag, count(*) AS n, CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y)
                                     THEN greatest(-1.0, least(1.0, corr(rx, ry))) END AS rho
      FROM ranked GROUP BY lag)""", f"""
SELECT CAST(l.lag AS INTEGER) AS lag, CAST(COALESCE(r.n, 0) AS BIGINT) AS n_pairs, r.rho,
       {_t_p('r.rho', 'COALESCE(r.n, 0)')} AS p
FROM lags l LEFT JOIN r USING (lag)""")


_KM = """2 * 6371 * asin(least(1, sqrt(pow(sin(radians(f.latitude - e.latitude) / 2), 2)
  + cos(radians(e.latitude)) * cos(radians(f.latitude)) * pow(sin(radians(f.longitude - e.longitude) / 2), 2))))"""

MATCH_INCIDENTS_TO_FIRES = _with(SILVER_CTES + f""",
e AS (SELECT * FROM silver_events WHERE event_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
      AND latitude IS NOT NULL AND longitude IS NOT NULL),
places AS (SELECT DISTINCT event_date, latitude, longitude FROM e WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
f AS (SELECT *, CAST(acq_datetime AS DATE) AS day FROM silver_fires WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
pairs AS (SELECT e.*, {_KM} AS km FROM places e JOIN f ON f.day = e.event_date),
near AS (SELECT event_date, latitude, longitude, count(*) AS n, min(km) AS km FROM pairs WHERE km <= 10 GROUP BY 1, 2, 3)""", """
SELECT event_id_cnty, event_date, oblast_name, CAST(COALESCE(n, 0) AS BIGINT) AS n_fires, km AS nearest_km
FROM e LEFT JOIN near USING (event_date, latitude, longitude)""")

FIRE_COVERAGE_GAPS = f"""
WITH tiles AS ({_TILES}),
asked AS (SELECT DISTINCT sensor_source, CAST(chunk_start + CAST(d AS INTEGER) AS DATE) AS day
          FROM (SELECT *, unnest(range(span_days)) AS d FROM tiles)),
covered AS (
  SELECT t.sensor_source, CAST(chunk_start + CAST(d AS INTEGER) AS DATE) AS day FROM (SELECT *, unnest(range(span_days)) AS d FROM tiles) t
  JOIN fire_payloads p ON p.request_id = t.request_id AND p.chunk_no = t.chunk_no WHERE contains(lower(p.body), 'latitude')
  UNION SELECT sensor_source, {_strict_date("acq_date")} FROM fire_landed),
missing AS (SELECT * FROM asked a WHERE NOT EXISTS (
  SELECT 1 FROM covered c WHERE c.sensor_source = a.sensor_source AND c.day = a.day)),
marked AS (SELECT *, sum(CASE WHEN before = day - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY sensor_source ORDER BY day) AS run
  FROM (SELECT *, lag(day) OVER (PARTITION BY sensor_source ORDER BY day) AS before FROM missing))
SELECT sensor_source, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days
FROM marked GROUP BY sensor_source, run"""

REGION_WEEK_HEATMAP = _with(MART_CTES, "SELECT oblast_name, oblast_pcode, iso_year, " + ", ".join(
    f"CAST(COALESCE(sum(n_events) FILTER (iso_week = {w}), 0) AS BIGINT) AS w{w:02d}" for w in range(1, 54))
    + " FROM weekly GROUP BY 1, 2, 3")

CORROBORATION_VS_CHANCE = _with(MART_CTES + """,
per AS (
  SELECT oblast_name, count(*) FILTER (has_events) AS event_days, count(*) FILTER (has_detections) AS fire_days,
         count(*) FILTER (corroborated) AS corroborated_days
  FROM mart WHERE day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' GROUP BY 1),
terms AS (
  SELECT oblast_name, sum(exp(lgamma(f + 1) - lgamma(i + 1) - lgamma(f - i + 1) + lgamma(31 - f)
    - lgamma(e - i + 1) - lgamma(31 - f - e + i) - lgamma(31) + lgamma(e + 1) + lgamma(31 - e))) AS p
  FROM (SELECT oblast_name, event_days AS e, fire_days AS f, unnest(range(corroborated_days, 31)) AS i FROM per)
  WHERE i <= e AND i <= f AND e - i <= 30 - f GROUP BY 1),
every AS (
  SELECT per.*, event_days * fire_days / 30.0::DOUBLE AS expected_days,
         CASE WHEN corroborated_days = 0 THEN 1.0 ELSE p END AS p FROM per LEFT JOIN terms USING (oblast_name)
  UNION ALL
  SELECT 'ALL', COALESCE(sum(event_days), 0), COALESCE(sum(fire_days), 0), COALESCE(sum(corroborated_days), 0),
         COALESCE(sum(event_days * fire_days / 30.0::DOUBLE), 0), NULL FROM per)""", """
SELECT oblast_name, CAST(event_days AS BIGINT) AS event_days, CAST(fire_days AS BIGINT) AS fire_days,
       CAST(corroborated_days AS BIGINT) AS corroborated_days, expected_days,
       CASE WHEN expected_days > 0 THEN corroborated_days / expected_days END AS lift, p FROM every""")

# The integral of the sine of the latitude along each edge, ring by ring.
REGION_DENSITY = _with(MART_CTES + """,
parts AS (SELECT feature_index, shape_name, unnest(polys) AS rings FROM regions WHERE shape_name IS NOT NULL),
one_ring AS (SELECT shape_name, i, rings[i] AS ring FROM parts, range(1, len(rings) + 1) t(i)),
ring_area AS (
  SELECT shape_name, CASE WHEN i = 1 THEN 1 ELSE -1 END * abs(list_sum([
    radians(ring[k % len(ring) + 1][1] - ring[k][1]) * CASE WHEN ring[k % len(ring) + 1][2] = ring[k][2] THEN sin(radians(ring[k][2]))
      ELSE sin(radians(ring[k][2] + ring[k % len(ring) + 1][2]) / 2) * sin(radians(ring[k % len(ring) + 1][2] - ring[k][2]) / 2)
           / (radians(ring[k % len(ring) + 1][2] - ring[k][2]) / 2) END
    FOR k IN range(1, len(ring) + 1)])) * 6371 * 6371 AS area FROM one_ring),
areas AS (SELECT n.shape_name AS oblast_name, COALESCE(sum(area), 0) AS area_km2
          FROM (SELECT DISTINCT shape_name FROM regions WHERE shape_name IS NOT NULL) n LEFT JOIN ring_area USING (shape_name) GROUP BY 1),
totals AS (SELECT oblast_name, sum(n_events) AS events, sum(n_detections) AS detections FROM mart GROUP BY 1)""", """
SELECT oblast_name, area_km2, CAST(COALESCE(events, 0) AS BIGINT) AS events, CAST(COALESCE(detections, 0) AS BIGINT) AS detections,
       CASE WHEN area_km2 <> 0 THEN COALESCE(events, 0) / area_km2 * 1000 END AS events_per_1000_km2,
       CASE WHEN area_km2 <> 0 THEN COALESCE(detections, 0) / area_km2 * 1000 END AS detections_per_1000_km2
FROM areas LEFT JOIN totals USING (oblast_name)""")

SPATIAL_LAG_CORRELATION = _with(MART_CTES + """,
sides AS (
  SELECT DISTINCT shape_name, least([x1, y1], [x2, y2]) AS a, greatest([x1, y1], [x2, y2]) AS b
  FROM edges JOIN regions USING (feature_index) WHERE shape_name IS NOT NULL AND (x1 <> x2 OR y1 <> y2)),
next_to AS (SELECT DISTINCT s.shape_name AS region, t.shape_name AS neighbour FROM sides s JOIN sides t
            ON s.a = t.a AND s.b = t.b AND s.shape_name <> t.shape_name),
value AS (
  SELECT m.n_events, m.n_detections AS own, (SELECT sum(COALESCE(o.n_detections, 0)) / count(*) FROM next_to
    LEFT JOIN mart o ON o.oblast_name = neighbour AND o.day = m.day WHERE region = m.oblast_name) AS neighbours
  FROM mart m WHERE m.oblast_name IN (SELECT region FROM next_to)),
long AS (SELECT 'own' AS scope, n_events AS x, own AS y FROM value UNION ALL SELECT 'neighbours', n_events, neighbours FROM value),
ranked AS (
  SELECT scope, rank() OVER (PARTITION BY scope ORDER BY x) + (count(*) OVER (PARTITION BY scope, x) - 1) / 2.0::DOUBLE AS rx,
         rank() OVER (PARTITION BY scope ORDER BY y) + (count(*) OVER (PARTITION BY scope, y) - 1) / 2.0::DOUBLE AS ry FROM long),
r AS (SELECT scope, count(*) AS n, corr(rx, ry) AS rho FROM ranked GROUP BY scope)""",
    f"SELECT scope, n, rho, {_t_p('rho', 'n')} AS p FROM r")

FIRES_NEAR_INCIDENTS_BY_LAG = _with(SILVER_CTES + f""",
e AS (SELECT * FROM silver_events WHERE event_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
      AND latitude IS NOT NULL AND longitude IS NOT NULL),
places AS (SELECT DISTINCT event_date, latitude, longitude FROM e WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
f AS (SELECT *, CAST(acq_datetime AS DATE) AS day FROM silver_fires WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
pairs AS (SELECT e.*, f.day - e.event_date AS lag, {_KM} AS km
          FROM places e JOIN f ON f.day BETWEEN e.event_date - 4 AND e.event_date + 3),
near AS (SELECT DISTINCT event_date, latitude, longitude, lag FROM pairs WHERE km <= 10),
lags AS (SELECT CAST(unnest(range(-3, 4)) AS INTEGER) AS lag),
seen AS (SELECT e.event_type, l.lag, a.lag IS NOT NULL AS fire, b.lag IS NOT NULL AS before
         FROM e CROSS JOIN lags l
         LEFT JOIN near a ON (a.event_date, a.latitude, a.longitude, a.lag) = (e.event_date, e.latitude, e.longitude, l.lag)
         LEFT JOIN near b ON (b.event_date, b.latitude, b.longitude, b.lag)
                           = (e.event_date, e.latitude, e.longitude, l.lag - 1))""", """
SELECT event_type, lag, count(*) AS n_incidents, count(*) FILTER (fire) AS n_with_fire,
       count(*) FILTER (fire AND NOT before) AS n_started, count(*) FILTER (fire) / count(*) AS share
FROM seen GROUP BY event_type, lag""")

FIRES_ABOVE_BASELINE = _with(MART_CTES + """,
series AS (
  SELECT r.oblast_name, CAST(d.day AS DATE) AS day, COALESCE(f.n_detections, 0) AS fires, e.day IS NOT NULL AS event
  FROM (SELECT DISTINCT shape_name AS oblast_name FROM boundary_features WHERE shape_name IS NOT NULL) r
  CROSS JOIN (SELECT unnest(generate_series(DATE '2025-05-27', DATE '2025-07-05', INTERVAL 1 DAY)) AS day) d
  LEFT JOIN fire_daily f ON f.oblast_name = r.oblast_name AND f.day = d.day
  LEFT JOIN ev_daily e ON e.oblast_name = r.oblast_name AND e.day = d.day),
judged AS (
  SELECT s.oblast_name, s.day, s.event, s.fires > median(o.fires) AS raised
  FROM series s JOIN series o ON o.oblast_name = s.oblast_name AND abs(o.day - s.day) BETWEEN 1 AND 5
  WHERE s.day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' GROUP BY s.oblast_name, s.day, s.event, s.fires),
counts AS (
  SELECT COALESCE(oblast_name, 'ALL') AS oblast_name, count(*) FILTER (event) AS event_days,
         count(*) FILTER (event AND raised) AS raised_event_days, count(*) FILTER (NOT event) AS other_days,
         count(*) FILTER (NOT event AND raised) AS raised_other_days
  FROM judged GROUP BY ROLLUP (oblast_name))""", """
SELECT *, raised_event_days / NULLIF(event_days, 0) AS event_rate, raised_other_days / NULLIF(other_days, 0) AS other_rate
FROM counts""")

INCIDENT_SURGES = _with(MART_CTES + """,
based AS (
  SELECT w.*, COALESCE(sum(b.n_events), 0) / 12 AS mean_before, CAST(COALESCE(max(b.n_events), 0) AS BIGINT) AS max_before
  FROM weekly w LEFT JOIN weekly b ON b.oblast_name = w.oblast_name AND b.oblast_pcode = w.oblast_pcode
    AND w.week_start - b.week_start BETWEEN 7 AND 84
  GROUP BY ALL)""", """
SELECT oblast_name, oblast_pcode, week_start, iso_year, iso_week, n_events, fatalities, mean_before, max_before FROM based
WHERE n_events > max_before AND n_events > 2 * mean_before
  AND week_start - (SELECT min(week_start) FROM weekly) >= 84""")

_POSITION = (f"CASE WHEN {_decimal("replace(latitude, ',', '.')")} IS NOT NULL "
             f"AND {_decimal("replace(longitude, ',', '.')")} IS NOT NULL THEN "
             f"{{'lat': {_decimal("replace(latitude, ',', '.')")}, 'lon': {_decimal("replace(longitude, ',', '.')")}}} END")

REPAIR_INCIDENT_POSITIONS = _with(SILVER_EVENTS_CTES + f""",
delivered AS (SELECT event_id_cnty, _ingested_at, {_POSITION} AS pos FROM incident_landed),
own AS (SELECT event_id_cnty, arg_max(pos, _ingested_at) AS pos FROM delivered WHERE pos IS NOT NULL GROUP BY 1),
latest_pos AS (SELECT event_id_cnty, location, admin2, {_POSITION} AS pos FROM latest_inc),
town AS (SELECT location, admin2, pos FROM (
  SELECT location, admin2, pos, row_number() OVER (
    PARTITION BY location, admin2 ORDER BY count(*) DESC, pos.lat, pos.lon) AS rn
  FROM latest_pos WHERE pos IS NOT NULL AND location <> '' AND admin2 <> '' GROUP BY location, admin2, pos) WHERE rn = 1),
repaired AS (
  SELECT s.event_id_cnty, s.event_date, COALESCE(o.pos, t.pos) AS pos,
         CASE WHEN o.pos IS NOT NULL THEN 'delivery' WHEN t.pos IS NOT NULL THEN 'town' ELSE 'none' END AS position_from
  FROM silver_events s JOIN latest_pos l USING (event_id_cnty) LEFT JOIN own o USING (event_id_cnty)
  LEFT JOIN town t ON t.location = l.location AND t.admin2 = l.admin2
  WHERE s.latitude IS NULL OR s.longitude IS NULL),
places AS (SELECT DISTINCT pos.lon AS px, pos.lat AS py FROM repaired WHERE pos IS NOT NULL),""" + _located("places"), """
SELECT r.event_id_cnty, r.event_date, r.position_from, r.pos.lat AS latitude, r.pos.lon AS longitude, l.oblast_name,
       l.oblast_pcode
FROM repaired r LEFT JOIN located l ON r.pos.lon = l.px AND r.pos.lat = l.py""")

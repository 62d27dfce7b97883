"""Sources and sinks: raw page and payload parsing, region polygons and the
stored tables of the lake."""

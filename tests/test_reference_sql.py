"""Each job agrees with its reference SQL run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from geomart.jobs import analysis, ingest, lakehouse, marts, places
from geomart.jobs import reference_sql as sql
from geomart.streaming import landing

CASES = {
    "dedup_latest_incidents": (marts.dedup_latest_incidents, sql.DEDUP_LATEST_INCIDENTS),
    "dedup_latest_fires": (marts.dedup_latest_fires, sql.DEDUP_LATEST_FIRES),
    "dedup_funnel": (lakehouse.dedup_funnel, sql.DEDUP_FUNNEL),
    "bronze_load_history": (lakehouse.bronze_load_history, sql.BRONZE_LOAD_HISTORY),
    "bronze_as_of": (lakehouse.bronze_as_of, sql.BRONZE_AS_OF),
    "ingest_lag_profile": (lakehouse.ingest_lag_profile, sql.INGEST_LAG_PROFILE),
    "revision_audit": (lakehouse.revision_audit, sql.REVISION_AUDIT),
    "flatten_incident_pages": (ingest.flatten_incident_pages, sql.FLATTEN_INCIDENT_PAGES),
    "filter_incident_feed": (ingest.filter_incident_feed, sql.FILTER_INCIDENT_FEED),
    "check_page_schema": (ingest.check_page_schema, sql.CHECK_PAGE_SCHEMA),
    "tile_backfill_requests": (ingest.tile_backfill_requests, sql.TILE_BACKFILL_REQUESTS),
    "parse_fire_payloads": (ingest.parse_fire_payloads, sql.PARSE_FIRE_PAYLOADS),
    "fires_in_bbox": (ingest.fires_in_bbox, sql.FIRES_IN_BBOX),
    "read_boundaries": (marts.read_boundaries, sql.READ_BOUNDARIES),
    "iso_week_calendar": (marts.iso_week_calendar, sql.ISO_WEEK_CALENDAR),
    "locate_incidents": (marts.locate_incidents, sql.LOCATE_INCIDENTS),
    "locate_fires": (marts.locate_fires, sql.LOCATE_FIRES),
    "silver_incidents": (marts.silver_incidents, sql.SILVER_INCIDENTS_ROWS),
    "silver_fires": (marts.silver_fires, sql.SILVER_FIRES_ROWS),
    "corroboration_mart": (marts.corroboration_mart, sql.CORROBORATION_MART_ROWS),
    "weekly_region_mart": (marts.weekly_region_mart, sql.WEEKLY_REGION_MART_ROWS),
    "daily_incident_counts": (marts.daily_incident_counts, sql.DAILY_INCIDENT_COUNTS),
    "daily_fire_counts": (marts.daily_fire_counts, sql.DAILY_FIRE_COUNTS),
    "corroboration_rate": (marts.corroboration_rate, sql.CORROBORATION_RATE),
    "weekly_corroboration": (marts.weekly_corroboration, sql.WEEKLY_CORROBORATION),
    "presence_states": (analysis.presence_states, sql.PRESENCE_STATES),
    "state_composition": (analysis.state_composition, sql.STATE_COMPOSITION),
    "region_summary": (analysis.region_summary, sql.REGION_SUMMARY),
    "daily_totals": (analysis.daily_totals, sql.DAILY_TOTALS),
    "category_summary": (analysis.category_summary, sql.CATEGORY_SUMMARY),
    "front_line_corroboration": (analysis.front_line_corroboration, sql.FRONT_LINE_CORROBORATION),
    "corroboration_by_sensor": (analysis.corroboration_by_sensor, sql.CORROBORATION_BY_SENSOR),
    "admin1_mismatch": (analysis.admin1_mismatch, sql.ADMIN1_MISMATCH),
    "unmatched_coverage": (analysis.unmatched_coverage, sql.UNMATCHED_COVERAGE),
    "rate_vs_volume": (analysis.rate_vs_volume, sql.RATE_VS_VOLUME),
    "confound_ranking": (analysis.confound_ranking, sql.CONFOUND_RANKING),
    "export_daily_csv": (lakehouse.export_daily_csv, sql.EXPORT_DAILY_CSV),
    "export_weekly_csv": (lakehouse.export_weekly_csv, sql.EXPORT_WEEKLY_CSV),
    "mart_null_counts": (analysis.mart_null_counts, sql.MART_NULL_COUNTS),
    "mart_date_coverage": (analysis.mart_date_coverage, sql.MART_DATE_COVERAGE),
    "mart_negative_counts": (analysis.mart_negative_counts, sql.MART_NEGATIVE_COUNTS),
    "mart_distinct_regions": (analysis.mart_distinct_regions, sql.MART_DISTINCT_REGIONS),
    "mart_histogram": (analysis.mart_histogram, sql.MART_HISTOGRAM),
    "mart_skewness": (analysis.mart_skewness, sql.MART_SKEWNESS),
    "mart_describe": (analysis.mart_describe, sql.MART_DESCRIBE),
    "loglog_fit": (analysis.loglog_fit, sql.LOGLOG_FIT),
    "spearman_matrix": (analysis.spearman_matrix, sql.SPEARMAN_MATRIX),
    "lagged_correlation": (analysis.lagged_correlation, sql.LAGGED_CORRELATION),
    "corroboration_window_sensitivity": (marts.corroboration_window_sensitivity,
                                         sql.CORROBORATION_WINDOW_SENSITIVITY),
    "calendar_lag_correlation": (analysis.calendar_lag_correlation, sql.CALENDAR_LAG_CORRELATION),
    "mart_profile": (analysis.mart_profile, sql.MART_PROFILE),
    "land_incident_pages": (ingest.land_incident_pages, sql.LAND_INCIDENT_PAGES),
    "stream_land_incident_pages": (landing.stream_land_incident_pages, sql.LAND_INCIDENT_PAGES),
    "land_fire_payloads": (ingest.land_fire_payloads, sql.LAND_FIRE_PAYLOADS),
    "stream_land_fire_payloads": (landing.stream_land_fire_payloads, sql.LAND_FIRE_PAYLOADS),
    "adhoc_sql": (lakehouse.adhoc_sql, sql.ADHOC_SQL),
    "medallion_rebuild": (lakehouse.medallion_rebuild, sql.MEDALLION_REBUILD),
    "upsert_silver_incidents": (lakehouse.upsert_silver_incidents, sql.UPSERT_SILVER_INCIDENTS),
    "upsert_silver_fires": (lakehouse.upsert_silver_fires, sql.UPSERT_SILVER_FIRES),
    "pearson_events_fires": (analysis.pearson_events_fires, sql.PEARSON_EVENTS_FIRES),
    "spearman_events_fires": (analysis.spearman_events_fires, sql.SPEARMAN_EVENTS_FIRES),
    "match_incidents_to_fires": (places.match_incidents_to_fires, sql.MATCH_INCIDENTS_TO_FIRES),
    "fire_coverage_gaps": (ingest.fire_coverage_gaps, sql.FIRE_COVERAGE_GAPS),
    "region_week_heatmap": (places.region_week_heatmap, sql.REGION_WEEK_HEATMAP),
    "corroboration_vs_chance": (places.corroboration_vs_chance, sql.CORROBORATION_VS_CHANCE),
    "region_density": (places.region_density, sql.REGION_DENSITY),
    "spatial_lag_correlation": (places.spatial_lag_correlation, sql.SPATIAL_LAG_CORRELATION),
    "mend_rejected_pulls": (ingest.mend_rejected_pulls, sql.MEND_REJECTED_PULLS),
    "repair_incident_positions": (places.repair_incident_positions, sql.REPAIR_INCIDENT_POSITIONS),
    "fires_near_incidents_by_lag": (places.fires_near_incidents_by_lag, sql.FIRES_NEAR_INCIDENTS_BY_LAG),
    "fires_above_baseline": (analysis.fires_above_baseline, sql.FIRES_ABOVE_BASELINE),
    "incident_surges": (analysis.incident_surges, sql.INCIDENT_SURGES),
    "lag_significance": (analysis.lag_significance, sql.LAG_SIGNIFICANCE),
}

TABLES = ["incident_landed", "incident_pages", "fire_landed", "backfill_requests", "fire_payloads",
          "boundary_features"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, duck, name):
    job, query = CASES[name]
    df = job(spark, folder)
    got_cols = [c for c in df.columns if c != "_built_at"]
    got = sorted((tuple(norm(r[c]) for c in got_cols) for r in df.collect()), key=sort_key)
    cur = duck.execute(query)
    want_cols = [d[0] for d in cur.description]
    want = sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=sort_key)
    assert got_cols == want_cols
    assert got == want

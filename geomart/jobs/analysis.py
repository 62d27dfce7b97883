"""Jobs that summarise, profile and correlate the stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.operators import baselines, profile, reports, stats
from geomart.operators.marts import daily_detections, daily_incidents
from geomart.plans.gold import CORROBORATION_DAYS, CORROBORATION_START
from geomart.plans.workspace import workspace
from geomart.tables import BOUNDARY_FEATURES

DAILY_MART = "thermal_event_corroboration"
WEEKLY_MART = "events_by_oblast_week"
DAILY_MEASURES = ["n_events", "n_detections", "fatalities", "total_frp"]
# Front-line regions compared in the front-line corroboration report.
FRONT_LINE = ["Dolvitsa Oblast", "Chervan Oblast", "Marovsk Oblast"]
MIN_EVENTS_FOR_RANKING = 50
BOOTSTRAP_REPLICATES = 5000
BOOTSTRAP_SEED = 42
# A surge has more incidents than any of this many weeks before, and more than this many times their mean.
SURGE_WEEKS, SURGE_TIMES = 12, 2
# Days before and after that show how many fires are usual for the season.
SEASON_DAYS = 5
LAGS = [-3, -2, -1, 0, 1, 2, 3]
SIGNIFICANCE_LAGS = [2, 3]


def _panel(spark: SparkSession, inputs: str) -> DataFrame:
    return workspace(spark, inputs).corroboration_mart()


def _weekly(spark: SparkSession, inputs: str) -> DataFrame:
    return workspace(spark, inputs).weekly_mart()


def presence_states(spark: SparkSession, inputs: str) -> DataFrame:
    """Label each region-day of the corroboration mart: both feeds, event only, detection only or neither."""
    return reports.presence_state(_panel(spark, inputs))


def state_composition(spark: SparkSession, inputs: str) -> DataFrame:
    """Count and share (3 decimals, halves to even) of region-days in each presence state."""
    return reports.state_composition(reports.presence_state(_panel(spark, inputs)))


def region_summary(spark: SparkSession, inputs: str) -> DataFrame:
    """Per region: totals, its own corroboration rate over all its days, distinct days and detections per
    incident.
    """
    return reports.region_summary(_panel(spark, inputs))


def daily_totals(spark: SparkSession, inputs: str) -> DataFrame:
    """National daily series: incidents and detections per day summed over regions (no gap filling)."""
    return reports.daily_totals(_panel(spark, inputs))


def category_summary(spark: SparkSession, inputs: str) -> DataFrame:
    """Conformed incidents and their fatalities per event type, a NULL type forming its own group."""
    return reports.category_summary(workspace(spark, inputs).silver_events())


def front_line_corroboration(spark: SparkSession, inputs: str) -> DataFrame:
    """Headline rate of each front-line region and of the three together."""
    return reports.rate_by_region(_panel(spark, inputs), FRONT_LINE)


def corroboration_by_sensor(spark: SparkSession, inputs: str) -> DataFrame:
    """Headline rate recomputed with each detection sensor alone, to see whether one sensor carries it."""
    ws = workspace(spark, inputs)
    ev = daily_incidents(ws.silver_events(), CORROBORATION_START, CORROBORATION_DAYS)
    return reports.corroboration_by_source(ev, ws.silver_detections())


def admin1_mismatch(spark: SparkSession, inputs: str) -> DataFrame:
    """Per located region, how often the feed's own region label disagrees with the region found from
    coordinates.
    """
    return reports.label_mismatch(workspace(spark, inputs).silver_events())


def fire_frp_quantiles_approx(spark: SparkSession, inputs: str) -> DataFrame:
    """Sketch median, 90th and 99th percentile of radiative power per sensor, with exact counts."""
    fires = workspace(spark, inputs).silver_detections()
    return reports.approx_quantiles(fires, "frp", "sensor_source", [0.5, 0.9, 0.99], ["q50", "q90", "q99"])


def rate_vs_volume(spark: SparkSession, inputs: str) -> DataFrame:
    """Each region's corroboration rate beside log10 of its incident count, with a short label (the scatter
    plot's table).
    """
    return reports.rate_vs_volume(reports.region_summary(_panel(spark, inputs)))


def confound_ranking(spark: SparkSession, inputs: str) -> DataFrame:
    """Regions with at least 50 incidents ranked by detections per incident: where non-conflict fires
    likely dominate.
    """
    return reports.confound_ranking(reports.region_summary(_panel(spark, inputs)), MIN_EVENTS_FOR_RANKING)


def unmatched_coverage(spark: SparkSession, inputs: str) -> DataFrame:
    """Rows of each silver table that fall outside every region, against all its rows."""
    ws = workspace(spark, inputs)
    return reports.unmatched_coverage({"events": ws.silver_events(), "detections": ws.silver_detections()})


def mart_profile(spark: SparkSession, inputs: str) -> DataFrame:
    """Structure of both gold marts: each column's position and type, row count and non-null count."""
    return profile.table_profile(_panel(spark, inputs), DAILY_MART).unionByName(
        profile.table_profile(_weekly(spark, inputs), WEEKLY_MART))


def mart_describe(spark: SparkSession, inputs: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of each measure of both gold marts."""
    return profile.describe(_panel(spark, inputs), DAILY_MART, ["n_events", "fatalities", "n_detections", "total_frp"]
                            ).unionByName(profile.describe(_weekly(spark, inputs), WEEKLY_MART,
                                                           ["iso_year", "iso_week", "n_events", "fatalities"]))


def mart_null_counts(spark: SparkSession, inputs: str) -> DataFrame:
    """Missing values (NULL, or NaN in a floating column) per column of both gold marts."""
    return profile.null_counts(_panel(spark, inputs), DAILY_MART).unionByName(
        profile.null_counts(_weekly(spark, inputs), WEEKLY_MART))


def mart_date_coverage(spark: SparkSession, inputs: str) -> DataFrame:
    """Earliest and latest date of each gold mart."""
    return profile.date_coverage(_panel(spark, inputs), DAILY_MART, "day").unionByName(
        profile.date_coverage(_weekly(spark, inputs), WEEKLY_MART, "week_start"))


def mart_negative_counts(spark: SparkSession, inputs: str) -> DataFrame:
    """Impossible negative cells among the count and sum columns of both gold marts."""
    return profile.negative_counts(_panel(spark, inputs), DAILY_MART, ["n_events", "n_detections", "fatalities",
                                                                       "total_frp"]).unionByName(
        profile.negative_counts(_weekly(spark, inputs), WEEKLY_MART, ["n_events", "fatalities"]))


def mart_distinct_regions(spark: SparkSession, inputs: str) -> DataFrame:
    """Exact number of distinct regions in each gold mart."""
    return profile.distinct_count(_panel(spark, inputs), DAILY_MART, "oblast_name").unionByName(
        profile.distinct_count(_weekly(spark, inputs), WEEKLY_MART, "oblast_name"))


def mart_histogram(spark: SparkSession, inputs: str) -> DataFrame:
    """Forty equal-width bins for each measure of the corroboration mart, empty bins included."""
    return profile.histogram(_panel(spark, inputs), DAILY_MEASURES, bins=40)


def mart_skewness(spark: SparkSession, inputs: str) -> DataFrame:
    """Bias-adjusted sample skewness of each measure of the corroboration mart."""
    return profile.skewness(_panel(spark, inputs), DAILY_MEASURES)


def pearson_events_fires(spark: SparkSession, inputs: str) -> DataFrame:
    """Pearson r of incidents and detections over region-days, with its two-sided p-value."""
    return stats.pearson(_panel(spark, inputs), "n_events", "n_detections").select("n", "r", "p")


def spearman_events_fires(spark: SparkSession, inputs: str) -> DataFrame:
    """Spearman rho of incidents and detections over region-days, with its two-sided p-value."""
    return stats.spearman(_panel(spark, inputs), "n_events", "n_detections").select("n", "rho", "p")


def spearman_bootstrap(spark: SparkSession, inputs: str) -> DataFrame:
    """Percentile 95% interval of Spearman rho from 5,000 paired resamples of the region-days, seed 42."""
    return stats.bootstrap_spearman(_panel(spark, inputs), "n_events", "n_detections", ["oblast_name", "day"],
                                    replicates=BOOTSTRAP_REPLICATES, seed=BOOTSTRAP_SEED)


def spearman_matrix(spark: SparkSession, inputs: str) -> DataFrame:
    """Spearman rho for every ordered pair of the corroboration mart's four measures."""
    return stats.spearman_matrix(_panel(spark, inputs), ["n_events", "fatalities", "n_detections", "total_frp"])


def lagged_correlation(spark: SparkSession, inputs: str) -> DataFrame:
    """Spearman rho of national incidents against detections shifted -3 to +3 positions: do fires follow
    fighting?
    """
    series = reports.daily_totals(_panel(spark, inputs))
    return stats.lagged_spearman(series, "day", "events", "detections", LAGS, min_n=2)


def calendar_lag_correlation(spark: SparkSession, inputs: str) -> DataFrame:
    """Lagged Spearman of national incidents and detections by calendar day, lags -3 to +3.

    Pairs the incidents of day d with the detections of day d + k, using only
    days present in the series, so gaps in the series do not shift the lag
    as they do in the positional version.
    """
    series = reports.daily_totals(_panel(spark, inputs))
    return stats.lagged_spearman(series, "day", "events", "detections", LAGS, min_n=2, by="calendar")


def lag_significance(spark: SparkSession, inputs: str) -> DataFrame:
    """Spearman rho and its p-value at lags of two and three positions."""
    series = reports.daily_totals(_panel(spark, inputs))
    return stats.lagged_spearman(series, "day", "events", "detections", SIGNIFICANCE_LAGS, min_n=3, with_p=True)


def loglog_fit(spark: SparkSession, inputs: str) -> DataFrame:
    """Least-squares fit of log detections on log incidents over region-days with both, and its R squared."""
    return stats.loglog_fit(_panel(spark, inputs), "n_events", "n_detections")



def incident_surges(spark: SparkSession, inputs: str) -> DataFrame:
    """Weeks in which incidents flare up in a region, against its own twelve weeks before."""
    return baselines.incident_surges(_weekly(spark, inputs), SURGE_WEEKS, SURGE_TIMES)


def fires_above_baseline(spark: SparkSession, inputs: str) -> DataFrame:
    """Whether days with incidents have more fires than usual for the region and season more often than other days."""
    ws = workspace(spark, inputs)
    regions = ws.table(BOUNDARY_FEATURES).select(F.col("shape_name").alias("oblast_name"))
    return baselines.fires_above_baseline(
        regions, daily_incidents(ws.silver_events(), CORROBORATION_START, CORROBORATION_DAYS),
        daily_detections(ws.silver_detections()), CORROBORATION_START, CORROBORATION_DAYS, SEASON_DAYS)

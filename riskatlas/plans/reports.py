"""Analysis jobs over a folder of feed tables: the country risk index and the
event and counts summaries behind it.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas import schemas
from riskatlas.operators import aggregates, analysis, early_warning, geography, ranking
from riskatlas.plans import inputs
from riskatlas.session import read_table


def analysis_events(spark: SparkSession, root: str) -> DataFrame:
    """Non-root events with a country, narrowed and renamed, with the index."""
    return inputs.analysis_events(spark, root)


def analysis_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reported quantities with an upper-case country, narrowed and renamed."""
    return inputs.analysis_counts(spark, root)


def rows_missing_country(spark: SparkSession, root: str) -> DataFrame:
    """Clean events with no action country, for inspection."""
    return analysis.rows_missing_country(inputs.clean_events(spark, root))


def country_risk_index(spark: SparkSession, root: str) -> DataFrame:
    """Countries ranked by the sum of mentions times tone over non-root events."""
    return aggregates.country_risk_index(inputs.analysis_events(spark, root))


def best_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with the highest risk index."""
    return aggregates.best_countries(country_risk_index(spark, root), k)


def worst_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` countries with the lowest risk index (the most risk)."""
    return aggregates.worst_countries(country_risk_index(spark, root), k)


def country_drilldown(spark: SparkSession, root: str, country: str = "US") -> DataFrame:
    """One country's events ranked from the most negative index."""
    return aggregates.country_drilldown(inputs.analysis_events(spark, root), country)


def country_risk_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Daily risk index per country."""
    return aggregates.country_risk_timeline(inputs.analysis_events(spark, root))


def country_risk_early_warning(spark: SparkSession, root: str) -> DataFrame:
    """How far each country's daily index departs from its own history."""
    return early_warning.early_warning(country_risk_timeline(spark, root))


def country_risk_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each country's index forecast one day ahead, over the latest dates."""
    return early_warning.forecast(country_risk_timeline(spark, root))


def filtered_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quad classes of the analysis events, and reported counts per kind of place."""
    places = inputs.clean_counts(spark, root).filter(F.col("geo_type").between(1, len(schemas.GEO_TYPE_NAMES)))
    return aggregates.labelled_value_counts({
        "quad_class": (inputs.analysis_events(spark, root), schemas.QUAD_CLASS_NAMES),
        "geo_type": (places, schemas.GEO_TYPE_NAMES)})


def risk_index_by_quad_class(spark: SparkSession, root: str) -> DataFrame:
    """Risk index per country and quad class."""
    return aggregates.risk_index_by_quad_class(inputs.analysis_events(spark, root))


def country_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """Ranking report with risk rank, event count, mean tone and country name."""
    return aggregates.country_risk_report(inputs.analysis_events(spark, root),
                                          read_table(spark, root, "country_codes"))


def rank_events(spark: SparkSession, root: str) -> DataFrame:
    """Analysis events ranked by Goldstein score, then articles."""
    return aggregates.rank_events(inputs.analysis_events(spark, root))


def events_by_country_code(spark: SparkSession, root: str) -> DataFrame:
    """Events per country and action code."""
    return aggregates.events_by_country_code(inputs.scored_events(spark, root))


def goldstein_stats(spark: SparkSession, root: str) -> DataFrame:
    """Median and mean Goldstein score per country, action code and score."""
    return aggregates.goldstein_stats(inputs.scored_events(spark, root))


def code_goldstein_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each action code and Goldstein score pair."""
    return aggregates.code_goldstein_counts(inputs.scored_events(spark, root))


def goldstein_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Events with an action code per Goldstein score."""
    return aggregates.goldstein_distribution(inputs.scored_events(spark, root))


def goldstein_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct action code and Goldstein score pairs."""
    return aggregates.goldstein_dictionary(inputs.scored_events(spark, root))


def head_per_group(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """First ``n`` events by id of each action code and Goldstein score group."""
    scored = inputs.scored_events(spark, root).filter(
        "event_code IS NOT NULL AND goldstein IS NOT NULL")
    heads = ranking.head_per_group(scored, ["event_code", "goldstein"], "global_event_id", n)
    return heads.select("event_code", "goldstein", "global_event_id", "country",
                        heads["group_rank"].cast("int").alias("group_rank"))


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First and last ``n`` analysis events by event id."""
    return ranking.preview_rows(inputs.analysis_events(spark, root), "event_id", n)


def mentions_vs_articles(spark: SparkSession, root: str) -> DataFrame:
    """Total mentions against total articles, before and after the root filter."""
    clean = inputs.clean_events(spark, root)
    return aggregates.mentions_vs_articles(analysis.events_with_country(clean),
                                           analysis.analysis_events(clean))


def value_counts_events(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of event ids, action countries, root flags and quad classes."""
    return aggregates.value_counts(
        inputs.clean_events(spark, root),
        ["global_event_id", "action_geo_country_code", "is_root_event", "quad_class"])


def value_counts_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of countries, object, geo and count types and linked ids."""
    return aggregates.value_counts(
        inputs.clean_counts(spark, root),
        ["geo_country_code", "object_type", "geo_type", "count_type", "cameo_event_ids"])


def magnitude_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Reported quantity per country and count type over linked rows."""
    return aggregates.magnitude_by_country(inputs.analysis_counts(spark, root))


def report_totals_by_country(spark: SparkSession, root: str) -> DataFrame:
    """True reported totals per country and count type, each report once."""
    return aggregates.report_totals_by_country(inputs.count_records(spark, root))


def risk_by_place_level(spark: SparkSession, root: str) -> DataFrame:
    """Events and risk index of the world, countries, regions and places."""
    return geography.risk_by_place_level(inputs.clean_events(spark, root))


def risk_hot_spots(spark: SparkSession, root: str) -> DataFrame:
    """One-degree cells whose surroundings carry more or less risk than the world."""
    return geography.risk_hot_spots(inputs.clean_events(spark, root))


def risk_index_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How each country's index of a day changed as late events were published."""
    return aggregates.risk_index_revisions(inputs.clean_events(spark, root))

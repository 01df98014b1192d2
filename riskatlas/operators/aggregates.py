"""Country risk index and the other grouped summaries of events and counts.

Every aggregate here is a ``groupBy`` with built-in functions, so Spark plans
a partial aggregate before the shuffle: a country holding a third of all rows
sends one partial row per input partition, not a third of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskatlas import schemas
from riskatlas.functions.columns import risk_index, sum_or_zero
from riskatlas.operators.analysis import events_with_country
from riskatlas.operators.curate import non_root
from riskatlas.operators.quantiles import exact_quantiles
from riskatlas.operators.ranking import competition_rank, top_k


def country_risk_index(analysis: DataFrame) -> DataFrame:
    """Sum of the per-event index per country, highest first.

    Nulls count as 0.  A lower index means more risk.  The result has one row
    per country, so the final sort is over a few hundred rows.
    """
    return (analysis.groupBy("country").agg(sum_or_zero("risk_index").alias("risk_index"))
            .orderBy(F.col("risk_index").desc(), F.col("country").asc_nulls_last()))


def best_countries(index: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the highest index (rank 1 = highest)."""
    out = top_k(index, [("risk_index", True), ("country", False)], k)
    return out.select(F.col("rank").cast("int"), "country", "risk_index")


def worst_countries(index: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with the lowest index, that is the most risk."""
    out = top_k(index, [("risk_index", False), ("country", False)], k)
    return out.select(F.col("rank").cast("int"), "country", "risk_index")


def country_drilldown(analysis: DataFrame, country: str = "US") -> DataFrame:
    """One country's events with ``worst_rank`` = 1 + events with a strictly
    lower index (nulls last, ties share a rank)."""
    one = analysis.filter(F.col("country") == F.lit(country))
    return competition_rank(one, [("risk_index", False)], "worst_rank")


def country_risk_timeline(analysis: DataFrame) -> DataFrame:
    """Index and event count per country and event day (undated rows left out)."""
    return (analysis.filter(F.col("event_date").isNotNull())
            .groupBy("country", "event_date")
            .agg(sum_or_zero("risk_index").alias("risk_index"),
                 F.count(F.lit(1)).alias("n_events")))


def risk_index_revisions(clean: DataFrame) -> DataFrame:
    """Index and events of each country and event day as known on each day that
    something was published for them.  The running sums see one row per such day."""
    own = events_with_country(clean).where(non_root() & F.col("sqldate").isNotNull() & F.col("date_added").isNotNull())
    published = own.groupBy(
        F.col("action_geo_country_code").alias("country"), F.col("sqldate").alias("event_date"),
        F.col("date_added").alias("known_on")).agg(
        F.count("*").alias("new_events"), sum_or_zero(risk_index("num_mentions", "avg_tone")).alias("new_index"))
    so_far = Window.partitionBy("country", "event_date").orderBy("known_on")
    return published.select("country", "event_date", "known_on", "new_events", F.sum("new_events").over(so_far).alias("n_events"),
                            F.sum("new_index").over(so_far).alias("risk_index"))


def risk_index_by_quad_class(analysis: DataFrame) -> DataFrame:
    """Index and event count per country and quad class."""
    return (analysis.filter(F.col("quad_class").isNotNull())
            .groupBy("country", "quad_class")
            .agg(sum_or_zero("risk_index").alias("risk_index"),
                 F.count(F.lit(1)).alias("n_events")))


def country_names(countries: DataFrame) -> DataFrame:
    """One name per country code of the country dimension (smallest if several)."""
    return (countries.groupBy("country_code")
            .agg(F.min("country").alias("country_name")))


def country_risk_report(analysis: DataFrame, countries: DataFrame) -> DataFrame:
    """Ranking report: index, risk rank (1 = most risk), events, mean tone, name.

    One row per country, so the rank window and the dimension join work on a
    few hundred rows; the dimension join is a left join and never fans out.
    """
    per_country = analysis.groupBy("country").agg(
        sum_or_zero("risk_index").alias("risk_index"),
        F.count(F.lit(1)).alias("n_events"),
        F.avg("tone").alias("mean_tone"))
    # One row per country: bounded by the country code space.
    ranked = per_country.withColumn(
        "risk_rank", F.rank().over(Window.orderBy(F.col("risk_index").asc())).cast("int"))
    names = country_names(countries)
    return (ranked.join(names, ranked["country"] == names["country_code"], "left")
            .select("country", "country_name", "risk_index", "risk_rank", "n_events",
                    "mean_tone"))


def rank_events(analysis: DataFrame) -> DataFrame:
    """Events with ``position_rank`` by Goldstein score then articles, both
    descending, nulls last; equal rows share a rank."""
    return competition_rank(analysis, [("goldstein", True), ("articles", True)],
                            "position_rank")


def events_by_country_code(scored: DataFrame) -> DataFrame:
    """Event rows per country and action code (codes compare as text)."""
    return (scored.filter(F.col("event_code").isNotNull())
            .groupBy("country", "event_code").agg(F.count(F.lit(1)).alias("n")))


def code_goldstein_counts(scored: DataFrame) -> DataFrame:
    """Rows per (action code, Goldstein score) pair."""
    return (scored.filter(F.col("event_code").isNotNull() & F.col("goldstein").isNotNull())
            .groupBy("event_code", "goldstein").agg(F.count(F.lit(1)).alias("n")))


def goldstein_distribution(scored: DataFrame) -> DataFrame:
    """Per Goldstein score, the rows that have an action code."""
    return (scored.filter(F.col("goldstein").isNotNull())
            .groupBy("goldstein").agg(F.count("event_code").alias("n")))


def goldstein_dictionary(scored: DataFrame) -> DataFrame:
    """Distinct (action code, Goldstein score) pairs."""
    return (scored.filter(F.col("event_code").isNotNull() & F.col("goldstein").isNotNull())
            .select("event_code", "goldstein").distinct())


def goldstein_stats(scored: DataFrame,
                    keys: tuple[str, ...] = ("country", "event_code", "goldstein")) -> DataFrame:
    """Median and mean Goldstein score per key combination with no null key.

    The median is exact and computed from a histogram of scores per group, so
    no group is held in one task.
    """
    keyed = scored
    for k in keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    means = keyed.groupBy(*keys).agg(F.avg("goldstein").alias("mean"))
    medians = exact_quantiles(keyed, list(keys), "goldstein", {"median": 0.5})
    return (means.join(medians, list(keys), "left")
            .select(*keys, "median", "mean"))


def mentions_vs_articles(with_country: DataFrame, analysis: DataFrame) -> DataFrame:
    """Total mentions against total articles before and after the root filter."""
    def totals(df: DataFrame, scope: str, mentions: str, articles: str) -> DataFrame:
        return df.agg(
            F.coalesce(F.sum(mentions), F.lit(0)).cast("bigint").alias("mentions"),
            F.coalesce(F.sum(articles), F.lit(0)).cast("bigint").alias("articles"),
        ).select(F.lit(scope).alias("scope"), "*")

    both = totals(with_country, "with_country", "num_mentions", "num_articles").unionByName(
        totals(analysis, "non_root", "mentions", "articles"))
    delta = F.col("mentions") - F.col("articles")
    return both.select(
        "scope", "mentions", "articles",
        (F.col("mentions") == F.col("articles")).alias("equal"),
        delta.alias("delta"),
        F.try_divide(delta * 100, F.col("mentions").cast("double")).alias("delta_pct"),
    )


def magnitude_by_country(analysis_counts: DataFrame) -> DataFrame:
    """Sum of reported quantity per country and count type over the linked
    rows (a quantity linked to three events adds three times)."""
    return (analysis_counts.filter(F.col("count_type").isNotNull())
            .groupBy("country", "count_type")
            .agg(F.coalesce(F.sum("magnitude"), F.lit(0)).cast("bigint").alias("magnitude")))


def report_totals_by_country(count_records: DataFrame) -> DataFrame:
    """True totals: each report counted once, with or without linked ids.

    Repeated report lines (equal in every feed field) count once; the id list
    is not split.
    """
    reports = count_records.select(*schemas.COUNT_FIELDS).distinct()
    country = F.upper(F.col("geo_country_code"))
    return (reports
            .select(country.alias("country"), "count_type",
                    F.coalesce(F.col("number").try_cast("bigint"), F.lit(0)).alias("number"))
            .filter(F.col("country").isNotNull() & (F.col("country") != "")
                    & F.col("count_type").isNotNull() & (F.col("count_type") != ""))
            .groupBy("country", "count_type")
            .agg(F.sum("number").cast("bigint").alias("magnitude"),
                 F.count(F.lit(1)).alias("n_reports")))


def labelled_value_counts(parts: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Frequency and share of each non-null value of some whole-number columns.

    ``parts`` maps a column name to the rows to count and the names of its
    values from 1 on; other values have a null label.
    """
    counted = None
    for column, (rows, names) in parts.items():
        one = (rows.filter(F.col(column).isNotNull()).groupBy(F.col(column).cast("int").alias("value"))
               .agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit(column).alias("column_name"), "value",
                       F.get(F.array(*map(F.lit, names)), F.col("value") - 1).alias("label"), "n"))
        counted = one if counted is None else counted.unionByName(one)
    # One row per distinct value reaches this window.
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counted.select("column_name", "value", "label", "n", (F.col("n") / total).alias("share"))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequencies of every non-null value of each listed column.

    One pass: the columns are unpivoted to (column_name, value) text and
    counted together with a partial aggregate.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns]))
    return (df.select(pairs.alias("p"))
            .select("p.column_name", "p.value")
            .filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))

"""Joins between events, counts, dimensions and storage listings.

Link checks pre-aggregate each side to one row per id before the join, so a
hot id (one event named by a third of all reports) is collapsed map-side and
both join inputs have unique keys.  Whether a dimension is broadcast is left to
Spark, which knows its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas import schemas
from riskatlas.functions.columns import parse_yyyymmdd
from riskatlas.operators.aggregates import country_names
from riskatlas.operators.quantiles import exact_quantiles


def linked_event_id(c: Column | str) -> Column:
    """A counts row's linked event id as a bigint; text that is not a whole
    number (``''``, ``'x1'``) links to nothing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike("^[+-]?[0-9]+$"), c.try_cast("bigint"))


def counts_link_coverage(counts: DataFrame, events: DataFrame) -> DataFrame:
    """Counts rows that do and do not name a known event."""
    per_id = (counts.groupBy(linked_event_id("cameo_event_ids").alias("id"))
              .agg(F.count(F.lit(1)).alias("rows")))
    known = events.select(F.col("global_event_id").alias("id")).distinct()
    flagged = per_id.join(known.withColumn("hit", F.lit(True)), "id", "left")
    return (flagged.groupBy(F.coalesce(F.col("hit"), F.lit(False)).alias("matched"))
            .agg(F.sum("rows").cast("bigint").alias("n")))


def events_link_coverage(events: DataFrame, counts: DataFrame) -> DataFrame:
    """Event rows that are and are not named by some counts row."""
    per_id = (events.groupBy(F.col("global_event_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("rows")))
    named = (counts.select(linked_event_id("cameo_event_ids").alias("id"))
             .filter(F.col("id").isNotNull()).distinct())
    flagged = per_id.join(named.withColumn("hit", F.lit(True)), "id", "left")
    return (flagged.groupBy(F.coalesce(F.col("hit"), F.lit(False)).alias("matched"))
            .agg(F.sum("rows").cast("bigint").alias("n")))


def link_counts_to_events(analysis_counts: DataFrame, events: DataFrame) -> DataFrame:
    """Reported quantities attached to the events their articles report.

    An inner equi-join on the id; adaptive execution splits a hot id's
    partition if one event is named by a large share of the reports.
    """
    c = analysis_counts.select(
        linked_event_id("event_id").alias("event_id"), "count_type", "magnitude",
        F.col("country").alias("count_country"), "articles")
    e = events.select(
        F.col("global_event_id").alias("event_id"),
        F.col("action_geo_country_code").alias("event_country"),
        F.col("sqldate").alias("event_date"), "event_root_code", "is_root_event", "avg_tone")
    return (c.filter(F.col("event_id").isNotNull()).join(e, "event_id", "inner")
            .select("event_id", "count_type", "magnitude", "count_country", "articles",
                    "event_country", "event_date", "event_root_code", "is_root_event",
                    "avg_tone"))


def magnitude_by_event_root(analysis_counts: DataFrame, events: DataFrame) -> DataFrame:
    """Linked quantities per action root code and count type.

    Both sides are summed up per event id before the join, so an event that a
    large share of the reports name meets its events as a few rows.
    """
    reports = (analysis_counts.select(
        linked_event_id("event_id").alias("event_id"), "count_type", "magnitude")
        .filter(F.col("event_id").isNotNull() & F.col("count_type").isNotNull())
        .groupBy("event_id", "count_type")
        .agg(F.sum("magnitude").alias("magnitude"), F.count(F.lit(1)).alias("reports")))
    roots = (events.filter(F.col("event_root_code").isNotNull())
             .groupBy(F.col("global_event_id").alias("event_id"), "event_root_code")
             .agg(F.count(F.lit(1)).alias("lines")))
    return (reports.join(roots, "event_id").groupBy("event_root_code", "count_type")
            .agg(F.coalesce(F.sum(F.col("magnitude") * F.col("lines")), F.lit(0)).cast("bigint")
                 .alias("magnitude"),
                 F.sum(F.col("reports") * F.col("lines")).alias("n_links"),
                 F.count(F.lit(1)).alias("n_events")))


def protest_sizes(events: DataFrame, counts: DataFrame, root_code: str = "14",
                  count_type: str = "PROTEST") -> DataFrame:
    """Protesters per protest event, from the numbers reported in its articles.

    Reports are summed up per event id before the join, so an event named by
    many reports stays one row.  Conflicting reports all count.
    """
    reports = (counts.filter((F.col("count_type") == count_type) & F.col("number").isNotNull())
               .select(linked_event_id("cameo_event_ids").alias("event_id"), "number")
               .filter(F.col("event_id").isNotNull()))
    sizes = reports.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_reports"), F.min("number").cast("bigint").alias("lowest"),
        F.max("number").cast("bigint").alias("highest")).join(
            exact_quantiles(reports, ["event_id"], "number", {"median_size": 0.5}), "event_id")
    protests = events.filter(F.col("event_root_code") == root_code).select(
        F.col("global_event_id").alias("event_id"), F.col("sqldate").alias("event_date"),
        F.col("action_geo_country_code").alias("country"), "source_url")
    return protests.join(sizes, "event_id", "left").select(
        "event_id", "event_date", "country", "source_url",
        F.coalesce("n_reports", F.lit(0)).alias("n_reports"), "lowest", "median_size", "highest")


def event_descriptions(codes: DataFrame) -> DataFrame:
    """One description per action code: the smallest non-null one."""
    return codes.groupBy("cameo_code").agg(F.min("cameo").alias("event_description"))


def quad_class_name(c: Column | str) -> Column:
    """Name of quad class 1 to 4, else null."""
    c = F.col(c) if isinstance(c, str) else c
    out = F.lit(None).cast("string")
    for i, name in reversed(list(enumerate(schemas.QUAD_CLASS_NAMES, start=1))):
        out = F.when(c == i, F.lit(name)).otherwise(out)
    return out


def label_codes(analysis: DataFrame, countries: DataFrame, codes: DataFrame) -> DataFrame:
    """Analysis events with country name, action description and quad-class
    name; left joins on de-duplicated dimensions, so rows never multiply."""
    names = country_names(countries)
    descs = event_descriptions(codes)
    out = (analysis
           .join(names, analysis["country"] == names["country_code"], "left")
           .join(descs, analysis["event_code"] == descs["cameo_code"], "left"))
    return out.select(analysis["*"], "country_name", "event_description",
                      quad_class_name(analysis["quad_class"]).alias("quad_class_name"))


def encode_country(df: DataFrame, dictionary: DataFrame, column: str = "country") -> DataFrame:
    """Attach ``country_num`` from the country dictionary, keeping unmatched
    rows (their number is null).  The dictionary has one row per country."""
    d = dictionary.withColumnRenamed("country", "_dict_country")
    return (df.join(d, df[column] == d["_dict_country"], "left").drop("_dict_country"))


RAW_DAY_PATTERN = "year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/"


def raw_key_day(key: Column | str) -> Column:
    """Day of a raw-zone key from its ``year=/month=/day=`` segments, else null."""
    key = F.col(key) if isinstance(key, str) else key
    ymd = F.concat(F.regexp_extract(key, RAW_DAY_PATTERN, 1),
                   F.regexp_extract(key, RAW_DAY_PATTERN, 2),
                   F.regexp_extract(key, RAW_DAY_PATTERN, 3))
    return parse_yyyymmdd(ymd)


# Raw-zone folder of each downloadable feed.
RAW_PREFIXES = {"events": "raw/events/", "gkgcounts": "raw/gkg_counts/"}


def pending_downloads(manifest: DataFrame, listing: DataFrame,
                      prefixes: dict[str, str] = RAW_PREFIXES) -> DataFrame:
    """Manifest rows whose day has no raw file of their feed yet.

    A day with several raw files counts as landed; an empty listing leaves
    every manifest row pending.
    """
    feed_of_key = F.lit(None).cast("string")
    for feed, prefix in prefixes.items():
        feed_of_key = F.when(F.col("key").startswith(prefix), F.lit(feed)).otherwise(feed_of_key)
    landed = (listing.select(feed_of_key.alias("feed"), raw_key_day("key").alias("file_date"))
              .filter(F.col("feed").isNotNull() & F.col("file_date").isNotNull())
              .distinct())
    wanted = manifest.filter(F.col("feed").isin(list(prefixes)))
    return wanted.join(landed, ["feed", "file_date"], "left_anti").select(*manifest.columns)


def pending_transforms(inventory: DataFrame) -> DataFrame:
    """Raw files whose day has no Parquet file of the same feed.

    The test is by day: a late raw file for an already converted day is not
    pending.  Each feed is compared with its own converted partitions.
    """
    raw = inventory.filter((F.col("zone") == "raw") & F.col("file_date").isNotNull())
    converted = (inventory.filter((F.col("zone") == "parquet") & F.col("file_date").isNotNull())
                 .select("feed", "file_date").distinct())
    return (raw.join(converted, ["feed", "file_date"], "left_anti")
            .select("feed", F.col("path"), "file_date").distinct())


def new_raw_files(inventory: DataFrame) -> DataFrame:
    """Raw files still to convert: those of days without a Parquet file of the
    same feed, and late ones, modified after the newest Parquet file of their
    feed and day."""
    dated = inventory.filter(F.col("file_date").isNotNull())
    converted = (dated.filter(F.col("zone") == "parquet").groupBy("feed", "file_date")
                 .agg(F.max("last_modified").alias("_newest"), F.lit(True).alias("_converted")))
    return (dated.filter(F.col("zone") == "raw").join(converted, ["feed", "file_date"], "left")
            .filter(F.col("_converted").isNull() | (F.col("last_modified") > F.col("_newest")))
            .select("feed", "path", "file_date").distinct())

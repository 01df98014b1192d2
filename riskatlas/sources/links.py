"""Links on the publisher's index pages and the manifest of daily archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskatlas.functions.columns import parse_yyyymmdd

COMMENT_PATTERN = r"(?s)<!--.*?(-->|$)"
# The attributes of an anchor tag; quoted values may hold a ">".
ANCHOR_PATTERN = r"""(?is)<a\s((?:[^"'>]++|"[^"]*"|'[^']*')*+)"""
# One attribute: its name, then a double-quoted, single-quoted or bare value.
ATTRIBUTE_PATTERN = r"""(?s)[^\s=>"'/]+\s*=\s*(?:"[^"]*"|'[^']*'|[^\s"'>]+)|[^\s=>"'/]+"""
VALUE_PATTERN = r"""(?is)^href\s*=\s*(["']?)(.*?)\1$"""

# Substring that marks each feed's archive names.
FEED_MARKERS: dict[str, str] = {
    "events": ".export.",
    "gkg": ".gkg.csv",
    "gkgcounts": ".gkgcounts.csv",
}

DEFAULT_CUTOFF = "20240601"


def extract_links(pages: DataFrame) -> DataFrame:
    """One row per anchor with a non-empty href on each fetched page row."""
    tags = F.regexp_extract_all(F.regexp_replace("html", COMMENT_PATTERN, ""), F.lit(ANCHOR_PATTERN), 1)
    attributes = F.regexp_extract_all("tag", F.lit(ATTRIBUTE_PATTERN), 0)
    hrefs = F.filter(attributes, lambda a: a.rlike(VALUE_PATTERN))
    return (pages.select("page_url", "fetched_at", F.explode(tags).alias("tag"))
            .select("page_url", "fetched_at",
                    F.regexp_extract(F.get(hrefs, F.lit(0)), VALUE_PATTERN, 2).alias("href"))
            .filter(F.col("href") != ""))


def feed_manifest(links: DataFrame, feeds: list[str] | None = None,
                  cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Daily archives to fetch, per feed, strictly after ``cutoff`` (yyyyMMdd).

    A link qualifies when it starts with ``202``, its first eight characters
    form a valid date after the cutoff and it carries the feed's marker.
    ``url`` is the page's folder followed by the file name (the smallest if
    pages differ).  An unknown feed name raises ``ValueError``.
    """
    feeds = list(FEED_MARKERS) if feeds is None else feeds
    unknown = [f for f in feeds if f not in FEED_MARKERS]
    if unknown:
        raise ValueError(f"unknown feed: {unknown}")
    href = F.col("href")
    file_date = parse_yyyymmdd(F.substring(href, 1, 8))
    cutoff_date = F.to_date(F.lit(cutoff), "yyyyMMdd")
    qualifies = href.startswith("202") & file_date.isNotNull() & (file_date > cutoff_date)
    matches = F.array(*[F.when(href.contains(FEED_MARKERS[f]), F.lit(f)) for f in feeds])
    folder = F.regexp_extract(F.col("page_url"), "^(.*/)", 1)
    return (links.filter(qualifies)
            .select(F.explode(matches).alias("feed"), href.alias("file_name"),
                    file_date.alias("file_date"), F.concat(folder, href).alias("url"))
            .filter(F.col("feed").isNotNull())
            .groupBy("feed", "file_name")
            .agg(F.first("file_date").alias("file_date"), F.min("url").alias("url")))

"""Daily ingest job: find new archives, unpack their first member and land
it in the raw zone by day.

Downloading from the publisher is a single-machine client and not part of
this library; the job takes a folder where the day's archives are staged.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.operators import joins
from riskatlas.session import cut_lineage
from riskatlas.sources import archives, inventory, links

INGESTED = "file_name string, file_date date, raw_path string, n_lines long"


def landed_listing(spark: SparkSession, storage_root: str) -> DataFrame | None:
    """Listing of the files already under ``storage_root``, or None if the
    folder does not exist yet."""
    try:
        return inventory.list_storage(spark, storage_root).select("key")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ingest_feed(spark: SparkSession, feed: str, pages: DataFrame, listing: DataFrame,
                archive_folder: str, storage_root: str,
                cutoff: str = links.DEFAULT_CUTOFF) -> DataFrame:
    """Land the archives of ``feed`` whose day is not yet in the raw zone.

    The manifest comes from the index pages; a day counts as landed when any
    raw file of the feed exists for it, in ``listing`` or already under
    ``storage_root``.  Only the first zip member is landed, at
    ``raw/<feed>/year=YYYY/month=MM/day=DD/<member>``.  Returns one row per
    landed archive: file_name, file_date, raw_path, n_lines.  A second run
    finds nothing pending and lands nothing.
    """
    manifest = links.feed_manifest(links.extract_links(pages), [feed], cutoff)
    seen = listing.select("key")
    already = landed_listing(spark, storage_root)
    if already is not None:
        seen = seen.unionByName(already)
    # Materialised, because the files landed below would make nothing pending.
    pending = cut_lineage(joins.pending_downloads(manifest, seen))
    staged = archives.read_archives(spark, archive_folder).select(
        "path", F.regexp_extract("path", "([^/]+)$", 1).alias("file_name"))
    # One path per pending archive; only these files are opened.
    paths = [r.path for r in staged.join(pending, "file_name", "left_semi").collect()]
    if not paths:
        return spark.createDataFrame([], INGESTED)
    lines = archives.unzip_archives(archives.read_archives(spark, paths), mark_empty=True)
    landed = archives.land_raw(lines, storage_root, feed)
    return (landed.join(pending.select("file_name", "file_date"),
                        landed["archive"] == pending["file_name"])
            .select("file_name", "file_date", F.col("path").alias("raw_path"), "n_lines"))

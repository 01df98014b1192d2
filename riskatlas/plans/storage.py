"""Jobs over the publisher's index pages and the storage listing: links,
manifest, inventory and the work still to do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskatlas.operators import joins
from riskatlas.session import read_table
from riskatlas.sources import inventory, links


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty link target on the fetched index pages."""
    return links.extract_links(read_table(spark, root, "index_pages"))


def feed_manifest(spark: SparkSession, root: str,
                  cutoff: str = links.DEFAULT_CUTOFF) -> DataFrame:
    """Daily archives to fetch per feed after the cutoff day."""
    return links.feed_manifest(extract_links(spark, root), cutoff=cutoff)


def pending_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Manifest archives whose day is not yet in their feed's raw zone."""
    return joins.pending_downloads(feed_manifest(spark, root),
                                   read_table(spark, root, "object_listing"))


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Raw and converted data files in storage, with their day."""
    return inventory.file_inventory(read_table(spark, root, "object_listing"))


def pending_transforms(spark: SparkSession, root: str) -> DataFrame:
    """Raw files whose day has no Parquet partition in the same feed."""
    return joins.pending_transforms(file_inventory(spark, root))

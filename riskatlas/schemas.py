"""Column names and types of the feed's raw and clean tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType, DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

# The 58 tab-separated fields of one event line, by position.  The names follow
# the lake's table definition, including its irregular ones (``actor_name`` is
# actor 2's name; actor 2's religion fields are numbered from 1).
EVENT_FIELDS: list[str] = [
    "global_event_id", "sqldate", "month_year", "year", "fraction_date",
    "actor_1_code", "actor_1_name", "actor_1_country_code", "actor_1_known_group_code",
    "actor_1_ethnic_code", "actor_1_religion_code", "actor_1_religion_2_code",
    "actor_1_type_code", "actor_1_type_2_code", "actor_1_type_3_code",
    "actor_2_code", "actor_name", "actor_2_country_code", "actor_2_known_group_code",
    "actor_2_ethnic_code", "actor_2_religion_1_code", "actor_2_religion_2_code",
    "actor_2_type_1_code", "actor_2_type_2_code", "actor_2_type_3_code",
    "is_root_event", "event_code", "event_base_code", "event_root_code",
    "quad_class", "goldstein_scale", "num_mentions", "num_sources", "num_articles", "avg_tone",
    "actor_1_geo_type", "actor_1_geo_fullname", "actor_1_geo_country_code",
    "actor_1_geo_adm1_code", "actor_1_geo_lat", "actor_1_geo_long", "actor_1_geo_feature_id",
    "actor_2_geo_type", "actor_2_geo_fullname", "actor_2_geo_country_code",
    "actor_2_geo_adm1_code", "actor_2_geo_lat", "actor_2_geo_long", "actor_2_geo_feature_id",
    "action_geo_type", "action_geo_fullname", "action_geo_country_code",
    "action_geo_adm1_code", "action_geo_lat", "action_geo_long", "action_geo_feature_id",
    "date_added", "source_url",
]

# Event columns the cleaning job uppercases (25 distinct names).
EVENT_UPPERCASE: list[str] = [
    "actor_1_code", "actor_1_name", "actor_1_country_code", "actor_1_known_group_code",
    "actor_1_ethnic_code", "actor_1_religion_code", "actor_1_religion_2_code",
    "actor_1_type_code", "actor_1_type_2_code", "actor_1_type_3_code",
    "actor_2_code", "actor_name", "actor_2_country_code", "actor_2_known_group_code",
    "actor_2_ethnic_code", "actor_2_religion_1_code", "actor_2_religion_2_code",
    "actor_2_type_1_code", "actor_2_type_2_code", "actor_2_type_3_code",
    "actor_1_geo_country_code", "actor_1_geo_adm1_code", "actor_1_geo_feature_id",
    "actor_2_geo_country_code", "actor_2_geo_adm1_code",
]

# Date fields written as yyyyMMdd text in the events feed.
EVENT_DATES: list[str] = ["sqldate", "date_added"]

# Numeric event fields and their clean types; every other field stays a string.
EVENT_NUMERIC: dict[str, str] = {
    "global_event_id": "bigint",
    "month_year": "int",
    "year": "int",
    "fraction_date": "double",
    "is_root_event": "int",
    "quad_class": "int",
    "goldstein_scale": "double",
    "num_mentions": "int",
    "num_sources": "int",
    "num_articles": "int",
    "avg_tone": "double",
    "actor_1_geo_type": "int",
    "actor_1_geo_lat": "double",
    "actor_1_geo_long": "double",
    "actor_2_geo_type": "int",
    "actor_2_geo_lat": "double",
    "actor_2_geo_long": "double",
    "action_geo_type": "int",
    "action_geo_lat": "double",
    "action_geo_long": "double",
}

# Geo feature ids that cleaning splits into an all-digit and a no-digit column.
EVENT_FEATURE_ID_SPLITS: list[str] = ["actor_1_geo_feature_id", "actor_2_geo_feature_id"]

EVENT_DERIVED: list[str] = [
    f"{c}_{suffix}" for c in EVENT_FEATURE_ID_SPLITS for suffix in ("num", "text")
]

CLEAN_EVENT_COLUMNS: list[str] = EVENT_FIELDS + EVENT_DERIVED


def event_type(name: str) -> str:
    """Clean type name of an event column."""
    if name in EVENT_DATES:
        return "date"
    return EVENT_NUMERIC.get(name, "string")


# The 15 tab-separated fields of one counts line, by position.
COUNT_FIELDS: list[str] = [
    "date", "numarts", "count_type", "number", "object_type",
    "geo_type", "geo_fullname", "geo_country_code", "geo_adm1_code",
    "geo_lat", "geo_long", "geo_feature_id",
    "cameo_event_ids", "sources", "source_urls",
]

COUNT_NUMERIC: dict[str, str] = {
    "numarts": "int",
    "number": "bigint",
    "geo_type": "int",
    "geo_lat": "double",
    "geo_long": "double",
}


def count_type(name: str) -> str:
    """Clean type name of a counts column."""
    if name == "date":
        return "date"
    return COUNT_NUMERIC.get(name, "string")


_TYPES = {"bigint": LongType, "int": IntegerType, "double": DoubleType,
          "date": DateType, "string": StringType}


def spark_type(name: str) -> DataType:
    """Spark type of a type name used in this module."""
    return _TYPES[name]()


def string_schema(names: list[str]) -> StructType:
    """All-string schema used at the raw edge, so no file is read twice to infer types."""
    return StructType([StructField(n, StringType(), True) for n in names])


EVENT_RAW_SCHEMA = string_schema(EVENT_FIELDS)
COUNT_RAW_SCHEMA = string_schema(COUNT_FIELDS)

CLEAN_EVENTS_SCHEMA = StructType(
    [StructField(n, spark_type(event_type(n)), True) for n in EVENT_FIELDS]
    + [StructField(n, StringType(), True) for n in EVENT_DERIVED])
CLEAN_COUNTS_SCHEMA = StructType(
    [StructField(n, spark_type(count_type(n)), True) for n in COUNT_FIELDS])

# Columns of the analysis events table, in order.
ANALYSIS_EVENT_COLUMNS: list[str] = [
    "event_id", "event_date", "is_root", "event_code", "quad_class", "goldstein",
    "mentions", "articles", "tone", "country", "source_url", "risk_index",
]

# The nine model features, in the order the model takes them, and the label.
FEATURES: list[str] = [
    "cameo", "mentions", "tone", "year", "month", "day",
    "day_of_week", "day_of_year", "country_num",
]
LABEL = "risk_index"

# Names of the quad classes 1 to 4.
# Geographic resolution of a place, types 1 to 5.
GEO_TYPE_NAMES: list[str] = ["country", "US state", "US city", "world city", "world state"]

QUAD_CLASS_NAMES: list[str] = [
    "verbal cooperation", "material cooperation", "verbal conflict", "material conflict",
]

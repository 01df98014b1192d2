"""Bulk scoring with the saved risk model: logged requests and daily events.

The model travels to the data: one ``transform`` over all rows replaces one
web request per row, and unscorable rows are reported next to the scored
ones instead of stopping the job.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.functions import requests
from riskatlas.functions.columns import risk_index
from riskatlas.operators.analysis import analysis_events
from riskatlas.operators.features import feature_table
from riskatlas.plans import inputs, modeling
from riskatlas.schemas import FEATURES
from riskatlas.session import checkpoint_root, read_table

HIGH_RISK = "high risk"
LOW_RISK = "low risk"
UNKNOWN = "unknown"
NO_REQUEST = "no request"
DEFAULT_SCORING_DAY = "2024-08-20"
RESULTS_SCHEMA = ("event_id bigint, prediction double, risk_result string, run_id string, "
                  "scored_day date")


def parse_feature_text(spark: SparkSession, root: str) -> DataFrame:
    """Validated and split scoring request bodies."""
    return requests.parse_feature_text(read_table(spark, root, "risk_requests"),
                                       keep=("request_id",))


def extract_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk label of each logged service response."""
    return requests.extract_risk(read_table(spark, root, "risk_requests"),
                                 keep=("request_id",))


def score_parsed(model: PipelineModel, parsed: DataFrame, key: str) -> DataFrame:
    """Model predictions for valid parsed rows; rejected rows keep their
    error and get a null prediction."""
    valid = parsed.filter(F.col("error").isNull())
    scored = model.transform(valid).select(key, "prediction", "error")
    rejected = parsed.filter(F.col("error").isNotNull()).select(
        key, F.lit(None).cast("double").alias("prediction"), "error")
    return scored.unionByName(rejected)


def score_requests(spark: SparkSession, root: str, bundle: str | None = None) -> DataFrame:
    """Score every logged request body with the risk model saved in ``bundle``,
    or with one trained from the tables when none is given."""
    model, _ = modeling.load_risk_model(spark, root, bundle)
    parsed = requests.parse_feature_text(read_table(spark, root, "risk_requests"),
                                         keep=("request_id",))
    return score_parsed(model, parsed, "request_id")


def risk_label(prediction: F.Column, threshold: float = 0.0) -> F.Column:
    """``high risk`` below the threshold, ``low risk`` otherwise, ``unknown``
    when there is no prediction."""
    return (F.when(prediction.isNull(), F.lit(UNKNOWN))
            .when(prediction < F.lit(threshold), F.lit(HIGH_RISK))
            .otherwise(F.lit(LOW_RISK)))


def score_events(model: PipelineModel, dictionary: DataFrame, clean: DataFrame,
                 day: str, threshold: float = 0.0) -> DataFrame:
    """Predict one publication day's analysis events with the saved model.

    Features are built with the saved country dictionary; a row with a
    missing feature or an unknown country is not scored and is labelled
    ``unknown``.
    """
    todays = clean.filter(F.col("date_added") == F.lit(day).cast("date"))
    feats = feature_table(analysis_events(todays), dictionary)
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    scored = model.transform(feats.filter(complete)).select("event_id", "prediction")
    unscored = feats.filter(~complete).select(
        "event_id", F.lit(None).cast("double").alias("prediction"))
    both = scored.unionByName(unscored)
    return both.select("event_id", "prediction",
                       risk_label(F.col("prediction"), threshold).alias("risk_result"))


def append_results(results: DataFrame, path: str, day: str) -> DataFrame:
    """Append scored rows to the results table at ``path`` (Parquet,
    partitioned by scoring day) under a fresh run id; returns this run's rows
    as stored."""
    run_id = uuid.uuid4().hex
    (results.withColumn("scored_day", F.lit(day).cast("date"))
     .withColumn("run_id", F.lit(run_id))
     .write.mode("append").partitionBy("scored_day").parquet(path))
    # A day without events writes no file, so the schema is stated.
    stored = results.sparkSession.read.schema(RESULTS_SCHEMA).parquet(path)
    return (stored.filter((F.col("scored_day") == F.lit(day).cast("date"))
                          & (F.col("run_id") == run_id))
            .select("event_id", "prediction", "risk_result"))


def score_events_daily(spark: SparkSession, root: str, day: str = DEFAULT_SCORING_DAY,
                       threshold: float = 0.0, results_path: str | None = None,
                       bundle: str | None = None) -> DataFrame:
    """Daily job: score one day's events and append a risk label per event to
    the results table.  The model is the one saved in ``bundle``, or one trained
    from the tables when none is given."""
    dt.date.fromisoformat(day)
    model, dictionary = modeling.load_risk_model(spark, root, bundle)
    results = score_events(model, dictionary, inputs.clean_events(spark, root), day, threshold)
    path = results_path or f"{checkpoint_root(spark)}/risk_model_results"
    return append_results(results, path, day)


def scored_requests_by_event(spark: SparkSession, root: str, bundle: str | None = None,
                             results_path: str | None = None) -> DataFrame:
    """Join the scores of the workflow's requests back to the events they
    describe, append them to the results table and return this run's rows.

    A row queued without a known request has the error ``no request``.  Of
    several logged requests with one id, a usable one is preferred.
    """
    scores = score_requests(spark, root, bundle).groupBy("request_id").agg(
        F.min(F.struct("error", "prediction")).alias("s"), F.lit(True).alias("found"))
    events = inputs.clean_events(spark, root).select(
        F.col("global_event_id").alias("event_id"), F.col("action_geo_country_code").alias("country"),
        F.col("sqldate").alias("event_date"), risk_index("num_mentions", "avg_tone").alias("risk_index"))
    queued = read_table(spark, root, "scoring_events").select("scoring_id", "event_id", "request_id")
    joined = queued.join(events, "event_id", "left").join(scores, "request_id", "left").select(
        "scoring_id", "event_id", "request_id", "country", "event_date", "risk_index",
        F.col("s.prediction").alias("prediction"),
        F.when(F.col("found"), F.col("s.error")).otherwise(F.lit(NO_REQUEST)).alias("error"))
    path = results_path or f"{checkpoint_root(spark)}/request_results"
    run_id = uuid.uuid4().hex
    joined.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(path)
    stored = spark.read.schema(f"{joined.schema.toDDL()}, run_id string").parquet(path)
    return stored.where(F.col("run_id") == run_id).drop("run_id")

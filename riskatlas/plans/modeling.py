"""Feature, statistics and model jobs over a folder of feed tables.

The saved risk model is trained once per session and input folder and kept
in the session's checkpoint folder; scoring jobs load it from there.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.operators import features as feats
from riskatlas.operators import knn, models, stats
from riskatlas.operators.analysis import analysis_events
from riskatlas.plans import inputs
from riskatlas.session import scratch_path
from riskatlas.sources import files

_SAVED_MODELS: dict[tuple[str, str], str] = {}
_MODEL_ROWS: dict[tuple[str, str], str] = {}


def country_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based number of every country code seen in the events."""
    return feats.country_dictionary(inputs.clean_events(spark, root))


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Nine model features and the label per analysis event."""
    clean = inputs.clean_events(spark, root)
    return feats.feature_table(analysis_events(clean), feats.country_dictionary(clean))


def model_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with every feature and the label present, with split.

    Every model job reads these rows several times (fit, predict, evaluate), so
    they are stored once per session and event lake."""
    slot = (spark.sparkContext.applicationId, inputs.events_lake(spark, root))
    if slot not in _MODEL_ROWS:
        path = scratch_path(spark, "model-rows")
        feats.model_rows(feature_table(spark, root)).write.parquet(path)
        _MODEL_ROWS[slot] = path
    return spark.read.parquet(_MODEL_ROWS[slot])


def features_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The feature table exported as CSV with a header and read back."""
    return files.csv_roundtrip(feature_table(spark, root), scratch_path(spark, "features-csv"))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 70/30 split of the feature rows by event id."""
    return feats.train_test_split(feature_table(spark, root))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Model rows with features scaled by the train rows' mean and deviation."""
    return feats.standardize_features(feature_table(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every pair of features and label."""
    return stats.correlation_matrix(feature_table(spark, root))


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by signed correlation with the label."""
    return stats.target_correlations(correlation_matrix(spark, root))


def collinearity_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Eigenvalues of the correlation matrix, largest first."""
    return stats.collinearity_spectrum(spark, correlation_matrix(spark, root))


def feature_trends(spark: SparkSession, root: str) -> DataFrame:
    """Fitted line of the label on mentions, tone and action code."""
    return stats.feature_trends(feature_table(spark, root))


def _public(pred: DataFrame) -> DataFrame:
    return pred.select("event_id", "split", "prediction")


def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares predictions for every model row."""
    return _public(models.linear_regression(model_rows(spark, root)))


def scaled_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least squares on standardised features, for every model row."""
    return _public(models.scaled_linear_regression(model_rows(spark, root)))


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest predictions for every model row."""
    return _public(models.random_forest(model_rows(spark, root)))


def saved_risk_model(spark: SparkSession, root: str) -> str:
    """Path of the risk model bundle (model and country dictionary) built
    from the tables under ``root``; trained and saved on first use."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _SAVED_MODELS:
        model = models.fit_gradient_boosting(model_rows(spark, root))
        _SAVED_MODELS[key] = models.save_bundle(model, country_dictionary(spark, root),
                                                scratch_path(spark, "risk-model"))
    return _SAVED_MODELS[key]


def load_risk_model(spark: SparkSession, root: str,
                    bundle: str | None = None) -> tuple[PipelineModel, DataFrame]:
    """The risk model and its country dictionary saved in the folder ``bundle``;
    without one, those of the model trained from the tables under ``root``."""
    return models.load_bundle(spark, bundle or saved_risk_model(spark, root))


def gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the risk model; its predictions for every model row."""
    model, _ = load_risk_model(spark, root)
    return _public(models.gradient_boosting(model_rows(spark, root), model))


# Most that the approximate search may exceed the distance of a true neighbour.
MAX_DISTANCE_ERROR = 0.2


def _knn(spark: SparkSession, root: str, max_error: float) -> DataFrame:
    rows = model_rows(spark, root)
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    return knn.knn_regression(train, test, k=9, max_error=max_error)


def knn_regression(spark: SparkSession, root: str) -> DataFrame:
    """Exact nine-nearest-neighbour predictions for the test rows."""
    return _knn(spark, root, max_error=0.0).select("event_id", "prediction")


def knn_regression_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate nine-nearest-neighbour predictions with mean distances."""
    return _knn(spark, root, MAX_DISTANCE_ERROR)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Test (and, for the linear models, train) MSE and R-squared of all models."""
    rows = model_rows(spark, root)
    model, _ = load_risk_model(spark, root)
    knn_rows = (knn.knn_regression(rows.filter(F.col("split") == "train"),
                                   rows.filter(F.col("split") == "test"), k=9,
                                   carry=("split", "risk_index"))
                .select("event_id", "split", "risk_index", "prediction"))
    parts = [
        models.linear_regression(rows).withColumn("model", F.lit("linear")),
        models.scaled_linear_regression(rows).withColumn("model", F.lit("scaled_linear")),
        models.random_forest(rows).filter(F.col("split") == "test")
        .withColumn("model", F.lit("random_forest")),
        models.gradient_boosting(rows, model).filter(F.col("split") == "test")
        .withColumn("model", F.lit("gradient_boosting")),
        knn_rows.withColumn("model", F.lit("knn")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return models.regression_metrics(union)


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Risk model predictions before and after a save and reload."""
    model, _ = load_risk_model(spark, root)
    return models.model_roundtrip(model, model_rows(spark, root),
                                  scratch_path(spark, "model-roundtrip"))

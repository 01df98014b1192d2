"""Early warning from the daily country risk index: departures from a
country's own history, and a forecast one day ahead."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.session import cut_lineage

# Share of the latest dates that are forecast, as a fraction.
TEST_SHARE = (3, 10)
RECENT_ROWS = 7
PAST_FEATURES = ["previous_index", "usual_index", "recent_index"]


def _days(first: int | None = None):
    return Window.partitionBy("country").orderBy("event_date").rowsBetween(
        Window.unboundedPreceding if first is None else first, -1)


def early_warning(timeline: DataFrame) -> DataFrame:
    """Each country's daily index beside the mean and spread of its earlier days.

    ``deviation`` is in standard deviations, negative for more risk than usual;
    it is null with fewer than two earlier days or if those are all equal.  A
    window holds one row per day of one country.
    """
    past, index = _days(), F.col("risk_index")
    history = timeline.select(
        "country", "event_date", "risk_index", F.count("risk_index").over(past).alias("history_days"),
        F.avg(index).over(past).alias("usual_index"), F.stddev_samp(index).over(past).alias("spread"),
        (F.max(index).over(past) > F.min(index).over(past)).alias("_varied"))
    spread = F.when(F.col("history_days") >= 2, F.col("spread"))
    return history.select(
        "country", "event_date", "risk_index", "history_days", "usual_index", spread.alias("spread"),
        F.when(F.col("_varied") & (spread > 0), (index - F.col("usual_index")) / spread).alias("deviation"))


def forecast(timeline: DataFrame) -> DataFrame:
    """Next-day forecasts for the latest three tenths of the dates.

    A linear model weighs a country's previous value, its mean so far and its
    mean over recent days, learnt on the dates before the first one forecast.
    Without such rows the mean so far is the forecast.
    """
    index = F.col("risk_index")
    rows = cut_lineage(timeline.select(
        "country", "event_date", "risk_index", F.last(index).over(_days()).alias("previous_index"),
        F.avg(index).over(_days()).alias("usual_index"),
        F.avg(index).over(_days(-RECENT_ROWS)).alias("recent_index")))
    # One value per calendar day of the feed.
    dates = sorted(r[0] for r in rows.select("event_date").distinct().collect())
    n_test = -(-TEST_SHARE[0] * len(dates) // TEST_SHARE[1])
    first = F.lit(dates[-n_test] if dates else None).cast("date")
    known = F.col("previous_index").isNotNull()
    train, test = rows.where((F.col("event_date") < first) & known), rows.where(F.col("event_date") >= first)
    guess = F.col("usual_index")
    if not train.isEmpty():
        vectors = VectorAssembler(inputCols=PAST_FEATURES, outputCol="past")
        model = LinearRegression(featuresCol="past", labelCol="risk_index").fit(vectors.transform(train))
        guess = F.lit(float(model.intercept))
        for name, weight in zip(PAST_FEATURES, model.coefficients):
            guess = guess + F.lit(float(weight)) * F.col(name)
    return test.select("country", "event_date", "risk_index", "previous_index",
                       F.when(known, guess).alias("forecast"))

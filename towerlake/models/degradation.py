"""Next-day signal degradation prediction, using logistic regression on each tower's recent history."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, avg, col, exp, lit, unix_date

from towerlake.functions.numbers import rounded_mean
from towerlake.operators.metrics import WEAK_SIGNAL_DBM
from towerlake.sources.scratch import checkpoint

LOOKBACK_DAYS = (1, 3, 7)
# Just enough regularisation to keep the weights finite when the classes are perfectly separable.
REG_PARAM = 1e-3


def build_examples(silver: DataFrame) -> DataFrame:
    """Build ``is_degraded`` labels and lagged ``features`` for each tower and date with data on the previous day.

    Each feature is the tower's mean signal margin above the weak-signal threshold over one lookback window.
    """
    daily = silver.groupBy("tower_id", "event_date").agg(
        rounded_mean("signal_strength").alias("signal")
    )
    tower_window = Window.partitionBy("tower_id").orderBy(unix_date("event_date"))

    def rolling_margin(days: int) -> Column:
        return (
            avg("signal").over(tower_window.rangeBetween(-days, -1)) - WEAK_SIGNAL_DBM
        )

    examples = daily.select(
        "tower_id",
        "event_date",
        (col("signal") < WEAK_SIGNAL_DBM).alias("is_degraded"),
        array([rolling_margin(days) for days in LOOKBACK_DAYS]).alias("features"),
    )
    return examples.filter(col("features")[0].isNotNull())


def predict_degradation(silver: DataFrame, first_date: date) -> DataFrame:
    """Train on the examples before ``first_date`` and predict a ``probability`` for those on or after it."""
    labelled = checkpoint(build_examples(silver)).withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("is_degraded").cast("double"),
        }
    )
    is_train = col("event_date") < lit(first_date)
    train_df = labelled.filter(is_train)
    holdout_df = labelled.filter(~is_train)

    positive_rate = train_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        # Training requires both classes, so fall back to a sigmoid of the previous day's negated margin.
        predictions = holdout_df.withColumn(
            "probability", 1 / (1 + exp(vector_to_array(col("features"))[0]))
        )
    else:
        model = LogisticRegression(regParam=REG_PARAM).fit(train_df)
        predictions = model.transform(holdout_df).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    return predictions.select("tower_id", "event_date", "probability", "is_degraded")

"""Sales channel prediction from an order's hour of day and basket size."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    format_string,
    log2,
    signum,
    split,
)

from tillflow.functions import clock
from tillflow.functions.products import normalize_label_or_null
from tillflow.models.naive_bayes import NaiveBayes, tokens
from tillflow.workspace import materialize


def _size_bucket(size: Column) -> Column:
    """Bucket on a log scale: small integers get their own bucket, then widths grow about 1.4x."""
    return (signum(size) * floor(2 * log2(F.abs(size) + 1))).cast("int")


def order_profiles(lines: DataFrame) -> DataFrame:
    """Return each order's date, ``known_channel`` and label-independent feature ``profile``."""
    profile = format_string(
        "hour=%s lines=%s quantity=%s",
        F.min(clock.hour_of_day("order_time")),
        _size_bucket(count("*")),
        _size_bucket(F.round(avg("quantity"))),
    )
    return (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            F.min(normalize_label_or_null("channel")).alias("known_channel"),
            profile.alias("profile"),
        )
    )


def fit_channels(model: NaiveBayes, orders: DataFrame) -> None:
    """Fit the model on order profiles with a known channel."""
    labelled = orders.filter("known_channel IS NOT NULL").withColumnRenamed(
        "known_channel", "label"
    )
    model.fit(labelled.select("label", tokens(split("profile", " "))))


def predict_channels(model: NaiveBayes, orders: DataFrame) -> DataFrame:
    """Return the known and predicted channel for each order profile."""
    profiles = (
        orders.select("profile").distinct().select("*", tokens(split("profile", " ")))
    )
    # There are at most 25 * 126 * 126 distinct profiles, so score each once and broadcast them.
    predictions = broadcast(model.predict(profiles, "profile"))
    return orders.join(predictions, "profile", "left").select(
        "order_id", "known_channel", col("prediction").alias("predicted_channel")
    )


def infer_channels(
    lines: DataFrame, model: NaiveBayes, train_before: date
) -> DataFrame:
    """Train on labelled orders dated before ``train_before`` and predict channels for the rest."""
    orders = materialize(order_profiles(lines))
    is_before_cutoff = (col("order_date") < train_before).eqNullSafe(True)
    is_training = is_before_cutoff & col("known_channel").isNotNull()
    fit_channels(model, orders.filter(is_training))
    return predict_channels(model, orders.filter(~is_training))

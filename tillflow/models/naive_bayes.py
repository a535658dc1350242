"""A multinomial naive Bayes classifier over (example, token) rows.

Training is a single aggregation and the model is stored as a table, so neither the vocabulary nor
an example's tokens need to fit in memory on one node.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_distinct,
    count_if,
    explode,
    ln,
    row_number,
    when,
)

from tillflow.functions import ColumnOrName, measures
from tillflow.operators.joins import lookup_join
from tillflow.sources.lake import Lake, SnapshotTable
from tillflow.workspace import materialize

# Sentinel token added once to every example, so its weight encodes the class prior.
_PRIOR_TOKEN = ""

# One row per observed (token, label) pair. A label's score is the sum of its weights minus
# cost_per_token for each in-vocabulary token. first_of_token flags one row per token so that each
# is counted once.
_MODEL_SCHEMA = {
    "token": "string",
    "label": "string",
    "weight": "bigint",
    "cost_per_token": "bigint",
    "first_of_token": "boolean",
}


def tokens(words: ColumnOrName) -> Column:
    """Explode an array of non-empty words into ``token`` rows, appending the prior token."""
    return explode(array_append(words, _PRIOR_TOKEN)).alias("token")


def _fixed_point_log(count: Column) -> Column:
    """Return the natural log in integer millionths, so sums are independent of row order."""
    return F.round(ln(count) * 1_000_000).cast("bigint")


class NaiveBayes:
    """A classifier with add-one smoothing, saved as ``models/<name>`` in the lake."""

    def __init__(self, lake: Lake, name: str):
        self.table = SnapshotTable(lake, "models", name, _MODEL_SCHEMA)

    def fit(self, examples: DataFrame) -> None:
        """Train on ``label`` and ``token`` columns, with one row per example and distinct token."""
        counts = materialize(examples.groupBy("label", "token").count())
        is_word = col("token") != _PRIOR_TOKEN
        vocab_size = counts.agg(count_distinct("token")).scalar()
        label_totals = counts.groupBy("label").agg(
            measures.total(when(is_word, col("count"))).alias("words")
        )
        token_window = Window.partitionBy("token").orderBy("label")
        model = lookup_join(counts, label_totals, "label").withColumns(
            {
                "weight": _fixed_point_log(col("count") + is_word.cast("int")),
                "cost_per_token": _fixed_point_log(col("words") + vocab_size),
                "first_of_token": row_number().over(token_window) == 1,
            }
        )
        self.table.replace(model)

    def predict(self, examples: DataFrame, key: str) -> DataFrame:
        """Return the most likely ``prediction`` per ``key``; empty if the model has no labels."""
        label_weights = (
            lookup_join(examples, self.table.read(), "token")
            .groupBy(key, "label", "cost_per_token")
            .agg(
                F.sum("weight").alias("weight"),
                count_if(col("first_of_token") & (col("token") != _PRIOR_TOKEN)).alias(
                    "known"
                ),
            )
        )
        log_normalizer = F.sum("known").over(Window.partitionBy(key)) * col(
            "cost_per_token"
        )
        scored = label_weights.withColumn("score", col("weight") - log_normalizer)
        return scored.groupBy(key).agg(
            measures.top_by_score("label", "score").alias("prediction")
        )

"""Category prediction for new products based on their ingredients."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillflow.functions import measures
from tillflow.functions.products import normalize_label_or_null, parse_ingredients
from tillflow.models.naive_bayes import NaiveBayes, tokens
from tillflow.workspace import materialize


def _ingredient_tokens(products: DataFrame) -> DataFrame:
    return products.select(
        "pizza_name_id", tokens(parse_ingredients("pizza_ingredients"))
    ).distinct()


def predict_categories(model: NaiveBayes, products: DataFrame) -> DataFrame:
    """Return a ``predicted_category`` per ``pizza_name_id``, using all of its ingredient lists."""
    predictions = model.predict(_ingredient_tokens(products), "pizza_name_id")
    return predictions.withColumnRenamed("prediction", "predicted_category")


def suggest_categories(
    lines: DataFrame, model: NaiveBayes, launch_cutoff: date
) -> DataFrame:
    """Train on products first sold before ``launch_cutoff`` and predict categories for the rest.

    A product's ``known_category`` is the most frequent category across its order lines.
    """
    listings = materialize(
        lines.dropna(subset=["pizza_name_id", "order_date", "pizza_ingredients"])
        .groupBy("pizza_name_id", "pizza_category", "pizza_ingredients")
        .agg(F.min("order_date").alias("launched"), measures.line_count())
    )
    launch_date = F.min("launched").alias("launched")
    products = (
        listings.groupBy(
            "pizza_name_id", normalize_label_or_null("pizza_category").alias("category")
        )
        .agg(launch_date, F.sum("line_count").alias("line_count"))
        .groupBy("pizza_name_id")
        .agg(
            launch_date, measures.top_by_score("category", "line_count").alias("label")
        )
    )
    is_new = col("launched") >= launch_cutoff
    training = products.filter(~is_new & col("label").isNotNull())
    model.fit(_ingredient_tokens(listings).join(training, "pizza_name_id"))

    new_products = products.filter(is_new).selectExpr(
        "pizza_name_id", "label AS known_category"
    )
    return new_products.join(
        predict_categories(model, listings.filter(is_new)), "pizza_name_id", "left"
    )

"""Machine learning jobs that train on earlier order lines and score later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow.jobs.inputs import get_job_lake, read, write_and_read_back
from tillflow.models import addons, categories, channels, demand, segments
from tillflow.models.naive_bayes import NaiveBayes
from tillflow.workspace import materialize


def demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 4)
) -> DataFrame:
    """Return four weeks of predicted and actual daily units per category."""
    return demand.forecast(read(spark, data_dir, "order_lines"), start)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly demand for each product."""
    return demand.price_elasticity(read(spark, data_dir, "order_lines"))


def order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a four-segment clustering model, and return each order with its segment."""
    features_df = materialize(
        segments.order_features(read(spark, data_dir, "order_lines"))
    )
    model = segments.fit_segments(features_df)
    model.save(get_job_lake(spark))
    return model.assign(features_df)


def channel_inference(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 10, 1)
) -> DataFrame:
    """Train and save the channel classifier, and return predictions for held-out orders."""
    model = NaiveBayes(get_job_lake(spark), "order_channel")
    return channels.infer_channels(
        read(spark, data_dir, "order_lines"), model, train_before
    )


def category_from_ingredients(
    spark: SparkSession, data_dir: str, launched_from: date = date(2024, 7, 1)
) -> DataFrame:
    """Train and save the category classifier, and return predictions for newer products."""
    model = NaiveBayes(get_job_lake(spark), "product_category")
    return categories.suggest_categories(
        read(spark, data_dir, "order_lines"), model, launched_from
    )


def addon_recommendations(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 10, 1)
) -> DataFrame:
    """Write five add-on recommendations for each product."""
    recommendations_df = addons.recommend_addons(
        read(spark, data_dir, "order_lines"), train_before
    )
    return write_and_read_back(recommendations_df, "models", "addon_suggestions")

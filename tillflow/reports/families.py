"""Group product codes for the same pizza across sizes, misspellings and relaunches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, trim

from tillflow.functions import measures
from tillflow.functions.products import base_code, normalize_label_or_null
from tillflow.operators.components import component_roots
from tillflow.operators.joins import lookup_join
from tillflow.workspace import materialize


def code_families(lines: DataFrame) -> DataFrame:
    """Return each product code with its family's ID (the minimum code), size and revenue.

    Codes are linked if they share a recipe or were ever sold under the same name, and a family is
    a connected component of that graph. Each recipe is linked to the minimum recipe for each of its
    names, so a name shared by many recipes adds one edge per recipe rather than one per pair.
    """
    product_names = materialize(
        lines.filter(trim("pizza_name_id") != "")
        .groupBy("pizza_name_id", "pizza_name")
        .agg(measures.revenue())
        .select(
            "pizza_name_id",
            base_code("pizza_name_id").alias("recipe"),
            normalize_label_or_null("pizza_name").alias("name"),
            "revenue",
        )
    )
    anchors = product_names.groupBy("name").agg(F.min("recipe").alias("anchor"))
    roots = component_roots(
        lookup_join(product_names, anchors, "name"), "recipe", "anchor"
    )

    products = product_names.groupBy("pizza_name_id", "recipe").agg(
        measures.revenue("revenue")
    )
    members = materialize(
        products.join(
            roots.withColumnRenamed("node", "recipe"), "recipe", "left"
        ).select("pizza_name_id", coalesce("root", "recipe").alias("root"), "revenue")
    )
    families = members.groupBy("root").agg(
        F.min("pizza_name_id").alias("family_id"),
        count("*").alias("family_size"),
        measures.revenue("revenue").alias("family_revenue"),
    )
    return lookup_join(members, families, "root").select(
        "pizza_name_id", "family_id", "family_size", "family_revenue"
    )

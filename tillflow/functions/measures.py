"""Sales measures shared by all reports. Nulls count as 0 and refunds are included."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, struct, try_divide, when

from tillflow.functions import ColumnOrName, as_column
from tillflow.schemas import MONEY_TYPE


def total(values: ColumnOrName) -> Column:
    """Sum the values, returning 0 for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def revenue(amounts: ColumnOrName = "total_price") -> Column:
    """Sum line totals or pre-aggregated revenues as ``revenue``."""
    return total(amounts).cast(MONEY_TYPE).alias("revenue")


def units(quantities: ColumnOrName = "quantity") -> Column:
    """Sum quantities or pre-aggregated unit counts as ``units``."""
    return total(quantities).alias("units")


def line_count() -> Column:
    """Count rows as ``line_count``."""
    return count("*").alias("line_count")


def safe_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the divisor is 0."""
    return try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def top_by_score(candidate: ColumnOrName, score: ColumnOrName) -> Column:
    """Aggregate to the highest-scoring non-null candidate, breaking ties by smallest value."""
    candidate = as_column(candidate)
    sort_key = struct((-as_column(score)).alias("behind"), candidate.alias("candidate"))
    return F.min(when(candidate.isNotNull(), sort_key))["candidate"]

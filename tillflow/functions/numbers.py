"""Column functions for validating and parsing numeric strings."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, when

from tillflow.functions import ColumnOrName, as_column

_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def is_number(col: ColumnOrName) -> Column:
    """Check for digits with an optional sign and fractional part, ignoring surrounding spaces."""
    return as_column(col).rlike(_NUMBER_PATTERN)


def parse_number(col: ColumnOrName, sql_type: str) -> Column:
    """Cast a string to an integer or decimal type, returning null on invalid input or overflow.

    Integers are truncated. Decimals are rounded half away from zero.
    """
    col = as_column(col)
    numeric_str = (
        col if sql_type.startswith("decimal") else substring_index(col, ".", 1)
    )
    return when(is_number(col), numeric_str.try_cast(sql_type))

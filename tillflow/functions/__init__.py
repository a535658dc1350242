"""Column expressions composed from Spark built-in functions.

Results do not depend on the session's ANSI mode, time zone, locale or parser policy. Malformed
strings produce null instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value

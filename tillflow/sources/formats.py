"""Look up table format providers in the Spark session."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

_DATA_SOURCES = "org.apache.spark.sql.execution.datasources"


def is_file_format(spark: SparkSession, format_name: str) -> bool:
    """Return True for plain file formats like Parquet, False for log-based formats like Delta.

    Raises ``ValueError`` if the format is not installed.
    """
    jvm = spark._jvm
    conf = spark._jsparkSession.sessionState().conf()
    try:
        provider = getattr(jvm, f"{_DATA_SOURCES}.DataSource").lookupDataSource(
            format_name, conf
        )
    except (Py4JJavaError, PySparkException) as error:
        raise ValueError(
            f"the table format {format_name!r} is not installed"
        ) from error
    interfaces = (
        f"{_DATA_SOURCES}.{interface}"
        for interface in ("v2.FileDataSourceV2", "FileFormat")
    )
    return any(
        jvm.Class.forName(interface).isAssignableFrom(provider)
        for interface in interfaces
    )

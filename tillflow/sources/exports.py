"""Read the tills' CSV exports: one record per line, mixed with headers, footers and malformed lines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline, when

from tillflow.filesystem import Folder
from tillflow.schemas import LINE_FIELDS, to_ddl
from tillflow.sources.files import NO_AGE_LIMIT, single_file_glob

# Matches a quoted field with inner quotes doubled, or an unquoted field up to the next comma.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'

# Quotes are escaped by doubling. The parser's other special characters are set to newline, which
# cannot occur within a line; the defaults would treat carriage returns and NULs as special.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "comment": "\n",
    "charToEscapeQuoteEscaping": "\n",
}


class ParsedExport(NamedTuple):
    """An export's lines, split into three disjoint groups: parsed, rejected and skipped."""

    records: DataFrame
    set_aside: DataFrame
    skipped: DataFrame


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.file_path", col("value").alias("line_text"))


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path`` as rows of ``line_text`` with their source ``file_path``."""
    return _select_line_columns(spark.read.text(path))


def stream_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read export lines as a stream. One checkpoint covers any number of files and directories."""
    pattern = single_file_glob(path) if Folder(spark, path).is_file() else f"{path}/*"
    return _select_line_columns(spark.readStream.load(pattern, "text", **NO_AGE_LIMIT))


def parse_export(lines: DataFrame, fields: Sequence[str] = LINE_FIELDS) -> ParsedExport:
    """Split ``line_text`` into records, malformed lines with a ``reason``, and empty or header lines.

    Values are kept as raw strings and empty values become null. Line structure is validated first,
    because Spark's CSV parser silently pads short lines and closes unterminated quotes.
    """
    text = col("line_text")
    is_skipped = text.isNull() | text.isin("", ",".join(fields))
    is_valid = text.rlike(
        rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(fields) - 1}}}\z"
    )
    record = from_csv(text, to_ddl(dict.fromkeys(fields, "string")), _CSV_OPTIONS)
    is_csv = text.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z")
    reason = when(is_csv, "wrong_field_count").otherwise("broken_quotes")
    return ParsedExport(
        records=lines.filter(~is_skipped & is_valid).select(inline(array(record))),
        set_aside=lines.filter(~is_skipped & ~is_valid).withColumn("reason", reason),
        skipped=lines.filter(is_skipped),
    )

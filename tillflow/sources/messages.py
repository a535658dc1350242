"""Message serialization: one UTF-8 JSON object per order line, in a binary ``payload`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode_outer,
    expr,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    md5,
    posexplode_outer,
    regexp_replace,
    reverse,
    struct,
    substr,
    substring,
    to_json,
    try_validate_utf8,
    when,
)

from tillflow.schemas import LINE_FIELDS, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_END_SENTINEL = "_end_of_payload"
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# Group 1 captures the text since the previous match; group 2 is the next number outside a string.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)


def encode(records: DataFrame) -> DataFrame:
    """Serialize each row to a JSON ``payload`` containing every column, including nulls."""
    json_text = to_json(struct("*"), {"ignoreNullFields": "false"})
    return records.select(json_text.cast("binary").alias("payload"))


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("payload").cast("string"))


def _add_digest_marker(messages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select the ``keep`` columns, the payload and its MD5 digest as ``_mark``.

    The digest is a safe marker because a payload cannot feasibly contain its own digest.
    """
    return messages.select(
        *dict.fromkeys([*keep, "payload"]), md5("payload").alias("_mark")
    )


def _parse_object(
    marked_df: DataFrame, json_text: Column, object_type: str, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and ``parsed``, null unless the text is exactly one JSON object.

    ``from_json`` ignores content after the first value and continues past malformed strings. The
    text is therefore parsed as the first element of an array, and is accepted only if the parser
    reaches the second element, a sentinel containing the marker, without errors.
    """
    sentinel_suffix = concat(lit(f',{{"{_END_SENTINEL}":"'), "_mark", lit('"}]}'))
    wrapped_json = concat(lit('{"elements":['), json_text, sentinel_suffix)
    envelope = from_json(
        wrapped_json,
        f"elements array<{object_type}>, error string",
        _STRICT_JSON_OPTIONS,
    )
    valid_object = expr(f"""
        CASE WHEN envelope.error IS NULL AND size(envelope.elements) = 2
              AND get(envelope.elements, 1)['{_END_SENTINEL}'] = _mark
        THEN get(envelope.elements, 0) END""")
    # The generator blocks predicate pushdown, which would reparse the payload for each filter.
    parsed = explode_outer(array(valid_object)).alias("parsed")
    return marked_df.select(*keep, "_mark", envelope.alias("envelope")).select(
        *keep, "_mark", parsed
    )


def _restore_numbers_sql(field: str) -> str:
    """Build SQL that restores the original numbers from marker-prefixed strings in a parsed field."""
    value = f"parsed.`{field}`"
    return f"""CASE WHEN startswith({value}, _mark) THEN substr({value}, length(_mark) + 1)
        WHEN contains({value}, _mark) THEN regexp_replace({value}, '"' || _mark || '([^"]*)"', '$1')
        ELSE {value} END AS `{field}`"""


def decode(
    messages: DataFrame, fields: Sequence[str] = LINE_FIELDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode messages into the ``keep`` columns, ``is_object`` and top-level ``fields`` as strings.

    Strings are unescaped, and arrays and objects are returned as compact JSON. Numbers of any
    length keep their original text, even when nested. Missing or null fields become null. All
    fields are null if the payload is not one complete JSON object, or if it exceeds the nesting
    limit of Spark's parser (about 1,000 levels).
    """
    # Quote numbers before parsing, as Spark would convert them to doubles and reject long ones.
    number_replacement = concat(lit('$1"'), "_mark", lit('$2"'))
    json_text = regexp_replace(
        payload_text(), lit(_NEXT_NUMBER_PATTERN), number_replacement
    )
    schema_ddl = to_ddl(dict.fromkeys([*fields, _END_SENTINEL], "string"))
    parsed = _parse_object(
        _add_digest_marker(messages, keep), json_text, f"struct<{schema_ddl}>", keep
    )
    restored_cols = (expr(_restore_numbers_sql(field)) for field in fields)
    return parsed.select(
        *keep, col("parsed").isNotNull().alias("is_object"), *restored_cols
    )


def member_types(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row of ``member_name`` and ``json_type`` per top-level member of each JSON object.

    If an object has duplicate keys, the last value is used.
    """
    # Prefix every string with "s" so that the first character of a value identifies its type.
    zeroed_json = regexp_replace(payload_text(), _NEXT_NUMBER_PATTERN, "$1 0")
    tagged_json = regexp_replace(zeroed_json, _STRING_PATTERN, '"s$1"')
    objects = _parse_object(
        _add_digest_marker(messages, keep), tagged_json, "map<string,string>", keep
    )
    members = objects.select(
        *keep,
        reverse(map_keys("parsed")).alias("names"),
        reverse(map_values("parsed")).alias("values"),
    ).select(*keep, "names", posexplode_outer("values").alias("position", "value"))
    name = get("names", "position")
    first_char = substring("value", 1, 1)
    json_type = (
        when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return members.filter(array_position("names", name) == col("position") + 1).select(
        *keep, substr(name, lit(2)).alias("member_name"), json_type.alias("json_type")
    )

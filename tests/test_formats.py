"""Tests for CSV parsing, JSON messages and topics. The malformed inputs are synthetic."""

import csv
import io
import json
import random
from collections import Counter
from contextlib import suppress
from datetime import datetime

from tests.odd_tables import BROKEN_CSV_LINES, BROKEN_PAYLOADS, TABLES
from tests.support import make_df, get_physical_plan, rows_of
from tillflow.jobs.inputs import source
from tillflow.plans.bronze import bronze_rows
from tillflow.schemas import LINE_FIELDS, RAW_LINE, to_ddl
from tillflow.sources.exports import parse_export, read_export_lines
from tillflow.sources.messages import decode, encode, member_types
from tillflow.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tillflow.streaming.publishing import publish_export


def generate_edge_case_records(num_records):
    rng = random.Random(0)
    fragments = [
        '"',
        '""',
        ",",
        " ",
        "\\",
        "\t",
        "#",
        "'",
        "a",
        "é",
        "🌶",
        '"quantity": 1.50',
        "null",
    ]
    return [
        tuple(
            "".join(rng.choices(fragments, k=rng.randrange(4))) or None
            for _ in LINE_FIELDS
        )
        for _ in range(num_records)
    ]


def make_payload_df(spark, *payloads):
    return make_df(spark, "payload binary", [(payload,) for payload in payloads])


def test_csv_round_trip_is_lossless(spark, tmp_path):
    records = [*generate_edge_case_records(2000), ("a," * 100_000, *[None] * 11)]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([LINE_FIELDS, *records[:1000]])
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(records[1000:])
    (tmp_path / "till.csv").write_bytes(buffer.getvalue().encode())

    export = parse_export(read_export_lines(spark, str(tmp_path)))
    assert Counter(rows_of(export.records)) == Counter(records)


def test_csv_parsing_matches_stdlib_on_fuzzed_lines(spark):
    rng, alphabet = random.Random(1), '"",,,a \\\0\r'
    lines = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(20_000)]
    expected = Counter()
    for line in lines:
        with suppress(csv.Error):
            # Mask carriage returns: they are data here, but csv.reader treats them as line endings.
            fields = next(csv.reader([line.replace("\r", "R")], strict=True))
            if len(fields) == 3:
                expected[
                    tuple(field.replace("R", "\r") or None for field in fields)
                ] += 1

    export = parse_export(
        make_df(spark, "line_text string", zip(lines)), ["x", "y", "z"]
    )
    assert Counter(rows_of(export.records)) == expected


def test_export_lines_are_published_quarantined_or_skipped_exactly_once(
    spark, lake, odd_dir
):
    export_source = source(spark, odd_dir, "export_lines")
    topic = FolderTopic(lake)
    publish_export(export_source.stream(), topic, lake)
    lines_df = export_source.read()
    quarantined_df = publish_export(export_source.stream(), topic, lake).read()

    assert sorted(row.line_text for row in quarantined_df.collect()) == sorted(
        BROKEN_CSV_LINES
    )
    assert parse_export(lines_df).skipped.count() == 3
    assert topic.read().count() == lines_df.count() - len(BROKEN_CSV_LINES) - 3


def test_message_round_trip_is_lossless(spark):
    records = [*generate_edge_case_records(500), ('é"\\' * 100_000, *[None] * 11)]
    messages_df = encode(make_df(spark, to_ddl(RAW_LINE), records))

    parsed_messages = [json.loads(payload) for (payload,) in rows_of(messages_df)]
    assert {tuple(message) for message in parsed_messages} == {LINE_FIELDS}
    assert Counter(tuple(message.values()) for message in parsed_messages) == Counter(
        records
    )
    assert Counter(rows_of(decode(messages_df).drop("is_object"))) == Counter(records)


def test_decode_returns_nulls_unless_payload_is_single_json_object(spark):
    malformed = [
        *BROKEN_PAYLOADS,
        b'{"order_id": NaN}',
        b'{"order_id": 1,}',
        b'{"order_id": 1.}',
    ]
    assert rows_of(decode(make_payload_df(spark, *malformed))) == [
        (False, *[None] * 12)
    ] * len(malformed)


def test_json_decoding_matches_stdlib_on_fuzzed_payloads(spark):
    rng = random.Random(2)
    valid_json = '{"a": -10.50, "x": [{"a": 1.5}, "\\"a\\": 1.5"],"b":"1e2"}'
    payloads = []
    for _ in range(20_000):
        position = rng.randrange(len(valid_json) + 1)
        mutation = "".join(rng.choices('{}[]",:.\\ \t\ne12', k=rng.randrange(3)))
        payloads.append(
            valid_json[:position] + mutation + valid_json[position + rng.randrange(3) :]
        )
    expected_rows = Counter()
    expected_names = Counter()
    for payload in payloads:
        try:
            members = json.loads(payload, parse_float=str, parse_int=str)
            expected_rows[True, members.get("a"), members.get("b")] += 1
            expected_names.update(list(members))
        except ValueError:
            expected_rows[False, None, None] += 1

    messages_df = make_payload_df(spark, *map(str.encode, payloads))
    assert Counter(rows_of(decode(messages_df, ["a", "b"]))) == expected_rows
    assert (
        Counter(name for name, _ in rows_of(member_types(messages_df)))
        == expected_names
    )


def test_decode_preserves_json_number_literals(spark):
    numbers = ["-0.50", "0.00001", "12.5", "13.0", "1e2", "5000000001.0", "7", "9" * 30]
    numbers = ["-0", *numbers, "9" * 1200]
    payloads = (
        f'{{"other": 0.{"1" * 1200}, "order\\u005fid"{" " * 99}: {number}}}'
        for number in numbers
    )
    messages_df = make_payload_df(spark, *map(str.encode, payloads))
    assert rows_of(decode(messages_df, ["order_id"])) == [
        (True, number) for number in numbers
    ]
    assert member_types(messages_df).filter("json_type = 'number'").count() == 2 * len(
        numbers
    )


def test_decode_preserves_nested_numbers_and_strings(spark):
    values = ["[12.50,5000000001.0]", '{"quantity":1.5,"b":["1.5","$1\\"2,",-0,null]}']
    messages_df = make_payload_df(
        spark, *(f'{{"pizza_name": {value}}}'.encode() for value in values)
    )
    assert rows_of(decode(messages_df).select("pizza_name")) == list(zip(values))


def test_decode_rejects_injected_end_of_payload_sentinel(spark):
    injected_payload = b'{"order_id":"1"},{"_end_of_payload":""}]} junk'
    assert (
        rows_of(
            decode(make_payload_df(spark, injected_payload, b"{1:2}"), ["order_id"])
        )
        == [(False, None)] * 2
    )


def test_duplicate_json_keys_use_last_value(spark):
    message_df = make_payload_df(
        spark, b'{"order_id": 1, "order\\u005fid": "true", "": {"a": 1, "a": 2}}'
    )
    assert rows_of(decode(message_df, ["order_id"])) == [(True, "true")]
    assert rows_of(member_types(message_df)) == [("", "object"), ("order_id", "string")]


def test_filter_does_not_reparse_payload(spark, small_dir):
    messages_df = spark.read.parquet(f"{small_dir}/topic_messages.parquet")
    filtered_df = decode(messages_df).filter("order_id IS NOT NULL AND quantity = '1'")
    assert get_physical_plan(filtered_df).count("from_json") == 1


def test_bronze_ingest_time_is_processing_time(spark):
    (row,) = bronze_rows(make_payload_df(spark, b"{oops")).collect()
    assert abs(row.ingest_time - datetime.now()).days < 1


def test_kafka_reader_starts_at_earliest_offset_and_tolerates_data_loss(spark):
    topic = KafkaTopic(spark, "broker:9092", options={"maxOffsetsPerTrigger": "9"})
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "pizza_sales",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "9",
    }


def test_kafka_records_convert_to_stored_message_schema(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    messages_df = from_kafka_records(make_df(spark, schema, []))
    assert messages_df.toArrow().schema == TABLES["topic_messages"].schema

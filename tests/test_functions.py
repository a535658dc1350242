"""Tests for column expressions against hand-computed expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import make_df
from tillflow.functions import clock, dates, measures, products
from tillflow.functions.numbers import parse_number


@pytest.fixture
def check(spark):
    """Assert that an expression over column ``x`` maps each input to its expected value."""

    def assert_column_values(column, expected, input_type="string"):
        input_df = make_df(spark, f"x {input_type}", [(value,) for value in expected])
        assert dict(input_df.select("x", column).collect()) == expected

    return assert_column_values


def test_integer_parsing_truncates_fraction(check):
    valid = {
        "2": 2,
        "2.0": 2,
        "-2.7": -2,
        " +7 ": 7,
        "0" * 50 + "7": 7,
        "2." + "9" * 50: 2,
    }
    invalid = ["two", "", "1e2", ".5", "2.", "\t2", "2\n", "٢", "2147483648", None]
    check(parse_number("x", "int"), {**valid, **dict.fromkeys(invalid)})


def test_bigint_parsing_preserves_64_bit_precision(check):
    check(parse_number("x", "bigint"), {f"{2**63 - 1}.9": 2**63 - 1, str(2**63): None})


def test_prices_are_rounded_half_away_from_zero(check):
    valid = {
        "12.345": "12.35",
        "-12.345": "-12.35",
        "12.344" + "9" * 50: "12.34",
        " 9 ": "9.00",
    }
    invalid = ["999999.995", "1" * 60, "NaN", "$9.50", "9,50"]
    expected = {text: Decimal(value) for text, value in valid.items()}
    check(parse_number("x", "decimal(8,2)"), {**expected, **dict.fromkeys(invalid)})


def test_dates_are_parsed_day_first_with_any_supported_separator(check):
    valid = dict.fromkeys(
        ["5/3/2021", "05-03-2021", "5.3.2021", "5.3/2021"], date(2021, 3, 5)
    )
    invalid = [
        "31/2/2021",
        "29/2/1500",
        "5/3/21",
        "2021-03-05",
        "5/3/2021 ",
        "1/1/0000",
        None,
    ]
    check(dates.parse_date("x"), {**valid, **dict.fromkeys(invalid)})
    check(
        dates.parse_date("x", day_first=False),
        {"5/3/2021": date(2021, 5, 3), "13/3/2021": None},
    )


def test_week_labels_use_iso_year(check):
    labels = {date(2021, 1, 3): "2020-W53", date(2024, 12, 30): "2025-W01", None: None}
    check(dates.period_labels("x")["week"], labels, "date")


def test_weeks_run_from_monday_to_sunday(check):
    sunday = date(2021, 1, 3)
    monday = date(2021, 1, 4)
    check(dates.weekday_number("x"), {sunday: 7, monday: 1}, "date")
    check(
        dates.weekday_name("x"),
        {sunday: "Sunday", monday: "Monday", None: None},
        "date",
    )
    check(dates.week_start("x"), {sunday: date(2020, 12, 28), monday: monday}, "date")


def test_time_key_requires_strict_time_format(check):
    valid = {"9:05:07": 905, "09:05:59": 905, "0:00:00": 0, "23:59:59": 2359}
    invalid = [
        "24:00:00",
        "12:61:07",
        "9:5:07",
        "7:15 PM",
        "9:05:07.5",
        "9:05:07\n",
        "",
        None,
    ]
    check(clock.time_key("x"), {**valid, **dict.fromkeys(invalid)})


def test_meal_slot_bounds_are_inclusive(check):
    bounds = {
        "Breakfast": (5, 10),
        "Lunch": (11, 15),
        "Dinner": (16, 21),
        "Late‑night": (22, 4),
    }
    check(
        clock.meal_slot("x"),
        {hour: slot for slot in bounds for hour in bounds[slot]},
        "int",
    )
    check(
        clock.meal_slot("x", [("Day", 6, 17)], "Night"), {6: "Day", 18: "Night"}, "int"
    )


def test_floor_time_ignores_daylight_saving(check):
    dst_gap_case = {
        datetime(2024, 3, 10, 2, 39, 59, 999999): datetime(2024, 3, 10, 2, 30)
    }
    check(clock.floor_time("x", timedelta(minutes=10)), dst_gap_case, "timestamp_ntz")


def test_base_code_strips_one_size_suffix(check):
    base_codes = dict.fromkeys(
        ["garden_m", "garden_xl", "garden_xxl", "garden"], "garden"
    )
    check(
        products.base_code("x"), {**base_codes, "double_l_s": "double_l", "A_M": "A_M"}
    )
    check(products.base_code("x", ["s", "m", "l", "x"]), {"a_x": "a", "a_xl": "a_xl"})


def test_surrogate_keys_are_unsigned_crc32(check):
    keys = {"garden_m": 4161073592, "123456789": 3421780262, "": 0, None: None}
    check(products.surrogate_key("x"), keys)


def test_ingredients_are_lowercased_and_deduplicated(check):
    check(
        products.parse_ingredients("x"),
        {" Basil ,CHÈVRE,,basil": ["basil", "chèvre"], " , ": []},
    )


def test_top_by_score_skips_null_names_and_breaks_ties_by_name(spark):
    scores_df = make_df(
        spark, "name string, score int", [(None, 9), ("b", 3), ("a", 3), ("c", 1)]
    )
    assert scores_df.agg(measures.top_by_score("name", "score")).first()[0] == "a"
    null_names_df = scores_df.filter(col("name").isNull())
    assert null_names_df.agg(measures.top_by_score("name", "score")).first()[0] is None

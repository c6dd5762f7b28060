import json
import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from varve.functions.delimited import Dialect
from varve.functions.json_values import is_json, extract_json_objects
from varve.functions.numbers import (
    from_cents,
    is_cents,
    parse_decimal_comma,
    rounded_ratio,
)
from varve.functions.times import (
    clock_time,
    folder_label,
    minutes_between,
    parse_compact_date,
    parse_wall_clock,
)
from varve.lake.export import to_json_lines
from varve.operators.frames import literal_frame

spark_hypothesis_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(
    spark, function, *input_columns: list, kind: str = "string"
) -> list:
    column_names = [f"c{index}" for index in range(len(input_columns))]
    df = literal_frame(
        spark, zip(*input_columns), ", ".join(f"{name} {kind}" for name in column_names)
    )
    return [
        value for (value,) in df.select(function(*map(F.col, column_names))).collect()
    ]


def assert_function_outputs(spark, function, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_column_function(spark, function, list(expected))))
        == expected
    )


def test_parse_wall_clock_requires_complete_valid_timestamps(spark):
    valid_cases = {
        "2026-01-05 10:00:00": datetime(2026, 1, 5, 10),
        "2026-01-05 10:00:00.123456789": datetime(2026, 1, 5, 10, 0, 0, 123456),
    }
    invalid_inputs = [
        "null",
        "",
        "2026",
        "2026-01-05T10:00:00",
        "2026-02-30 08:00:00",
        "2026-01-05 10:00:00\n",
        None,
    ]
    assert_function_outputs(
        spark, parse_wall_clock, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_time_functions_ignore_dst_gap_in_session_timezone(spark):
    in_gap = [datetime(2026, 3, 8, 2, 30)]
    after_gap = [datetime(2026, 3, 8, 4, 30)]
    assert evaluate_column_function(
        spark, clock_time, in_gap, kind="timestamp_ntz"
    ) == ["02:30"]
    assert evaluate_column_function(
        spark, folder_label, in_gap, kind="timestamp_ntz"
    ) == ["2026-03-08_02-30-00"]
    assert evaluate_column_function(
        spark, minutes_between, in_gap, after_gap, kind="timestamp_ntz"
    ) == [120]


def test_minutes_between_truncates_toward_zero_and_is_null_on_int_overflow(spark):
    start = datetime(2026, 1, 1, 10)
    ends = [
        start.replace(minute=15, second=59),
        start.replace(hour=9, minute=58, second=1),
        datetime(9999, 1, 1),
    ]
    assert evaluate_column_function(
        spark, minutes_between, [start] * 3, ends, kind="timestamp_ntz"
    ) == [15, -1, None]


def test_parse_compact_date(spark):
    invalid_cases = dict.fromkeys(["00000101", "20230229", "2024011", "2024 102", ""])
    assert_function_outputs(
        spark,
        parse_compact_date,
        {"20240229": date(2024, 2, 29), "00010101": date(1, 1, 1)} | invalid_cases,
    )


def test_cents_are_validated_and_parsed_as_exact_decimals(spark):
    amounts = {
        "0000000001234": Decimal("12.34"),
        " -15 ": Decimal("-0.15"),
        "9" * 18: Decimal("9" * 16 + ".99"),
    }
    assert_function_outputs(spark, from_cents, amounts)
    assert_function_outputs(
        spark,
        is_cents,
        dict.fromkeys(amounts, True)
        | dict.fromkeys([" ", "+", "1 2", "1.0", "1\t"], False),
    )


def test_parse_decimal_comma(spark):
    invalid_cases = dict.fromkeys(["1.204,0", "12,5 m", "", "NaN", "1d"])
    assert_function_outputs(
        spark,
        parse_decimal_comma,
        {"640,5": 640.5, " -2,5e1 ": -25.0, "87": 87.0} | invalid_cases,
    )


@spark_hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-400, 400)),
        min_size=1,
        max_size=100,
    )
)
@example([(201, 200), (-201, 200), (1, 0), (-1, 1000), (1, 8)])
def test_rounded_ratio_rounds_half_away_from_zero(spark, pairs):
    def compute_expected_ratio(numerator: int, denominator: int) -> float | None:
        if not denominator:
            return None
        return math.copysign(
            math.floor(abs(Fraction(numerator, denominator)) * 100 + Fraction(1, 2))
            / 100,
            numerator * denominator,
        )

    assert evaluate_column_function(
        spark, rounded_ratio, *zip(*pairs), kind="bigint"
    ) == [compute_expected_ratio(*pair) for pair in pairs]


@spark_hypothesis_settings
@given(
    st.lists(
        st.lists(
            st.tuples(st.text('a"; \r\\é￿', max_size=5), st.booleans()), min_size=1
        ),
        min_size=30,
    )
)
def test_delimited_fields_round_trip(spark, records):
    def serialize_field(text: str, force_quotes: bool) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if force_quotes or ";" in text or text.startswith('"')
            else text
        )

    lines = [
        ";".join(serialize_field(*field) for field in record) for record in records
    ]
    assert evaluate_column_function(spark, Dialect().split, lines) == [
        [text for text, _ in record] for record in records
    ]


@pytest.mark.parametrize(
    ("dialect", "fields"),
    [
        (Dialect(), ["a;b", '"c', 'd"e']),
        (Dialect(quoted=False), ['"a', 'b"', '"c', 'd"e']),
    ],
)
def test_split_treats_unmatched_quotes_as_literals(spark, dialect, fields):
    assert evaluate_column_function(spark, dialect.split, ['"a;b";"c;d"e']) == [fields]


def test_is_json_rejects_malformed_input_and_allows_duplicate_keys(spark):
    structural_errors = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1},"x":1',
        '{"a":1},2',
        '1,"x"]',
        '{"a":[1,]}',
    ]
    invalid_cases = dict.fromkeys(
        [*structural_errors, "{'a':1}", '{"a":NaN}', '{"a":"\t"}', "", None], False
    )
    assert_function_outputs(
        spark,
        is_json,
        dict.fromkeys(['{"a":1} ', '{"x":1,"x":2}', "null"], True) | invalid_cases,
    )


def test_extract_json_objects_returns_only_objects_from_valid_arrays(spark):
    expected = {
        '{"x":1,"x":2,"a":{"b":[{"y":"{é","y":2},7,null,[{}],"{}"]}}': [
            '{"y":"{é","y":2}'
        ],
        '{"a":{"b":[]}}': [],
        '{"a":{"b":" [{}]"}}': None,
        '{"a":{"b":{}}}': None,
        '{"a":7}': None,
        '{"a":{"b":[{}]}},"x":1': None,
    }
    assert_function_outputs(
        spark, lambda text: extract_json_objects(text, ["a", "b"]), expected
    )


def test_json_export_is_lossless(spark):
    df = spark.sql("""
        SELECT 9999999999999999.99 AS amount, 0.00000001 AS `tiny.amount`, NULL AS nothing, true AS flag, 7 AS number,
               DATE '2024-01-02' AS day, TIMESTAMP_NTZ '2026-03-08 02:30:00.000001' AS clock,
               TIMESTAMP '2024-01-02 03:04:05Z' AS instant, array(double('NaN'), double('-inf'), 0.5D) AS floats,
               binary(repeat('abc', 40)) AS bytes, array(0.50, NULL) AS amounts,
               map('k', named_struct('price', 1.10)) AS nested, 'é"\\n' AS text
    """)
    assert json.loads(to_json_lines(df).first()[0]) == {
        "amount": "9999999999999999.99",
        "tiny.amount": "0.00000001",
        "nothing": None,
        "flag": True,
        "number": 7,
        "day": "2024-01-02",
        "clock": "2026-03-08T02:30:00.000001",
        "instant": "2024-01-02T03:04:05.000000+00:00",
        "floats": ["NaN", "-Infinity", 0.5],
        "bytes": "YWJj" * 40,
        "amounts": ["0.50", None],
        "nested": {"k": {"price": "1.10"}},
        "text": 'é"\n',
    }

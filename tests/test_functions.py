"""Tests for column-level functions, using explicit cases and Python reference results on random strings."""

import itertools
import json
import math
import random
import re
from decimal import Decimal
from fractions import Fraction

import pytest

from oreflow.functions import casts, dates, numbers, text
from oreflow.functions.names import (
    normalize_header,
    sanitize_identifiers,
    deduplicate_names,
    deduplicate_name_array,
)
from oreflow.functions.sql import literal
from oreflow.operators.conform import stringify_columns, conform_to_schema
from oreflow.operators.frames import aggregate
from tests.csv_model import NUMBER
from tests.csv_model import column_names
from tests.support import day, make_df, collect_rows, utc


def apply_rule(spark, rule, inputs, sql_type="string"):
    df = make_df(spark, f"x {sql_type}", ([value] for value in inputs))
    return [value for (value,) in collect_rows(df.selectExpr(f"{rule('x')} AS y"))]


def check(spark, rule, cases, sql_type="string"):
    assert (
        dict(zip(cases, apply_rule(spark, rule, cases, sql_type), strict=True)) == cases
    )


def generate_random_texts(alphabet, count=3000):
    rng = random.Random(5)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(count)]


def test_clean_text(spark):
    cases = {
        "\t a  b \n": "a  b",
        "\u00a0\u3000x\u2028": "x",
        "": None,
        " nan ": None,
        "None": None,
        "NaN": "NaN",
    }
    check(spark, text.clean_text, cases | {"\u200bx": "\u200bx", None: None})


def test_title_case(spark):
    cases = {
        "k'tavi-9b": "K'Tavi-9B",
        "home&garden": "Home&Garden",
        "đà  NẴNG": "Đà  Nẵng",
        "数a b": "数a B",
        None: None,
    }
    check(spark, text.title_case, cases)


def test_title_case_on_random_text(spark):
    def reference_title_case(value):
        segments = (
            (is_letter, "".join(chars))
            for is_letter, chars in itertools.groupby(value, str.isalpha)
        )
        return "".join(
            segment.capitalize() if is_letter else segment
            for is_letter, segment in segments
        )

    check(
        spark,
        text.title_case,
        {
            value: reference_title_case(value)
            for value in generate_random_texts("aBéЖж数 \t'-9$\\\u0301😀")
        },
    )


def test_email_or_null(spark):
    valid = ["A@Ex.example", "a@b..c"]
    invalid = [
        "a@b",
        "a b@c.d",
        "a\u00a0b@c.d",
        "a@@b.c",
        "@b.c",
        "a@.c",
        "a@b.",
        "a@b.c\n",
    ]
    check(
        spark,
        text.email_or_null,
        {value: value for value in valid} | dict.fromkeys(invalid),
    )


def test_phone_digits(spark):
    check(
        spark,
        text.phone_digits,
        {
            "+999 (12) 3-4 ext. +5": "+9991234+5",
            "１２-٣²": "１２٣",
            "n/a": "",
            None: None,
        },
    )


NUMBER_TEXTS = [
    *generate_random_texts("00119.eE+-"),
    *[
        "1d",
        "2f",
        "0x1F",
        "NaN",
        "Infinity",
        "12,50",
        "１",
        "1 2",
        "1e999",
        "1e-999",
        "0e99999",
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808.0",
        "9.223372036854775807e18",
        "1e19",
    ],
    *[
        "3." + "0" * 60,
        "3." + "0" * 60 + "1",
        "0" * 60 + "7",
        "9007199254740993.0",
        "9007199254740992",
    ],
]
VALID_NUMBERS = [value for value in NUMBER_TEXTS if NUMBER.fullmatch(value)]


def test_parse_number(spark):
    finite = {
        value: float(value) for value in VALID_NUMBERS if math.isfinite(float(value))
    }
    check(spark, numbers.parse_number, dict.fromkeys(NUMBER_TEXTS) | finite)


def test_parse_whole_number(spark):
    in_range = {
        value: Decimal(value)
        for value in VALID_NUMBERS
        if -(2**63) <= Decimal(value) < 2**63
    }
    integers = {
        value: int(number)
        for value, number in in_range.items()
        if number == int(number)
    }
    check(
        spark,
        numbers.parse_whole_number,
        dict.fromkeys([*NUMBER_TEXTS, None]) | integers,
    )


def test_number_identity_matches_iff_values_are_equal(spark):
    pairs = set(
        zip(
            apply_rule(spark, numbers.number_identity, VALID_NUMBERS),
            map(Decimal, VALID_NUMBERS),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({identity for identity, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_json_serialization_round_trips(spark):
    serialized = apply_rule(spark, numbers.json_number, VALID_NUMBERS)
    assert [json.loads(value, parse_float=Decimal) for value in serialized] == list(
        map(Decimal, VALID_NUMBERS)
    )
    texts = generate_random_texts('a"\\\n\x00[]é😀', 500)
    assert list(map(json.loads, apply_rule(spark, text.json_string, texts))) == texts


def test_money_sum_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(3)
    amounts = [rng.randrange(10**9) for _ in range(5000)]
    df = make_df(spark, "x double", ([amount / 100] for amount in amounts))
    totals = {
        df.repartition(count).selectExpr(numbers.money_sum("x")).first()[0]
        for count in (1, 7)
    }
    assert totals == {sum(amounts) / 100}
    assert apply_rule(spark, numbers.money_sum, [0.004, 0.004], "double") == [
        pytest.approx(0.008)
    ]


def test_money_sum_and_subtotals_handle_carries_and_mixed_signs(spark):
    cents = [
        1,
        -1,
        -3,
        2**20 - 1,
        2**20,
        -(2**20),
        2**40 - 1,
        2**40 + 7,
        -(2**40) - 1,
        -(2**45),
        2**44 + 2**21,
    ]
    df = spark.createDataFrame(
        [(index % 3, amount / 100) for index, amount in enumerate(cents)],
        "part int, x double",
    )
    assert df.selectExpr(numbers.money_sum("x")).first()[0] == sum(cents) / 100

    amounts_df = df.selectExpr("part", f"{numbers.to_money('x', '-7')} AS amount")
    subtotals_df = aggregate(
        amounts_df, ["part"], f"{numbers.money_subtotal('amount')} AS amount"
    )
    assert (
        subtotals_df.selectExpr(numbers.money_total("amount")).first()[0]
        == -7 * sum(cents) / 100
    )


def test_money_sum_is_exact_beyond_53_bits_and_finite_near_max_double(spark):
    df = spark.range(200_000).selectExpr("double((999999999999 - id * 7) / 100) AS x")
    totals = {
        df.repartition(count).selectExpr(numbers.money_sum("x")).first()[0]
        for count in (1, 4, 7)
    }
    assert totals == {
        float(sum(999999999999 - index * 7 for index in range(200_000))) / 100
    }
    assert apply_rule(spark, numbers.money_sum, [1e307, 0.5, None], "double") == [1e307]
    large_total_expr = numbers.money_total(numbers.to_money("x", str(2**62)))
    assert apply_rule(spark, lambda _: large_total_expr, [9.99], "double") == [
        9.99 * 2**62
    ]


def test_long_exponents_compare_by_value(spark):
    exponent = "7" * 50
    texts = [
        f"1.5e{exponent}",
        f"+01.50E+000{exponent}",
        f"1.5e-{exponent}",
        f"-1.5e{exponent}",
        f"1.5e{exponent}0",
    ]
    first, *others = apply_rule(spark, numbers.number_identity, texts)
    assert first == others[0] and len(set(others)) == 4


def test_percentage_rounds_half_to_even(spark):
    pairs = [
        (part, total) for total in (3, 16, 80, 2000) for part in range(total + 1)
    ] + [(10**15 + 1, 16 * 10**15)]
    result_df = make_df(spark, "a bigint, b bigint", [*pairs, (1, 0)]).selectExpr(
        numbers.percentage("a", "b")
    )
    assert collect_rows(result_df) == [
        (float(round(Fraction(100 * a, b), 1)),) for a, b in pairs
    ] + [(None,)]


def test_parse_date(spark):
    valid = ["2024-01-05", "2024-1-5", "2024-01-05 23:59:59", "01/05/2024", "1/5/2024"]
    invalid = [
        "2023-02-29",
        "13/13/2024",
        "2024-01-05 junk",
        "2024-01-05 24:00:00",
        "2024-01",
        "24-1-5",
        "0000-01-01",
        "",
    ]
    check(
        spark,
        dates.parse_date,
        dict.fromkeys(valid, day("2024-01-05")) | dict.fromkeys(invalid),
    )


def test_parse_timestamp(spark):
    cases = {
        "2024-03-10": utc("2024-03-10"),
        "2024-03-10 02:30:00": utc("2024-03-10T02:30"),
        "2024-03-10T02:30:00.5Z": utc("2024-03-10T02:30:00.5"),
        "2024-03-10T02:30:00.123456789+07:00": utc("2024-03-09T19:30:00.123456"),
        "2024-03-10 02:30:00-03:30": utc("2024-03-10T06:00"),
    }
    invalid = [
        "2024-02-30",
        "2024-03-10T02:30",
        "2024-03-10Z",
        "2024-03-10 02:30:60",
        "2024-3-10",
        "now",
        "02:30:00",
    ]
    check(spark, dates.parse_timestamp, cases | dict.fromkeys(invalid))


def test_iso_week_at_year_boundaries(spark):
    days = [
        day(f"{year}-{suffix}")
        for year in range(2019, 2028)
        for suffix in ("01-01", "01-03", "01-04", "12-29", "12-31")
    ]
    check(spark, dates.iso_week, {date: f"{date:%G-W%V}" for date in days}, "date")


def test_timestamp_functions_use_utc_across_dst_transitions(spark):
    timestamps = [
        "2024-03-10T02:30",
        "2024-11-03T04:00",
        "2024-11-03T05:00:00.5",
        "1969-12-31T23:59:59.000001",
    ]
    check(
        spark,
        dates.iso_instant,
        {utc(ts): utc(ts).isoformat() for ts in timestamps},
        "timestamp",
    )
    check(
        spark,
        dates.utc_date,
        {utc(ts): utc(ts).date() for ts in timestamps},
        "timestamp",
    )
    check(
        spark, dates.utc_hour, {utc(ts): utc(ts[:13]) for ts in timestamps}, "timestamp"
    )


def test_numeric_casts_return_null_for_invalid_values(spark):
    df = make_df(spark, "x double", [[3.0], [3.5], [math.nan], [math.inf], [1e30]])
    dtype = df.schema["x"].dataType
    cast_df = df.selectExpr(
        f"{casts.to_long('x', dtype)} AS whole",
        f"{casts.to_double('x', dtype)} AS number",
    )
    assert collect_rows(cast_df) == [
        (3, 3.0),
        (None, 3.5),
        (None, None),
        (None, None),
        (None, 1e30),
    ]


def test_sql_literals_round_trip(spark):
    values = [
        *generate_random_texts("a'\"\\\n\x00${}%_é😀u0", 60),
        "${env:HOME}",
        "\\" + "u0041",
        -7,
        None,
    ]
    values += [day("2024-02-29"), utc("2024-03-10T02:30:00.000001")]
    result_df = spark.range(1).selectExpr(
        *(f"{literal(value)} AS c{index}" for index, value in enumerate(values))
    )
    assert collect_rows(result_df) == [tuple(values)]


def test_header_names_are_normalized_and_deduplicated(spark):
    headers = [
        ["a - b", "2024 Total", "%%%", "Số lượng"],
        ["A", "a", "a_2", "a"],
        ["col_1", ""],
    ]
    expected = [
        ["a_b", "col_2024_total", "col_2", "s_l_ng"],
        ["a", "a_2", "a_2_2", "a_3"],
        ["col_1", "col_1_2"],
    ]
    df = make_df(spark, "x array<string>", ([header] for header in headers)).selectExpr(
        f"{normalize_header('x')} AS x"
    )
    assert [
        names for (names,) in collect_rows(df.select(deduplicate_name_array(df["x"])))
    ] == expected


def test_deduplicate_names_uses_smallest_available_suffix():
    rng = random.Random(4)
    for _ in range(2000):
        base_names = rng.choices(
            ["a", "a", "b", "a_2", "a_3", "a_5", "a_2_2"], k=rng.randrange(12)
        )
        assert deduplicate_names(base_names) == column_names(base_names)


def test_sanitize_identifiers():
    names = sanitize_identifiers(
        ["a - b", "2024 Total", "%%%", "X", "x", "x_2", "é", "Taken"],
        reserved=["taken"],
    )
    assert names == [
        "a___b",
        "_2024_total",
        "column",
        "x",
        "x_2",
        "x_2_2",
        "column_2",
        "taken_2",
    ]
    assert all(
        re.fullmatch("[a-z_][a-z0-9_]*", name)
        for name in sanitize_identifiers(generate_random_texts("aZ9 _.é", 200))
    )


def test_conform_to_schema_drops_fills_and_casts_columns(spark):
    values = (2**40, utc("2024-03-10T02:30:00.9999"), " 1/5/2024", 1)
    df = make_df(spark, "n bigint, t timestamp_ntz, d string, extra int", [values])
    schema = {
        "d": "date",
        "n": "int",
        "t": "timestamp",
        "absent": "double",
        "preset": "string",
    }
    conformed_df = conform_to_schema(
        df, schema, defaults={"preset": "x", "d": "unused"}
    )
    assert dict(conformed_df.dtypes) == schema
    assert collect_rows(conformed_df) == [
        (day("2024-01-05"), None, utc("2024-03-10T02:30:00.999"), None, "x")
    ]


def test_conform_to_schema_casts_timestamps_in_utc(spark):
    df = make_df(
        spark,
        "instant timestamp, wall_clock timestamp_ntz",
        [(utc("2024-03-10T02:30"),) * 2],
    )
    conformed_df = conform_to_schema(df, {"instant": "date", "wall_clock": "string"})
    assert collect_rows(conformed_df) == [(day("2024-03-10"), "2024-03-10T02:30:00")]


def test_stringify_columns(spark):
    df = spark.sql("""
        SELECT 12.50 AS `Price.Net`, true AS a, array('x', NULL) AS a, struct(NULL AS k, 1 AS n) AS s,
            map('k', 1) AS m, X'00FF' AS b, DATE'2024-01-05' AS d, int(NULL) AS nothing
    """)
    string_df = stringify_columns(df)
    assert string_df.columns == ["price_net", "a", "a_2", "s", "m", "b", "d", "nothing"]
    nested_json = ['["x",null]', '{"k":null,"n":1}', '{"k":1}']
    assert collect_rows(string_df) == [
        ("12.50", "True", *nested_json, "00FF", "2024-01-05", None)
    ]

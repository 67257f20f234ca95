"""Test column functions against pure Python reference implementations. The malformed values are synthetic."""

import itertools
import json
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from nightledger.functions import measures, parsing, payloads
from nightledger.sources.local import create_local_dataframe


def apply_rule(spark, rule, texts) -> dict:
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", rule(F.col("text"))).collect())


def generate_all_strings(alphabet: str, length: int) -> list[str]:
    return [
        "".join(chars)
        for size in range(length + 1)
        for chars in itertools.product(alphabet, repeat=size)
    ]


def test_try_integer_accepts_space_padded_signed_ascii_digits(spark):
    texts = generate_all_strings("07+-. \t٣e", 4) + [
        "2147483647",
        "2147483648",
        "-2147483648",
        "1_0",
        "1L",
        "1\x7f",
    ]
    expected = {
        text: (
            int(text)
            if re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31
            else None
        )
        for text in texts
    }
    assert apply_rule(spark, parsing.try_integer, texts) == expected


def test_try_decimal_accepts_decimal_point_and_exponent(spark):
    def parse_decimal(text):
        if not re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
        ):
            return None
        return (
            Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP)
            if abs(Decimal(text)) < 10**12
            else None
        )

    texts = generate_all_strings("05+-. \t٣e", 4) + [
        "NaN",
        "Infinity",
        "1d",
        "0.0000005",
        "-0.0000005",
        "1e-99999999",
        "0e99",
    ]
    assert apply_rule(spark, parsing.try_decimal, texts) == {
        text: parse_decimal(text) for text in texts
    }


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            parsing.cast_id,
            {"9007199254740993": 9007199254740993, " +7 ": 7, None: None},
        ),
        (parsing.cast_degrees, {"-71.12345678901234": Decimal("-71.12345678901234")}),
        (parsing.cast_date.optional(), {"2024-02-29": date(2024, 2, 29), "": None}),
        (
            parsing.clean_money,
            {"$1,250.00": 1250, "-$5": -5, "80": 80, "$": None, "": None},
        ),
        (parsing.clean_percent, {"90%": 90, "N/A": None, "%": None, "": None}),
        (parsing.flag_or_false, {"t": True, "T": False, "": False, None: False}),
        (parsing.flag_or_null, {"t": True, "T": False, "": False, None: None}),
        (parsing.empty_to_null, {"": None, " ": " "}),
        (parsing.sentinel_to_null, {"N/A": None, "n/a": "n/a", "": ""}),
        (
            payloads.json_strings,
            {
                '["a", 1, null, ["b"], "\\u00e9"]': ["a", "é"],
                '["a"': None,
                '{"a": "b"}': None,
            },
        ),
    ],
)
def test_parsing_rules_return_expected_values(spark, rule, expected):
    assert apply_rule(spark, rule, expected) == expected


def test_each_line_break_or_tab_becomes_one_space(spark):
    expected = {
        "a\r\nb\rc\nd\te\\n": "a b c d e\\n",
        "\r\r\n": "  ",
        " ": " ",
        "": None,
    }
    assert (
        apply_rule(spark, lambda _: payloads.to_single_line("text"), expected)
        == expected
    )


def test_try_date_returns_null_for_invalid_or_incomplete_dates(spark):
    texts = [
        "2025",
        "2025-09",
        "2025-9-3",
        "2025-02-30",
        "2025-09-23 x",
        " 2025-09-23",
        "2025-09-23\n",
        "0000-01-01",
    ]
    assert apply_rule(spark, parsing.try_date, texts) == dict.fromkeys(texts)


@pytest.mark.parametrize(
    ("parser", "text"),
    [
        (parsing.cast_integer, "1.0"),
        (parsing.cast_integer, ""),
        (parsing.cast_date, "2019-02-30"),
        (parsing.clean_money, "on request"),
        (parsing.clean_percent, "n/a"),
    ],
)
def test_malformed_value_raises_when_strict_and_is_null_when_lenient(
    spark, parser, text
):
    with pytest.raises(
        SparkRuntimeException, match=re.escape(f"Malformed value: '{text}'")
    ):
        apply_rule(spark, parser, [text])
    assert apply_rule(spark, parser.or_null, [text]) == {text: None}
    assert apply_rule(spark, parser.rejects, [text, None]) == {text: True, None: False}


def test_only_complete_json_objects_are_decoded(spark):
    valid_inputs = ['{"a": "1"}', ' {"b": null, "a": "x\\ty"}\n', '{"A": "1"}', "{}"]
    invalid_inputs = [
        "",
        "null",
        "[]",
        '"a"',
        '[{"a": "1"}]',
        '{"a": "1"',
        '{"a": "1"} x',
        '{"a": "1"},{}',
        "{'a': '1'}",
    ]
    invalid_inputs += [
        '{"a": "1"},{"a": "2"}]',
        '{"a": "1",}',
        '{"z": tru, "a": "1"}',
        '{"a": "1"},null] junk',
    ]
    maps = apply_rule(spark, payloads.json_object, valid_inputs + invalid_inputs)
    assert maps == {text: json.loads(text) for text in valid_inputs} | dict.fromkeys(
        invalid_inputs
    )
    records = apply_rule(
        spark,
        lambda text: payloads.parse_json_record(text, ["a"]),
        valid_inputs + invalid_inputs,
    )
    assert records == {
        text: (json.loads(text).get("a"),) for text in valid_inputs
    } | dict.fromkeys(invalid_inputs)


def test_rounded_ratio_rounds_from_exact_quotient(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-(10**6), 10**6)) / 100, rng.randint(1, 40))
        for _ in range(2000)
    ]
    pairs += [(Decimal("5000000.00") - Decimal("1e-6"), 10**9), (Decimal("-0.01"), 2)]
    df = create_local_dataframe(
        spark, [*pairs, (Decimal(1), 0)], "total decimal(28,6), count bigint"
    )
    ratios = [
        row[0]
        for row in df.select(
            measures.rounded_ratio(F.col("total"), F.col("count"))
        ).collect()
    ]
    assert ratios == [
        (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for total, count in pairs
    ] + [None]


def test_nulls_are_included_in_percent_denominator_and_excluded_from_mean(spark):
    rows = [(True, Decimal("1.00")), (False, Decimal("1.01")), (None, None)]
    df = create_local_dataframe(spark, rows, "flag boolean, price decimal(18,6)")
    result_df = df.agg(
        measures.count_true("flag"),
        measures.percent_true("flag"),
        measures.rounded_mean("price"),
    )
    assert result_df.first() == (1, Decimal("33.33"), Decimal("1.01"))

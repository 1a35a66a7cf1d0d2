import random
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql.functions import col

from areajoin.functions.coordinates import (
    is_blank,
    parse_coordinate,
    to_decimal,
    to_float,
    to_text,
    units,
)
from areajoin.functions.keys import integer_key
from areajoin.operators.positions import with_position
from tests.comparing import collect_rows
from tests.town import INVALID_COORDINATES


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(column_fn(col("value"))))]


def exact_units(text: str) -> int | None:
    trimmed = text.strip("".join(map(chr, range(33))))
    if (
        not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trimmed)
        or abs(float(trimmed)) >= 1e5
    ):
        return None
    return int(Decimal(trimmed).quantize(Decimal("1e-12"), ROUND_HALF_UP).scaleb(12))


def test_parses_numeric_strings_to_twelve_decimal_places(spark):
    cases = {
        "+5": units("5"),
        ".5": units("0.5"),
        "5.": units("5"),
        "1e1": units("10"),
        "\t113.1 \r": units("113.1"),
        "4.9E-324": 0,
        "1e-999999999": 0,
        "0.0000000000005": 1,
        "-113.0000000000005": -units("113") - 1,
        "113.00000000000049999999999": units("113"),
        "99999.999999999999": units("100000") - 1,
    }
    assert evaluate(spark, parse_coordinate, cases) == list(cases.values())


def test_invalid_coordinates_return_null_without_raising(spark):
    # These malformed values are synthetic.
    texts = [
        *INVALID_COORDINATES,
        "Infinity",
        "-inf",
        "1.0f",
        "1e",
        "--1",
        ".",
        "1 2",
        "\u00a01",
        "1e999999999",
        "9" * 500,
    ]
    assert set(evaluate(spark, parse_coordinate, texts)) == {None}


def test_parsing_random_strings_matches_decimal_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("0123456789 .+-ed", k=rng.randint(1, 6)))
        for _ in range(4000)
    ]
    texts += [
        f"{rng.uniform(-1, 1) * 10 ** rng.randint(0, 5):.{rng.randint(10, 15)}f}"
        for _ in range(4000)
    ]
    assert evaluate(spark, parse_coordinate, texts) == [
        exact_units(text) for text in texts
    ]


def test_floats_are_parsed_from_shortest_string_representation(spark):
    rng = np.random.default_rng(2)
    floats = [
        *rng.uniform(-180, 180, 3000).astype("float32"),
        np.float32(113.1),
        np.float32(1e-5),
    ]
    assert evaluate(spark, parse_coordinate, map(float, floats), "float") == [
        exact_units(str(f)) for f in floats
    ]


def test_units_round_trip_exactly(spark):
    texts = [
        "0.000000000000",
        "-0.000000000001",
        "113.100000000000",
        "-99999.999999999999",
        "4504.000244140626",
    ]
    values = [units(text) for text in texts]
    assert evaluate(spark, to_text, values, "bigint") == texts
    assert evaluate(spark, to_decimal, values, "bigint") == [
        Decimal(text) for text in texts
    ]
    assert evaluate(spark, to_float, values, "bigint") == [
        float(np.float32(text)) for text in texts
    ]


def test_is_blank_matches_null_empty_and_ascii_whitespace(spark):
    assert evaluate(spark, is_blank, [None, "", " \t\r\n", "\u00a0", " 1"]) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_position_is_null_unless_both_coordinates_are_valid(spark):
    df = spark.createDataFrame(
        [("1", 2.5), ("x", 2.5), ("1", None)], "lng string, lat double"
    )
    positions_df = with_position(df, "lng", "lat").select("x", "y")
    assert collect_rows(positions_df) == [
        (units("1"), units("2.5")),
        (None, None),
        (None, None),
    ]


def test_integer_keys_are_neither_trimmed_nor_rounded(spark):
    cases = {"007": 7, "+33": 33, "-2147483648": -(2**31)} | dict.fromkeys(
        [" 12", "12\n", "5.5", "1e2", "", None], 0
    )
    assert evaluate(spark, integer_key, [*cases, "3000000000", "１"]) == [
        *cases.values(),
        0,
        0,
    ]

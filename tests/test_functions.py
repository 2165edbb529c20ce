"""Test column expressions against plain Python equivalents. Malformed inputs are synthetic."""

import math
import random
from datetime import UTC, date, datetime
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.samples import INF
from tests.support import collect_rows
from vitrine.functions.bands import Bands
from vitrine.functions.ingredients import ingredient_count, ingredient_set
from vitrine.functions.numbers import parse_number, parse_whole_number
from vitrine.functions.rounding import RoundingMode, rounded_mean_sql
from vitrine.functions.spelling import (
    is_within_one_edit,
    alphanumeric_key,
    spelling_key,
    deletion_hashes,
)
from vitrine.functions.text import WHITESPACE, fingerprint, sql_text, strip
from vitrine.functions.times import utc_date, utc_hour
from vitrine.session import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = create_small_dataframe(spark, zip(values), f"x {data_type}")
        return [value for (value,) in collect_rows(df.select(expression))]

    return evaluate_expression


def test_strip_matches_python(evaluate):
    texts = [
        f"{chr(codepoint)}a b{chr(codepoint)}" for codepoint in range(1, 0x3100)
    ] + [WHITESPACE, ""]
    assert evaluate(strip("x"), texts) == [text.strip() for text in texts]


def test_parse_number_accepts_unusual_formats(evaluate):
    texts = [
        " 12 ",
        "\t+15\n",
        "1e2",
        "-2.5E-1",
        ".5",
        "45.",
        "007",
        "inf",
        " -Infinity",
        "1e999",
    ]
    assert evaluate(parse_number("x"), texts) == [float(text) for text in texts]


def test_parse_number_returns_null_for_invalid_input(evaluate):
    texts = [
        "",
        " ",
        ".",
        "e5",
        "1e",
        "12d",
        "9f",
        "0x1p3",
        "NaN",
        "1_000",
        "1,2",
        "$5",
        "--1",
    ]
    texts += ["infinit", "\xa012", "\x1c12", "\N{ARABIC-INDIC DIGIT ONE}", "1\n2", None]
    assert set(evaluate(parse_number("x"), texts)) == {None}


def test_parse_number_preserves_doubles_except_nan(evaluate):
    values = [1.5, 1e-7, 1e22, INF, math.nan]
    assert evaluate(parse_number("x"), values, "double") == [*values[:-1], None]


def test_whole_numbers_must_fit_64_bits(evaluate):
    texts = [" +7\t", str(-(2**63)), str(2**63), "1.0", "1e2"]
    assert evaluate(parse_whole_number("x"), texts) == [7, -(2**63), None, None, None]


def exact_mean(values: list[str], rounding_mode: RoundingMode) -> float:
    cents = 100 * sum(map(Fraction, values)) / len(values)
    if rounding_mode is RoundingMode.TO_EVEN:
        return round(cents) / 100
    return math.copysign(math.floor(abs(cents) + Fraction(1, 2)), cents) / 100


@pytest.mark.parametrize("ties", RoundingMode)
def test_rounded_mean_is_exact(spark, ties):
    rng = random.Random(1)
    groups = [[str(n / 200)] for n in range(-500, 4000)]
    for _ in range(2000):
        groups.append(
            [str(rng.randrange(10**5) / 100) for _ in range(rng.choice([2, 4]))]
        )
    groups += [
        ["4.125"] * 300 + ["4.125000000000001"],
        ["9999999999.995"],
        ["123456789012.125"],
    ]
    groups += [["10000000000.97", "66.82"], ["1234567890123456"] + ["0.01"] * 199]
    rows = [
        (group_id, float(value))
        for group_id, values in enumerate(groups)
        for value in values
    ]
    mean = F.expr(rounded_mean_sql("x", ties))
    means_df = (
        create_small_dataframe(spark, rows, "g int, x double").groupBy("g").agg(mean)
    )
    assert dict(collect_rows(means_df)) == {
        n: exact_mean(values, ties) for n, values in enumerate(groups)
    }


@pytest.mark.parametrize(
    ("ties", "half"),
    [(RoundingMode.TO_EVEN, 4.12), (RoundingMode.AWAY_FROM_ZERO, 4.13)],
)
def test_rounded_mean_with_double_precision(spark, ties, half):
    rows = [
        (1, 1.015),
        (2, 1.005),
        (3, 4.0),
        (3, 4.25),
        (4, 1e308),
        (5, INF),
        (6, None),
    ]
    mean = F.expr(rounded_mean_sql("x", ties, as_double=True))
    means_df = (
        create_small_dataframe(spark, rows, "g int, x double").groupBy("g").agg(mean)
    )
    assert dict(collect_rows(means_df)) == {
        1: 1.01,
        2: 1.0,
        3: half,
        4: 1e308,
        5: INF,
        6: None,
    }


def test_rounded_mean_handles_extreme_and_null_values(spark):
    rows = [(1, INF), (1, 3.0), (2, 1e300), (2, 3e300), (3, None), (4, 2e10), (4, 1.0)]
    mean = F.expr(rounded_mean_sql("x", RoundingMode.TO_EVEN))
    means_df = (
        create_small_dataframe(spark, rows, "g int, x double").groupBy("g").agg(mean)
    )
    assert dict(collect_rows(means_df)) == {1: INF, 2: 2e300, 3: None, 4: 1e10 + 0.5}


def test_band_lower_bounds_are_inclusive(evaluate):
    bands = Bands((1, 2), ("low", "it's mid", "high"), missing="none")
    values = [0.5, 1.0, 2.0, INF, None]
    assert evaluate(bands.of("x"), values, "double") == [
        "low",
        "it's mid",
        "high",
        "high",
        "none",
    ]


def test_bands_must_be_ordered():
    with pytest.raises(ValueError, match="ascending"):
        Bands((2, 1), ("a", "b", "c"))


def test_special_characters_round_trip_through_sql_literal(evaluate):
    text = 'it\'s a \\ and a \\n, "quoted"\n'
    assert evaluate(F.expr(sql_text(text)), [""]) == [text]


def test_fingerprint_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    values = [None, "", "a", "aa", "true"]
    df = create_small_dataframe(
        spark, [(a, b) for a in values for b in values] * 2, "a string, b string"
    )
    assert df.select(fingerprint("a", "b")).distinct().count() == len(values) ** 2


def test_counts_and_parses_ingredient_lists(evaluate):
    texts = [None, "nan", "NaN", "", "a,", "1,2-diol", "A ,\xa0a, b  c"]
    assert evaluate(ingredient_count("x"), texts) == [0, 0, 1, 1, 2, 2, 3]
    expected_sets = [[], [], ["nan"], [], ["a"], ["1", "2-diol"], ["a", "b  c"]]
    assert evaluate(ingredient_set("x"), texts) == expected_sets


def test_dates_and_hours_are_in_utc(evaluate):
    timestamps = [
        datetime(2025, 3, 1, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    ]
    assert evaluate(utc_date("x"), timestamps, "timestamp") == [
        date(2025, 3, 1),
        date(1969, 12, 31),
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate(utc_hour("x"), timestamps, "timestamp") == hours


def test_spelling_keys_normalize_variants(evaluate):
    texts = ["E\N{COMBINING ACUTE ACCENT}T\xc9 \xa0& Co.", "\xe9t\xe9 & co."]
    assert set(evaluate(spelling_key("x"), texts)) == {"\xe9t\xe9 & co."}
    assert set(evaluate(alphanumeric_key("x"), texts)) == {"eteco"}


def test_deletion_hashes_overlap_iff_deletion_variants_overlap(evaluate):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab\N{HERB}", k=rng.randrange(6))) for _ in range(120)]
    hash_sets = [set(hashes) for hashes in evaluate(deletion_hashes("x"), texts)]
    variants = [
        {text[:i] + text[i + 1 :] for i in range(len(text) + 1)} for text in texts
    ]
    for a in range(len(texts)):
        for b in range(a):
            assert bool(hash_sets[a] & hash_sets[b]) == bool(variants[a] & variants[b])


def test_is_within_one_edit_allows_single_edit_or_transposition(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab\N{HERB}", repeat=length)
    ]

    def generate_typos(text):
        for i in range(len(text) + 1):
            head, tail = text[:i], text[i:]
            yield head + tail[1:2] + tail[:1] + tail[2:]
            for letter in ("", *"ab\N{HERB}"):
                yield from (head + letter + tail, head + letter + tail[1:])

    pairs_df = create_small_dataframe(
        spark, product(texts, repeat=2), "a string, b string"
    )
    expected = {
        (text, typo) for text in texts for typo in generate_typos(text) if len(typo) < 5
    }
    assert (
        set(collect_rows(pairs_df.where(is_within_one_edit(F.col("a"), F.col("b")))))
        == expected
    )

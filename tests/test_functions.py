import math
import sys

import pytest
from pyspark.sql import functions as F

from fundlake.functions import days, draws, text, vectors
from fundlake.functions.lookup import band, lookup
from fundlake.functions.numbers import clip, to_number
from fundlake.functions.payloads import get_body_field, parse_body
from tests.support.compare import assert_mean_near, assert_same_rows
from tests.support.frames import at, make_df
from tests.support.odd_tables import NO_BREAK, NOT_NUMBERS, NUMBERS, WIDE


@pytest.fixture
def apply(spark):
    """Return a helper that loads values into column ``v`` and evaluates an expression on each row."""

    def evaluate(expression, values, data_type="string"):
        return [
            row[0]
            for row in make_df(spark, f"v {data_type}", [(v,) for v in values])
            .select(expression)
            .collect()
        ]

    return evaluate


def test_to_number_parses_only_finite_decimals(apply):
    assert apply(to_number("v"), NUMBERS) == [float(number) for number in NUMBERS]
    assert set(apply(to_number("v"), NOT_NUMBERS)) == {None}


def test_clip_clamps_values_and_maps_null_to_lower_bound(apply):
    assert apply(clip("v", F.lit(2), F.lit(5)), [None, 1, 2, 4, 5, 9], "int") == [
        2,
        2,
        2,
        4,
        5,
        5,
    ]


def test_lookup_defaults_for_null_and_unknown_keys(apply):
    assert apply(lookup("v", {"a": 1, "b": 2}, 0), ["b", "B", None]) == [2, 0, 0]
    assert apply(lookup("v", {}, 0), ["b"]) == [0]


def test_band_upper_bounds_are_exclusive(apply):
    assert apply(band("v", {"low": 1, "mid": 2}, "high"), [-9, 1, 2], "int") == [
        "low",
        "mid",
        "high",
    ]


def test_compact_to_iso_date_returns_null_for_invalid_dates(apply):
    compact_dates = ["20240229", "20260229", "2026011", "202601011", "2026 1 1", None]
    assert apply(days.compact_to_iso_date(F.col("v")), compact_dates) == [
        "2024-02-29",
        None,
        None,
        None,
        None,
        None,
    ]


def test_truncate_to_hour_uses_utc_regardless_of_session_timezone(apply):
    hour_starts = apply(
        F.unix_seconds(days.truncate_to_hour("v")),
        [at(1, 1, 5, 0), at(1, 1, 5, 59)],
        "timestamp",
    )
    assert hour_starts == [at(1, 1, 5).timestamp()] * 2


def test_whitespace_matches_python_isspace():
    assert set(text.WHITE_SPACE) == {
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    }


def test_normalize_changes_only_whitespace_and_is_idempotent(apply):
    raw = [
        "a\r\n\r\n\r\n\nb",
        f"x{NO_BREAK} \t y",
        None,
        f"{WIDE}A{WIDE}b \n c\x1c",
        "a\rb",
    ]
    normalized = ["a\n\nb", "x y", "", f"A{WIDE}b \n c", "a\nb"]
    assert apply(text.normalize("v"), raw) == normalized
    assert apply(text.normalize("v"), normalized) == normalized


def test_paragraphs_are_split_on_blank_lines(apply):
    raw = [f"a\n {WIDE}\nb\nc\n\n\n", "same\n\nsame", " \n", None]
    assert apply(text.split_paragraphs("v"), raw) == [
        ["a", "b\nc"],
        ["same", "same"],
        [],
        [],
    ]


def test_content_id_treats_null_as_empty_string(spark):
    df = make_df(spark, "a string, b int, c string", [("p", None, "t")])
    actual, expected = df.select(
        text.content_id("a", "b", "c"), F.md5(F.lit("p||||t"))
    ).first()
    assert actual == expected


def test_parse_body_requires_single_valid_json_value(spark, apply):
    bodies = [
        ' {"a": 1}\n',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1}, 2',
        "{'a': 1}",
        '{"a": 1',
        '{"A": 1}',
        "",
        None,
    ]
    assert apply(get_body_field(parse_body(spark, "v"), "a", "int"), bodies) == [
        1,
        *[None] * 8,
    ]


def test_valid_vectors_must_be_finite_and_nonzero(apply):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    results = apply(
        vectors.is_valid_vector("v", 2), [[0.0, -2.0], *invalid_vectors], "array<float>"
    )
    assert results == [True, *[False] * len(invalid_vectors)]


def test_unit_vectors_have_length_one(apply):
    assert apply(vectors.unit_vector("v"), [[3.0, -4.0]], "array<float>") == [
        [0.6, -0.8]
    ]


def test_random_samples_follow_expected_distributions(spark):
    u = draws.uniform(1, "u", "id")
    v = draws.uniform(1, "v", "id")
    die_roll = draws.uniform_to_int(u, F.lit(1), F.lit(6))
    samples = (
        spark.range(50_000)
        .select(u, v, draws.normal(1, "z", "id"), die_roll)
        .toDF("u", "v", "z", "die")
        .toPandas()
    )
    assert samples.u.between(0, 1, inclusive="left").all()
    assert_mean_near(samples.u, 0.5, math.sqrt(1 / 12))
    assert_mean_near((samples.u - 0.5) * (samples.v - 0.5), 0, 1 / 12)
    assert_mean_near(samples.z, 0, 1)
    assert_mean_near(samples.z**2, 1, math.sqrt(2))
    assert set(samples.die) == {1, 2, 3, 4, 5, 6}


def test_random_samples_depend_on_seed_not_partitioning(spark):
    def generate_samples(num_partitions, seed):
        return (
            spark.range(100)
            .repartition(num_partitions)
            .withColumn("u", draws.uniform(seed, "u", "id"))
        )

    assert_same_rows(generate_samples(1, 42), generate_samples(7, 42))
    assert generate_samples(1, 42).intersect(generate_samples(1, 43)).isEmpty()

"""Edge-case tests for column expressions."""

import hashlib
import math
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rillway.functions import aggregates, json, numbers, regex, text, times
from rillway.functions.privacy import TokenCipher
from rillway.functions.vectors import is_valid_vector
from tests.comparing import assert_rows_equal, collect_rows, utc
from tests.sessions import table


def test_timestamps_round_down_before_and_after_epoch(spark):
    df = table(spark, "time timestamp", [(utc(-0.5),), (utc(3600),), (None,)])
    result = df.select(
        times.floor_time("time", times.HOUR, 15 * times.MINUTE), times.utc_date("time")
    )
    assert_rows_equal(
        result,
        [(utc(-2700), date(1969, 12, 31)), (utc(900), date(1970, 1, 1)), (None, None)],
    )


def test_day_shift_is_24_hours_across_dst_transition(spark):
    df = table(spark, "wall timestamp_ntz", [(datetime(2024, 3, 10, 2, 30),)])
    assert_rows_equal(
        df.select(times.shift_time(times.ntz_to_utc("wall"), times.DAY)),
        [(utc(1710037800 + 86400),)],
    )


def test_nan_and_infinity_checks_propagate_null(spark):
    df = table(spark, "x double", [(1.0,), (math.nan,), (-math.inf,), (None,)])
    result = df.select(
        numbers.is_finite("x"), numbers.is_nan("x"), numbers.is_infinite("x")
    )
    assert collect_rows(result) == [
        (True, False, False),
        (False, True, False),
        (False, False, True),
        (None, None, None),
    ]


def test_rounded_mean_is_exact_and_rounds_halves_up(spark):
    max_long = 2**63 - 1
    df = table(
        spark,
        "k int, x long",
        [(1, 2), (1, 3), (2, -2), (2, -3), (3, max_long), (3, max_long - 2)],
    )
    assert_rows_equal(
        df.groupBy("k").agg(numbers.rounded_mean("x")),
        [(1, 3), (2, -2), (3, max_long - 1)],
    )


def test_exceeds_mean_is_false_at_exact_threshold(spark):
    df = table(
        spark,
        "x long, total long, n long",
        [(4, 10, 3), (5, 10, 3), (-4, -10, 3), (-3, -10, 3)],
    )
    assert collect_rows(df.select(numbers.exceeds_mean("x", "total", "n", 1.2))) == [
        (False,),
        (True,),
        (False,),
        (True,),
    ]


def test_parse_json_object_accepts_only_single_complete_object(spark):
    # Synthetic test data: every invalid line is deliberately malformed or not a JSON object.
    valid_lines = ['{"a":1}', ' {"b":[{}]}\n', '{"a":1,"a":2}', "{}", '{"_seal":"x"}']
    invalid_lines = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    invalid_lines += [
        '{"a":1,}',
        '{"a":1',
        '[{"a":1}]',
        "null",
        "5",
        '"a"',
        "",
        None,
        '{"a":1,"b":"\t"}',
    ]
    df = table(spark, "line string", [(line,) for line in valid_lines + invalid_lines])
    parsed_df = df.select("line", json.parse_json_object("line", ["a"]).alias("body"))
    assert_rows_equal(
        parsed_df.select("line", F.isnotnull("body")),
        [(line, line in valid_lines) for line in valid_lines + invalid_lines],
    )


def test_json_field_accessors_do_not_coerce_types(spark):
    expected = {
        "7": (True, None, 7.0, 7),
        "7.0": (True, None, 7.0, None),
        "7e0": (True, None, 7.0, None),
        "2147483648": (True, None, 2147483648.0, None),
        '"7"': (True, "7", None, None),
        '"\\u00fc"': (True, "ü", None, None),
        "true": (True, None, None, None),
        '["7"]': (True, None, None, None),
        "null": (False, None, None, None),
    }
    df = table(
        spark,
        "value string, line string",
        [(value, f'{{"a":{value},"A":1}}') for value in expected],
    )
    accessors = (json.is_present, json.json_string, json.json_number, json.json_int)
    result = df.withColumn("body", json.parse_json_object("line", ["a"])).select(
        "value", *[accessor("body.a") for accessor in accessors]
    )
    assert_rows_equal(
        result, [(value, *typed_values) for value, typed_values in expected.items()]
    )


def test_regex_functions(spark):
    df = table(spark, "s string", [("a1/b22//",), ("ab\n",), (None,)])
    result = df.select(
        regex.matches("s", "[a-z0-9/]+"),
        regex.extract_fullmatch_group("s", "(a)(x)?.*", 2),
        regex.find("s", "[0-9]+"),
        regex.replace_first("s", "[0-9]+", "$1"),
        regex.split("s", "/"),
    )
    assert collect_rows(result) == [
        (True, "", "1", "a$1/b22//", ["a1", "b22"]),
        (False, None, None, "ab\n", ["ab\n"]),
        (None, None, None, None, None),
    ]


def test_words_extracts_unicode_letter_sequences(spark):
    words_df = table(spark, "s string", [("𝒜ß, x_1",), (None,)]).select(
        text.words("s").alias("word")
    )
    assert_rows_equal(words_df, [("𝒜ß",), ("x",)])


def test_aggregates_handle_nulls_and_empty_input(spark):
    df = table(spark, "n int, s string", [(2, "b"), (4, None), (1, "c"), (3, "")])
    agg_exprs = [
        aggregates.array_agg("s", "n"),
        aggregates.string_agg("s"),
        aggregates.latest("s", "n"),
    ]
    expected_checksum = (
        sum(int(hashlib.md5(s).hexdigest()[:15], 16) for s in (b"b", b"c", b"")) % 2**60
    )
    assert collect_rows(df.agg(*agg_exprs, aggregates.checksum("s"))) == [
        (["c", "b", "", None], "b,c", None, expected_checksum)
    ]
    assert collect_rows(df.limit(0).agg(*agg_exprs, aggregates.checksum("s"))) == [
        (None, "", None, 0)
    ]


def test_is_valid_vector_filters_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = table(
        spark,
        "v array<float>",
        [(vector,) for vector in [[0.0, -1.0], *invalid_vectors]],
    )
    assert_rows_equal(df.filter(is_valid_vector("v", 2)), [([0.0, -1.0],)])


def test_tokens_are_deterministic_distinct_and_require_secret_to_restore(spark):
    # Dummy secrets for testing.
    cipher, same_secret_cipher, other_secret_cipher = (
        TokenCipher(spark, secret) for secret in ("first", "first", "second")
    )
    values = ["a", "A", "a ", "", "ü📦"]
    df = table(spark, "value string", [(value,) for value in [*values, "a", None]])
    tokens_df = df.select("value", cipher.tokenize("value", "f").alias("token"))
    tokens_by_value = dict(collect_rows(tokens_df))
    assert tokens_by_value.pop(None) is None
    assert len(set(tokens_by_value.values())) == len(values) and all(
        tokens_by_value.values()
    )
    assert_rows_equal(
        df.select("value", same_secret_cipher.tokenize("value", "f")),
        collect_rows(tokens_df),
    )
    assert_rows_equal(
        tokens_df.select(same_secret_cipher.restore("token", "f")), collect_rows(df)
    )
    for invalid_restore_expr in (
        other_secret_cipher.restore("token", "f"),
        cipher.restore("token", "another field"),
    ):
        with pytest.raises(PySparkException):
            tokens_df.select(invalid_restore_expr).collect()

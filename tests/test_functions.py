"""Unit tests for the column expressions."""

import json
from datetime import datetime
from decimal import ROUND_HALF_DOWN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, from_json, lit, split

from platepick.functions import checkins, json_values
from platepick.functions.arrays import count_terms
from platepick.functions.metrics import accuracy, rmse
from platepick.functions.places import city_key, has_category, name_key
from platepick.functions.posts import extract_post_body, post_tag, raw_tokens
from platepick.functions.splits import TRAIN_VALIDATION_TEST, hash_split
from platepick.functions.stars import polarity, star_label
from platepick.functions.text import clean_text, tokens, words
from tests.support import assert_binomial_count, reference_tokenize, create_dataframe
from tests.town import STOP_WORDS

NOISE_CHARS = ["", *'{}[]",:\\ \t0x']


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper that checks a column expression against a dict of input strings to expected values."""

    def assert_expression_results(build_expr, expected: dict) -> None:
        input_df = create_dataframe(
            spark, "value string", [(value,) for value in expected]
        )
        assert (
            dict(input_df.select("value", build_expr(col("value"))).collect())
            == expected
        )

    return assert_expression_results


def test_star_label_rounds_half_down(check):
    stars = [Decimal(hundredths) / 100 for hundredths in range(1001)]
    expected = {str(value): int(value.quantize(1, ROUND_HALF_DOWN)) for value in stars}
    check(lambda text: star_label(text.cast("decimal(4,2)")), expected | {None: None})


def test_polarity_threshold_is_three_stars(check):
    check(
        lambda text: polarity(text.cast("decimal(3,1)")),
        {"2.9": "bad", "3.0": "good", None: None},
    )


def test_clean_text_replaces_each_non_letter_with_one_space(check):
    expected = {
        "It's 5 star!!": "  star  ",
        "a🍜é\N{KELVIN SIGN}b": "  b",
        "THE": "",
        None: None,
    }
    check(lambda text: clean_text(text, STOP_WORDS), expected)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(st.sampled_from("aAsxé🍜1 '\n")) | st.text(), min_size=60))
def test_tokens_and_words_match_reference_tokenizer(check, texts):
    expected = {
        text: list(reference_tokenize(text or "", STOP_WORDS))
        for text in [*texts, None]
    }
    check(lambda text: tokens(text, STOP_WORDS), expected)
    check(
        lambda text: words(text, STOP_WORDS),
        {
            text: list(filter(None, text_tokens))
            for text, text_tokens in expected.items()
        },
    )


def test_terms_are_counted_per_row(check):
    expected = {"b a b  b": [("", 1), ("a", 1), ("b", 3)], None: None}
    check(lambda text: count_terms(split(text, " "), "term"), expected)


def test_has_category_matches_case_sensitive_substring(check):
    check(
        has_category,
        {
            "Bars,Pop-Up Restaurants": True,
            "restaurants": False,
            "Restaurant": False,
            None: None,
        },
    )


def test_city_and_name_keys_are_normalized(check):
    check(
        city_key,
        {
            " Kings  Town": "kingstown",
            "SÃO\tJOSÉ/2": "são\tjosé/2",
            "  ": None,
            None: None,
        },
    )
    check(name_key, {"Zoë's Café #1": "zoscaf1", "金龙": None, None: None})


def test_post_parsing_extracts_first_tag_and_body(check):
    check(
        post_tag,
        {
            "nice # Blue Cafe\t#fun": "Blue Cafe",
            "a##b": "",
            "end#": "",
            "no tag": None,
            None: None,
        },
    )
    expected = {"THE so  Good! #x": ["so", "", "Good!", ""], "#x": [""], "no tag": None}
    check(lambda line: raw_tokens(extract_post_body(line), STOP_WORDS), expected)


def test_checkins_are_summed_per_weekday(check):
    null_totals = [None] * 7
    expected = {
        "{u'9-5': 1, '10-5': 2, u'7-0': 0}": [0, None, None, None, None, 3, None],
        "{'24-1': 2, '1-7': 1, '3-2': None, '1-1': 1234567890": null_totals,
        None: null_totals,
    }
    check(checkins.weekday_totals, expected)


def test_map_status_validates_long_maps_in_full(check):
    long_map = "{" + ", ".join(["u'1-1': 1"] * 20_000)
    expected = {
        long_map + "}": "intact",
        long_map: "damaged",
        "{}": "intact",
        "{}\n": "damaged",
        None: "missing",
    }
    check(checkins.map_status, expected)


def test_parse_object_requires_exactly_one_json_object(check):
    # These lines are intentionally malformed.
    malformed_lines = [
        '{"a": 1',
        '{"a": 1} x',
        "{} {}",
        "{},{}",
        "{},1]",
        "{'a': 1}",
        '{"a": NaN}',
        "[{}]",
        "null",
        '"{}"',
        "",
    ]
    expected = {' {"a": 1} ': {"a": 1}, '{"a": 1, "a": 2}': {"a": 2}} | dict.fromkeys(
        [*malformed_lines, None]
    )
    check(lambda line: json_values.parse_object(line, "map<string,int>"), expected)


def test_json_validation_matches_python_on_mutated_lines(check):
    # Intentionally corrupt a synthetic line at every position.
    line = json.dumps(
        {
            "read": "caf\xe9\n",
            "skipped": [-1.5e30, {"deep": "a\tb"}, None],
            "also": {"x": [True, 10]},
        }
    )
    mutated_lines = {
        line[:pos] + noise + line[pos + skip :]
        for pos in range(len(line))
        for skip in (0, 1)
        for noise in NOISE_CHARS
    }

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    expected = {text: is_json_object(text) for text in mutated_lines}
    for schema in (
        "struct<_mark: string, read: string, also: string>",
        "map<string,variant>",
    ):
        check(lambda text: json_values.parse_object(text, schema).isNotNull(), expected)


@pytest.mark.parametrize(
    ("convert", "expected"),
    [
        (
            json_values.as_key,
            {
                '"7"': "7",
                '"{}"': "{}",
                **dict.fromkeys(["7", "1e999", "true", "{}", '""', "null"]),
            },
        ),
        (
            json_values.as_text,
            {'"味亭"': "味亭", '"[sic]"': "[sic]", "7": "7", "[7]": None},
        ),
        (
            json_values.as_int,
            {
                "2.9": 2,
                "-2.9": -2,
                '"12"': 12,
                "1e2": 100,
                "3000000000": None,
                "true": None,
            },
        ),
        (
            json_values.as_decimal,
            {
                "4.25": Decimal("4.3"),
                '"2.95"': Decimal("3.0"),
                "100": None,
                '"NaN"': None,
            },
        ),
        (
            json_values.as_plain_number,
            {
                "43": "43.0",
                '"-080.50"': "-80.5",
                "1e-5": "0.00001",
                "1.5e9": "1500000000.0",
                '"n/a"': None,
            },
        ),
        (
            json_values.as_day,
            {
                '"2024-02-29"': datetime(2024, 2, 29),
                '"2025-02-29"': None,
                '"2025-1-5"': None,
            },
        ),
        (
            json_values.as_month,
            {'"2015-08"': datetime(2015, 8, 1), '"2015-08-01"': None},
        ),
        (
            json_values.as_joined_strings,
            {'["é", null, 1, "2", ["c"]]': "é,2", "[]": "", '"a"': None, '"[]"': None},
        ),
        (
            json_values.as_printed_checkins,
            {'{"9-5": 2.0, "09-5": 1, "1-1": -1}': "{'9-5': 2}", "[]": None},
        ),
    ],
)
def test_json_values_convert_or_become_null(check, convert, expected):
    def parse_and_convert(value):
        line = concat(lit('{"field": '), value, lit("}"))
        return convert(
            json_values.JsonValue.of(line, from_json(line, "field string"), "field")
        )

    check(parse_and_convert, expected)


def test_split_does_not_depend_on_other_rows_or_partitions(spark):
    def collect_splits(df) -> dict:
        return dict(
            df.select("id", hash_split(["id"], TRAIN_VALIDATION_TEST)).collect()
        )

    split_by_id = collect_splits(spark.range(20_000))
    assert (
        collect_splits(spark.range(500).repartition(7)).items() <= split_by_id.items()
    )
    for name, percent in TRAIN_VALIDATION_TEST.items():
        assert_binomial_count(
            list(split_by_id.values()).count(name), len(split_by_id), percent / 100
        )


def test_metrics_ignore_null_predictions(spark):
    predictions_df = create_dataframe(
        spark, "actual int, predicted int", [(1, 1), (1, 3), (5, None)]
    )
    metrics = [rmse("actual", "predicted"), accuracy("actual", "predicted")]
    assert predictions_df.agg(*metrics).first() == (2**0.5, 0.5)
    assert predictions_df.limit(0).agg(*metrics).first() == (None, None)

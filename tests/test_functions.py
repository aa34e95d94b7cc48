"""Tests for column expressions: tokens, ingredient names, recipe cards, answers, weeks and JSON."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockpot.functions import answers, cards, json_text, names, periods, text
from stockpot.functions.fingerprints import fingerprint
from stockpot.search.postings import count_terms
from tests import brute_force
from tests.support import assert_same_rows, make_timestamp, create_df, collect_as_dicts

EDGE_CASE_TEXT_STRATEGY = st.text(
    "aB7_'’.,- \t\n\x1c\x85\xa0\u3000\u200bé\u0301İß½🍋", max_size=12
)
JSON_VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('a "\\[]{},:é', max_size=5),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text('k "', max_size=2), children),
    max_leaves=6,
)
FEW_EXAMPLES_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def apply_column_function(spark, column_fn, values, data_type="string") -> list:
    df = create_df(spark, list(enumerate(values)), f"n int, value {data_type}")
    results = collect_as_dicts(
        df.select("n", column_fn(F.col("value")).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["n"])]


@FEW_EXAMPLES_SETTINGS
@given(st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY, min_size=60))
def test_tokens_match_python_reference(spark, texts):
    assert apply_column_function(spark, text.tokens, texts) == [
        brute_force.words(value) for value in texts
    ]


@FEW_EXAMPLES_SETTINGS
@given(
    st.lists(
        st.none() | st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY, max_size=4),
        min_size=30,
    )
)
def test_name_sets_match_python_reference(spark, name_lists):
    actual = apply_column_function(spark, names.name_set, name_lists, "array<string>")
    assert actual == [sorted(brute_force.names(items)) for items in name_lists]


def test_count_terms_does_not_truncate_long_text(spark):
    long_token = ".".join("a" * 50_000)
    df = create_df(spark, [("egg " * 100_000 + long_token,)], "body string")
    term_counts_df = count_terms(df, [], {"body": F.col("body")}).select(
        "term", "tf", "dl"
    )
    assert_same_rows(
        term_counts_df, [("egg", 100_000, 100_001), (long_token, 1, 100_001)]
    )


def test_grocery_items_preserve_empty_strings_and_duplicates(spark):
    actual = apply_column_function(
        spark, names.grocery_items, [", Egg\t,Egg,", "", None, "a，b"]
    )
    assert actual == [["", "Egg", "Egg", ""], [""], None, ["a，b"]]


def test_pantry_compares_whole_names(spark):
    cases = [
        ([" Egg", "MILK\t", "egg"], ["egg", "flour", "milk"], 2, ["flour"]),
        (["eggs", "oil"], ["olive oil", "Egg"], 0, ["egg", "olive oil"]),
        ([""], [" ", "egg"], 1, ["egg"]),
        (["egg"], None, 0, []),
        (None, ["egg", None], 0, ["egg"]),
    ]
    pairs_df = create_df(spark, cases, "have array<string>, need array<string>")
    normalized_cols = names.normalize("have"), names.normalize("need")
    result_df = pairs_df.select(
        "*",
        names.matched_count(*normalized_cols),
        names.missing_names(*normalized_cols),
    )
    assert_same_rows(result_df, cases)


def test_cards_render_nulls_as_none_and_omit_empty_missing_ingredients(spark):
    rows = [
        ("Pie", ["it's", None], None, ["a", "b"]),
        (None, [], "100%s", []),
        ("", None, "", []),
    ]
    schema = "title string, ingredients array<string>, instructions string, missing array<string>"
    assert_same_rows(
        create_df(spark, rows, schema).select(cards.recipe_card(F.col("missing"))),
        [
            (
                "Pie\nIngredients: ['it's', None]\nInstructions: None\nMissing ingredients: a, b",
            ),
            ("None\nIngredients: []\nInstructions: 100%s",),
            ("\nIngredients: None\nInstructions: ",),
        ],
    )


def test_command_requires_leading_slash_and_name(spark):
    # Synthetic chat messages.
    texts = ["/START now", "/cancel@bot", "/started", " /start", "/", "/é", "", None]
    expected_kinds = [
        "start",
        "cancel",
        "command",
        "text",
        "text",
        "text",
        "text",
        "non_text",
    ]
    assert apply_column_function(spark, answers.message_kind, texts) == expected_kinds


def test_minutes_limit_accepts_up_to_four_ascii_digits(spark):
    user_inputs = [" 30\n", "0007", "12345", "３０", "20 min", "", None]
    actual = apply_column_function(spark, answers.minutes_limit, user_inputs)
    assert actual == [30, 7, None, None, None, None, None]


def test_weeks_start_on_sunday_midnight_utc(spark):
    before_epoch = dt.datetime(
        1969, 12, 27, 23, 59, 59, 500_000, tzinfo=dt.timezone.utc
    )
    timestamps = [
        make_timestamp(-0.001),
        make_timestamp(0),
        make_timestamp(-1, days=7),
        before_epoch,
    ]
    actual = apply_column_function(spark, periods.week_start, timestamps, "timestamp")
    assert list(map(str, actual)) == [
        "2025-02-23",
        "2025-03-02",
        "2025-03-02",
        "1969-12-21",
    ]


def test_fingerprints_distinguish_nulls_empty_values_and_position(spark):
    rows = [
        (None, None),
        ("", None),
        (None, []),
        (None, [None]),
        (None, [""]),
        ("[]", None),
    ]
    df = create_df(spark, rows, "a string, b array<string>")
    assert df.select(fingerprint("a", "b")).distinct().count() == len(rows)


@FEW_EXAMPLES_SETTINGS
@given(st.lists(JSON_VALUE_STRATEGY, min_size=15, max_size=20))
def test_json_extraction_preserves_values_and_types(spark, values):
    (elements,) = apply_column_function(
        spark,
        lambda col: json_text.get_json_array(col, "x"),
        [json.dumps({"x": values})],
    )
    assert [json.loads(element) for element in elements] == values
    for value, members in zip(
        values, apply_column_function(spark, json_text.members, elements)
    ):
        parsed = (
            members
            if members is None
            else {member["key"]: json.loads(member["value"]) for member in members}
        )
        assert parsed == (value if isinstance(value, dict) else None)


def test_duplicate_json_key_keeps_last_value(spark):
    assert apply_column_function(spark, json_text.members, ['{"a":1,"a":"x"}']) == [
        [{"key": "a", "value": '"x"'}]
    ]


def test_is_one_object_rejects_surrounding_content(spark):
    texts = [
        " {} \n",
        "{} x",
        "{},{}",
        "{}]",
        "{},{}]",
        "[{}]",
        "{'a':1}",
        "3",
        "",
        None,
    ]
    assert (
        apply_column_function(spark, json_text.is_one_object, texts)
        == [True] + [False] * 9
    )


def test_is_one_object_does_not_confuse_keys_with_end_sentinel(spark):
    texts = [
        '{"end":true,"end of text":true}',
        '{"end":{"end":[]}}',
        '{},{"end":"1"}]',
        "null",
    ]
    assert apply_column_function(spark, json_text.is_one_object, texts) == [
        True,
        True,
        False,
        False,
    ]


def test_json_extraction_preserves_numeric_precision(spark):
    body = (
        '{"x":[12345678901234567.89,{"a":1e400,"b":[-1E-400,0.10000000000000000001,7],'
        '"1e5":"2e5 \\" 3e5 \\\\","c":"%s"},"4e5"]}' % ("long " * 50_000)
    )
    (elements,) = apply_column_function(
        spark, lambda col: json_text.get_json_array(col, "x"), [body]
    )
    decode_exact = json.JSONDecoder(parse_float=Decimal).decode
    assert list(map(decode_exact, elements)) == decode_exact(body)["x"]
    ((large_number_member, *_),) = apply_column_function(
        spark, json_text.members, [elements[1]]
    )
    assert apply_column_function(
        spark, json_text.json_type, [large_number_member["value"]]
    ) == ["number"]

"""Tests for physical plan and session properties that matter on a cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from stockpot.chat.dialogs import build_dialogs
from stockpot.pantry.baskets import BasketIndex
from stockpot.plans import audit, chat, ingest, pantry
from stockpot.scratch import get_checkpoint_root, materialize_table, short_lived_tables
from stockpot.search.postings import postings
from stockpot.sources import files


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_message_parse_pushes_down_filter_and_parses_json_once(provided, capsys):
    plan = get_query_plan(ingest.message_parse(provided.spark, provided.folder), capsys)
    assert "EqualTo(topic,recipes)" in plan and "msg_key" not in plan
    assert plan.count("from_json(StructField(id,IntegerType") == 1


def test_postings_need_no_shuffle(provided, capsys):
    assert "Exchange" not in get_query_plan(postings(provided.documents), capsys)


@pytest.mark.parametrize(
    "query, unread",
    [
        (pantry.pantry_overlap, "instructions"),
        (pantry.ingredient_supply_demand, "instructions"),
        (audit.catalog_count, "doc_key"),
        (chat.active_users_approx, "text"),
    ],
)
def test_reports_run_in_jvm_and_prune_unused_columns(provided, capsys, query, unread):
    plan = get_query_plan(query(provided.spark, provided.folder), capsys)
    for forbidden in (
        f"{unread}:",
        "Python",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    ):
        assert forbidden not in plan


def test_chat_text_is_not_passed_to_python_udf(provided, capsys):
    plan = get_query_plan(build_dialogs(provided.chat), capsys)
    (udf_args,) = re.findall(r"label\(([^)]*)\)", plan)
    assert "text" not in udf_args and "MapInArrow" not in plan


def test_basket_recipe_pairs_are_partially_aggregated_before_shuffle(spark, capsys):
    ids_df = spark.range(300)
    baskets = ids_df.selectExpr("id AS basket", "array('salt', string(id)) AS names")
    recipes = ids_df.selectExpr("id", "array('salt', 'saffron') AS names")
    counts = (
        BasketIndex.of(baskets)
        .lacking_one(recipes, ["id"])
        .groupBy("basket", "lacking")
        .count()
    )
    assert {tuple(row[1:]) for row in counts.collect()} == {("saffron", 300)}
    downstream_plan = get_query_plan(counts, capsys).partition("FlatMapGroupsInArrow")[
        0
    ]
    assert downstream_plan.rindex("HashAggregate") > downstream_plan.rindex("Exchange")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_cleanup_removes_only_tables_created_inside_context(spark):
    outer_df = materialize_table(spark.range(1))
    with short_lived_tables(spark):
        temp_file = materialize_table(outer_df).inputFiles()[0]
    assert outer_df.count() == 1 and not files.exists(spark, temp_file)

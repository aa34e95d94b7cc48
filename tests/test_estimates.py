"""Tests that sketch-based reports stay within their documented error bounds."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import array, floor, rand

from stockpot.pantry.checks import find_frequent_groceries
from stockpot.plans import audit, chat, pantry
from tests import brute_force
from tests.support import collect_as_dicts, to_sorted_rows


def assert_frequent_item_estimates(estimates_df, exact_counts: Counter) -> None:
    total = exact_counts.total()
    rows = to_sorted_rows(estimates_df)
    frequent_items = {
        name for name, count in exact_counts.items() if count >= 0.003 * total
    }
    assert frequent_items <= {name for name, _, _ in rows}
    for name, estimate, reported_total in rows:
        assert reported_total == total and exact_counts[name] >= 0.0025 * total
        assert abs(estimate - exact_counts[name]) <= 0.0005 * total


def test_frequent_groceries_with_edge_case_lists(odd):
    exact_counts = Counter(
        name
        for row in collect_as_dicts(odd.checks)
        for name in brute_force.names(row["have"])
    )
    assert_frequent_item_estimates(
        pantry.frequent_groceries_approx(odd.spark, odd.folder), exact_counts
    )


def test_frequent_groceries_when_cardinality_exceeds_sketch_capacity(spark):
    name_col = floor(F.pow(1e7, rand(seed=5))).cast("string")
    checks_df = spark.range(300_000, numPartitions=3).select(
        array(name_col).alias("have")
    )
    assert_frequent_item_estimates(
        find_frequent_groceries(checks_df),
        Counter(row["have"][0] for row in collect_as_dicts(checks_df)),
    )


def test_message_size_percentiles_are_within_rank_error(tables):
    sizes_by_week = defaultdict(list)
    for row in collect_as_dicts(
        tables.topic.read().distinct().where("msg_value IS NOT NULL")
    ):
        day = row["msg_ts"].date()
        sizes_by_week[day - dt.timedelta(days=day.isoweekday() % 7)].append(
            len(row["msg_value"])
        )
    actual = to_sorted_rows(audit.message_sizes_approx(tables.spark, tables.folder))
    assert [row[:3] for row in actual] == sorted(
        (week_start, len(sizes), max(sizes))
        for week_start, sizes in sizes_by_week.items()
    )
    for week, count, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                estimate in sorted(sizes_by_week[week])[max(0, min_rank - 1) : max_rank]
            )


def test_active_user_counts_are_exact_at_low_cardinality(odd):
    visits = {
        (row["ts"].date(), row["user_id"])
        for row in collect_as_dicts(odd.chat)
        if row["user_id"]
    }
    expected = [
        (
            day,
            *(
                len(
                    {
                        user_id
                        for visit_day, user_id in visits
                        if 0 <= (day - visit_day).days < window_days
                    }
                )
                for window_days in (1, 7, 28)
            ),
        )
        for day in sorted({day for day, _ in visits})
    ]
    assert to_sorted_rows(chat.active_users_approx(odd.spark, odd.folder)) == expected

"""Treat past requests as standing queries and alert on new recipes that their groceries cover."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stockpot.functions.fingerprints import fingerprint
from stockpot.functions.names import name_set
from stockpot.ingest.messages import valid_messages
from stockpot.operators.ordered import fold_later_events
from stockpot.operators.rows import join_skewed
from stockpot.pantry.baskets import BasketIndex, with_baskets
from stockpot.scratch import materialize
from stockpot.sources.batch_tables import UpsertTable
from stockpot.streaming.sinks import for_each_batch

_ARRIVAL_SCHEMA = (
    "struct<msg_ts: timestamp, msg_partition: int, msg_offset: bigint, id: int>"
)


@dataclass(frozen=True)
class StandingRequests:
    """Requests indexed once per stream. ``horizon`` is a timestamp just after the latest one."""

    requests: DataFrame
    stocks: BasketIndex
    horizon: Column

    @classmethod
    def of(cls, requests: DataFrame) -> StandingRequests:
        baskets_df = with_baskets(requests, "user_id", "requested_at")
        max_micros = baskets_df.agg(F.max(unix_micros("requested_at"))).first()[0] or 0
        return cls(
            baskets_df.drop("names"),
            BasketIndex.of(baskets_df),
            timestamp_micros(lit(max_micros + 1)),
        )


@dataclass(frozen=True)
class AlertStore:
    """Stores per-request alerts and the latest timestamp of each recipe version.

    This state gives exact recipe counts, even with duplicate and late messages, without storing
    request-recipe pairs.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return the matching recipe count and the earliest match for each alerted request."""
        return self._alerts.read().selectExpr(
            "request_id",
            "user_id",
            "recipes",
            "first.id AS first_id",
            "first.msg_ts AS first_at",
        )

    def add(
        self, arrivals_df: DataFrame, standing_requests: StandingRequests, batch: int
    ) -> None:
        """Upsert alerts for the requests whose baskets cover a recipe in ``arrivals_df``."""
        versions_df = self._with_earlier_versions(
            arrivals_df, standing_requests.horizon, batch
        )
        events_df = _build_basket_events(versions_df, standing_requests.stocks)
        if events_df.isEmpty():
            return
        deltas_df = fold_later_events(
            standing_requests.requests.join(events_df, "basket", "left_semi"),
            ("requested_at", "request_id"),
            events_df,
            "at",
            ["basket"],
            recipes=(F.sum, col("gain")),
            first=(F.min, col("arrival")),
        )
        deltas_df = materialize(deltas_df.where("first IS NOT NULL"))
        existing_df = self._alerts.read(
            before=batch, matching=deltas_df.select("request_id")
        )
        alerts_df = (
            deltas_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy("request_id", "user_id")
            .agg(F.sum("recipes").alias("recipes"), F.min("first").alias("first"))
        )
        self._alerts.upsert(alerts_df, batch)

    def _with_earlier_versions(
        self, arrivals_df: DataFrame, horizon: Column, batch: int
    ) -> DataFrame:
        """Upsert the incoming recipe versions and return them with those recipes' stored versions.

        Stored versions have a null ``arrival``. ``at`` is capped at ``horizon`` because later times
        are equivalent for every request. ``alone`` is true if the recipe has only one row.
        """
        capped_ts = least("arrival.msg_ts", horizon).alias("at")
        incoming_df = arrivals_df.groupBy("arrival.id", "names", capped_ts).agg(
            F.min("arrival").alias("arrival")
        )
        existing_df = self._versions.read(
            before=batch, matching=arrivals_df.select("arrival.id")
        )
        versions_df = materialize(
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
        )
        self._versions.upsert(
            versions_df.groupBy("id", "names").agg(F.max("at").alias("at")), batch
        )
        singleton_flags_df = versions_df.groupBy("id").agg(
            (count("*") == 1).alias("alone")
        )
        return join_skewed(versions_df, singleton_flags_df, "id").withColumn(
            "kind", fingerprint("names")
        )

    @property
    def _alerts(self) -> UpsertTable:
        schema = f"request_id bigint, user_id bigint, recipes bigint, first {_ARRIVAL_SCHEMA}"
        return UpsertTable(
            self.spark, f"{self.path}/alerts", schema, key=("request_id",)
        )

    @property
    def _versions(self) -> UpsertTable:
        schema = "id int, names array<string>, at timestamp"
        return UpsertTable(
            self.spark, f"{self.path}/versions", schema, key=("id", "names")
        )


def raise_alerts(
    messages: DataFrame, requests: DataFrame, store: AlertStore, checkpoint: str
) -> StreamingQuery:
    """Match each incoming recipe to the earlier ``requests`` that cover all its ingredients."""
    standing_requests = StandingRequests.of(requests)
    arrivals_df = valid_messages(messages).select(
        struct("msg_ts", "msg_partition", "msg_offset", "id").alias("arrival"),
        name_set("ingredients").alias("names"),
    )
    return for_each_batch(
        arrivals_df,
        checkpoint,
        lambda df, batch_id: store.add(df, standing_requests, batch_id),
    )


def _build_basket_events(
    versions_df: DataFrame, basket_index: BasketIndex
) -> DataFrame:
    """Build change events that apply to each ``basket``'s requests made before ``at``.

    ``gain`` is the recipe count delta and ``arrival`` is a candidate for the earliest match. A
    previously matched recipe is retracted at its old timestamp and counted at its new one.
    """
    recipe_id = when(~col("alone"), col("id")).alias("id")
    matches_df = materialize(
        basket_index.covering(versions_df, ["id", "kind", "at", "arrival", "alone"])
        .groupBy("basket", recipe_id, "at", isnull("arrival").alias("known"))
        .agg(count_if("alone").alias("gain"), F.min("arrival").alias("arrival"))
    )
    adjustments_df = (
        matches_df.where("id IS NOT NULL")
        .groupBy("basket", "id")
        .agg(
            F.max("at").alias("now"),
            F.max(when(col("known"), col("at"))).alias("before"),
        )
        .selectExpr("basket", "stack(2, now, 1L, before, -1L) AS (at, gain)")
        .where("at IS NOT NULL")
    )
    return matches_df.drop("id", "known").unionByName(
        adjustments_df, allowMissingColumns=True
    )

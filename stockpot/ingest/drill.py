"""Fault injection for testing ingest recovery from sink write failures."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from stockpot.ingest.job import Continuous, SinkFailure, run_ingest
from stockpot.sources.catalog import Catalog
from stockpot.sources.lake import Lake
from stockpot.streaming.replay import Replay, feed_micro_batches

log = logging.getLogger(__name__)

SINKS = ("lake", "catalog")

_INJECTED_ERROR_MESSAGE = "write refused for a recovery drill"


class _FailingLake(Lake):
    def write(self, recipes: DataFrame) -> None:
        raise OSError(_INJECTED_ERROR_MESSAGE)


class _FailingCatalog(Catalog):
    def append(self, documents: DataFrame) -> None:
        raise OSError(_INJECTED_ERROR_MESSAGE)


@contextmanager
def outage(sink: str, lake: Lake, catalog: Catalog) -> Iterator[tuple[Lake, Catalog]]:
    """Yield the lake and catalog with ``sink`` set to fail, and suppress the injected error."""
    stores_by_failing_sink = {
        "lake": (_FailingLake(lake.spark, lake.path), catalog),
        "catalog": (lake, _FailingCatalog(catalog.spark, catalog.path)),
    }
    try:
        yield stores_by_failing_sink[sink]
    except (SinkFailure, StreamingQueryException) as error:
        if str(SinkFailure({sink: OSError(_INJECTED_ERROR_MESSAGE)})) not in str(error):
            raise
        log.info(
            "ingest stopped because the %s sink failed, as the drill intends", sink
        )


def recover_stream(
    sink: str, replay: Replay, lake: Lake, catalog: Catalog, checkpoint: str
) -> None:
    """Fail the first write to ``sink``, then restart without the fault and finish the stream."""
    mode = Continuous(checkpoint)
    parts = range(replay.parts)
    with outage(sink, lake, catalog) as stores:
        feed_micro_batches(run_ingest(replay.topic(), *stores, mode), parts, replay)
    feed_micro_batches(run_ingest(replay.topic(), lake, catalog, mode), parts, replay)

"""Helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockpot.operators import bands, meetings, top_matches
from stockpot.plans import sql
from stockpot.plans.workspace import Workspace
from stockpot.sources.tables import SCHEMAS
from stockpot.streaming.replay import Replay, run_replay

BASE_TIMESTAMP = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)


def get_dataset_path(name: str) -> str:
    """Return the directory of a provided dataset, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_timestamp(seconds: float = 0, days: int = 0) -> dt.datetime:
    """Return a timestamp offset from ``BASE_TIMESTAMP``, a Sunday at midnight UTC."""
    return BASE_TIMESTAMP + dt.timedelta(days=days, seconds=seconds)


def make_message_row(
    offset: int,
    value: bytes | None,
    timestamp: dt.datetime = BASE_TIMESTAMP,
    partition: int = 0,
    topic: str = "recipes",
) -> tuple:
    """Build a row of the raw message log."""
    return (topic, partition, offset, timestamp, 0, None, value, None)


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a Spark DDL schema."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def collect_as_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def run_micro_batches(
    workspace: Workspace, schema: str, batches: list[list[tuple]], start_query
) -> None:
    """Start a streaming query and feed it each list of rows as one micro-batch."""
    replay = Replay(
        workspace.spark,
        workspace.path("replay"),
        schema,
        len(batches),
        sum(map(len, batches)),
    )
    Path(replay.folder, "inbox").mkdir(parents=True)
    for batch_index, rows in enumerate(batches):
        create_df(workspace.spark, rows, schema).write.parquet(
            f"{replay.folder}/waiting/part={batch_index}"
        )
    run_replay(lambda: start_query(replay.stream()), replay)


@contextmanager
def uncoalesced(spark: SparkSession):
    """Disable AQE coalescing so small inputs use all shuffle partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@contextmanager
def several_waves():
    """Force every top-match search to run in multiple passes."""
    limits = {
        "SINGLE_WAVE_PAIRS": 0,
        "SINGLE_WAVE_PAIRS_PER_ROW": 0,
        "BAND_WAVE_PAIRS_PER_ROW": 0,
    }
    term_counts = (2 * bands.LEFT_BAND_TERMS, 3 * bands.RIGHT_BAND_TERMS)
    with patch.multiple(top_matches, **limits), patch.object(
        bands, "term_counts"
    ) as mock_term_counts:
        mock_term_counts.return_value = term_counts
        yield


@contextmanager
def plans_for_huge_inputs():
    """Force the overlap join plans for very large inputs: tiling, longer paths and multiple passes."""
    limits = {
        "TILE_ROWS": 16,
        "PAIRS_PER_STEP": 1,
        "MIN_CROWDED_PAIRS": 0,
        "MAX_PATH_LENGTH": 3,
    }
    with patch.multiple(meetings, **limits), several_waves():
        yield


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the SQL file ``name`` in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(sql.load_statement(name)).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return a table's rows as sorted tuples, with nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    column_values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*column_values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order.

    Floats are compared with a small tolerance to allow for differences in summation order.
    """
    if isinstance(expected, list):
        expected_rows = sorted(map(tuple, expected), key=_sort_key)
    else:
        assert actual.schema.names == expected.schema.names
        expected_rows = to_sorted_rows(expected)
    actual_rows = to_sorted_rows(actual)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None else (1, value)

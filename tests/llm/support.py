"""Test data and helpers shared by the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockpot.llm import sql
from stockpot.llm.tables import SCHEMAS
from tests.support import create_arrow_table, create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ONE",
    "two words",
    "no\u00a0break\u3000and\x1cother\x85spaces\x00here",
    "İstanbul ΟΔΟΣ École école e\u0301 \u0301 🍋🍋",
    "a b c a b c\n\na b c\n \na b c\n \nx\r\nx",
    "#*$%&|<> 12 34.5 <|endoftext|>it's",
]


def prose(rng: random.Random, words: int, letters: str = "abcdefghijklmnop") -> str:
    """Generate a text with the given number of random words. Duplicate words are rare."""
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(4, 7))) for _ in range(words)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with a sequential ``doc_id`` starting at 0."""
    return create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add a constant column for each of the space-separated ``column_names``."""
    return df.withColumns({name: lit("extra") for name in column_names.split()})


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for ``query_name`` in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(sql.get_query_sql(query_name)).to_arrow_table()


def assert_runs_in_the_jvm(df: DataFrame, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "Cartesian")
        if keyword in plan
    ]

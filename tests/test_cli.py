"""End-to-end CLI tests, from raw API responses to search results."""

from __future__ import annotations

import pytest

from stockpot.cli import main
from tests.support import to_sorted_rows, run_reference_sql


def test_refresh_index_and_search(spark, odd, work, capsys):
    def run_cli(command: str) -> str:
        main(command.split(), spark)
        return capsys.readouterr().out

    catalog_arg = f"--catalog {work.catalog.path}"
    storage_args = f"--log {work.topic.path} --lake {work.lake.path} {catalog_arg}"
    valid_count = sum(
        row_count
        for (row_count,) in to_sorted_rows(
            run_reference_sql("weekly_refresh", odd.folder), "lake_rows"
        )
    )

    assert run_cli(f"setup-catalog {catalog_arg}") == "created\n"
    input_args = f"--responses {odd.path('api_responses')} --defaults {odd.path('default_recipes')}"
    run_cli(f"refresh {input_args} {storage_args}")
    assert run_cli(f"ingest {storage_args}") == f"{valid_count} valid recipes\n"
    assert run_cli(f"setup-catalog {catalog_arg} --table recipes") == "already exists\n"
    assert spark.table("recipes").count() == work.lake.read().count() == valid_count
    assert f" {valid_count}|" in run_cli(f"audit-catalog {catalog_arg}")

    index_arg = f"--index {work.path('index')}"
    run_cli(f"build-index {catalog_arg} {index_arg}")
    requests_arg = f"--requests {odd.path('search_requests')}"
    run_cli(
        f"search {requests_arg} {catalog_arg} {index_arg} --output {work.path('out')}"
    )
    assert spark.read.parquet(work.path("out")).count() == odd.requests.count()


def test_missing_catalog_exits_with_error(spark, work):
    with pytest.raises(SystemExit, match="no catalog"):
        main(["audit-catalog", "--catalog", work.path("absent")], spark)


def test_restore_reads_batch_files_and_skips_malformed_lines(spark, work, tmp_path):
    # Synthetic batch file with a deliberately malformed line.
    (tmp_path / "recipes_batch_7.json").write_text('{"id":1}\n{"id":2,"ti\n\n{"id":1}')
    for _ in range(2):
        main(
            ["restore", "--files", str(tmp_path), "--catalog", work.catalog.path], spark
        )
    assert to_sorted_rows(work.catalog.read(), "batch_id", "id") == [("7", 1), ("7", 1)]

"""Parse landed responses from the recipe API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, lit, posexplode, when

from stockpot.functions.json_text import get_json_int, is_one_object, get_json_array
from stockpot.operators.rows import add_column_once

FIRST_ERROR_STATUS = 400


def read_fetches(responses: DataFrame) -> DataFrame:
    """Replace each response body with a ``succeeded`` flag and a ``records`` array of JSON text.

    A fetch succeeds if it has a non-error HTTP status and its body is a JSON object with a
    non-empty ``recipes`` array. All other fetches, including malformed ones, yield no records.
    """
    is_valid = (col("http_status") < FIRST_ERROR_STATUS) & is_one_object("body")
    fetches = add_column_once(
        responses, "records", when(is_valid, get_json_array("body", "recipes"))
    )
    succeeded = coalesce(array_size("records") > 0, lit(False))
    return fetches.drop("body").withColumn("succeeded", succeeded)


def unnest_records(responses: DataFrame) -> DataFrame:
    """Explode records into rows of ``fetch_id``, ``fetched_at``, ``pos``, ``record`` and ``id``.

    Records keep all their keys and are not validated.
    """
    records = read_fetches(responses).select(
        "fetch_id", "fetched_at", posexplode("records").alias("pos", "record")
    )
    position = col("pos").cast("bigint")
    return records.withColumns({"pos": position, "id": get_json_int("record", "id")})

"""Model evaluation on held-out data."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """The mean of a metric over held-out ``cases``, for a model and for a naive baseline."""

    measure: str
    cases: int
    model: float | None
    baseline: float | None

    @classmethod
    def of(
        cls, metric_name: str, test_df: DataFrame, model: Column, baseline: Column
    ) -> Evaluation:
        """Average both expressions over ``test_df`` and log the result."""
        values = test_df.select(model.alias("model"), baseline.alias("baseline"))
        result = cls(
            metric_name, *values.agg(count("*"), avg("model"), avg("baseline")).first()
        )
        log.info("%s", result)
        return result

    def __str__(self) -> str:
        scores = f"{self.model}, baseline {self.baseline}"
        return f"{self.measure} on {self.cases} held-out cases: {scores}"

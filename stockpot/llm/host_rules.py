"""Quality rules that judge a document by itself and by the record of its host.

A host whose documents mostly break the rules is a poor source even where one slips through. Small
hosts give little evidence, so failure rates are shrunk towards a beta prior that is estimated from
all hosts. Everything here runs on built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, inline, lit

from stockpot.llm.priors import Beta, prior_strength, prior_mean
from stockpot.llm.text_signals import SIGNALS, text_signals
from stockpot.operators.rows import join_skewed
from stockpot.scratch import materialize_table


@dataclass(frozen=True)
class Rules:
    """The limits for a document, and the shrunk failure rate above which its host is rejected."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_lines_per_100_words: int = 3
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """For each rule, whether a row of text signals breaks it."""

        def exceeds(signal: str, per_100_words: int) -> Column:
            return 100 * col(signal) > per_100_words * col("n_words")

        return {
            "too_short": col("n_words") < self.min_words,
            "repetitive": exceeds("n_repeat_words", self.max_repeated_percent),
            "symbol_heavy": exceeds("n_symbols", self.max_symbols_per_100_words),
            "duplicate_lines": exceeds(
                "n_dup_lines", self.max_duplicate_lines_per_100_words
            ),
        }


def evaluate_documents(
    docs: DataFrame,
    rules: Rules = Rules(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Each row's ``doc_id``, text signals, ``host``, ``host_failure_rate`` and verdicts.

    ``base_failed`` marks a text that is too short or repetitive, as null and empty ones are.
    A document is ``kept`` unless it is ``base_failed`` or its host is rejected; one without a host
    is judged by its text alone. Repeated rows count repeatedly. Other columns are dropped, so texts
    are read once and never shuffled.
    """
    signals = docs.select(
        col(id_column).alias("doc_id"),
        col(host_column).alias("host"),
        inline(array(text_signals(col(text_column)))),
    )
    signals = materialize_table(signals, "signals")
    hosts = evaluate_hosts(signals, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    broken = rules.failures()
    base_failed = broken["too_short"] | broken["repetitive"]
    return join_skewed(signals, hosts, "host", "left").select(
        "doc_id",
        *SIGNALS,
        base_failed.alias("base_failed"),
        (~base_failed & ~coalesce("host_rejected", lit(False))).alias("kept"),
        "host",
        "host_failure_rate",
    )


def evaluate_hosts(signals: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """From rows with ``host`` and text signals, one row per host that is not null.

    Of its ``trials`` documents, ``failures`` break a rule, and a column per rule counts those that
    break it. ``host_failure_rate`` is the posterior mean, which decides ``host_rejected``.
    """
    broken = rules.failures()
    counts = signals.where("host IS NOT NULL").groupBy("host")
    hosts = counts.agg(
        count("*").alias("trials"),
        count_if(reduce(or_, broken.values())).alias("failures"),
        *(count_if(condition).alias(name) for name, condition in broken.items()),
    )
    hosts = materialize_table(hosts, "hosts")
    mean = lit(prior_mean(hosts))
    prior = Beta.around(mean, prior_strength(hosts, mean))
    rate = F.round(prior.after(col("failures"), col("trials")).mean, 6)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > rules.max_host_failure_rate}
    )

"""Linear models that predict meal type and preparation time from a recipe's text.

Editors label some documents and hold out a share of the labels. The held-out labels are used only
to evaluate each model against a naive baseline.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    count,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    mode,
    percentile_approx,
    regexp_extract_all,
    signum,
    size,
    struct,
    unwrap_udt,
    zeroifnull,
)

from stockpot.functions.answers import MEAL_TYPES
from stockpot.functions.text import field_text, tokens
from stockpot.models.columns import FeatureBlock, ActiveFeatures
from stockpot.models.evaluation import Evaluation
from stockpot.models.hashing import build_word_hasher
from stockpot.scratch import materialize

# Tokens in longer fields are less informative, so they are scaled down and thus penalised more.
FIELD_WEIGHTS = {"title": 1.0, "ingredients": 0.5, "instructions": 0.3}

# Ridge (L2) penalty. It is divided by the training row count, so it weakens with more labels.
_REGULARIZATION = 2.0

# Fallback prediction for every document when there are no training labels.
DEFAULT_MINUTES = 30.0

# Matches durations such as "25 minutes". The digit lookahead is cheaper than a word boundary check.
_STATED_MINUTES_PATTERN = r"(?i)(?=[0-9])\b([0-9]{1,4}) ?min(?:ute)?s?\b"
_NUMERIC_FEATURES = ("log_stated_minutes", "states_minutes", "log_ingredient_words")


def predict_meal_types(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``predicted`` meal type and its ``confidence`` for every ``doc_key``."""
    label = array_position(lit(list(MEAL_TYPES)), col("meal_type")) - 1
    train_df = _build_training_set(documents, _filter_meal_labels(labels), label)
    num_rows, min_label, max_label = _get_label_stats(train_df)
    if num_rows == 0 or min_label == max_label:
        # Predict the only class seen, or the first if there is none, with Laplace smoothing.
        class_index = lit(min_label or 0)
        confidence = lit((num_rows + 1) / (num_rows + len(MEAL_TYPES)))
        scored = documents
    else:
        estimator = LogisticRegression(family="multinomial", maxIter=60, tol=1e-5)
        scored = _fit_and_score(estimator, train_df, num_rows, documents)
        class_index = col("prediction")
        confidence = array_max(vector_to_array("probability"))
    predicted = get(lit(list(MEAL_TYPES)), class_index.cast("int"))
    return materialize(
        scored.select(
            "doc_key", predicted.alias("predicted"), confidence.alias("confidence")
        )
    )


def evaluate_meal_types(predictions: DataFrame, labels: DataFrame) -> Evaluation:
    """Compare held-out accuracy with a baseline that predicts the majority training class."""
    labelled = predictions.join(_filter_meal_labels(labels), "doc_key")
    baseline = (
        labelled.where("NOT held_out")
        .agg(mode("meal_type", deterministic=True))
        .scalar()
    )
    is_correct = [
        (col("meal_type") == pred).cast("int") for pred in (col("predicted"), baseline)
    ]
    return Evaluation.of("meal type accuracy", labelled.where("held_out"), *is_correct)


def predict_prep_times(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``predicted_minutes`` for every ``doc_key``, clipped to the training label range.

    The target is log-transformed so that a few extreme outliers cannot dominate the fit.
    """
    train_df = _build_training_set(
        documents, _filter_time_labels(labels), log("prep_minutes")
    )
    num_rows, min_label, max_label = _get_label_stats(train_df)
    if num_rows == 0:
        scored = documents
        minutes = lit(DEFAULT_MINUTES)
    elif min_label == max_label:
        scored = documents
        minutes = exp(lit(min_label))
    else:
        estimator = LinearRegression(solver="l-bfgs", maxIter=60, tol=1e-5)
        scored = _fit_and_score(estimator, train_df, num_rows, documents)
        minutes = exp(least(greatest("prediction", lit(min_label)), lit(max_label)))
    return materialize(scored.select("doc_key", minutes.alias("predicted_minutes")))


def evaluate_prep_times(predictions: DataFrame, labels: DataFrame) -> Evaluation:
    """Compare held-out mean absolute error with a baseline that predicts the training median."""
    labelled = predictions.join(_filter_time_labels(labels), "doc_key")
    baseline = (
        labelled.where("NOT held_out")
        .agg(percentile_approx("prep_minutes", 0.5))
        .scalar()
    )
    prediction_cols = (col("predicted_minutes"), baseline)
    errors = [F.abs(col("prep_minutes") - pred) for pred in prediction_cols]
    return Evaluation.of(
        "preparation time error in minutes", labelled.where("held_out"), *errors
    )


def _filter_meal_labels(labels: DataFrame) -> DataFrame:
    return labels.where(col("meal_type").isin(*MEAL_TYPES))


def _filter_time_labels(labels: DataFrame) -> DataFrame:
    return labels.where("prep_minutes > 0")


def _extract_features(documents: DataFrame) -> DataFrame:
    """Replace each text field with its distinct tokens and add the ``_NUMERIC_FEATURES``."""
    durations = regexp_extract_all(
        "instructions", lit(_STATED_MINUTES_PATTERN), 1
    ).cast("array<double>")
    minutes = zeroifnull(aggregate(durations, lit(0.0), lambda acc, x: acc + x))
    num_ingredient_tokens = size(tokens(field_text("ingredients")))
    numeric_cols = (log1p(minutes), signum(minutes), log1p(num_ingredient_tokens))
    token_cols = {
        field: array_distinct(tokens(field_text(field))) for field in FIELD_WEIGHTS
    }
    return documents.withColumns(
        token_cols | dict(zip(_NUMERIC_FEATURES, numeric_cols))
    )


def _build_training_set(
    documents: DataFrame, labels: DataFrame, label: Column
) -> DataFrame:
    train_labels = labels.where("NOT held_out").select(
        "doc_key", label.cast("double").alias("label")
    )
    # A deterministic row order makes training reproducible.
    labelled = (
        documents.join(train_labels, "doc_key")
        .repartition("doc_key")
        .sortWithinPartitions("doc_key")
    )
    return materialize(
        _extract_features(labelled).select("label", *FIELD_WEIGHTS, *_NUMERIC_FEATURES)
    )


def _get_label_stats(train_df: DataFrame) -> tuple[int, float | None, float | None]:
    return train_df.agg(count("*"), F.min("label"), F.max("label")).first()


def _fit_and_score(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    rows: int,
    documents: DataFrame,
) -> DataFrame:
    hashers = [
        build_word_hasher(train_df, field, f"{field}_counts") for field in FIELD_WEIGHTS
    ]
    hash_tokens = PipelineModel(hashers).transform
    blocks = _build_feature_blocks(hashers)
    hashed_df = materialize(hash_tokens(train_df).drop(*FIELD_WEIGHTS))
    active_features = ActiveFeatures.of(hashed_df, blocks)
    estimator.setParams(regParam=_REGULARIZATION / rows, standardization=False)
    model = estimator.fit(
        materialize(active_features.vectors(hashed_df, blocks, ["label"]))
    )
    return model.transform(
        active_features.vectors(
            hash_tokens(_extract_features(documents)), blocks, ["doc_key"]
        )
    )


def _build_feature_blocks(hashers: list[HashingTF]) -> list[FeatureBlock]:
    """Build the numeric feature block, followed by a weighted term count block per field."""
    offset = len(_NUMERIC_FEATURES)
    indices = lit(list(range(offset)))
    values = array(*_NUMERIC_FEATURES)
    blocks = [FeatureBlock(struct(indices.alias("indices"), values.alias("values")))]
    for hasher in hashers:
        counts = unwrap_udt(hasher.getOutputCol())
        weight = FIELD_WEIGHTS[hasher.getInputCol()]
        blocks.append(FeatureBlock(counts, offset, weight))
        offset += hasher.getNumFeatures()
    return blocks

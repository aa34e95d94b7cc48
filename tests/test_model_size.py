"""Test that estimators are fitted only on features that are active in the training data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import struct

from stockpot.models import text_models
from stockpot.models.columns import FeatureBlock, ActiveFeatures
from stockpot.models.styles import cluster_recipes
from stockpot.sources.tables import SCHEMAS
from tests.support import create_df, to_sorted_rows


def capture_fitted_models(monkeypatch, estimator_cls: type) -> list:
    models, original_fit = [], estimator_cls.fit

    def spy_fit(self, df):
        models.append(original_fit(self, df))
        return models[-1]

    monkeypatch.setattr(estimator_cls, "fit", spy_fit)
    return models


def create_labelled_documents(spark) -> tuple:
    """Return documents (eight labelled, one with unseen words, one without text) and labels."""
    dishes = [("oats", "breakfast", 5), ("stew", "dinner", 90)] * 3 + [
        ("soup", "lunch", 20)
    ] * 2
    documents = [
        (f"doc:{n}", n, word, [word], f"{word} {minutes}min")
        for n, (word, _, minutes) in enumerate(dishes)
    ]
    # "new" and "for" have no hash collisions with words in the training data.
    documents += [("doc:8", 8, "new stew", ["stew"], "stew for 90min"), ("doc:9", 9)]
    labels = [
        (f"doc:{n}", meal, minutes, False)
        for n, (_, meal, minutes) in enumerate(dishes)
    ]
    tables = {"recipe_docs": documents, "recipe_labels": labels}
    return tuple(create_df(spark, rows, SCHEMAS[name]) for name, rows in tables.items())


def test_meal_types_are_scored_with_dense_coefficients(spark, monkeypatch):
    models = capture_fitted_models(monkeypatch, LogisticRegression)
    predictions = to_sorted_rows(
        text_models.predict_meal_types(*create_labelled_documents(spark))
    )
    assert isinstance(models[0].coefficientMatrix, DenseMatrix)
    assert len(predictions) == 10 and predictions[8][1] == "dinner"


def test_prep_times_are_scored_with_dense_coefficients(spark, monkeypatch):
    models = capture_fitted_models(monkeypatch, LinearRegression)
    predictions = to_sorted_rows(
        text_models.predict_prep_times(*create_labelled_documents(spark))
    )
    assert isinstance(models[0].coefficients, DenseVector)
    assert (
        len(predictions) == 10
        and predictions[8][1] == predictions[1][1] > predictions[0][1]
    )


def test_prep_time_model_hashes_rows_once_without_per_token_lambdas(
    spark, monkeypatch, capsys
):
    hashed_cols = []
    original_transform = HashingTF.transform
    original_materialize = text_models.materialize

    def spy_transform(self, df):
        hashed_cols.append(self.getInputCol())
        return original_transform(self, df)

    def explain_and_materialize(df):
        df.explain("formatted")
        return original_materialize(df)

    monkeypatch.setattr(HashingTF, "transform", spy_transform)
    monkeypatch.setattr(text_models, "materialize", explain_and_materialize)
    assert (
        text_models.predict_prep_times(*create_labelled_documents(spark)).count() == 10
    )
    # Each field is hashed once for training and once for scoring.
    assert hashed_cols == 2 * list(text_models.FIELD_WEIGHTS)
    assert "transform(" not in capsys.readouterr().out


def test_feature_blocks_are_offset_weighted_and_pruned_to_active_features(spark):
    schema = "id int, indices array<int>, values array<double>"
    df = create_df(
        spark, [(0, [0, 2], [1.0, 4.0]), (1, [], []), (2, [2, 3], [6.0, 8.0])], schema
    )
    entries = struct("indices", "values")
    blocks = [FeatureBlock(entries), FeatureBlock(entries, start=4, weight=0.5)]
    active_features = ActiveFeatures.of(df.where("id = 0"), blocks)
    vectors = active_features.vectors(df.coalesce(1), blocks, ["id"]).collect()
    assert active_features.numbers.tolist() == [0, 2, 4, 6]
    actual = {id_: features.toArray().tolist() for id_, features in vectors}
    assert actual == {0: [1, 4, 0.5, 2], 1: [0, 0, 0, 0], 2: [0, 6, 0, 3]}


def test_centroid_dimension_is_bounded_by_vocabulary_size(spark, monkeypatch):
    models = capture_fitted_models(monkeypatch, KMeans)
    recipes = [(n, [f"name {n}", f"staple {n % 3}"]) for n in range(30)]
    assert (
        cluster_recipes(
            create_df(spark, recipes, "id int, names array<string>")
        ).count()
        == 30
    )
    assert len(models[0].clusterCenters()[0]) <= 33

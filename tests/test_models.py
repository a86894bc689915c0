"""Scoring, importance, persistence and metrics with a hand-checked model."""

import pytest
from pyspark.sql import functions as F

from gradewell.columns import FEATURES
from gradewell.ml.scoring import align_features, predict, predict_proba
from gradewell.ml.trees import TreeEnsemble
from gradewell.operators.cleaning import MissingColumnError
from gradewell.operators.metrics import accuracy_summary, classification_report, confusion_counts
from tests.fixed_model import case_rows, fixed_model


@pytest.mark.parametrize("vectorised", [False, True])
def test_fixed_model_predictions(spark, vectorised):
    out = predict(case_rows(spark), fixed_model(), vectorised=vectorised).collect()
    assert [r.prediction for r in out] == [r.expected for r in out]


def test_probabilities_sum_to_one_and_paths_agree(spark):
    rows = case_rows(spark)
    a = predict_proba(rows, fixed_model(), vectorised=False).collect()
    b = predict_proba(rows, fixed_model(), vectorised=True).collect()
    for x, y in zip(a, b):
        assert sum(x.probability) == pytest.approx(1.0)
        assert x.margins == pytest.approx(y.margins)
        assert x.prediction == y.prediction == x.expected


def test_model_round_trip(spark, tmp_dir):
    m = fixed_model()
    m.save(spark, tmp_dir + "/model")
    loaded = TreeEnsemble.load(spark, tmp_dir + "/model")
    assert loaded.features == m.features and loaded.params == m.params and loaded.num_class == 5
    a = sorted(tuple(r) for r in m.nodes_frame(spark).collect())
    b = sorted(tuple(r) for r in loaded.nodes_frame(spark).collect())
    assert a == b
    got = [r.prediction for r in predict(case_rows(spark), loaded).collect()]
    assert got == [r.expected for r in case_rows(spark).collect()]


def test_align_features_order_and_errors(spark):
    rows = case_rows(spark)
    shuffled = rows.select("expected", *reversed(FEATURES), F.lit("x").alias("extra"))
    a = [r.prediction for r in predict(rows, fixed_model()).collect()]
    b = [r.prediction for r in predict(shuffled, fixed_model()).collect()]
    assert a == b
    aligned = align_features(shuffled, fixed_model())
    assert aligned.columns == list(FEATURES)
    with pytest.raises(MissingColumnError, match="proteins_100g"):
        align_features(rows.drop("proteins_100g"), fixed_model())


def test_ratio_is_derived_when_absent(spark):
    rows = case_rows(spark).drop("fat_carb_ratio")
    out = align_features(rows, fixed_model())
    assert "fat_carb_ratio" in out.columns


def test_metrics_fixture(spark):
    df = spark.createDataFrame(list(zip([0, 0, 1, 1, 2], [0, 1, 1, 1, 1])), "label long, prediction long")
    acc = accuracy_summary(df, "label", "prediction").first()
    assert acc.accuracy == pytest.approx(0.6)
    rep = {r.label: r for r in classification_report(df, "label", "prediction").collect()}
    assert [rep[c].precision for c in "012"] == pytest.approx([1.0, 0.5, 0.0])
    assert [rep[c].recall for c in "012"] == pytest.approx([0.5, 1.0, 0.0])
    assert rep["macro avg"].f1 == pytest.approx(4 / 9)
    assert rep["weighted avg"].f1 == pytest.approx(8 / 15)
    assert rep["accuracy"].support == 5
    assert sum(r.rows for r in confusion_counts(df, "label", "prediction").collect()) == 5

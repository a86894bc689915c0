"""Training on any feature table, choosing the model to serve, and reading data by its location."""

import os

import numpy as np
import pytest

from gradewell.columns import FEATURES, LABEL
from gradewell.ml.boosting import BoostParams
from gradewell.ml.scoring import predict
from gradewell.ml.trees import TreeEnsemble
from gradewell.plans import training
from gradewell.plans.cleaning_reports import preprocessed_products
from gradewell.plans.model_reports import stored_models

QUICK = BoostParams(n_estimators=3, max_depth=2)


def test_any_numeric_columns_are_features(spark, tmp_dir):
    rng = np.random.default_rng(0)
    rows = [(int(i % 5), float(i % 5 + rng.normal() / 9), int(rng.integers(9)), None if i % 7 else 1.5) for i in range(400)]
    table = spark.createDataFrame(rows, f"{LABEL} long, `salt. per 100 ``g``` double, b int, c double")
    got = {r.feature: r.importance for r in training.train_feature_table(spark, table, QUICK, tmp_dir + "/m").collect()}
    assert set(got) == {"salt. per 100 `g`", "b", "c"} and sum(got.values()) == pytest.approx(1)
    assert max(got, key=got.get) == "salt. per 100 `g`"
    saved = TreeEnsemble.load(spark, tmp_dir + "/m")
    assert saved.features == table.columns[1:]
    report = {r.label: r for r in spark.read.parquet(tmp_dir + "/m/report").collect()}
    assert report["accuracy"].support == 80 and report["accuracy"].precision > 0.8
    assert predict(table, saved).where(f"prediction = {LABEL}").count() > 320
    with pytest.raises(ValueError, match="name"):
        training.train_feature_table(spark, table.selectExpr("*", "'x' as name"), QUICK)


def test_product_features_include_further_measurements(spark, small_root):
    got = training.job_train_feature_table(spark, small_root, QUICK).collect()
    assert {r.feature for r in got} == {*FEATURES, "saturated_fat_100g", "salt_100g"}


def test_newest_year_decides_which_model_serves(spark, small_root, tmp_dir):
    got = training.job_promote_model(spark, small_root, QUICK, tmp_dir + "/c").collect()
    rows = preprocessed_products(spark, small_root, ("year",)).toPandas()
    newest = rows[rows["year"] == rows["year"].max()]
    assert [r.model_id for r in got if r.name == "challenger"] == [None] and {r.rows for r in got} == {len(newest)}
    held_out = spark.createDataFrame(newest.drop(columns="year"))
    for model in [*stored_models(spark, small_root), TreeEnsemble.load(spark, tmp_dir + "/c")]:
        right = predict(held_out, model).where(f"prediction = {LABEL}").count()
        assert right / len(newest) == pytest.approx(next(r.accuracy for r in got if r.name == model.name))
    assert [r.serve for r in sorted(got, key=lambda r: (-r.accuracy, r.model_id or 10**9))] == [True] + [False] * (len(got) - 1)
    only = preprocessed_products(spark, small_root, ("year",)).where(f"year = {rows['year'].max()}")
    assert "challenger" not in {r.name for r in training.promote_model(only, stored_models(spark, small_root)).collect()}

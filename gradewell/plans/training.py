"""Training plans: split the model-ready table, fit, evaluate, tune and save grade classifiers."""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.columns import FEATURES, LABEL, MEASUREMENTS, ColumnRoles
from gradewell.ml.boosting import BoostedTreesTrainer, BoostParams, Slot
from gradewell.ml.scoring import predict
from gradewell.ml.trees import NODE_COLUMNS, TreeEnsemble
from gradewell.ml.tuning import bayesian_search, cross_validate, params_of
from gradewell.operators.cleaning import feature_columns, numeric_columns
from gradewell.operators.metrics import classification_report
from gradewell.operators.preprocess import preprocess
from gradewell.operators.sampling import stratified_folds, train_test_split
from gradewell.plans.cleaning_reports import preprocessed_products, products
from gradewell.plans.model_reports import DEFAULT_MODEL_ID, compare_models, importance_ranking, load_model, stored_models
from gradewell.session import work_path

log = logging.getLogger(__name__)

TEST_SIZE = 0.2
SEED = 42


def split_table(spark: SparkSession, root: str, test_size: float = TEST_SIZE, seed: int = SEED) -> DataFrame:
    """The model-ready table with ``is_test`` (exactly ceil(test_size * n) test rows), cached."""
    return train_test_split(preprocessed_products(spark, root), test_size, seed).cache()


def train_test_split_report(spark: SparkSession, root: str) -> DataFrame:
    """Every model-ready row once, flagged test or train (seed 42, test share 0.2)."""
    return split_table(spark, root)


def stratified_folds_report(spark: SparkSession, root: str, k: int = 3, seed: int = SEED) -> DataFrame:
    """Every model-ready row once with a fold; each class spread evenly over the folds."""
    return stratified_folds(preprocessed_products(spark, root), LABEL, k, seed)


def train_boosted_trees(spark: SparkSession, root: str, params: BoostParams = BoostParams(),
                        model_path: str | None = None) -> DataFrame:
    """Fit the five-class classifier on all model-ready rows, save it and return its node table."""
    model = BoostedTreesTrainer().fit(preprocessed_products(spark, root), params, name="grade-all-rows")
    model.trained_at = datetime.now(timezone.utc)
    save_with_catalog(spark, model, model_path or work_path(spark, "model-all-rows"))
    return model.nodes_frame(spark, with_model_id=False).select(*NODE_COLUMNS)


def save_with_catalog(spark: SparkSession, model: TreeEnsemble, path: str) -> None:
    """Save nodes and metadata, plus a catalog row in the model_catalog layout."""
    model.save(spark, path)
    model.catalog_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/catalog")


def _fit_and_report(spark, split: DataFrame, params: BoostParams, model_id: int, name: str,
                    model_path: str | None, features=FEATURES) -> tuple[TreeEnsemble, DataFrame]:
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    model = BoostedTreesTrainer(features, LABEL).fit(train, params, model_id=model_id, name=name)
    model.trained_at = datetime.now(timezone.utc)
    path = model_path or work_path(spark, f"model-{model_id}")
    save_with_catalog(spark, model, path)
    report = classification_report(predict(test, model)).cache()
    report.write.mode("overwrite").parquet(f"{path}/report")
    log.info("model saved to %s", path)
    return model, spark.read.parquet(f"{path}/report")


def job_train(spark: SparkSession, root: str, params: BoostParams = BoostParams(),
              model_path: str | None = None, model_id: int = 1) -> DataFrame:
    """Split (seed 42, 20% test), fit on train rows only, save, and report on the test rows."""
    _, report = _fit_and_report(spark, split_table(spark, root), params, model_id, "grade-default", model_path)
    return report


def numeric_features(table: DataFrame, label: str = LABEL) -> list[str]:
    """Every column but the label, in the table's order. One that isn't numeric is an error that names it."""
    names = feature_columns(table, label)
    numeric = set(numeric_columns(table))
    for name in names:
        if name not in numeric:
            raise ValueError(f"feature '{name}' is not numeric")
    return names


def train_feature_table(spark: SparkSession, table: DataFrame, params: BoostParams = BoostParams(),
                        model_path: str | None = None, model_id: int = 3) -> DataFrame:
    """Train on any table with an encoded label, all other columns being features: (feature, importance) of the model.

    Split, fit and report are those of ``job_train``. The model and its report on the held-out rows are saved.
    """
    features = numeric_features(table)
    split = train_test_split(table, TEST_SIZE, SEED).cache()
    model, _ = _fit_and_report(spark, split, params, model_id, "grade-feature-table", model_path, features)
    split.unpersist()
    return importance_ranking(model, spark).select("feature", "importance")


def job_train_feature_table(spark: SparkSession, root: str, params: BoostParams = BoostParams(),
                            model_path: str | None = None) -> DataFrame:
    """``train_feature_table`` on the product export, with saturated fat and salt as further measurements."""
    roles = ColumnRoles(measurements=(*MEASUREMENTS, "saturated_fat_100g", "salt_100g"))
    return train_feature_table(spark, preprocess(products(spark, root), roles), params, model_path)


def promote_model(rows: DataFrame, stored: list[TreeEnsemble], period: str = "year",
                  params: BoostParams = BoostParams(), model_path: str | None = None) -> DataFrame:
    """Compare a new model with ``stored`` ones on the newest period of ``rows``, which it doesn't learn from.

    (model_id, name, rows, accuracy, log_loss, serve): one model is to serve. The challenger has no id yet and is
    saved; without earlier rows there is none.
    """
    spark, rows = rows.sparkSession, rows.cache()
    newest = rows.agg(F.max(period)).first()[0]
    earlier, models = rows.where(F.col(period) < F.lit(newest)).drop(period), list(stored)
    if not earlier.isEmpty():
        challenger = BoostedTreesTrainer().fit(earlier, params, name="challenger")
        challenger.trained_at = datetime.now(timezone.utc)
        save_with_catalog(spark, challenger, model_path or work_path(spark, "challenger"))
        challenger.model_id = None
        models.append(challenger)
    held_out = rows.where(F.col(period) == F.lit(newest)).drop(period)
    return compare_models(held_out, models).withColumn("serve", F.col("rank") == 1).drop("rank")


def job_promote_model(spark: SparkSession, root: str, params: BoostParams = BoostParams(),
                      model_path: str | None = None) -> DataFrame:
    """Which model should grade products: a new one or a stored one, judged on the newest year of the export."""
    return promote_model(preprocessed_products(spark, root, ("year",)), stored_models(spark, root), "year", params,
                         model_path)


def boosting_loss_curve(spark: SparkSession, root: str, params: BoostParams = BoostParams()) -> DataFrame:
    """Train and held-out softmax loss after each round of a default fit on the train side."""
    split = split_table(spark, root).withColumn("_side", F.col("is_test").cast("int"))
    res = BoostedTreesTrainer().fit_slots(split, [Slot(params, holdout=1)], fold_column="_side",
                                          track_loss=True)
    hist = res.history
    train = hist[~hist["held_out"]].set_index("round")["loss"]
    test = hist[hist["held_out"]].set_index("round")["loss"]
    rows = [(int(r), float(train[r]), float(test[r])) for r in sorted(train.index)]
    return spark.createDataFrame(rows, "round int, train_loss double, test_loss double")


def catalog_params(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> BoostParams:
    """Settings of a stored model, to re-evaluate them on fresh data."""
    p = load_model(spark, root, model_id).params
    return BoostParams(n_estimators=int(p["n_estimators"]), max_depth=int(p["max_depth"]),
                       learning_rate=float(p["learning_rate"]), subsample=float(p["subsample"]),
                       colsample_bytree=float(p["colsample_bytree"]))


def cross_validate_report(spark: SparkSession, root: str, params: BoostParams | None = None,
                          k: int = 3) -> DataFrame:
    """Held-out accuracy per fold of the train side, plus the mean (NULL fold and rows).

    Without explicit settings, those of the served model in the catalog are used.
    """
    params = params or catalog_params(spark, root)
    train = split_table(spark, root).where(~F.col("is_test")).drop("is_test")
    folds = cross_validate(train, params, k, SEED)
    mean = sum(a for _, _, a in folds if a is not None) / len(folds)
    # The mean row carries no row count, so the fold rows alone sum to the train size.
    rows = [(f, r, a) for f, r, a in folds] + [(None, None, mean)]
    return spark.createDataFrame(rows, "fold int, rows bigint, accuracy double")


def job_train_search(spark: SparkSession, root: str, n_trials: int = 32, n_initial: int = 10,
                     model_path: str | None = None, model_id: int = 2) -> DataFrame:
    """32-trial Bayesian search with 3-fold CV on the train side, refit of the best, saved with its report."""
    split = split_table(spark, root)
    train = split.where(~F.col("is_test")).drop("is_test")
    trials = bayesian_search(train, n_trials=n_trials, n_initial=n_initial, k=3, seed=SEED)
    best = trials[trials["is_best"]].iloc[0]
    _fit_and_report(spark, split, params_of(best), model_id, "grade-searched", model_path)
    return spark.createDataFrame(trials.astype({"trial": "int32", "n_estimators": "int32",
                                                "max_depth": "int32"}),
                                 "trial int, n_estimators int, max_depth int, learning_rate double, "
                                 "subsample double, colsample_bytree double, mean_cv_accuracy double, "
                                 "is_best boolean")



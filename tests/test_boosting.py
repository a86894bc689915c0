"""Boosted-tree training: a brute-force check of one split, convergence, determinism, tuning."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradewell.ml.boosting import BoostedTreesTrainer, BoostParams, Slot
from gradewell.ml.scoring import predict
from gradewell.ml.tuning import SearchSpace, bayesian_search, cross_validate, expected_improvement

FEATS = ["a", "b"]


def three_classes(spark, n=600, seed=3):
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 40, n).astype(float)
    b = rng.integers(0, 30, n).astype(float)
    label = np.where(a < 12, 0, np.where(b < 15, 1, 2))
    flip = rng.random(n) < 0.1
    label = np.where(flip, rng.integers(0, 3, n), label)
    a[rng.random(n) < 0.05] = np.nan  # some missing values
    rows = [(None if np.isnan(x) else float(x), float(y), int(z)) for x, y, z in zip(a, b, label)]
    return spark.createDataFrame(rows, "a double, b double, y int")


def test_first_split_matches_brute_force(spark):
    df = three_classes(spark).cache()
    trainer = BoostedTreesTrainer(features=FEATS, label="y", num_class=3)
    model = trainer.fit(df, BoostParams(n_estimators=1, max_depth=1, learning_rate=1.0))
    cuts = trainer._cut_points(df)
    pdf = df.toPandas()
    y = pdf["y"].to_numpy()
    p = 1.0 / 3.0
    best = {}
    for k in range(3):
        g = p - (y == k)
        h = np.full(len(y), 2 * p * (1 - p))
        G, H = g.sum(), h.sum()
        top = (-np.inf, None)
        for fi, f in enumerate(FEATS):
            x = pdf[f].to_numpy(dtype=float)
            miss = np.isnan(x)
            for t in cuts[fi]:
                left = (~miss) & (x < t)
                for dl in (False, True):
                    sel = left | (miss & dl)
                    gl, hl = g[sel].sum(), h[sel].sum()
                    if hl < 1 or H - hl < 1:
                        continue
                    gain = gl * gl / (hl + 1) + (G - gl) ** 2 / (H - hl + 1) - G * G / (H + 1)
                    top = max(top, (gain, (f, t)))
        best[k] = top
    roots = model.nodes[model.nodes["node_id"] == 0].set_index("class_id")
    for k in range(3):
        assert roots.loc[k, "gain"] == pytest.approx(best[k][0], rel=1e-9)
        assert (roots.loc[k, "feature"], roots.loc[k, "threshold"]) == best[k][1]


def test_loss_falls_and_model_beats_majority(spark):
    df = three_classes(spark).cache()
    trainer = BoostedTreesTrainer(features=FEATS, label="y", num_class=3)
    res = trainer.fit_slots(df, [Slot(BoostParams(n_estimators=6, max_depth=3))], track_loss=True)
    curve = res.history[~res.history["held_out"]].sort_values("round")["loss"].to_numpy()
    assert curve[0] < np.log(3) and np.all(np.diff(curve) <= 1e-12)
    scored = predict(df, res.models[0], prediction_col="p")
    acc = scored.where(F.col("p") == F.col("y")).count() / df.count()
    majority = df.groupBy("y").count().agg(F.max("count")).first()[0] / df.count()
    assert acc > majority
    assert set(res.models[0].nodes["feature"].dropna()) <= set(FEATS)
    assert res.models[0].nodes.groupby(["round", "class_id"])["node_id"].max().max() <= 2 ** 4 - 2


def test_same_input_same_model(spark):
    df = three_classes(spark).cache()
    params = BoostParams(n_estimators=3, max_depth=3, subsample=0.8, colsample_bytree=0.5)
    trainer = BoostedTreesTrainer(features=FEATS, label="y", num_class=3)
    a = trainer.fit(df, params).nodes
    b = trainer.fit(df.repartition(5), params).nodes
    assert a.equals(b)


def test_split_search_is_the_same_on_the_driver_and_in_spark(spark):
    df = three_classes(spark).cache()
    params = BoostParams(n_estimators=2, max_depth=3)
    a = BoostedTreesTrainer(features=FEATS, label="y", num_class=3).fit(df, params).nodes
    b = BoostedTreesTrainer(features=FEATS, label="y", num_class=3, max_collected_cells=0).fit(df, params).nodes
    assert a.equals(b)


def test_one_of_two_siblings_is_summed_and_the_other_derived(spark, monkeypatch):
    from gradewell.ml import boosting

    df = three_classes(spark).cache()
    params, passes, sums = BoostParams(n_estimators=2, max_depth=4), [], BoostedTreesTrainer._sums

    def recorded(self, table, slots, wanted, *rest):
        passes.append([node for w in wanted for node in w.nodes])
        return sums(self, table, slots, wanted, *rest)

    monkeypatch.setattr(BoostedTreesTrainer, "_sums", recorded)
    trainer = BoostedTreesTrainer(features=FEATS, label="y", num_class=3)
    derived = trainer.fit(df, params).nodes
    splits = derived["feature"].notna().sum()
    summed = sum(map(len, passes))
    # Six roots, then one node for each split above the last level.
    assert summed == 6 + (derived["feature"].notna() & (derived["node_id"] < 7)).sum() < 6 + splits
    monkeypatch.setattr(boosting, "HELD_CELLS", 0)  # tasks emit cells block by block
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 50)
    assert trainer.fit(df, params).nodes.equals(derived)


def test_every_core_gets_an_even_share_of_the_rows(spark):
    from gradewell.ml import kernels

    cores = spark.sparkContext.defaultParallelism
    few = spark.createDataFrame([(1.0, 1.0, 0)], "a double, b double, y int").repartition(cores)
    df = three_classes(spark, n=4000).coalesce(1).union(few)  # nearly all rows are in one of many partitions
    trainer = BoostedTreesTrainer(features=FEATS, label="y", num_class=3)
    table = trainer._binned_table(df, None, [trainer._cut_points(df)], trainer.max_bins, [Slot(BoostParams())])
    rows = table.mapPartitions(lambda blocks: [sum(len(kernels.columns_of(b)[1]) for b in blocks)]).collect()
    assert sum(rows) == 4001 and len(rows) == cores and max(rows) - min(rows) <= 2 * cores


def test_rows_are_routed_as_by_a_walk_down_the_tree():
    from gradewell.ml import kernels

    rng, depth, missing = np.random.default_rng(1), 9, 20
    size = 2 ** (depth + 1) - 1
    bins = rng.integers(0, missing + 1, (3, 500)).astype(np.uint16)
    tree = {"feature": np.where(rng.random(size) < 0.9, rng.integers(0, 3, size), -1), "bin": rng.integers(1, 20, size),
            "default_left": rng.random(size) < 0.5}
    tree["feature"][size // 2:] = -1
    for node in range(size // 2):
        if tree["feature"][node] < 0:  # nothing splits below a leaf
            tree["feature"][2 * node + 1:2 * node + 3] = -1
    for levels in range(depth + 1):
        want = []
        for row in bins.T:
            node = 0
            for _ in range(levels):
                f = tree["feature"][node]
                left = f < 0 or (tree["default_left"][node] if row[f] == missing else row[f] < tree["bin"][node])
                node = 2 * node + (1 if left else 2)
            want.append(node)
        assert kernels.route(kernels.with_missing_left(bins, missing), 3, tree, levels).tolist() == want


def test_exact_quantiles_equal_percentile(spark):
    """Groups with a NULL key, ties, NaN and a group without values."""
    from gradewell.operators.quantiles import exact_quantiles

    df = spark.range(5000, numPartitions=7).selectExpr(
        "if(id % 4 = 3, null, id % 4) as g", "if(id % 4 = 2, null, round(pow(hash(id) % 100, 3) / 7, 2)) as a",
        "if(id % 10 = 0, double('NaN'), hash(id) / 3e5) as b")
    probs = [0.0, 0.1, 0.25, 0.5, 0.999, 1.0]
    got = {(r.g, r.feature): r.quantiles for r in exact_quantiles(df, ["a", "b"], probs, ["g"]).collect()}
    want = {}
    for c in "ab":
        for r in df.where(f"not isnan({c}) and {c} is not null").groupBy("g").agg(
                F.percentile(c, F.array(*[F.lit(p) for p in probs])).alias("q")).collect():
            want[r.g, c] = pytest.approx(r.q, rel=1e-12)
    assert got == want and (2, "a") not in got


def test_cross_validation_and_search(spark):
    df = three_classes(spark, n=400).cache()
    trainer = BoostedTreesTrainer(features=FEATS, label="y", num_class=3)
    folds = cross_validate(df, BoostParams(n_estimators=3, max_depth=2), k=3, trainer=trainer, label="y")
    assert sum(r for _, r, _ in folds) == 400 and all(0 <= a <= 1 for _, _, a in folds)
    small = SearchSpace(n_estimators=(2, 3), max_depth=(1, 2))
    trials = bayesian_search(df, n_trials=4, n_initial=2, space=small, trainer=trainer, label="y")
    assert list(trials["trial"]) == [0, 1, 2, 3] and trials["is_best"].sum() == 1
    assert trials["n_estimators"].between(2, 3).all() and trials["learning_rate"].between(0.01, 0.3).all()
    again = bayesian_search(df, n_trials=4, n_initial=2, space=small, trainer=trainer, label="y")
    assert trials.drop(columns=["mean_cv_accuracy"]).equals(again.drop(columns=["mean_cv_accuracy"]))


def test_expected_improvement_prefers_unexplored_good_regions():
    x = np.array([[0.1] * 5, [0.9] * 5])
    y = np.array([0.5, 0.8])
    cand = np.array([[0.85] * 5, [0.15] * 5])
    ei = expected_improvement(x, y, cand)
    assert ei[0] > ei[1] >= 0


def test_estimator_in_a_pipeline(spark, tmp_dir):
    from pyspark.ml import Pipeline

    from gradewell.ml.estimator import GradeBoostingClassifier, GradeBoostingModel

    df = three_classes(spark, n=300).cache()
    est = GradeBoostingClassifier(featureCols=FEATS, labelCol="y", numClass=3, numRounds=2, maxDepth=2)
    fitted = Pipeline(stages=[est]).fit(df)
    out = fitted.transform(df)
    assert out.count() == 300 and "prediction" in out.columns
    model = fitted.stages[0]
    model.save(tmp_dir + "/m")
    again = GradeBoostingModel.load(tmp_dir + "/m")
    a = [r.prediction for r in model.transform(df).collect()]
    b = [r.prediction for r in again.transform(df).collect()]
    assert a == b


def test_training_jobs(spark, small_root, tmp_dir):
    from gradewell.ml.trees import TreeEnsemble
    from gradewell.plans import training
    from gradewell.plans.cleaning_reports import preprocessed_products

    params = BoostParams(n_estimators=3, max_depth=3)
    nodes = training.train_boosted_trees(spark, small_root, params, f"{tmp_dir}/all")
    assert TreeEnsemble.load(spark, f"{tmp_dir}/all").nodes.shape[0] == nodes.count() > 15

    report = training.job_train(spark, small_root, params, f"{tmp_dir}/split").collect()
    split = training.split_table(spark, small_root)
    saved = TreeEnsemble.load(spark, f"{tmp_dir}/split")
    again = BoostedTreesTrainer().fit(split.where("not is_test").drop("is_test"), params)
    test = split.where("is_test")
    picks = [[r[0] for r in predict(test, m, prediction_col="p").orderBy(*test.columns).select("p").collect()]
             for m in (saved, again)]
    assert report and picks[0] == picks[1] and len(picks[0]) == -(-preprocessed_products(spark, small_root).count() // 5)

    loss = training.boosting_loss_curve(spark, small_root, params).orderBy("round").toPandas()["train_loss"]
    assert len(loss) == 3 and loss.is_monotonic_decreasing and loss[0] < np.log(5)

"""Cross-validation and Bayesian search of boosted-tree settings.

Every fit is a Spark job sequence (``BoostedTreesTrainer``); the folds of a trial
grow together in the same passes, and so do the random initial trials. The
proposal step sees at most a few dozen (settings, score) pairs and runs on the
driver with NumPy: a Gaussian process with a Matern 5/2 kernel over the unit
cube and expected improvement, maximised over seeded random candidates
(Snoek, Larochelle and Adams, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.columns import LABEL
from gradewell.ml.boosting import BoostedTreesTrainer, BoostParams, Slot
from gradewell.ml.scoring import predict
from gradewell.operators.sampling import stratified_folds


@dataclass(frozen=True)
class SearchSpace:
    """Ranges searched: integers for rounds and depth, log-uniform rate, uniform fractions."""

    n_estimators: tuple[int, int] = (50, 300)
    max_depth: tuple[int, int] = (3, 12)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    subsample: tuple[float, float] = (0.5, 1.0)
    colsample_bytree: tuple[float, float] = (0.5, 1.0)

    def decode(self, u: np.ndarray, seed: int) -> BoostParams:
        """Map a point of the unit cube to settings."""
        lo, hi = self.n_estimators
        n = int(round(lo + u[0] * (hi - lo)))
        lo, hi = self.max_depth
        d = int(round(lo + u[1] * (hi - lo)))
        lo, hi = self.learning_rate
        lr = math.exp(math.log(lo) + u[2] * (math.log(hi) - math.log(lo)))
        lo, hi = self.subsample
        ss = lo + u[3] * (hi - lo)
        lo, hi = self.colsample_bytree
        cs = lo + u[4] * (hi - lo)
        return BoostParams(n_estimators=n, max_depth=d, learning_rate=lr, subsample=ss,
                           colsample_bytree=cs, seed=seed)


def fold_accuracies(models, folded: DataFrame, fold_column: str = "fold", label: str = LABEL) -> list:
    """(fold, rows, accuracy) of each fold's model on its held-out rows."""
    out = []
    for f, model in enumerate(models):
        held = folded.where(F.col(fold_column) == F.lit(f))
        row = predict(held, model).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("prediction") == F.col(label)).alias("correct")).first()
        rows = int(row["rows"])
        out.append((f, rows, (row["correct"] / rows) if rows else None))
    return out


def cross_validate(train: DataFrame, params: BoostParams, k: int = 3, seed: int = 42,
                   trainer: BoostedTreesTrainer | None = None, label: str = LABEL) -> list:
    """Held-out accuracy of one setting over k stratified folds; the folds grow together."""
    trainer = trainer or BoostedTreesTrainer(label=label)
    folded = stratified_folds(train, label, k, seed).cache()
    res = trainer.fit_slots(folded, [Slot(params, holdout=f) for f in range(k)], fold_column="fold")
    return fold_accuracies(res.models, folded, "fold", label)


def _matern52(a: np.ndarray, b: np.ndarray, scale: float) -> np.ndarray:
    d = np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(-1)) / scale
    s5 = math.sqrt(5.0) * d
    return (1.0 + s5 + 5.0 * d * d / 3.0) * np.exp(-s5)


def expected_improvement(x_seen: np.ndarray, y_seen: np.ndarray, candidates: np.ndarray,
                         scale: float = 0.3, noise: float = 1e-6) -> np.ndarray:
    """Expected improvement over the best score so far (maximisation) of each candidate."""
    mu, sd = y_seen.mean(), y_seen.std() or 1.0
    y = (y_seen - mu) / sd
    kxx = _matern52(x_seen, x_seen, scale) + noise * np.eye(len(x_seen))
    kxc = _matern52(x_seen, candidates, scale)
    chol = np.linalg.cholesky(kxx)
    alpha = np.linalg.solve(chol.T, np.linalg.solve(chol, y))
    mean = kxc.T @ alpha
    v = np.linalg.solve(chol, kxc)
    var = np.maximum(1.0 - (v * v).sum(0), 1e-12)
    std = np.sqrt(var)
    best = y.max()
    z = (mean - best) / std
    cdf = 0.5 * (1.0 + np.vectorize(math.erf)(z / math.sqrt(2.0)))
    pdf = np.exp(-0.5 * z * z) / math.sqrt(2.0 * math.pi)
    return (mean - best) * cdf + std * pdf


def bayesian_search(train: DataFrame, n_trials: int = 32, n_initial: int = 10, k: int = 3, seed: int = 42,
                    space: SearchSpace = SearchSpace(), n_candidates: int = 2000,
                    trainer: BoostedTreesTrainer | None = None, label: str = LABEL) -> pd.DataFrame:
    """Trials table: trial, the five settings, mean_cv_accuracy, is_best (one; lowest trial on ties)."""
    trainer = trainer or BoostedTreesTrainer(label=label)
    rng = np.random.default_rng(seed)
    folded = stratified_folds(train, label, k, seed).cache()
    points: list[np.ndarray] = []
    scores: list[float] = []
    settings: list[BoostParams] = []

    def evaluate(batch: list[np.ndarray]) -> None:
        params = [space.decode(u, seed) for u in batch]
        slots = [Slot(p, holdout=f) for p in params for f in range(k)]
        res = trainer.fit_slots(folded, slots, fold_column="fold")
        for i, p in enumerate(params):
            accs = fold_accuracies(res.models[i * k:(i + 1) * k], folded, "fold", label)
            scores.append(float(np.mean([a for _, _, a in accs if a is not None])))
            settings.append(p)
        points.extend(batch)

    initial = [rng.random(5) for _ in range(min(n_initial, n_trials))]
    evaluate(initial)
    while len(scores) < n_trials:
        cand = rng.random((n_candidates, 5))
        ei = expected_improvement(np.array(points), np.array(scores), cand)
        evaluate([cand[int(np.argmax(ei))]])
    table = pd.DataFrame({
        "trial": np.arange(len(scores), dtype=np.int32),
        "n_estimators": [p.n_estimators for p in settings],
        "max_depth": [p.max_depth for p in settings],
        "learning_rate": [p.learning_rate for p in settings],
        "subsample": [p.subsample for p in settings],
        "colsample_bytree": [p.colsample_bytree for p in settings],
        "mean_cv_accuracy": scores,
    })
    best = int(np.argmax(np.array(scores)))  # first maximum: the lowest trial on ties
    table["is_best"] = table["trial"] == best
    return table


def params_of(row) -> BoostParams:
    return BoostParams(n_estimators=int(row["n_estimators"]), max_depth=int(row["max_depth"]),
                       learning_rate=float(row["learning_rate"]), subsample=float(row["subsample"]),
                       colsample_bytree=float(row["colsample_bytree"]))

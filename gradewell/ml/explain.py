"""What moved a boosted-tree model towards the class that it predicts for a row."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewell.ml.kernels import margins_numpy
from gradewell.ml.scoring import _flat_arrays, with_features
from gradewell.ml.trees import TreeEnsemble

EXPLANATION = "prediction bigint, margin double, bias double, contributions array<double>"


def node_values(arrays: dict, cover: np.ndarray) -> np.ndarray:
    """Each node's expected leaf: its own, or the mean of its children's, weighted by their cover."""
    value, left, right = arrays["leaf"].copy(), arrays["left"], arrays["right"]
    levels = [arrays["roots"]]
    while len(levels[-1]):
        inner = levels[-1][arrays["feature"][levels[-1]] >= 0]
        levels.append(np.concatenate([left[inner], right[inner]]))
    for nodes in reversed(levels):
        inner = nodes[arrays["feature"][nodes] >= 0]
        a, b = cover[left[inner]], cover[right[inner]]
        with np.errstate(invalid="ignore", divide="ignore"):
            value[inner] = (a * value[left[inner]] + b * value[right[inner]]) / (a + b)
    return value


def contributions(arrays: dict, value: np.ndarray, x: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """For each row of ``x``, what each of its columns adds on the paths through the trees of the row's class."""
    out = np.zeros(x.shape)
    for root, cls in zip(arrays["roots"], arrays["classes"]):
        rows = np.flatnonzero(classes == cls)
        node = np.full(len(rows), root)
        while len(rows):
            inner = arrays["feature"][node] >= 0
            rows, node = rows[inner], node[inner]
            feature = arrays["feature"][node]
            v = x[rows, feature]
            left = np.where(np.isnan(v), arrays["default_left"][node], v < arrays["threshold"][node])
            child = np.where(left, arrays["left"][node], arrays["right"][node])
            out[rows, feature] += value[child] - value[node]
            node = child
    return out


def explanation(df: DataFrame, model: TreeEnsemble) -> Column:
    """A struct of ``EXPLANATION`` for rows that carry the model's features.

    ``bias`` is what the predicted class's trees give on average, ``contributions`` what each feature, in the
    model's order, adds to it; together they are the margin.
    """
    arrays = _flat_arrays(model)
    covers = [0.0] + [float(n["cover"]) for _, nodes in model.trees() for _, n in sorted(nodes.items())]
    value = node_values(arrays, np.nan_to_num(np.array(covers)))
    bias = np.bincount(arrays["classes"], value[arrays["roots"]], model.num_class)
    shared = df.sparkSession.sparkContext.broadcast((arrays, value, bias))

    @F.pandas_udf(EXPLANATION)
    def explain(*columns: pd.Series) -> pd.DataFrame:
        arrays, value, bias = shared.value
        x = np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in columns]
                            + [np.full(len(columns[0]), np.nan)])
        margins = margins_numpy(arrays, x)
        best = margins.argmax(1)
        moved = contributions(arrays, value, x, best)[:, :-1]
        return pd.DataFrame({"prediction": best, "margin": margins[np.arange(len(x)), best], "bias": bias[best],
                             "contributions": list(moved)})

    return explain(*[F.col(f).cast("double") for f in model.features])


def explain_predictions(df: DataFrame, model: TreeEnsemble, keep: list[str]) -> DataFrame:
    """``keep`` columns of every row with its prediction and the explanation of it."""
    rows = with_features(df, model)
    return rows.select(*keep, explanation(rows, model).alias("_why")).select(*keep, "_why.*")

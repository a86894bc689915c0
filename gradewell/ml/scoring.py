"""Scoring rows with a tree ensemble.

Small ensembles become one ``CASE WHEN`` expression per tree, summed per class:
scoring is then a narrow projection inside whole-stage code generation. Large
ensembles (such as 100 rounds x 5 classes) would overflow generated code, so they
are scored by a vectorised ``pandas_udf`` that walks flat node arrays with NumPy
on Arrow batches; the arrays travel in a broadcast variable.

Both paths share the same rules: from node 0 a missing value (NULL or NaN) goes
the ``default_left`` way, else ``value < threshold`` goes left; the class margin
sums the leaves reached; the prediction is the class with the largest margin,
the lowest class on ties.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewell.columns import DEFAULT_ROLES, ColumnRoles
from gradewell.functions.features import quoted, ratio
from gradewell.ml.kernels import margins_numpy
from gradewell.ml.trees import TreeEnsemble
from gradewell.operators.cleaning import MissingColumnError

# Ensembles with more nodes than this are scored with the vectorised UDF: larger
# expressions exceed the JIT method-size limit and run slower than NumPy on Arrow batches.
MAX_EXPRESSION_NODES = 256


def align_features(df: DataFrame, model: TreeEnsemble, keep: Sequence[str] = (),
                   roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """``keep`` columns, then the model's features in training order, as double.

    The ratio is derived when the model lists it and the input lacks it. A listed
    feature that is absent and cannot be derived is an error naming it.
    """
    present = set(df.columns)
    cols = [F.col(k) for k in keep]
    for f in model.features:
        if f in present:
            cols.append(quoted(f).cast("double").alias(f))
        elif f == roles.ratio and {roles.ratio_numerator, roles.ratio_denominator} <= present:
            cols.append(ratio(F.col(roles.ratio_numerator), F.col(roles.ratio_denominator),
                              roles.ratio_epsilon).alias(f))
        else:
            raise MissingColumnError(f"model {model.model_id} needs feature '{f}', absent from the input")
    return df.select(*cols)


def with_features(df: DataFrame, model: TreeEnsemble, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """Add the model's derivable features (the ratio) when absent; check the others exist."""
    present = set(df.columns)
    out = df
    for f in model.features:
        if f in present:
            continue
        if f == roles.ratio and {roles.ratio_numerator, roles.ratio_denominator} <= present:
            out = out.withColumn(f, ratio(F.col(roles.ratio_numerator), F.col(roles.ratio_denominator),
                                          roles.ratio_epsilon))
        else:
            raise MissingColumnError(f"model {model.model_id} needs feature '{f}', absent from the input")
    return out


# ------------------------------------------------------------------ expression path

def _sql_double(v: float) -> str:
    return f"CAST('{v!r}' AS DOUBLE)" if v != v or v in (float("inf"), float("-inf")) else f"{float(v)!r}D"


def _present(v) -> bool:
    return v is not None and not pd.isna(v)


def _tree_sql(nodes: dict, node_id, column_of, known: set) -> str:
    """SQL for one tree. A missing node (a dangling child id) reaches no leaf and adds 0;
    a NULL threshold or default direction sends rows right; a NULL leaf value adds 0."""
    if not _present(node_id) or int(node_id) not in nodes:
        return "0D"
    node = nodes[int(node_id)]
    feature = node["feature"]
    if feature is None:
        return _sql_double(node["leaf_value"]) if _present(node["leaf_value"]) else "0D"
    x = column_of(feature) if feature in known else "CAST(NULL AS DOUBLE)"
    default = "true" if _present(node["default_left"]) and bool(node["default_left"]) else "false"
    below = f"{x} < {_sql_double(node['threshold'])}" if _present(node["threshold"]) else "false"
    goes_left = f"(CASE WHEN {x} IS NULL OR isnan({x}) THEN {default} ELSE {below} END)"
    left = _tree_sql(nodes, node["left_id"], column_of, known)
    right = _tree_sql(nodes, node["right_id"], column_of, known)
    return f"(CASE WHEN {goes_left} THEN {left} ELSE {right} END)"


def margin_sql(model: TreeEnsemble, column_of=None) -> list[str]:
    """One SQL expression per class: the sum of the leaf values its trees reach."""
    column_of = column_of or (lambda name: "CAST(`" + name.replace("`", "``") + "` AS DOUBLE)")
    per_class: dict[int, list[str]] = {k: [] for k in range(model.num_class)}
    for (_, class_id), nodes in model.trees():
        per_class[class_id].append(_tree_sql(nodes, 0, column_of, set(model.features)))
    return [" + ".join(per_class[k]) if per_class[k] else "0D" for k in range(model.num_class)]


def margin_expressions(model: TreeEnsemble, column_of=None) -> list[Column]:
    """One Column per class, parsed once from SQL text (cheap to build for large trees)."""
    return [F.expr(e) for e in margin_sql(model, column_of)]


# ------------------------------------------------------------------ vectorised path

def _flat_arrays(model: TreeEnsemble):
    """Flatten every tree into parallel arrays indexed by a global node number.

    Column ``len(features)`` of the scored matrix is all-NaN: splits on a feature
    the model does not list read it and follow their default direction. Dangling
    child ids point at a shared zero leaf.
    """
    feat_index = {f: i for i, f in enumerate(model.features)}
    unknown = len(model.features)
    roots, classes = [], []
    feature, threshold, default_left, left, right, leaf = [-1], [0.0], [False], [0], [0], [0.0]
    dead = 0  # node 0 of the arrays: a leaf adding nothing
    for (_, class_id), nodes in model.trees():
        base = len(feature)
        order = sorted(nodes)
        pos = {nid: base + i for i, nid in enumerate(order)}
        roots.append(pos.get(0, dead))
        classes.append(class_id)

        def child(cid):
            return pos.get(int(cid), dead) if _present(cid) else dead

        for nid in order:
            n = nodes[nid]
            if n["feature"] is None:
                feature.append(-1)
                threshold.append(0.0)
                default_left.append(False)
                left.append(pos[nid])
                right.append(pos[nid])
                leaf.append(float(n["leaf_value"]) if _present(n["leaf_value"]) else 0.0)
            else:
                feature.append(feat_index.get(n["feature"], unknown))
                threshold.append(float(n["threshold"]) if _present(n["threshold"]) else float("-inf"))
                default_left.append(_present(n["default_left"]) and bool(n["default_left"]))
                left.append(child(n["left_id"]))
                right.append(child(n["right_id"]))
                leaf.append(0.0)
    return {
        "roots": np.array(roots, dtype=np.int64), "classes": np.array(classes, dtype=np.int64),
        "feature": np.array(feature, dtype=np.int64), "threshold": np.array(threshold),
        "default_left": np.array(default_left, dtype=bool), "left": np.array(left, dtype=np.int64),
        "right": np.array(right, dtype=np.int64), "leaf": np.array(leaf),
        "num_class": int(model.num_class),
    }


def _margin_udf(model: TreeEnsemble, spark):
    arrays = spark.sparkContext.broadcast(_flat_arrays(model))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def margins(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in cols]
                            + [np.full(len(cols[0]), np.nan)])
        m = margins_numpy(arrays.value, x)
        return pd.Series(list(m))

    return margins


# ------------------------------------------------------------------ public API

def margins_column(df: DataFrame, model: TreeEnsemble, vectorised: bool | None = None) -> Column:
    """array<double> of class margins for rows of ``df`` carrying the model's features."""
    if vectorised is None:
        vectorised = model.node_count > MAX_EXPRESSION_NODES
    if vectorised:
        udf = _margin_udf(model, df.sparkSession)
        return udf(*[quoted(f).cast("double") for f in model.features])
    return F.array(*margin_expressions(model))


def argmax_column(margins: Column) -> Column:
    """Index of the largest margin, the lowest index on ties."""
    return (F.array_position(margins, F.array_max(margins)) - 1).cast("bigint")


def softmax_column(margins: Column) -> Column:
    """Softmax of a margin array, shifted by its maximum for stability."""
    shifted = F.transform(margins, lambda m: F.exp(m - F.array_max(margins)))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(shifted, lambda v: v / total)


def true_class_loss(probability: Column, label: Column, floor: float = 1e-15) -> Column:
    """-ln(max(p[label], floor)) of one row."""
    p = F.element_at(probability, (label + 1).cast("int"))
    return -F.log(F.greatest(p, F.lit(floor)))


def predict(df: DataFrame, model: TreeEnsemble, prediction_col: str = "prediction",
            roles: ColumnRoles = DEFAULT_ROLES, vectorised: bool | None = None) -> DataFrame:
    """All input columns plus the predicted class; rows are never dropped."""
    scored = with_features(df, model, roles)
    margins = margins_column(scored, model, vectorised)
    return scored.withColumn(prediction_col, argmax_column(margins)).select(*map(quoted, df.columns), prediction_col)


def predict_proba(df: DataFrame, model: TreeEnsemble, roles: ColumnRoles = DEFAULT_ROLES,
                  vectorised: bool | None = None) -> DataFrame:
    """All input columns plus margins, probability and prediction."""
    scored = with_features(df, model, roles)
    with_m = scored.withColumn("margins", margins_column(scored, model, vectorised))
    return with_m.select(
        *df.columns, "margins", softmax_column(F.col("margins")).alias("probability"),
        argmax_column(F.col("margins")).alias("prediction"))

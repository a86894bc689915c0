"""NumPy kernels that run inside Spark tasks on Arrow batches.

This module is shipped to Python workers by value (its functions are pickled
with their code), so tasks never need the package installed on executors. It
depends on NumPy only.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle


def margins_numpy(arrays: dict, x: np.ndarray) -> np.ndarray:
    """Margins (rows x classes) of a float matrix whose columns follow the model's features.

    ``arrays`` holds flat node arrays: ``feature`` (-1 on leaves), ``threshold``,
    ``default_left``, ``left``, ``right``, ``leaf``, and per tree ``roots`` and
    ``classes``. Missing values are NaN.
    """
    n = x.shape[0]
    out = np.zeros((n, arrays["num_class"]))
    feature, threshold = arrays["feature"], arrays["threshold"]
    default_left, left, right, leaf = arrays["default_left"], arrays["left"], arrays["right"], arrays["leaf"]
    rows = np.arange(n)
    for root, cls in zip(arrays["roots"], arrays["classes"]):
        node = np.full(n, root, dtype=np.int64)
        while True:
            f = feature[node]
            active = f >= 0
            if not active.any():
                break
            v = x[rows, np.where(active, f, 0)]
            missing = np.isnan(v)
            with np.errstate(invalid="ignore"):
                go_left = np.where(missing, default_left[node], v < threshold[node])
            node = np.where(active, np.where(go_left, left[node], right[node]), node)
        out[:, cls] += leaf[node]
    return out


# ---------------------------------------------------------------- boosting kernels

def bin_values(x: np.ndarray, cuts: list[np.ndarray], missing_bin: int) -> np.ndarray:
    """Histogram bins of features x rows: searchsorted against each feature's cut points.

    Bin ``j`` holds values in ``[cuts[j-1], cuts[j])``; NaN gets ``missing_bin``.
    """
    out = np.empty(x.shape, dtype=np.uint16)
    for j, c in enumerate(cuts):
        out[j] = np.searchsorted(c, x[j], side="right")
        out[j, np.isnan(x[j])] = missing_bin
    return out


def columns_of(block):
    """The arrays of a block of rows: (bins, labels, folds, row keys, margins).

    Bins are features x rows for each set of cuts one after the other, margins are trees x rows. Folds and row keys
    are empty where training doesn't need them.
    """
    bins, y, fold, key, m = (np.frombuffer(column, dtype) for column, dtype in
                             zip(block, (np.uint16, np.int32, np.int32, np.int64, np.float64)))
    return bins.reshape(-1, len(y)), y, fold, key, m.reshape(-1, len(y))


def with_missing_left(bins: np.ndarray, missing_bin: int) -> np.ndarray:
    """The bins, followed by a copy in which missing values are in the first bin, if there are any."""
    missing = bins == missing_bin
    return np.concatenate([bins, np.where(missing, np.uint16(0), bins)]) if missing.any() else bins


# Levels whose heap indexes fit in a byte; no row's bin reaches _NEVER, so a node that doesn't split hands its rows on
# to the left.
_BYTE_LEVELS = 7
_NEVER = np.uint16(np.iinfo(np.uint16).max)


def route(bins: np.ndarray, nf: int, tree: dict, depth: int) -> np.ndarray:
    """The heap index that each row reaches ``depth`` levels below the root; ``bins`` is from ``with_missing_left``.

    Rows of a leaf further up go on to its leftmost descendant, which no split leads to.
    """
    n, upper = bins.shape[1], min(depth, _BYTE_LEVELS)
    split = tree["feature"] >= 0
    feature = np.where(split, tree["feature"] + (nf * tree["default_left"] if len(bins) > nf else 0), 0)
    cut = np.where(split, tree["bin"], _NEVER).astype(np.uint16)

    def reached(node, level):
        """Every row's index if it came through this node: whole columns of bytes are compared and blended."""
        while level < upper and not split[node]:
            node, level = 2 * node + 1, level + 1
        if level == upper:
            return np.uint8(node)
        left, right = reached(2 * node + 1, level + 1), reached(2 * node + 2, level + 1)
        to_right = np.negative((bins[feature[node]] >= cut[node]).view(np.uint8))  # all bits or none
        to_right &= left ^ right
        to_right ^= left
        return to_right

    node = reached(0, 0)
    if np.ndim(node) == 0:
        node = np.full(n, node)
    if depth == upper:
        return node
    node = node.astype(np.int64)
    flat, start, rows = bins.ravel(), feature * n, np.arange(n)
    for _ in range(depth - upper):
        at = start.take(node)
        at += rows
        right = flat.take(at) >= cut.take(node)
        node *= 2
        node += 1
        node += right
    return node


def leaf_values(bins: np.ndarray, nf: int, tree: dict) -> np.ndarray:
    """Leaf value each row reaches in a finished heap-indexed tree."""
    depth = int(len(tree["leaf"])).bit_length() - 1
    leaf = tree["leaf"].copy()
    for level in range(depth):
        nodes = np.arange((1 << level) - 1, (1 << (level + 1)) - 1)
        ended = nodes[tree["feature"][nodes] < 0]
        leaf[2 * ended + 1] = leaf[ended]
    return leaf.take(route(bins, nf, tree, depth))


def exact_sums(keys: np.ndarray, values: np.ndarray):
    """Integer sums of the rows of ``values`` per distinct key: (keys, sums), keys ascending."""
    order = np.argsort(keys, kind="stable")
    k = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], k[1:] != k[:-1])))
    return k[starts], np.add.reduceat(values[:, order], starts, axis=1)


# Gradients and Hessians are summed as integers in units of 2^-32: integer sums do
# not depend on the order rows are added in, so neither does the model. Each
# task's sum is added to the others as a high part and a 16-bit low part, so that
# plain longs don't overflow even for trillions of rows in one bin.
FIXED_POINT = float(1 << 32)
SPLIT_BITS = 16


def split_sums(sums: np.ndarray) -> np.ndarray:
    """Rows and the sums of g and h, the latter as high parts and 16-bit low parts."""
    rows, g, h = sums
    mask = (1 << SPLIT_BITS) - 1
    return np.stack([rows, g >> SPLIT_BITS, g & mask, h >> SPLIT_BITS, h & mask])


def best_splits(hist: np.ndarray, lam: float, least: float) -> list[dict]:
    """Best split of each node of a summed histogram, the last bin being that of missing values.

    ``lam`` is added to Hessians, ``least`` is the smallest Hessian of a child.
    The winner is the largest gain, then the lowest feature, then the lowest bin that has rows. Without a
    possible split the gain is NaN.
    """
    rows, unit = hist[0], float(1 << SPLIT_BITS)
    g, h = ((hist[i] * unit + hist[i + 1]) / FIXED_POINT for i in (1, 3))
    upto_g, upto_h = np.cumsum(g, axis=2), np.cumsum(h, axis=2)
    G, H = upto_g[:, :, -1:], upto_h[:, :, -1:]
    candidate = rows > 0
    candidate[:, :, [0, -1]] = False

    def before(sums):
        return np.concatenate([np.zeros_like(sums[:, :, :1]), sums[:, :, :-1]], axis=2)

    def gain(gl, hl):
        ok = candidate & (hl >= least) & ((H - hl) >= least)
        with np.errstate(invalid="ignore", divide="ignore"):
            value = gl * gl / (hl + lam) + (G - gl) ** 2 / (H - hl + lam) - G * G / (H + lam)
        return np.where(ok, value, -np.inf)

    gl, hl = before(upto_g), before(upto_h)
    gl_missing, hl_missing = gl + g[:, :, -1:], hl + h[:, :, -1:]
    right, left = gain(gl, hl), gain(gl_missing, hl_missing)
    go_left = left > right
    best = np.where(go_left, left, right).reshape(len(rows), -1)
    # Without a possible split, the first cell with rows stands for its node.
    none = np.isneginf(best).all(axis=1)
    pick = np.where(none, (rows > 0).reshape(len(rows), -1).argmax(axis=1), best.argmax(axis=1))
    node = np.arange(len(rows))
    f, b = np.divmod(pick, rows.shape[2])
    to_left = go_left[node, f, b]
    found = {
        "feature": f, "bin": b, "G": G[node, f, 0], "H": H[node, f, 0],
        "gain": np.where(none, np.nan, best[node, pick]), "default_left": to_left,
        "GL": np.where(to_left, gl_missing[node, f, b], gl[node, f, b]),
        "HL": np.where(to_left, hl_missing[node, f, b], hl[node, f, b]),
        "left_rows": before(np.cumsum(rows, axis=2))[node, f, b] + np.where(to_left, rows[node, f, -1], 0),
        "rows": rows[node, f].sum(axis=1)}
    return [dict(zip(found, values)) for values in zip(*[column.tolist() for column in found.values()])]


def softmax(m: np.ndarray) -> np.ndarray:
    """Probabilities of classes x rows."""
    z = np.exp(m - m.max(axis=0))
    return z / z.sum(axis=0)


def mix64(a: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a well-spread 64-bit hash of uint64 values."""
    with np.errstate(over="ignore"):
        z = a.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def in_subsample(row_keys: np.ndarray, seed: int, round_no: int, rate: float) -> np.ndarray:
    """Deterministic per-(seed, round, row) Bernoulli draw with probability ``rate``."""
    if rate >= 1.0:
        return np.ones(row_keys.shape[0], dtype=bool)
    with np.errstate(over="ignore"):
        salt = mix64(np.array([seed * 1_000_003 + round_no], dtype=np.uint64))[0]
        u = mix64(row_keys.astype(np.int64).view(np.uint64) ^ salt)
    return (u >> np.uint64(11)).astype(np.float64) / float(1 << 53) < rate


cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Multiclass gradient-boosted trees trained level by level from distributed histograms.

Second-order boosting with a softmax loss: every round grows one tree per class.
Rows never leave the executors:

1. Each feature is cut into at most ``max_bins`` bins at exact quantiles of all
   training rows, plus a bin for missing values. The binned rows are checkpointed in
   blocks of ``BLOCK_ROWS``, each an array per column, together with their margins. An
   RDD holds them: training is hundreds of short jobs, and those of a DataFrame would
   spend more time on planning than on rows.
2. For each tree level one job builds gradient/Hessian histograms: every task
   routes its rows through the trees grown so far (NumPy on whole blocks) and emits
   partial sums per (tree, node, feature, bin). Those are shuffled by node and added up
   as integers, so the result never depends on partitioning or arrival order. Of two sibling nodes only
   the one with fewer rows is summed; the other is what remains of their parent.
3. The best split of a node maximises the gain
   ``G_L^2/(H_L+lambda) + G_R^2/(H_R+lambda) - G^2/(H+lambda)``, with missing values
   sent either way. One function searches it: on the driver while the summed
   histogram is small, which depends on the model's shape only, else where it was summed.
4. The next round's first pass adds the new leaves to every row's margins and caches
   them. Every ``fold_every`` rounds the table is checkpointed, which cuts the lineage
   and survives executor loss.

Several independent models ("slots") can grow in the same passes: cross-validation
folds, or search trials, each with its own parameters and held-out fold.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.columns import FEATURES, LABEL
from gradewell.functions.features import null_if_nan, quoted
from gradewell.ml import kernels
from gradewell.ml.trees import TreeEnsemble, _normalise_nodes
from gradewell.operators.quantiles import exact_quantiles
from gradewell.session import checkpoint_root

log = logging.getLogger(__name__)

BLOCK_SCHEMA = "bins binary, label binary, fold binary, row_key binary, margins binary"
# Rows of a block: few enough for a processor's cache, and for exact sums of fixed-point numbers as doubles.
BLOCK_ROWS = 1 << 15
FIXED_POINT, SPLIT_BITS = kernels.FIXED_POINT, kernels.SPLIT_BITS
# A larger histogram isn't held as a whole by a task, which then emits the cells it has met whenever they are this many.
HELD_CELLS = 4_000_000
# Fewest and most cells that one task adds up, but for a node with more.
SUMMED_CELLS = 60_000, 1_000_000
# Largest histogram (trees x nodes x features x bins) searched for splits on the
# driver; the bound depends on the model shape only, never on the number of rows.
MAX_COLLECTED_CELLS = 2_000_000


@dataclass(frozen=True)
class BoostParams:
    """Training settings; the defaults are those of the grade classifier job."""

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    gamma: float = 0.0
    seed: int = 42

    def catalog_params(self) -> dict:
        return {"n_estimators": int(self.n_estimators), "max_depth": int(self.max_depth),
                "learning_rate": float(self.learning_rate), "subsample": float(self.subsample),
                "colsample_bytree": float(self.colsample_bytree)}


@dataclass
class Slot:
    """One model grown in shared passes: its parameters and the fold it must not see."""

    params: BoostParams
    holdout: int | None = None


@dataclass
class FitResult:
    models: list[TreeEnsemble]
    history: pd.DataFrame = field(default_factory=pd.DataFrame)


def _nodes_at(t: "_Tree", level: int) -> np.ndarray:
    first = (1 << level) - 1
    return first + np.flatnonzero(t.exists[first:2 * first + 1])


def _heap_size(depth: int) -> int:
    return (1 << (depth + 1)) - 1


class _Tree:
    """A heap-indexed tree under construction."""

    def __init__(self, depth: int):
        size = _heap_size(depth)
        self.feature = np.full(size, -1, dtype=np.int64)
        self.bin = np.zeros(size, dtype=np.int64)
        self.default_left = np.zeros(size, dtype=bool)
        self.leaf = np.zeros(size, dtype=np.float64)
        self.is_leaf = np.zeros(size, dtype=bool)
        self.exists = np.zeros(size, dtype=bool)
        self.gain = np.full(size, np.nan)
        self.cover = np.zeros(size, dtype=np.float64)
        self.rows = np.zeros(size, dtype=np.int64)
        self.threshold = np.full(size, np.nan)
        self.exists[0] = True

    def arrays(self) -> dict:
        return {"feature": self.feature, "bin": self.bin, "default_left": self.default_left,
                "leaf": self.leaf}


@dataclass
class _Sums:
    """The nodes of one tree whose histograms a pass adds up; ``first`` is the place of the first one."""

    slot: int
    class_id: int
    tree: dict
    features: np.ndarray
    nodes: np.ndarray
    first: int


class BoostedTreesTrainer:
    """Fits softmax boosted trees on a DataFrame holding the features and an integer label."""

    def __init__(self, features=FEATURES, label: str = LABEL, num_class: int = 5, max_bins: int = 256,
                 fold_every: int = 10, max_collected_cells: int = MAX_COLLECTED_CELLS):
        self.features = list(features)
        self.label = label
        self.num_class = int(num_class)
        self.max_bins = int(max_bins)
        self.fold_every = int(fold_every)
        self.max_collected_cells = int(max_collected_cells)

    # ------------------------------------------------------------ public API

    def fit(self, df: DataFrame, params: BoostParams = BoostParams(), model_id: int = 0,
            name: str = "") -> TreeEnsemble:
        return self.fit_slots(df, [Slot(params)], model_ids=[model_id], names=[name]).models[0]

    def fit_slots(self, df: DataFrame, slots: list[Slot], fold_column: str | None = None,
                  track_loss: bool = False, model_ids=None, names=None) -> FitResult:
        """Grow one model per slot in shared passes over ``df``.

        Rows whose ``fold_column`` equals a slot's ``holdout`` are not trained on
        by that slot; with ``track_loss`` the mean softmax loss of trained and
        held-out rows is recorded after every round.
        """
        checkpoint_root(df.sparkSession)
        F_ = len(self.features)
        K, S = self.num_class, len(slots)
        missing_bin = self.max_bins
        # Rows that a slot must not see don't shape its bins either: one set of cuts per held-out fold.
        folds = sorted({s.holdout for s in slots}, key=repr)
        cuts = [self._cut_points(df if h is None or not fold_column else
                                 df.where(~F.col(fold_column).eqNullSafe(F.lit(h)))) for h in folds]
        self._cut_set = [folds.index(s.holdout) for s in slots]
        table = self._binned_table(df, fold_column, cuts, missing_bin, slots)
        trees: list[list[list[_Tree]]] = [[] for _ in range(S)]  # slot -> round -> class
        history = []
        max_rounds = max(s.params.n_estimators for s in slots)
        for r in range(max_rounds):
            active = [s for s in range(S) if r < slots[s].params.n_estimators]
            round_trees = {s: [_Tree(slots[s].params.max_depth) for _ in range(K)] for s in active}
            masks = {s: self._column_masks(slots[s].params, r, F_) for s in active}
            depth = max(slots[s].params.max_depth for s in active)
            former, summed = table, {}
            if r:
                table = self._add_round(table, {s: t[-1] for s, t in enumerate(trees) if len(t) == r}, K,
                                        r % self.fold_every == 0)
            for level in range(depth):
                growing = [s for s in active if level < slots[s].params.max_depth
                           and any(len(_nodes_at(t, level)) for t in round_trees[s])]
                if not growing:
                    break
                losses, summed = self._level_pass(table, slots, growing, round_trees, masks, level, r, cuts,
                                                  track_loss and level == 0 and r > 0, summed)
                history.extend(losses)
                if former is not table:
                    former.unpersist()  # this round's table is cached by now
                    former = table
            for s in active:
                for t in round_trees[s]:
                    self._close_leaves(t)
                trees[s].append(round_trees[s])
            log.info("round %d done", r + 1)
        if track_loss:
            last = self._add_round(table, {s: t[-1] for s, t in enumerate(trees) if len(t) == max_rounds}, K, False)
            history.extend(self._losses(self._sums(last, slots, [], max_rounds, True)[1], max_rounds))
            last.unpersist()
        table.unpersist()
        models = []
        for s, slot in enumerate(slots):
            mid = (model_ids or [0] * S)[s]
            nm = (names or [""] * S)[s]
            models.append(self._ensemble(trees[s], slot.params, mid, nm))
        return FitResult(models, pd.DataFrame(history))

    # ------------------------------------------------------------ preparation

    def _cut_points(self, df: DataFrame) -> list[np.ndarray]:
        """At most ``max_bins - 1`` cut points per feature: exact quantiles of its finite values."""
        def finite(f):
            v = null_if_nan(quoted(f).cast("double"))
            return F.when(~v.isin(float("inf"), float("-inf")), v)

        plain = [f"_x{i}" for i in range(len(self.features))]
        found = exact_quantiles(df.select(*[finite(f).alias(p) for f, p in zip(self.features, plain)]), plain,
                                [i / self.max_bins for i in range(1, self.max_bins)])
        cuts = {r["feature"]: r["quantiles"] for r in found.collect()}
        return [np.unique(np.array(cuts.get(p, []), dtype=np.float64)) for p in plain]

    def _binned_table(self, df: DataFrame, fold_column, cuts, missing_bin: int, slots: list[Slot]) -> RDD:
        nf, width = len(self.features), len(slots) * self.num_class
        feats = [quoted(f).cast("double").alias(f"_x{i}") for i, f in enumerate(self.features)]
        columns = {"_y": quoted(self.label).cast("int")}
        if fold_column:
            columns["_fold"] = F.col(fold_column).cast("int")
        if any(s.params.subsample < 1 for s in slots):
            columns["_rk"] = F.xxhash64(*[quoted(f) for f in self.features], quoted(self.label))
        # Each core gets an even share of the rows, as every level pass waits for its longest task.
        rows = df.select(*feats, *[c.alias(name) for name, c in columns.items()]).repartition(
            df.sparkSession.sparkContext.defaultParallelism)
        block_rows, given = BLOCK_ROWS, set(columns)

        def block(held):
            table = pa.Table.from_batches(held)
            x = np.stack([table.column(i).to_numpy().astype(np.float64) for i in range(nf)])
            bins = np.concatenate([kernels.bin_values(x, c, missing_bin) for c in cuts])

            def whole(name, dtype):
                if name not in given:
                    return b""
                return table.column(name).combine_chunks().fill_null(-1).to_numpy().astype(dtype).tobytes()

            cells = (bins.tobytes(), whole("_y", np.int32), whole("_fold", np.int32), whole("_rk", np.int64),
                     np.zeros((width, len(table))).tobytes())
            return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in cells],
                                              ["bins", "label", "fold", "row_key", "margins"])

        def blocks(batches):
            held, n = [], 0
            for batch in batches:
                while batch.num_rows:
                    part = batch.slice(0, block_rows - n)
                    batch = batch.slice(part.num_rows)
                    held.append(part)
                    n += part.num_rows
                    if n == block_rows:
                        yield block(held)
                        held, n = [], 0
            if n:
                yield block(held)

        table = rows.mapInArrow(blocks, BLOCK_SCHEMA).rdd.map(lambda row: tuple(bytes(c) for c in row))
        table.persist(StorageLevel.MEMORY_AND_DISK)  # a checkpoint computes its table twice, unless it is cached
        table.checkpoint()
        table.count()
        return table

    def _column_masks(self, params: BoostParams, round_no: int, nf: int) -> list[np.ndarray]:
        """Features each class tree of this round may split on (colsample_bytree)."""
        out = []
        for k in range(self.num_class):
            if params.colsample_bytree >= 1.0:
                out.append(np.arange(nf))
                continue
            rng = np.random.default_rng([params.seed, round_no, k])
            n = max(1, int(params.colsample_bytree * nf))
            out.append(np.sort(rng.choice(nf, size=n, replace=False)))
        return out

    # ------------------------------------------------------------ one level

    def _level_pass(self, table, slots, growing, round_trees, masks, level, round_no, cuts, want_loss, parents):
        """Split the nodes of a level. Returns the losses asked for, and each tree's nodes and histograms if held here.

        ``parents`` is what the level above returned.
        """
        K, nf, nbins = self.num_class, len(self.features), self.max_bins + 1
        collected = len(growing) * K * (1 << level) * nf * nbins <= self.max_collected_cells
        wanted, first = [], 0
        for s in growing:
            for k, t in enumerate(round_trees[s]):
                nodes = _nodes_at(t, level)
                if collected and (s, k) in parents:
                    left = nodes[::2]  # nodes come in pairs
                    nodes = np.where(t.rows[left] <= t.rows[left + 1], left, left + 1)
                if len(nodes):
                    wanted.append(_Sums(s, k, t.arrays(), masks[s][k], nodes, first))
                    first += len(nodes)
        found, losses = self._sums(table, slots, wanted, round_no, want_loss, not collected)
        losses = self._losses(losses, round_no) if want_loss else []
        if not collected:
            places = [(w.slot, w.class_id, node) for w in wanted for node in w.nodes]
            for (s, k, node), winner in zip(places, found):
                self._apply_winner(winner, slots[s].params, round_trees[s][k], node, cuts[self._cut_set[s]])
            return losses, {}
        hist = np.concatenate(found, axis=1)
        held = {}
        for w in wanted:
            t, own = round_trees[w.slot][w.class_id], hist[:, w.first:w.first + len(w.nodes)]
            nodes, p = w.nodes, slots[w.slot].params
            if (w.slot, w.class_id) in parents:
                above, sums_above = parents[w.slot, w.class_id]
                rest = sums_above[:, np.searchsorted(above, (nodes - 1) // 2)] - own
                nodes = np.concatenate([nodes, nodes + np.where(nodes % 2, 1, -1)])
                order = np.argsort(nodes)
                nodes, own = nodes[order], np.concatenate([own, rest], axis=1)[:, order]
            held[w.slot, w.class_id] = nodes, own
            for node, winner in zip(nodes, kernels.best_splits(own, p.reg_lambda, p.min_child_weight)):
                self._apply_winner(winner, p, t, node, cuts[self._cut_set[w.slot]])
        return losses, held

    def _sums(self, table, slots, wanted: list[_Sums], round_no: int, want_loss: bool,
              search: bool = False) -> tuple[list, np.ndarray | None]:
        """Summed histograms (sums x nodes x features x bins) of the wanted nodes, in stretches in their order.

        With ``search`` the best split of each node instead. With ``want_loss`` also the number of rows and the loss
        of each slot's trained and held-out rows.
        """
        K, nf, nbins, missing_bin = self.num_class, len(self.features), self.max_bins + 1, self.max_bins
        specs = [(sl.holdout, int(sl.params.seed), float(sl.params.subsample)) for sl in slots]
        cut_set, fixed, most = self._cut_set, FIXED_POINT, HELD_CELLS
        places = sum(len(w.nodes) for w in wanted)
        dense = places * nf * nbins <= most
        share = np.clip(places * nf * nbins / table.ctx.defaultParallelism, *SUMMED_CELLS)
        stretch = max(1, int(share) // (nf * nbins))  # nodes that one task adds up
        parts = math.ceil(places / stretch)
        level = int(wanted[0].nodes[0] + 1).bit_length() - 1 if wanted else 0
        used = sorted(range(len(slots)) if want_loss else {w.slot for w in wanted})
        by_slot = {s: [(w.class_id, w.tree, w.features, w.nodes, w.first) for w in wanted if w.slot == s] for s in used}

        def dealt(cells, sums):
            """Ascending cells and their sums, cut at the stretches of nodes."""
            bounds = np.searchsorted(cells, np.arange(parts + 1) * (stretch * nf * nbins))
            for part, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if a < b:
                    yield part, (cells[a:b] - part * stretch * nf * nbins, sums[:, a:b])

        def histograms(blocks):
            total = np.zeros((3, places, nf, nbins), dtype=np.int64) if dense else None
            losses = np.zeros((3, 2 * len(specs)), dtype=np.int64)
            held, count = [], 0
            for block in blocks:
                all_bins, y, fold, row_key, margins = kernels.columns_of(block)
                n = len(y)
                sets = {c: kernels.with_missing_left(all_bins[c * nf:(c + 1) * nf], missing_bin)
                        for c in {cut_set[s] for s in used}}
                for s in used:
                    holdout, seed, subsample = specs[s]
                    bins = sets[cut_set[s]]
                    p = kernels.softmax(margins[s * K:(s + 1) * K])
                    out = fold == holdout if len(fold) and holdout is not None else np.zeros(n, dtype=bool)
                    if want_loss:
                        loss = np.rint(-np.log(np.maximum(p[y, np.arange(n)], 1e-15)) * fixed).astype(np.int64)
                        for i, side in enumerate((~out, out)):
                            losses[:2, 2 * s + i] += side.sum(), loss[side].sum()
                    trained = ~out
                    if subsample < 1:
                        trained &= kernels.in_subsample(row_key, seed, round_no, subsample)
                    everything = trained.all()
                    for k, tree, features, nodes, first in by_slot[s]:
                        m = len(nodes)
                        place = np.full(len(tree["leaf"]), -1)
                        place[nodes] = np.arange(m) * nbins
                        at = place.take(kernels.route(bins, nf, tree, level))
                        rows, pk, own = None, p[k], y == k
                        if level or not everything:
                            rows = np.flatnonzero((at >= 0) & trained)
                            at, pk, own = at.take(rows), pk.take(rows), own.take(rows)
                        g = np.rint((pk - own) * fixed)
                        h = np.rint(np.maximum(2.0 * pk * (1.0 - pk), 1e-16) * fixed)
                        if not len(at):
                            continue
                        for f in features:
                            keys = at + (bins[f] if rows is None else bins[f].take(rows))
                            if dense:
                                # Sums of a block are below 2^53, so they are exact.
                                for i, weights in enumerate((None, g, h)):
                                    total[i, first:first + m, f] += np.bincount(
                                        keys, weights, m * nbins).astype(np.int64).reshape(m, nbins)
                                continue
                            node, b = np.divmod(keys, nbins)
                            held.append(kernels.exact_sums(
                                ((node + first) * nf + f) * nbins + b,
                                np.stack([np.ones(len(keys)), g, h]).astype(np.int64)))
                            count += len(held[-1][0])
                if count > most:
                    yield from dealt(*joined(held))
                    held, count = [], 0
            if held:
                yield from dealt(*joined(held))
            if dense:
                total = total.reshape(3, -1)
                met = np.flatnonzero(total[0])
                yield from dealt(met, total[:, met])
            if want_loss:
                yield parts, (np.arange(losses.shape[1]), losses)

        def joined(held):
            return kernels.exact_sums(np.concatenate([c for c, _ in held]),
                                      np.concatenate([v for _, v in held], axis=1))

        limits = [(slots[w.slot].params.reg_lambda, slots[w.slot].params.min_child_weight) for w in wanted
                  for _ in w.nodes] if search else []

        def added(part, sums):
            if part == parts:
                total = np.zeros((5, 2 * len(specs)), dtype=np.int64)
            else:
                nodes = min(stretch, places - part * stretch)
                total = np.zeros((5, nodes * nf * nbins), dtype=np.int64)
            for _, (cells, values) in sums:
                total[:, cells] += kernels.split_sums(values)
            if part == parts:
                yield total
                return
            total = total.reshape(5, nodes, nf, nbins)
            if not search:
                yield total
                return
            for i in range(nodes):
                yield from kernels.best_splits(total[:, i:i + 1], *limits[part * stretch + i])

        found = table.mapPartitions(histograms).partitionBy(parts + want_loss, int).mapPartitionsWithIndex(
            added).collect()
        return (found[:-1], found[-1]) if want_loss else (found, None)

    def _apply_winner(self, w: dict, p: BoostParams, t: _Tree, node: int, cuts) -> None:
        G, H, gain = w["G"], w["H"], w["gain"]
        t.cover[node] = H
        if gain > max(p.gamma, 1e-12):
            f, b = int(w["feature"]), int(w["bin"])
            t.feature[node], t.bin[node] = f, b
            t.default_left[node] = bool(w["default_left"])
            t.gain[node] = gain
            t.threshold[node] = float(cuts[f][b - 1])
            gl, hl = w["GL"], w["HL"]
            left, right = 2 * node + 1, 2 * node + 2
            t.exists[left] = t.exists[right] = True
            t.rows[left], t.rows[right] = w["left_rows"], w["rows"] - w["left_rows"]
            t.cover[left], t.cover[right] = hl, H - hl
            t.leaf[left] = -p.learning_rate * gl / (hl + p.reg_lambda)
            t.leaf[right] = -p.learning_rate * (G - gl) / (H - hl + p.reg_lambda)
        else:
            t.is_leaf[node] = True
            t.leaf[node] = -p.learning_rate * G / (H + p.reg_lambda)

    def _close_leaves(self, t: _Tree) -> None:
        """Nodes that exist and did not split are leaves (their value was set from parent stats)."""
        for node in np.nonzero(t.exists)[0]:
            if t.feature[node] < 0:
                t.is_leaf[node] = True

    # ------------------------------------------------------------ margins and loss

    def _add_round(self, table: RDD, trees: dict[int, list[_Tree]], K: int, checkpoint: bool) -> RDD:
        """The table with a finished round added to every row's margins, cached by the first job that reads it."""
        nf, missing_bin, cut_set = len(self.features), self.max_bins, self._cut_set
        grown = {s: [t.arrays() for t in ts] for s, ts in trees.items()}

        def add(block):
            all_bins, _, _, _, m = kernels.columns_of(block)
            m = m.copy()
            sets = {c: kernels.with_missing_left(all_bins[c * nf:(c + 1) * nf], missing_bin)
                    for c in {cut_set[s] for s in grown}}
            for s, ts in grown.items():
                for k, t in enumerate(ts):
                    m[s * K + k] += kernels.leaf_values(sets[cut_set[s]], nf, t)
            return *block[:-1], m.tobytes()

        added = table.map(add).persist(StorageLevel.MEMORY_AND_DISK)
        if checkpoint:
            added.checkpoint()
        return added

    def _losses(self, sums: np.ndarray, round_no: int) -> list[dict]:
        """Mean softmax loss of trained and held-out rows per slot, from the sums that ``_sums`` returns for them."""
        out = []
        for i, (rows, high, low) in enumerate(sums[:3].T.tolist()):
            slot, held_out = divmod(i, 2)
            loss = (high * float(1 << SPLIT_BITS) + low) / FIXED_POINT
            out.append({"slot": slot, "round": round_no, "held_out": bool(held_out),
                        "loss": loss / rows if rows else float("nan"), "rows": rows})
        return out

    # ------------------------------------------------------------ output

    def _ensemble(self, rounds: list[list[_Tree]], params: BoostParams, model_id: int,
                  name: str) -> TreeEnsemble:
        rows = []
        for r, ts in enumerate(rounds):
            for k, t in enumerate(ts):
                for node in np.nonzero(t.exists)[0]:
                    split = t.feature[node] >= 0
                    rows.append({
                        "round": r, "class_id": k, "node_id": int(node),
                        "feature": self.features[int(t.feature[node])] if split else None,
                        "threshold": float(t.threshold[node]) if split else np.nan,
                        "default_left": bool(t.default_left[node]) if split else None,
                        "left_id": int(2 * node + 1) if split else None,
                        "right_id": int(2 * node + 2) if split else None,
                        "leaf_value": np.nan if split else float(t.leaf[node]),
                        "gain": float(t.gain[node]) if split else np.nan,
                        "cover": float(t.cover[node]),
                    })
        nodes = pd.DataFrame(rows, columns=["round", "class_id", "node_id", "feature", "threshold",
                                            "default_left", "left_id", "right_id", "leaf_value",
                                            "gain", "cover"])
        return TreeEnsemble(model_id=model_id, features=list(self.features), num_class=self.num_class,
                            nodes=_normalise_nodes(nodes), name=name, params=params.catalog_params())

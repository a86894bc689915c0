"""Text quality by Bradley-Terry ranking: scores learned from pairs of a preferred and a rejected text."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewell.llm.common import SubstringHash, byte_values, combined, is_marked, marked_hashes, text_slices
from gradewell.operators.quantiles import exact_quantiles
from gradewell.sources.tables import read_table

#: Training scores are told apart in steps of this width, and up to this distance from the mean text.
_STEP, _FARTHEST = 1 / 8, 64
#: The score that marks the threshold between rejected and accepted texts.
ACCEPTED = 0.7

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_CLASSES = {
    "letters": lambda c: chr(c).isalpha() and c < 128, "capitals": lambda c: 65 <= c <= 90,
    "digits": lambda c: 48 <= c <= 57, "beyond_ascii": lambda c: c >= 128, "lines": lambda c: c == 10,
    "sentence_marks": lambda c: chr(c) in ".,;:?", "control": lambda c: c < 32 and c not in (9, 10, 13),
    **{f"mark_{ord(m)}": (lambda c, m=m: c == ord(m)) for m in "!#$%&*+-/<=>@[\\]^_`{|}~()\"'"},
}
_TABLES = {name: np.array([test(c) for c in range(256)]) for name, test in _CLASSES.items()}
FEATURES = ["words", "word_length", "repeated_words", "long_words", "unspaced", *_TABLES]


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text: shares of kinds of characters and words. A null text counts as empty."""
    out = []
    for _, _, data, at in text_slices(texts):
        n = np.maximum(np.diff(at), 1)
        word = np.append(~_SPACE[data], False)
        before = np.append(False, word[:-1])
        inner = at[:-1][at[1:] > at[:-1]]
        before[inner] = False
        starts = np.flatnonzero(word & ~before)
        after = np.append(word[1:], False)
        after[at[1:][at[1:] > at[:-1]] - 1] = False
        ends = np.flatnonzero(word & ~after) + 1
        bounds = np.searchsorted(starts, at)
        hashes = SubstringHash(byte_values(fold_case=True)[data])(starts, ends)
        count = np.diff(bounds)
        some = np.maximum(count, 1)
        length = np.append(0, np.cumsum(ends - starts))
        long = np.append(0, np.cumsum(ends - starts > 20))
        distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:])])
        columns = [np.log1p(count), np.diff(length[bounds]) / some, 1 - distinct / some,
                   np.diff(long[bounds]) / some, np.diff(length[bounds]) / n]
        for table in _TABLES.values():
            total = np.append(0, np.cumsum(table[data], dtype=np.int64))
            columns.append(np.sqrt(np.diff(total[at]) / n))
        out.append(np.stack(columns, 1))
    return np.concatenate(out) if out else np.zeros((0, len(FEATURES)))


@dataclass(frozen=True)
class QualityRanker:
    """A linear score of text features; ``cut`` is the score that separates rejected from accepted texts."""

    centre: np.ndarray
    weights: np.ndarray
    cut: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1, with ``ACCEPTED`` at the cut."""
        raw = (features - self.centre) @ self.weights - self.cut
        return 1 / (1 + np.exp(-np.clip(raw + np.log(ACCEPTED / (1 - ACCEPTED)), -30, 30)))


def fit_ranker(features: np.ndarray, good: np.ndarray) -> QualityRanker:
    """``train_ranker`` for features that are at hand: one row per text, and whether it is a good one."""
    return _fit(lambda part: part(features, good), lambda weights, share: np.quantile(features @ weights, share))


def _fit(total: Callable, quantile: Callable, decay: float = 1e-3, steps: int = 25) -> QualityRanker:
    """Newton's method for the mean logistic loss over all pairs of a good and a bad text.

    ``total(part)`` adds up ``part(features, good)`` over all texts, ``quantile(weights, share)`` is one of their
    weighted features. Pairs are never formed: what a text adds to the sums depends on its own score and on how many
    texts of the other kind have each score.
    """
    width = len(FEATURES)
    n, sums, squares = np.split(total(lambda x, good: np.stack(
        [np.concatenate([[side.sum()], x[side].sum(0), (x[side]**2).sum(0)]) for side in (good, ~good)])),
        [1, 1 + width], axis=1)
    bad_share = n[1, 0] / max(1, n.sum())
    if not n.all():
        return QualityRanker(np.zeros(width), np.zeros(width), 0.0)
    centre = sums.sum(0) / n.sum()
    spread = np.sqrt(np.maximum(squares.sum(0) / n.sum() - centre**2, 0))
    scale = np.where(spread > 1e-7, 1 / np.maximum(spread, 1e-7), 0)
    bins = int(2 * _FARTHEST / _STEP) + 1
    at = np.arange(bins) * _STEP - _FARTHEST

    def place(x, w):
        return np.rint((np.clip(x @ w, -_FARTHEST, _FARTHEST) + _FARTHEST) / _STEP).astype(int)

    def by_score(w):
        """Loss, gradient and the weights of the curvature at ``w``."""
        def part(features, good):
            x = (features - centre) * scale
            found, b = np.zeros((2, bins, 1 + width)), place(x, w)
            np.add.at(found, (np.where(good, 0, 1), b), np.column_stack([np.ones(len(x)), x]))
            return found

        (n_good, n_bad), (x_good, x_bad) = (lambda f: (f[:, :, 0] / n, f[:, :, 1:] / n[:, :, None]))(total(part))
        ahead = np.subtract.outer(at, at)
        wrong = 1 / (1 + np.exp(ahead))
        loss = n_good @ np.logaddexp(0, -ahead) @ n_bad + decay / 2 * w @ w
        gradient = (n_good @ wrong) @ x_bad - (wrong @ n_bad) @ x_good + decay * w
        bend = wrong * (1 - wrong)
        cross = x_good.T @ bend @ x_bad
        return loss, gradient, np.stack([bend @ n_bad, n_good @ bend]) / n, cross + cross.T

    def curvature(w, weights, cross):
        def part(features, good):
            x = (features - centre) * scale
            return (x * weights[np.where(good, 0, 1), place(x, w)][:, None]).T @ x

        return total(part) - cross + decay * np.eye(width)

    w = np.zeros(width)
    loss, gradient, weights, cross = by_score(w)
    for _ in range(steps):
        move = np.linalg.solve(curvature(w, weights, cross) + 1e-6 * np.eye(width), gradient)
        while True:
            found = by_score(w - move)
            if found[0] < loss or np.abs(move).max() < 1e-2:
                break
            move = move / 4
        if found[0] >= loss:
            break
        gained, w = loss - found[0], w - move
        loss, gradient, weights, cross = found
        if gained < 1e-4 * loss:
            break
    return QualityRanker(centre, w * scale, float(quantile(w * scale, bad_share) - centre @ (w * scale)))


def labelled_features(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(good, features)`` of each text with a label. Texts are large, so they are never shuffled, only their features."""
    labels = labels.where("quality is not null and doc_id is not null").select(
        "doc_id", (F.col("quality").cast("int") == 1).alias("good"))
    kind = documents.schema["doc_id"].dataType
    key = F.xxhash64(F.col("doc_id").cast(kind)).alias("hash")
    labelled = documents.sparkSession.sparkContext.broadcast(marked_hashes(labels.select(key)))

    def features(batches):
        for batch in batches:
            some = batch.filter(pa.array(is_marked(labelled.value, batch.column(1).to_numpy())))
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.array(list(text_features(some.column(2))), pa.list_(pa.float64()))],
                ["doc_id", "features"])

    found = documents.select("doc_id", key, "text").mapInArrow(
        features, f"doc_id {kind.simpleString()}, features array<double>")
    return found.join(labels, "doc_id").select("good", "features")


def train_ranker(documents: DataFrame, labels: DataFrame) -> QualityRanker:
    """Fit on all of ``labels(doc_id, quality)`` joined with ``documents(doc_id, text)``; 1 marks a good text.

    The cut is the quantile of the training scores that leaves as many texts below it as are bad. With texts of
    one kind only, or none, everything is accepted. Null labels and labels without a document are ignored.
    """
    rows = labelled_features(documents, labels).persist()

    def matrix(column):
        return column.flatten().to_numpy().reshape(-1, len(FEATURES))

    def total(part):
        def states(batches):
            found = [part(matrix(b.column(1)), b.column(0).to_numpy(zero_copy_only=False).astype(bool))
                     for b in batches if b.num_rows]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([pickle.dumps(sum(found))])],
                                                 ["block", "state"])

        parts = rows.mapInArrow(states, "block int, state binary").withColumn("task", F.spark_partition_id())
        # Sums of floating-point numbers depend on their order, so it is fixed.
        none = part(np.zeros((0, len(FEATURES))), np.zeros(0, bool))
        return combined(parts, lambda found: sum(sorted(found, key=lambda s: s.tobytes()))).get(0, none)

    def quantile(weights, share):
        @F.arrow_udf("double")
        def score(column: pa.Array) -> pa.Array:
            return pa.array(matrix(column) @ weights)

        return exact_quantiles(rows.select(score("features").alias("score")), ["score"], [share]).first()["quantiles"][0]

    ranker = _fit(total, quantile)
    rows.unpersist()
    return ranker


def score_quality(documents: DataFrame, ranker: QualityRanker, name: str = "score") -> DataFrame:
    """The documents with the ranker's score of their whole text added; null and empty texts are scored too."""
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(ranker.scores(text_features(text)))

    return documents.withColumn(name, score("text"))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _trained(documents: DataFrame, labels: DataFrame) -> QualityRanker:
    return train_ranker(documents, labels.where(~_held_out(F.col("doc_id"))))


def scored_documents(spark, root: str) -> DataFrame:
    """Every document's quality score; a quarter of the labels is held out to measure it."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(documents, _trained(documents, read_table(spark, root, "labels")))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def drop_poor_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches the cut, all columns kept."""
    scored = score_quality(documents, _trained(documents, labels), "_score")
    return scored.where(F.col("_score") >= ACCEPTED).drop("_score")

"""Log-probabilities of texts under a maximum-entropy model of words, learned from the same corpus.

A word is drawn in three steps: one of 32 classes, one of the 32 groups of that class, and a word of the group. The
first two are softmaxes over hashed features of the words before: each of the last three, which skips those between,
and the last two together. Frequent words have a group of their own. The others share those of their endings and are drawn
there by discounted counts of the whole corpus, so the vocabulary has no bound.
"""

from __future__ import annotations

import pickle
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewell.llm.common import PARTS, combined, join_sized, mixed, most_frequent, written
from gradewell.sources.tables import read_table

#: Classes, and groups in each.
WIDTH = 32
#: Groups that hold one frequent word each; endings share the others.
OWN_GROUPS = 768
#: Words whose counts every task holds; those of others are joined.
FREQUENT_WORDS = 1 << 18
#: Shares of the texts that each round of training reads: tasks train apart, then their weights are averaged.
ROUNDS = ((0, 2), (2, 8))

#: Stands behind each text's words; no word has white space.
_END = b"\n"
_LONG_WORD = 64
_HELD = 400_000
_SLICE = 1 << 20
_BATCH = 4096
_RATE = 0.8


def words_of(text: str | None) -> list[bytes]:
    """The text's words in lower case and one end. A hash with the same ending stands for a very long word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if words and len(max(words, key=len)) > _LONG_WORD:
        words = [w if len(w) <= _LONG_WORD else b" " + xxhash.xxh3_128_digest(w) + w[-2:] for w in words]
    return [*words, _END]


def _key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - 2**63


def _shared_group(word: bytes) -> int:
    return OWN_GROUPS + zlib.crc32(word[-2:]) % (WIDTH * WIDTH - OWN_GROUPS)


def _slices(texts: list[str | None]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words of consecutive texts and where each text starts, about a million characters at a time."""
    words, starts, size = [], [], 0
    for text in texts:
        starts.append(len(words))
        words += words_of(text)
        size += len(text or "")
        if size > _SLICE:
            yield words, np.array(starts)
            words, starts, size = [], [], 0
    if starts:
        yield words, np.array(starts)


def _word_counts(documents: DataFrame) -> DataFrame:
    """``(word, times, learned)``: how often each word stands in ``documents(text, learn)``, and in those to learn."""
    schema = pa.schema([("word", pa.binary()), ("times", pa.int64()), ("learned", pa.int64())])

    def gather(batches):
        seen = {True: Counter(), False: Counter()}

        def held():
            for learn, counts in seen.items():
                times = pa.array(counts.values(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(counts.keys(), pa.binary()), times, times if learn else pa.array([0] * len(times), pa.int64())],
                    schema=schema)
                counts.clear()

        for batch in batches:
            for text, learn in zip(batch.column(0), batch.column(1).to_pylist()):
                seen[learn].update(words_of(text.as_py()))
                if len(seen[True]) + len(seen[False]) > _HELD:
                    yield from held()
        yield from held()

    return written(documents.select("text", "learn").mapInArrow(gather, "word binary, times long, learned long").groupBy(
        "word").agg(F.sum("times").alias("times"), F.sum("learned").alias("learned")), "words")


@dataclass
class Vocabulary:
    """Groups of words, and for frequent words what their counts add to a text's scores."""

    own: dict[bytes, int]
    frequent: dict[bytes, int]
    groups: np.ndarray
    terms: np.ndarray

    def group(self, word: bytes) -> int:
        found = self.own.get(word)
        return _shared_group(word) if found is None else found

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the frequent ones, or -1, and its group."""
        places = np.fromiter(map(self.frequent.get, words, [-1] * len(words)), np.int32, len(words))
        groups = self.groups[places]
        rare = np.flatnonzero(places < 0)
        groups[rare] = [self.group(words[i]) for i in rare]
        return places, groups


def _contexts(groups: np.ndarray, starts: np.ndarray, end: int) -> list[np.ndarray]:
    """Hashes of what stands before each word: each of the last three groups, and the last two together."""
    place = np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups))))
    back = []
    for k in (1, 2, 3):
        before = np.full(len(groups), end, np.uint64)
        before[k:] = groups[:-k]
        back.append(np.where(place >= k, before, np.uint64(end)))
    one, two, three = back
    size = np.uint64(WIDTH * WIDTH)
    return [mixed((x + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)) for x in (
        one, two + size, three + size * np.uint64(2), (one + size) * size * np.uint64(4) + two)]


class Softmaxes:
    """Feature weights of the class softmax and of those over the groups of each class."""

    def __init__(self, counts: np.ndarray):
        each = counts.reshape(WIDTH, WIDTH) + 1.0
        self.class_bias = np.log(each.sum(1) / each.sum()).astype(np.float32)
        self.group_bias = np.log(each / each.sum(1, keepdims=True)).astype(np.float32)
        self.weights = [np.zeros((1 << 15, WIDTH), np.float32), np.zeros((1 << 16, WIDTH), np.float32)]
        self.evidence = [np.zeros(len(w), np.float32) for w in self.weights]

    def _steps(self, contexts: list[np.ndarray], groups: np.ndarray):
        """For the class and the group: the weights' rows, the biases and the right answer."""
        classes = groups // WIDTH
        yield 0, [(c >> np.uint64(49)).astype(np.uint16) for c in contexts], self.class_bias, classes
        own = (classes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
        yield 1, [(mixed(c + own) >> np.uint64(48)).astype(np.uint16) for c in contexts], self.group_bias[
            classes], groups % WIDTH

    def _chances(self, table: int, rows: list[np.ndarray], bias: np.ndarray) -> np.ndarray:
        scores = bias + self.weights[table].take(rows[0], 0)
        for r in rows[1:]:
            scores += self.weights[table].take(r, 0)
        np.exp(np.clip(scores, -40, 40, out=scores), out=scores)
        scores /= (scores @ np.ones(WIDTH, np.float32))[:, None]
        return scores

    def score(self, contexts: list[np.ndarray], groups: np.ndarray) -> np.ndarray:
        """The natural log-probability of each word's group given what stands before."""
        out = np.zeros(len(groups))
        for a in range(0, len(groups), _BATCH):
            part = slice(a, a + _BATCH)
            for table, rows, bias, right in self._steps([c[part] for c in contexts], groups[part]):
                out[part] += np.log(self._chances(table, rows, bias)[np.arange(len(right)), right])
        return out

    def learn(self, contexts: list[np.ndarray], groups: np.ndarray) -> None:
        """One gradient step a batch; each row of weights has a step size that falls with its gradients so far."""
        for a in range(0, len(groups), _BATCH):
            part = slice(a, a + _BATCH)
            for table, rows, bias, right in self._steps([c[part] for c in contexts], groups[part]):
                slope = self._chances(table, rows, bias)
                slope[np.arange(len(right)), right] -= 1
                flat = np.concatenate(rows)
                order = np.argsort(flat, kind="stable")
                flat = flat[order]
                first = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
                # Seen as complex, two columns are added at once.
                sums = np.add.reduceat(slope.take(order % len(right), 0).view(np.complex64), first).view(np.float32)
                at, evidence = flat[first], self.evidence[table]
                evidence[at] += np.einsum("ij,ij->i", sums, sums)
                sums *= (_RATE / np.sqrt(evidence[at] + np.float32(1e-6)))[:, None]
                self.weights[table][at] = self.weights[table].take(at, 0) - sums

    def learned(self, before: Softmaxes) -> list[tuple]:
        """The rows of weights that changed."""
        out = []
        for weights, evidence, old in zip(self.weights, self.evidence, before.evidence):
            at = np.flatnonzero(evidence != old)
            out.append((at.astype(np.uint16), weights[at].astype(np.float16), (evidence - old)[at]))
        return out


def _averaged(states: list[tuple]) -> tuple:
    """Rows of weights from several tasks, averaged by how much each task had to go by."""
    total, evidence = np.zeros((1 << 16, WIDTH), np.float32), np.zeros(1 << 16, np.float32)
    for rows, weights, weight in states:
        total[rows] += weights * weight[:, None]
        evidence[rows] += weight
    at = np.flatnonzero(evidence)
    return at.astype(np.uint16), (total[at] / evidence[at, None]).astype(np.float16), evidence[at]


def _train(documents: DataFrame, vocabulary, model: Softmaxes) -> Softmaxes:
    context, end = documents.sparkSession.sparkContext, vocabulary.value.own[_END]
    for first, last in ROUNDS:
        shared = context.broadcast(model)

        def learn(batches):
            own = pickle.loads(pickle.dumps(shared.value))
            for batch in batches:
                for words, starts in _slices(batch.column(0).to_pylist()):
                    groups = vocabulary.value.read(words)[1]
                    own.learn(_contexts(groups, starts, end), groups)
            states = own.learned(shared.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array([0, 1], pa.int32()), pa.array([TaskContext.get().partitionId()] * 2, pa.int32()),
                 pa.array([pickle.dumps(s) for s in states], pa.binary())], ["block", "task", "state"])

        share = F.pmod(F.xxhash64("text"), F.lit(8))
        texts = documents.where(F.col("learn") & (share >= first) & (share < last)).select("text")
        for table, (rows, weights, evidence) in combined(texts.mapInArrow(learn, PARTS), _averaged).items():
            model.weights[table][rows] = weights
            model.evidence[table][rows] += evidence
    return model


def score_texts(documents: DataFrame) -> DataFrame:
    """``(doc_id, learn, n_tokens, n_known, train_tokens, base_score, score)`` for each row of
    ``documents(doc_id, text, learn)``, where ``learn`` tells which texts to learn from.

    Words are stretches without white space, A-Z lower-cased; an end follows them. ``score`` is the text's log10
    probability, ``base_score`` that of independent words with half a count added. In both, all words that the
    learned texts lack are one event (in ``score``, one in each group). A null text has no words, only the end.
    Repeated rows and null doc_ids are kept; other columns are ignored.
    """
    context = documents.sparkSession.sparkContext
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "learn")
    counts = _word_counts(documents)
    total, types = counts.where("learned > 0").agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count("*")).first()
    own = sorted(most_frequent(counts, "learned", OWN_GROUPS - 1).select("learned", "word").collect(), reverse=True)
    own = {_END: 0} | {w: i + 1 for i, w in enumerate(bytes(r["word"]) for r in own if bytes(r["word"]) != _END)}
    empty = Vocabulary(own, {}, np.zeros(1, np.int64), np.zeros((1, 3)))

    def grouped(batches):
        for batch in batches:
            words = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([_key(w) for w in words], pa.int64()), *batch.columns,
                                              pa.array([empty.group(w) for w in words], pa.int32())],
                                             ["key", "word", "times", "learned", "place"])

    counts = written(counts.mapInArrow(grouped, "key long, word binary, times long, learned long, place int"), "groups")
    sizes = np.zeros((4, WIDTH * WIDTH))
    for r in counts.groupBy("place").agg(F.sum("learned"), F.sum((F.col("learned") > 0).cast("int")), *(
            F.sum((F.col("learned") == n).cast("int")) for n in (1, 2))).collect():
        sizes[:, r[0]] = r[1:]
    discount = np.clip(np.maximum(sizes[2], 0.5) / (np.maximum(sizes[2], 0.5) + 2 * sizes[3]), 0.05, 0.9)
    discount[sizes[1] == 0] = 1
    discount[list(own.values())] = 0

    def terms(learned: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether the word is known, its base score, and its log10 probability within its group."""
        count, off = np.maximum(sizes[0, place], 1), discount[place]
        lacking = np.where(off > 0, np.maximum(off * np.maximum(sizes[1, place], 1), 1e-9) / count, 1)
        inner = np.where(learned > 0, (learned - off) / count, np.minimum(lacking, 1))
        return np.stack([learned > 0, np.log10((learned + 0.5) / (total + 0.5 * (types + 1))), np.log10(inner)], 1)

    top = most_frequent(counts, "times", FREQUENT_WORDS).select("word", "learned", "place").toArrow()
    place = np.append(top["place"].to_numpy(), 0).astype(np.int64)
    known = context.broadcast(Vocabulary(own, {w: i for i, w in enumerate(top["word"].to_pylist())}, place,
                                         terms(np.append(top["learned"].to_numpy(), 0), place)))
    model = context.broadcast(_train(documents, known, Softmaxes(sizes[0])))

    def score(batches):
        vocabulary, row = known.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            sums, keys = [], []
            for words, starts in _slices(batch.column(1).to_pylist()):
                places, groups = vocabulary.read(words)
                values = vocabulary.terms[places] * (places >= 0)[:, None]
                values[:, 2] += model.value.score(_contexts(groups, starts, 0), groups) / np.log(10)
                ends = np.append(starts[1:], len(words))
                sums.append(np.column_stack([ends - starts, np.add.reduceat(values, starts)]))
                rare = np.flatnonzero(places < 0)
                edges = np.searchsorted(rare, np.append(starts, len(words)))
                hashes = [_key(words[i]) for i in rare]
                keys += [hashes[a:b] for a, b in zip(edges[:-1], edges[1:])]
            sums = np.concatenate(sums) if sums else np.zeros((0, 4))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(batch)), pa.int64()), batch.column(0), batch.column(2),
                 pa.array(sums[:, 0].astype(np.int64)), pa.array(sums[:, 1].astype(np.int64)), pa.array(sums[:, 2]),
                 pa.array(sums[:, 3]), pa.array(keys, pa.list_(pa.int64()))],
                ["row", "doc_id", "learn", "n_tokens", "known", "base", "inner", "keys"])
            row += len(batch)

    def rare_terms(batches):
        for batch in batches:
            found = terms(batch.column(1).to_numpy(), batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found[:, 0].astype(np.int64)),
                                              pa.array(found[:, 1]), pa.array(found[:, 2])],
                                             ["key", "rare_known", "rare_base", "rare_inner"])

    texts = written(documents.mapInArrow(score, "row long, doc_id long, learn boolean, n_tokens long, known long, "
                                                "base double, inner double, keys array<long>"), "scores")
    words = counts.select("key", "learned", "place").mapInArrow(
        rare_terms, "key long, rare_known long, rare_base double, rare_inner double")
    rare = written(join_sized(texts.select("row", F.explode("keys").alias("key")), words, "key", "inner", 48).groupBy(
        "row").agg(*(F.sum(c).alias(c) for c in ("rare_known", "rare_base", "rare_inner"))), "rare-words")
    both = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return join_sized(texts.drop("keys"), rare, "row", "left", 64).select(
        "doc_id", "learn", "n_tokens", both("known", "rare_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), both("base", "rare_base").alias("base_score"),
        both("inner", "rare_inner").alias("score"))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def document_scores(spark, root: str) -> DataFrame:
    """How likely every document is, to find odd ones; a fifth of them is held out from learning."""
    documents = read_table(spark, root, "documents").withColumn("learn", ~_held_out(F.col("doc_id")))
    return score_texts(documents).select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                                         "train_tokens", "base_score", "score")

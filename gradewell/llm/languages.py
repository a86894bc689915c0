"""Languages of texts, word by word, with a linear-chain conditional random field.

Affixes, character n-grams and whole words weigh for each language; learned transitions say how readily the
language changes between neighbouring words. Forward-backward gives every word its probabilities, and a text's
language is the one that most of its words are expected to be in.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewell.llm.common import SubstringHash, mixed
from gradewell.sources.tables import read_table

UNKNOWN = "und"
#: Texts of each language that a fit uses at most, give or take sampling noise, and the stretches taken of each.
TRAINING_TEXTS = 600
STRETCHES = 5
STRETCH_WORDS = 12

_FEATURE_BITS = 16
_SLICE_CHARACTERS = 1 << 20
_BLOCK = 64
_tables: dict[str, np.ndarray] = {}


def _letters(text: str) -> np.ndarray:
    """Code points of the text in lower case, with 0 for all that aren't letters."""
    if not _tables:
        points = range(0x110000)
        _tables["letter"] = np.fromiter((chr(c).isalpha() for c in points), bool, len(points))
        _tables["lower"] = np.fromiter(
            (ord(x) if len(x := chr(c).lower()) == 1 else c for c in points), np.uint32, len(points))
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(_tables["letter"][codes], _tables["lower"][codes], 0).astype(np.uint64)


@dataclass
class Words:
    """Words of joined texts: ``first`` to ``last`` of ``letters``, and the feature numbers of each."""

    first: np.ndarray
    last: np.ndarray
    grams: list[np.ndarray]
    single: list[np.ndarray]


def word_features(text: str) -> Words:
    """Words are runs of letters. Pairs and triples of characters, word edges included, give the n-grams."""
    c = np.concatenate([[0], _letters(text), [0, 0, 0]]).astype(np.uint64)
    inside = c > 0
    first, last = (np.flatnonzero(inside[1:] & ~inside[:-1]) + 1, np.flatnonzero(inside[:-1] & ~inside[1:]))

    def number(kind: int, *parts: np.ndarray) -> np.ndarray:
        h = np.full(len(parts[0]), kind, np.uint64)
        for part in parts:
            h = h * np.uint64(0x9E3779B97F4A7C15) + part
        return (mixed(h) >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)

    size = last - first + 1
    head = [np.where(size > k, c[first + k], 0) for k in range(3)]
    tail = [np.where(size > k, c[last - np.minimum(k, size - 1)], 0) for k in range(3)]
    whole = SubstringHash(mixed(c + np.uint64(1)))(first, last + 1)
    return Words(first, last, [number(1, c[:-2], c[1:-1]), number(2, c[:-2], c[1:-1], c[2:])],
                 [number(3, *head), number(4, *tail), number(5, whole)])


def _emissions(words: Words, weights: np.ndarray) -> np.ndarray:
    """Each word's score for each language: its features' weights added up."""
    out = sum(weights[ids] for ids in words.single)
    for reach, ids in enumerate(words.grams):
        for k in range(weights.shape[1]):
            total = np.append(0, np.cumsum(weights[:, k][ids], dtype=np.float64))
            out[:, k] += total[words.last + 1 - reach] - total[words.first - 1]
    return out


def forward_backward(scores: np.ndarray, bounds: np.ndarray,
                     transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Over many chains at once: each place's probabilities of the labels given its whole chain, and given only
    what stands up to there.

    Chain ``i`` holds rows ``bounds[i]`` to ``bounds[i + 1]`` of ``scores``. Chains are cut into blocks whose
    transfer matrices are multiplied first, so a very long chain takes no more steps than a short one.
    """
    labels, step = scores.shape[1], np.exp(transitions)
    length = np.diff(bounds)
    blocks = -(-length // _BLOCK)
    first = np.append(0, np.cumsum(blocks))
    chain = np.repeat(np.arange(len(length)), blocks)
    order = np.arange(len(chain)) - first[chain]
    rows = bounds[chain, None] + order[:, None] * _BLOCK + np.arange(_BLOCK)
    real = rows < bounds[chain + 1, None]
    e = np.exp(scores - scores.max(1, keepdims=True))[np.minimum(rows, max(0, len(scores) - 1))]

    def unit(a: np.ndarray) -> np.ndarray:
        return a / a.sum(tuple(range(1, a.ndim)), keepdims=True)

    whole = np.broadcast_to(np.eye(labels), (len(chain), labels, labels))
    for t in range(_BLOCK):
        whole = np.where(real[:, t, None, None], unit((whole @ step) * e[:, t, None, :]), whole)
    ahead, behind = np.full((len(chain), labels), 1 / labels), np.ones((len(chain), labels))
    by_order = np.argsort(order, kind="stable")
    edges = np.searchsorted(order[by_order], np.arange(1, blocks.max(initial=0) + 1))
    for a, b in zip(edges[:-1], edges[1:]):
        at = by_order[a:b]
        ahead[at] = unit((ahead[at - 1, None, :] @ whole[at - 1])[:, 0])
    for a, b in reversed(list(zip(edges[:-1], edges[1:]))):
        at = by_order[a:b]
        behind[at - 1] = unit((whole[at] @ behind[at, :, None])[:, :, 0])
    so_far, given_all = np.empty_like(e), np.empty_like(e)
    for t in range(_BLOCK):
        ahead = np.where(real[:, t, None], unit((ahead @ step) * e[:, t]), ahead)
        so_far[:, t] = ahead
    for t in reversed(range(_BLOCK)):
        given_all[:, t] = so_far[:, t] * behind
        behind = np.where(real[:, t, None], unit((behind * e[:, t]) @ step.T), behind)
    return unit(given_all[real]), so_far[real]


@dataclass(frozen=True)
class LanguageTagger:
    """Feature weights and transition scores for a list of languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For groups of consecutive texts: the words' probabilities, and where each text's words begin and end."""
        first = 0
        while first < len(texts):
            end, size = first, 0
            while end < len(texts) and (end == first or size + len(texts[end] or "") <= _SLICE_CHARACTERS):
                size += len(texts[end] or "")
                end += 1
            part = [t or "" for t in texts[first:end]]
            words = word_features("\n".join(part))
            starts = np.append(0, np.cumsum([len(t) + 1 for t in part])) + 1
            bounds = np.searchsorted(words.first, starts)
            yield forward_backward(_emissions(words, self.weights), bounds, self.transitions)[0], bounds
            first = end

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's language and the share of its words expected to be in it; ``und`` and 0 without letters."""
        names, shares = [], []
        for chances, bounds in self.tag(texts):
            total = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(chances, 0)])
            each = np.diff(total[bounds], axis=0) / np.maximum(np.diff(bounds), 1)[:, None]
            some = np.diff(bounds) > 0
            names += [self.languages[k] if s else UNKNOWN for k, s in zip(each.argmax(1), some)]
            shares.append(np.clip(np.where(some, each.max(1), 0), 0, 1))
        return names, np.concatenate(shares) if shares else np.zeros(0)


def fit_tagger(stretches: list[tuple[str, str]], steps: int = 40, decay: float = 1e-5) -> LanguageTagger:
    """Learn from ``(language, words)`` stretches by maximum likelihood.

    One to four stretches of random languages make a chain, so transitions are learned from mixed texts.
    """
    languages = sorted({name for name, _ in stretches}) or [UNKNOWN]
    rng, L = np.random.default_rng(5), len(languages)
    stretches = [stretches[i] for i in rng.permutation(len(stretches))]
    words = word_features("\n".join(text for _, text in stretches))
    starts = np.append(0, np.cumsum([len(text) + 1 for _, text in stretches])) + 1
    bounds = np.searchsorted(words.first, starts)
    truth = np.repeat([languages.index(name) for name, _ in stretches], np.diff(bounds)).astype(int)
    cuts = np.append(np.cumsum(rng.integers(1, 5, len(stretches))), len(stretches))
    chains = np.unique(bounds[np.append(0, np.minimum(cuts, len(stretches)))])
    word = np.arange(len(truth))
    ids, owner = list(words.single), [word] * len(words.single)
    for reach, grams in enumerate(words.grams):
        count = words.last + 2 - reach - words.first
        own = np.repeat(word, count)
        ids.append(grams[words.first[own] - 1 + np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)])
        owner.append(own)
    ids, owner = np.concatenate(ids), np.concatenate(owner)
    weights, transitions = np.zeros((1 << _FEATURE_BITS, L)), np.zeros((L, L))
    seen_w, seen_t = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    inner = np.ones(len(truth), bool)
    inner[chains[:-1]] = False
    pairs = np.flatnonzero(inner)
    observed = np.bincount(truth[pairs - 1] * L + truth[pairs], minlength=L * L).reshape(L, L)
    for _ in range(steps if len(truth) else 0):
        chances, so_far = forward_backward(_emissions(words, weights), chains, transitions)
        wrong = np.eye(L)[truth] - chances
        slope = np.stack([np.bincount(ids, wrong[owner, k], len(weights)) for k in range(L)], 1) - decay * weights
        seen_w += slope**2
        weights += 0.3 * slope / np.sqrt(seen_w)
        step = np.exp(transitions)
        expected = step * (so_far[pairs - 1].T @ (chances[pairs] / (so_far[pairs - 1] @ step)))
        slope = (observed - expected) / max(1, len(pairs)) - decay * transitions
        seen_t += slope**2
        transitions += 0.1 * slope / np.sqrt(seen_t)
    return LanguageTagger(languages, weights.astype(np.float32), transitions)


def train_tagger(documents: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageTagger:
    """Fit on ``documents(doc_id, text, lang)``: about ``texts`` texts of each language, chosen by a hash.

    Stretches are taken from all over each text. Rows without text or language are ignored.
    """
    rows = documents.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return fit_tagger([])
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, texts / n))))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share[F.col("lang")] * 1e6)

    def cut(batches):
        for batch in batches:
            found = []
            for text, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # A text without spaces consists of pieces, so its stretches too come from all over it.
                words = re.findall(r"\S{1,40}", text)
                starts = np.linspace(0, max(0, len(words) - STRETCH_WORDS), STRETCHES).astype(int)
                found += [(name, " ".join(words[a:a + STRETCH_WORDS])) for a in np.unique(starts)]
            yield pa.RecordBatch.from_pylist([{"lang": a, "words": b} for a, b in found], pa.schema(
                [("lang", pa.string()), ("words", pa.string())]))

    sample = chosen.select("text", "lang").mapInArrow(cut, "lang string, words string").collect()
    return fit_tagger(sorted((r["lang"], r["words"]) for r in sample))


def detect_languages(documents: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """The documents with ``lang_pred`` and ``score`` added, from their whole texts.

    A null text or one without letters is ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def detect(text):
        import pandas as pd
        names, shares = tagger.predict([t if isinstance(t, str) else None for t in text])
        return pd.DataFrame({"lang_pred": names, "score": shares})

    return documents.withColumn("_found", detect("text")).select(
        *documents.columns, "_found.lang_pred", "_found.score")


def label_words(documents: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """``(doc_id, languages)``: the likeliest language of each word in turn, for texts that mix languages."""
    @F.pandas_udf("array<string>")
    def label(text):
        import pandas as pd
        out = []
        for chances, bounds in tagger.tag([t if isinstance(t, str) else None for t in text]):
            names = np.array(tagger.languages, object)[chances.argmax(1)]
            out += [names[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        return pd.Series(out)

    return documents.select("doc_id", label("text").alias("languages"))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark, root: str) -> DataFrame:
    """Every document's language; a third of the known ones is held out to measure it."""
    documents = read_table(spark, root, "documents")
    tagger = train_tagger(documents.where(~_held_out(F.col("doc_id"))))
    return detect_languages(documents.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "text"),
                            tagger).drop("text")

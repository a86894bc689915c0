"""Phrases that occur together more often than their parts suggest, mined exactly from a whole corpus.

A sample proposes the frequent phrases. One pass over all texts then counts their border: the phrases that the sample
didn't propose though it did propose the two that are a word shorter. These are many and mostly rare, so they are
counted by their hashes alone. A second pass counts, as they are written, the proposed phrases, those of the border
that turned out to be frequent, and the longer ones that consist of such. That leaves nothing open: any other phrase
has a part in the border that is too rare.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewell.llm.common import join_sized, mixed, written
from gradewell.sources.tables import read_table

LONGEST = 4
#: Share of the texts in the sample, and the part of the expected count that makes a phrase a proposal there.
SAMPLE = 0.125
LOWERED = 0.6
#: Marks of proposed phrases: 64 for each of the first ones, within these numbers of bits.
FEWEST_MARKS, MOST_MARKS = 1 << 20, 1 << 29

_STOP = b"."
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", _STOP * 9)
_SLICE = 1 << 19
#: Distinct phrases, and hashes of phrases, that a task gathers before it hands them on.
_HELD, _HELD_HASHES = 500_000, 1 << 21
#: Rows of a batch of counted hashes.
_ROWS = 1 << 16


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (A-Z), with a full stop wherever a phrase can't go on."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_BREAKS).replace(_STOP, b" . ").split()


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """The words of texts of one language at a time, about ``_SLICE`` characters together."""
    held: dict[str, tuple[list, int]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        words, size = held.get(lang, ([], 0))
        text = text.as_py()
        words += words_of(text)
        words.append(_STOP)
        held[lang] = words, size + len(text or "")
        if held[lang][1] > _SLICE:
            yield lang, held.pop(lang)[0]
    for lang, (words, _) in held.items():
        yield lang, words


def phrase_hashes(lang: str, words: list[bytes]) -> Iterator[np.ndarray]:
    """For each length, the hashes of the phrases from each word on, as far as that many words follow."""
    seed = xxhash.xxh64_intdigest(lang.encode())
    single = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(seed)), np.uint64, len(words))
    hashes = single
    for length in range(1, LONGEST + 1):
        yield hashes
        hashes = mixed(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[length:])


class Marks:
    """A set of phrases as bits of a table. Some others may count as members, which costs time only."""

    def __init__(self, bits: np.ndarray | None = None):
        self.bits = np.zeros(1, np.int64) if bits is None else bits

    def with_hashes(self, phrases: DataFrame) -> Marks:
        """These and ``phrases(hash)``. The first ones decide the table's size, which bounds what is collected."""
        bits = self.bits.copy()
        if not bits.any():
            wanted = 64 * max(1, phrases.count())
            bits = np.zeros(min(MOST_MARKS, max(FEWEST_MARKS, 1 << (wanted - 1).bit_length())) // 64, np.int64)
        bit = F.col("hash").bitwiseAND(F.lit(len(bits) * 64 - 1))
        found = phrases.groupBy(F.shiftright(bit, 6).cast("int").alias("at")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
        bits[found["at"].to_numpy()] |= found["bits"].to_numpy()
        return Marks(bits)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        low = (hashes & np.uint64(len(self.bits) * 64 - 1)).astype(np.int64)
        return (self.bits[low >> 6] >> (low & 63)) & 1 == 1


def phrases_to_count(lang: str, words: list[bytes], marks: Marks,
                     missed: Marks | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, where they start, their hashes)`` for the border: phrases that aren't marked though their two parts,
    without the first and without the last word, are. With ``missed``, the frequent part of the border, for all phrases
    that may be frequent: none of their parts is in the rest of the border."""
    reached = possible = np.fromiter(map(_STOP.__ne__, words), bool, len(words))
    for length, hashes in enumerate(phrase_hashes(lang, words), 1):
        marked = marks.holds(hashes)
        if missed is None:
            at = np.flatnonzero(reached & ~marked)
        else:
            possible = possible & (marked | ~reached | missed.holds(hashes))
            at = np.flatnonzero(possible)
        yield length, at, hashes[at]
        reached = reached & marked
        reached, possible = reached[:-1] & reached[1:], possible[:-1] & possible[1:]


def _border(texts: DataFrame, marks: Marks, shortest: int = 1) -> DataFrame:
    """``(hash, n)`` of the border's phrases from ``shortest`` words on. Few are frequent, so none is written out."""
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def count(batches):
        held, size = [], 0

        def counted():
            hashes, n = np.unique(np.concatenate(held), return_counts=True)
            for i in range(0, len(hashes), _ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(hashes[i:i + _ROWS].view(np.int64)),
                                                  pa.array(n[i:i + _ROWS].astype(np.int64))], ["hash", "n"])

        for batch in batches:
            for lang, words in _slices(batch):
                for length, _, hashes in phrases_to_count(lang, words, shared.value):
                    if length >= shortest:
                        held.append(hashes)
                        size += len(hashes)
                if size >= _HELD_HASHES:
                    yield from counted()
                    held, size = [], 0
        if held:
            yield from counted()

    # Most of these phrases are met once in a task, so they are added up only where they meet.
    return texts.mapInArrow(count, "hash long, n long").repartition("hash").groupBy("hash").agg(F.sum("n").alias("n"))


def _count(texts: DataFrame, marks: Marks, missed: Marks) -> DataFrame:
    """``(lang, words, phrase, n)`` of all phrases that may be frequent; length 0 counts all words of a language."""
    shared = texts.sparkSession.sparkContext.broadcast((marks, missed))

    def count(batches):
        seen: dict[tuple[str, int], Counter] = defaultdict(Counter)

        def held():
            for (lang, length), counts in seen.items():
                size = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([length] * size, pa.int32()),
                     pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                     pa.array(counts.values(), pa.int64())], ["lang", "words", "phrase", "n"])
            seen.clear()

        for batch in batches:
            for lang, words in _slices(batch):
                seen[lang, 0][b""] += len(words) - words.count(_STOP)
                for length, at, _ in phrases_to_count(lang, words, *shared.value):
                    seen[lang, length].update([words[i] for i in at.tolist()] if length == 1 else
                                              [b" ".join(words[i:i + length]) for i in at.tolist()])
                if sum(map(len, seen.values())) > _HELD:
                    yield from held()
        yield from held()

    return texts.mapInArrow(count, "lang string, words int, phrase string, n long").groupBy(
        "lang", "words", "phrase").agg(F.sum("n").alias("n"))


def _proposed(sample: DataFrame, least: float) -> Marks:
    """The phrases that occur ``least`` times in the sample, found length by length."""
    marks = Marks()
    for length in range(1, LONGEST):
        marks = marks.with_hashes(written(_border(sample, marks, length).where(F.col("n") >= least), "proposals"))
    return marks


def frequent_phrases(texts: DataFrame, least: int) -> DataFrame:
    """``(lang, words, phrase, n)``: every phrase of one to four words that occurs ``least`` times in its language
    in ``texts(lang, text)``, and with ``words`` 0 the number of all words.
    """
    marks = _proposed(texts.sample(SAMPLE, seed=11), max(2, least * SAMPLE * LOWERED))
    missed = Marks().with_hashes(written(_border(texts, marks).where(F.col("n") >= least), "missed"))
    return written(_count(texts, marks, missed).where(F.col("n") >= least), "phrases")


def collocations(documents: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of two to four words in each language.

    ``a``, ``l`` and ``r`` count the phrase and the two parts of its weakest cut; the score is 2,000,000 a / (l + r)
    there, rounded down; ``n`` counts all words of the language. A phrase is left out if a longer one that holds it
    is at least ``covered`` percent as frequent. Phrases end at punctuation and line breaks. Texts without a
    language count as ``und``; null texts are empty; repeated rows count again.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    found = frequent_phrases(texts, least)
    longer = found.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    part = lambda first, size: F.array_join(F.slice("w", first, size), " ")
    cuts = longer.select("lang", "phrase", "words", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                       part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        counts = found.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        cuts = join_sized(cuts, counts, ["lang", side], "inner", 96)
    score = F.expr("(cast(a as decimal(38, 0)) * 2000000) div (l + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = longer.where("words > 2").select("lang", "a", "w", "words", F.explode(F.sequence(
        F.lit(2), F.col("words") - 1)).alias("size")).select("lang", "a", "w", "size", F.explode(F.sequence(
            F.lit(1), F.col("words") - F.col("size") + 1)).alias("first"))
    covering = inner.groupBy("lang", part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("a").alias("most"))
    kept = weakest.join(covering, ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (F.col("most").cast("decimal(38,0)") * 100 < F.col("a").cast("decimal(38,0)") * covered))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = found.where("words = 0").select("lang", "n")
    return best.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_collocations(spark, root: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(read_table(spark, root, "documents"))

"""Removal of long byte strings that already occurred earlier in the corpus.

Suffix ranks are refined as in prefix doubling: Spark groups positions by the rank of a short string, then by
pairs of that rank with the rank of the text at a growing offset, and drops positions as soon as their string is
unique or reaches past the threshold. Positions are ranked in runs rather than singly. All strings of the
threshold length that share their least short substring form a run; equal runs are settled at once, and only
runs that differ near the ends of a repeated passage are split and ranked again, down to single positions.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.llm.common import (SubstringHash, byte_values, is_marked, join_sized, repeated_hashes, text_slices,
                                  written)
from gradewell.sources.tables import read_table

THRESHOLD_BYTES = 100
#: Bytes of the short strings that are ranked first.
SEED_BYTES = 32
#: Positions that a split run is cut into.
PART = 8

#: In place of an anchor: these positions are known to stand earlier in their own text.
_SETTLED = -2
_RUNS = "core long, whole long, doc_id long, text_hash long, start int, width int, anchor int"


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    reach = 1
    while reach * 2 <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), reach * 2
    return np.minimum(values[:reach - width], values[width - reach:]) if reach < width else values


class _Runs:
    """Runs of neighbouring start positions in a slice of texts whose strings share their least seed."""

    def __init__(self, data: np.ndarray, at: np.ndarray, length: int, seed: int):
        self.hash, self.at, self.length = SubstringHash(byte_values(fold_case=False)[data]), at, length
        span = length - seed + 1
        self.doc = self.start = self.end = np.zeros(0, np.int64)
        self.seed = np.zeros(0, np.uint64)
        if len(data) < length:
            return
        seeds = self.hash.of_length(seed)
        least = _window_least(seeds, span)
        new = np.append(True, least[1:] != least[:-1])
        new[at[at < len(least)]] = True
        start = np.flatnonzero(new)
        end = np.append(start[1:], len(least))
        doc = np.searchsorted(at, start, side="right") - 1
        end = np.minimum(end, at[doc + 1] - length + 1)
        real = end > start
        self.doc, self.start, self.end, self.seed = doc[real], start[real], end[real], least[start[real]]
        self._seeds, self._span = seeds, span

    def _places(self, at: np.ndarray, seed: np.ndarray) -> np.ndarray:
        """Where the seed stands in the strings that start there, or -1 if it stands in several places."""
        spans, out = np.lib.stride_tricks.sliding_window_view(self._seeds, self._span), np.empty(len(at), np.int64)
        for k in range(0, len(at), 1 << 14):
            part = slice(k, k + (1 << 14))
            same = spans[at[part]] == seed[part, None]
            out[part] = np.where(np.count_nonzero(same, 1) == 1, at[part] + same.argmax(1), -1)
        return out

    def anchors(self) -> np.ndarray:
        """Where each run's seed stands, or -1 if it stands in several places."""
        if not len(self.start):
            return self.start
        place = self._places(self.start, self.seed)
        return np.where(place == self._places(self.end - 1, self.seed), place, -1)

    def anchored(self, chosen: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(text, start, end, seed, anchor)`` of the chosen runs; where the seed is repeated, as in periodic
        text, a run is cut so that each piece has one anchor throughout, or strings with several places."""
        anchor = self.anchors()[chosen]
        doc, start, end, seed = (c[chosen] for c in (self.doc, self.start, self.end, self.seed))
        whole, cut = anchor >= 0, np.flatnonzero(anchor < 0)
        width = end[cut] - start[cut]
        run = np.repeat(cut, width)
        at = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(width) - width, width)
        place = self._places(at, seed[run])
        new = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (place[1:] != place[:-1]))[:len(run)])
        last = np.append(new[1:], len(run))[:len(new)] - 1
        pieces = (doc[run[new]], at[new], at[last] + 1, seed[run[new]], place[new])
        return tuple(np.append(a[whole], b) for a, b in zip((doc, start, end, seed, anchor), pieces))


def _batch(*columns) -> pa.RecordBatch:
    names = ["core", "whole", "doc_id", "text_hash", "start", "width", "anchor"]
    kinds = [pa.int64()] * 4 + [pa.int32()] * 3
    return pa.RecordBatch.from_arrays([
        pa.array(c.view(np.int64) if c.dtype == np.uint64 else c).cast(k) for c, k in zip(columns, kinds)], names)


def _seed_counts(texts: DataFrame, length: int, seed: int) -> DataFrame:
    """``(hash, n)``: in how many runs each seed is the least, counting those twice in which it recurs."""
    def seeds(batches):
        for batch in batches:
            for _, _, data, at in text_slices(batch.column(0)):
                runs = _Runs(data, at, length, seed)
                found, n = np.unique(np.append(runs.seed, runs.seed[runs.anchors() < 0]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(n.astype(np.int32))], ["hash", "n"])

    return texts.select("text").mapInArrow(seeds, "hash long, n int")


def _first_runs(texts: DataFrame, length: int, seed: int) -> DataFrame:
    marked = texts.sparkSession.sparkContext.broadcast(repeated_hashes(_seed_counts(texts, length, seed)))

    def runs(batches):
        for batch in batches:
            ids, hashes = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for first, _, data, at in text_slices(batch.column(2)):
                r = _Runs(data, at, length, seed)
                chosen = np.flatnonzero(is_marked(marked.value, r.seed))
                if not len(chosen):
                    continue
                doc, start, end, core, anchor = r.anchored(chosen)
                base = at[doc]
                yield _batch(core, r.hash(start, end + length - 1), ids[first + doc], hashes[first + doc],
                             start - base, end - start, np.where(anchor < 0, -1, anchor - base))

    return written(texts.select("doc_id", "text_hash", "text").mapInArrow(runs, _RUNS), "runs")


def _split_runs(texts: DataFrame, open_runs: DataFrame, length: int, part: int) -> DataFrame:
    """The open runs cut into parts that lie alike relative to their seed, or into single positions."""
    by_text = written(open_runs.groupBy("doc_id", "text_hash").agg(
        *(F.collect_list(c).alias(c) for c in ("start", "width", "anchor"))), "open-runs")

    def runs(batches):
        for batch in batches:
            ids, hashes = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            lists = [batch.column(k) for k in (3, 4, 5)]
            ends = lists[0].value_lengths().to_numpy(zero_copy_only=False).cumsum()
            start, width, anchor = (c.flatten().to_numpy().astype(np.int64) for c in lists)
            for first, end, data, at in text_slices(batch.column(2)):
                own = slice(ends[first - 1] if first else 0, ends[end - 1])
                doc = np.searchsorted(ends, np.arange(own.start, own.stop), side="right") - first
                lo, hi, mark = start[own] + at[doc], start[own] + width[own] + at[doc], anchor[own] + at[doc]
                single = (anchor[own] < 0) | (part == 1)
                size = np.where(single, 1, part)
                mark = np.where(single, hi - 1, mark)
                low, high = (mark - hi + 1) // size, (mark - lo) // size
                count = high - low + 1
                run = np.repeat(np.arange(len(lo)), count)
                step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count) + low[run]
                top = mark[run] - step * size[run]
                a, b = np.maximum(lo[run], top - size[run] + 1), np.minimum(hi[run], top + 1)
                h = SubstringHash(byte_values(fold_case=False)[data])
                core, whole = h(top, top - size[run] + 1 + length), h(a, b + length - 1)
                own_text, place = doc[run], np.where(size[run] == 1, -1, top - at[doc[run]])
                # Periodic text repeats itself: what recurs in the same text is settled here, in whole stretches.
                order = np.lexsort((a, core, own_text))
                order = order[size[run[order]] == 1]
                recurs = np.zeros(len(run), bool)
                recurs[order[1:]] = (core[order[1:]] == core[order[:-1]]) & (own_text[order[1:]] == own_text[order[:-1]])
                later = np.flatnonzero(recurs)[np.argsort(a[recurs], kind="stable")]
                if len(later):
                    new = np.append(True, (np.diff(a[later]) > 1) | (np.diff(own_text[later]) > 0))
                    head, n = later[new], np.diff(np.append(np.flatnonzero(new), len(later)))
                    none = np.zeros(len(head), np.int64)
                    yield _batch(none, none, ids[first + own_text[head]], hashes[first + own_text[head]],
                                 a[head] - at[own_text[head]], n, none + _SETTLED)
                rest = ~recurs
                own_text, a, b = own_text[rest], a[rest], b[rest]
                yield _batch(core[rest], whole[rest], ids[first + own_text], hashes[first + own_text],
                             a - at[own_text], b - a, place[rest])

    joined = join_sized(texts, by_text, ["doc_id", "text_hash"], "inner", 200)
    return written(joined.select("doc_id", "text_hash", "text", "start", "width", "anchor").mapInArrow(runs, _RUNS),
                   "split-runs")


def _ranked(runs: DataFrame) -> DataFrame:
    """Runs with ``seen``, whether an equal run stands earlier, and ``open``, whether a part of it may.

    A run's core is a string that all its positions share; a single position is its own core and thus settled.
    """
    place = F.struct("doc_id", "text_hash", "start")
    settled = runs.where(F.col("anchor") == _SETTLED).select(
        "doc_id", "text_hash", "start", "width", "anchor", F.lit(True).alias("seen"), F.lit(False).alias("open"))
    runs = runs.where(F.col("anchor") != _SETTLED)
    wholes = runs.groupBy("core", "whole", "width").agg(
        F.min(place).alias("first"), F.count("*").alias("n"), F.max(F.expr("core <> whole and anchor < 0")).alias("cyclic"))
    cores = wholes.groupBy("core").agg(F.count("*").alias("wholes"), F.sum("n").alias("n"), F.max("cyclic").alias(
        "cyclic")).where("n > 1 or cyclic")
    ranked = runs.join(wholes.select("core", "whole", "width", "first").join(
        cores.select("core", "wholes"), "core"), ["core", "whole", "width"])
    seen = place > F.col("first")
    still_open = ~seen & (F.col("core") != F.col("whole")) & ((F.col("wholes") > 1) | (F.col("anchor") < 0))
    return written(ranked.select("doc_id", "text_hash", "start", "width", "anchor", seen.alias("seen"),
                                 still_open.alias("open")).where("seen or open").union(settled), "ranked-runs")


def _repeated_spans(texts: DataFrame, length: int, seed: int) -> DataFrame:
    """``(doc_id, text_hash, spans)``: the byte ranges of each text that earlier text covers, merged."""
    ranked = _ranked(_first_runs(texts, length, seed))
    seen = ranked.where("seen")
    for part in (PART, 1):
        ranked = _ranked(_split_runs(texts, ranked.where("open"), length, part))
        seen = seen.union(ranked.where("seen"))

    def merge(batches):
        for batch in batches:
            spans = []
            for starts, widths in zip(batch.column(2), batch.column(3)):
                a, w = (c.values.to_numpy().astype(np.int64) for c in (starts, widths))
                order = np.argsort(a, kind="stable")
                a, b = a[order], np.maximum.accumulate((a + w + length - 1)[order])
                new = np.append(True, a[1:] > b[:-1])
                last = np.append(np.flatnonzero(new)[1:] - 1, len(a) - 1)
                spans.append(np.stack([a[new], b[last]], 1).ravel().astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(spans, pa.list_(pa.int32()))],
                ["doc_id", "text_hash", "spans"])

    by_text = seen.groupBy("doc_id", "text_hash").agg(F.collect_list("start"), F.collect_list("width"))
    return written(by_text.mapInArrow(merge, "doc_id long, text_hash long, spans array<int>"), "spans")


def _with_spans(documents: DataFrame, length: int, seed: int) -> DataFrame:
    keyed = documents.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))).withColumn(
        "_hash", F.xxhash64("text"))
    spans = _repeated_spans(keyed.select(F.col("_id").alias("doc_id"), F.col("_hash").alias("text_hash"), "text"),
                            length, seed).toDF("_id", "_hash", "_spans")
    return join_sized(keyed, spans, ["_id", "_hash"], "left", 96)


def _kept(text: bytes, spans: list[int]) -> bytes:
    edges = [0, *spans, len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def repeated_bytes(documents: DataFrame, length: int = THRESHOLD_BYTES, seed: int = SEED_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256)`` for each row of ``documents(doc_id, text)``.

    A byte goes if a string of ``length`` UTF-8 bytes that covers it also starts earlier: in a text of a
    smaller doc_id or further ahead in its own. Strings are judged on the input and never cross texts. A
    null text counts as empty. Rows without a doc_id come last. Texts that share a doc_id are ordered by a
    hash of the text; a row that repeats both is treated like the first, neither being earlier. Other
    columns are ignored.
    """
    def digest(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                text, spans = text or b"", spans or []
                rows.append((len(text), sum(spans[1::2]) - sum(spans[::2]), len(spans) // 2,
                             hashlib.sha256(_kept(text, spans)).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, zip(*rows))] if rows else
                [batch.column(0), *(pa.array([], k) for k in (pa.int64(), pa.int64(), pa.int64(), pa.string()))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_spans(documents.select("doc_id", "text"), length, seed).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", "_spans").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeated_passages(documents: DataFrame, length: int = THRESHOLD_BYTES,
                             seed: int = SEED_BYTES) -> DataFrame:
    """The documents without the bytes that ``repeated_bytes`` finds; all columns stay, ``n_chars`` follows.

    A character cut in two by the end of a repeated string goes with it.
    """
    @F.pandas_udf("string")
    def cut(text, spans):
        import pandas as pd
        return pd.Series([t if s is None or t is None else _kept(t.encode(), s.tolist()).decode(errors="ignore")
                          for t, s in zip(text, spans)], dtype=object)

    out = _with_spans(documents, length, seed).withColumn("text", F.when(
        F.col("_spans").isNull(), F.col("text")).otherwise(cut("text", "_spans")))
    if "n_chars" in documents.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast("long"))
    return out.select(*documents.columns)


def document_repeats(spark, root: str) -> DataFrame:
    """What is left of every document after passages that occurred earlier are taken out."""
    return repeated_bytes(read_table(spark, root, "documents"))

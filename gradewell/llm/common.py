"""Shared pieces of the text operators: byte views of Arrow columns, string hashes and written steps."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.session import work_path

#: Texts are worked on in slices of about this many bytes; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 19
#: A join side is broadcast up to this many bytes; a larger one is shuffled.
BROADCAST_BYTES = 48 << 20

#: Bits of the table that tells tasks which hashes are marked; one wrongly taken for marked costs time only.
MARK_BITS = 1 << 26

#: Longest substring whose polynomial is its hash.
POLYNOMIAL_CHARACTERS = 256
#: What tasks hand on to :func:`combined`.
PARTS = "block int, task int, state binary"

_BASE = 0x9E3779B97F4A7C15
_tables: dict[str, np.ndarray] = {}


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read back from a table in the shared checkpoint folder: later steps don't
    repeat the work, and a lost executor loses none of it."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_sized(left: DataFrame, right: DataFrame, on, how: str, row_bytes: int) -> DataFrame:
    """Join a written table: broadcast if its counted rows fit ``BROADCAST_BYTES``, else shuffled."""
    fits = right.count() * row_bytes <= BROADCAST_BYTES
    return left.join(F.broadcast(right) if fits else right.hint("merge"), on, how)


def marked_hashes(hashes: DataFrame) -> np.ndarray:
    """A bit table of fixed size that marks each ``hash``."""
    bit = F.col("hash").bitwiseAND(F.lit(MARK_BITS - 1))
    words = hashes.groupBy(F.shiftright(bit, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(MARK_BITS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def repeated_hashes(hashes: DataFrame) -> np.ndarray:
    """A bit table that marks each ``hash`` whose counts ``n`` add up to more than one."""
    return marked_hashes(hashes.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1"))


def is_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    low = hashes.view(np.int64) & (MARK_BITS - 1)
    return (table[low >> 6] >> (low & 63)) & 1 == 1


def most_frequent(counts: DataFrame, column: str, limit: int) -> DataFrame:
    """The rows with the highest counts: as many classes of about equal counts as fit ``limit`` rows whole."""
    level = F.floor(F.log2(F.col(column)) * 8)
    least, rows = None, 0
    for r in sorted(counts.where(F.col(column) > 0).groupBy(level.alias("level")).count().collect(), reverse=True):
        rows += r["count"]
        if rows > limit:
            break
        least = r["level"]
    return counts.where((F.col(column) > 0) & (level >= F.lit(least)))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, UTF-8 bytes, offsets of the rows in them)``; a null text has no bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string()).cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield first, end, data[ends[first]:ends[end]], ends[first:end + 1] - ends[first]
        first = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit value for each byte; with ``fold_case``, A-Z have those of a-z."""
    if f"bytes{fold_case}" not in _tables:
        values = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
        if fold_case:
            values[65:91] = values[97:123]
        _tables[f"bytes{fold_case}"] = values
    return _tables[f"bytes{fold_case}"]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "power" not in _tables or len(_tables["power"]) <= n:
        size = max(n, SLICE_BYTES) + 1
        for name, base in (("power", _BASE), ("inverse", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables["power"], _tables["inverse"]


class SubstringHash:
    """64-bit hashes of any substrings in constant time each: a polynomial of 64-bit ``values`` of the characters.

    Long words of a certain regular kind would have equal polynomials, so longer substrings are hashed as a whole.
    """

    def __init__(self, values: np.ndarray):
        self._values = values
        power, self._inverse = _powers(len(values))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        out = mixed((self._sums[end] - self._sums[start]) * self._inverse[start])
        for i in np.flatnonzero(end - start > POLYNOMIAL_CHARACTERS):
            out[i] = xxhash.xxh3_64_intdigest(self._values[start[i]:end[i]].tobytes())
        return out

    def of_length(self, n: int) -> np.ndarray:
        """The hash of the ``n`` bytes from each position on."""
        count = max(0, len(self._sums) - n)
        return mixed((self._sums[n:] - self._sums[:count]) * self._inverse[:count])


def combined(parts: DataFrame, combine: Callable[[list], object]) -> dict[int, object]:
    """One state for each ``block`` of ``parts(block int, task int, state binary)``, whose states are pickled.

    ``combine`` joins a list of states into one. It sees those of 25 tasks, then joins the results likewise, so a
    group of states stays small however many tasks there are.
    """
    def join(table: pa.Table) -> pa.Table:
        state = combine([pickle.loads(s) for s in table["state"].to_pylist()])
        return pa.table({"block": table["block"][:1], "task": table["task"][:1],
                         "state": pa.array([pickle.dumps(state)], pa.binary())})

    for group in (F.floor(F.col("task") / 25), F.floor(F.col("task") / 25), F.floor(F.col("task") / 25), F.lit(0)):
        parts = parts.withColumn("task", group.cast("int")).groupBy("block", "task").applyInArrow(join, PARTS)
    return {r["block"]: pickle.loads(r["state"]) for r in parts.select("block", "state").collect()}

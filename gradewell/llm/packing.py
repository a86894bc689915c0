"""Packing of texts into training sequences of several permitted lengths.

Best fit with variable capacity: a text goes to the open sequence that it fills most tightly; if none has room,
one of the length that costs least for it is opened. In the end each sequence shrinks to the least permitted
length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewell.llm.common import written
from gradewell.sources.tables import read_table

#: Permitted lengths in UTF-8 bytes, the tokens of a byte-level model.
SEQUENCE_BYTES = (1024, 2048, 4096, 8192, 16384)
#: Texts, or pieces of long ones, that are packed together; more would hardly tighten the sequences.
SHARD_TEXTS = 20_000


def opening_costs(capacities: Sequence[int], lengths: np.ndarray) -> dict[int, int]:
    """For each permitted length ``c``, the length to open for a text that needs ``c``.

    A sequence costs its length and, for attention, a share that grows with its square. The room that a text
    leaves is worth as much as shorter texts are there to fill it.
    """
    capacities, chosen = sorted(capacities), {}
    total, longest = max(1, int(lengths.sum())), capacities[-1]
    for need in capacities:
        costs = []
        for size in (c for c in capacities if c >= need):
            filled = need + (size - need) * float(lengths[lengths <= max(size - need, 0)].sum()) / total
            costs.append((size * (1 + size / (8 * longest)) / filled, size))
        chosen[need] = min(costs)[1]
    return chosen


def pack(lengths: np.ndarray, capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each length its sequence, its offset there and that sequence's final length.

    Every length must be at most the greatest capacity. Longer texts are placed first; ties keep their order.
    """
    capacities = sorted(capacities)
    opens = opening_costs(capacities, lengths)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    size: list[int] = []
    room: list[tuple[int, int]] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at = bisect_left(room, (length, -1))
        if at < len(room):
            _, bin_ = room.pop(at)
        else:
            bin_ = len(used)
            used.append(0)
            size.append(opens[capacities[bisect_left(capacities, length)]])
        sequence[item], offset[item] = bin_, used[bin_]
        used[bin_] += length
        if used[bin_] < size[bin_]:
            insort(room, (size[bin_] - used[bin_], bin_))
    final = np.array([capacities[bisect_left(capacities, u)] for u in used] or [0], np.int64)
    return sequence, offset, final[sequence]


def pack_texts(documents: DataFrame, length: Column, capacities: Sequence[int] = SEQUENCE_BYTES,
               shard_texts: int = SHARD_TEXTS) -> DataFrame:
    """``(doc_id, text_hash, piece, start, length, sequence_id, offset, capacity)``: where each text goes.

    A text longer than the greatest capacity is cut into full sequences and a rest; ``start`` is the piece's
    place in its text. Null and empty texts take no room but keep a row with length 0. Texts are packed in
    shards of about ``shard_texts`` by a hash that covers the row's number, so the work spreads and a shard's size
    is bounded however many rows are alike. Rows that repeat another are packed as often as they occur. Other
    files with the same rows may give another packing.
    """
    longest = max(capacities)
    rows = written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias(
        "text_hash"), F.coalesce(length, F.lit(0)).cast("long").alias("whole"),
        F.monotonically_increasing_id().alias("row")), "lengths")
    count = rows.agg(F.count("*") + F.coalesce(F.sum(F.floor(F.col("whole") / longest)), F.lit(0))).first()[0]
    shards = max(1, round(count / shard_texts))
    pieces = rows.withColumn("start", F.explode(F.sequence(F.lit(0), F.greatest(F.col("whole") - 1, F.lit(
        0)), F.lit(longest)))).select("doc_id", "text_hash", "row", (F.col("start") / longest).cast("int").alias(
            "piece"), "start", F.least(F.col("whole") - F.col("start"), F.lit(longest)).alias("length"))
    salted = pieces.withColumn("shard", F.pmod(F.xxhash64("row", "piece"), F.lit(shards)))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "text_hash", "piece")])
        sequence, offset, capacity = pack(table["length"].to_numpy(), capacities)
        shard = table["shard"][0].as_py()
        return table.drop_columns(["shard", "row"]).append_column("sequence_id", pa.array((shard << 32) + sequence)) \
            .append_column("offset", pa.array(offset)).append_column("capacity", pa.array(capacity))

    return salted.groupBy("shard").applyInArrow(
        place, "doc_id long, text_hash long, piece int, start long, length long, sequence_id long, offset long, "
               "capacity long")


def packed_documents(spark, root: str) -> DataFrame:
    """The sequence and place of every document, measured in UTF-8 bytes."""
    documents = read_table(spark, root, "documents")
    return pack_texts(documents, F.octet_length("text"))

"""Set-similarity join of texts over word shingles: every pair at or above a Jaccard threshold is honoured.

A size-aware join in the heavy-light manner. Small shingle sets enumerate the fixed-size subsets that a
similar set must share. Larger sets go through an inverted index over the least frequent part of their
shingles, in which two similar sets must meet. Sets of the size where the first gets dearer than the second
form the boundary. Texts with equal sets are one class from the start, and pairs inside a list of the index
are made only across groups that are not linked yet, so a large group of copies costs in proportion to its
size. Where the places of a shared shingle in two sets, or the parities of their parts, show that they can't
have enough in common, no pair is made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewell.llm.common import SubstringHash, byte_values, join_sized, mixed, text_slices, written
from gradewell.llm.components import connected_components
from gradewell.sources.tables import read_table

SHINGLE_WORDS = 5
#: Two texts are linked when ``100 * shared >= SIMILARITY * united`` shingles.
SIMILARITY = 75
#: Shingles whose frequency is known to every task; it only decides the order in which shingles are indexed.
FREQUENT_SHINGLES = 1 << 17

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_STEP = np.uint64(0x9E3779B97F4A7C15)
_COUNT_ELEMENTS = 4 << 20
_SKETCH_BINS = 128
#: Sketches rule out a similar pair with a chance of at most e to the minus this.
_SKETCH_CERTAINTY = 28
_PARITY_LONGS = 16
#: How many orders choose the set that a list's others are compared with first, and the further ones.
_PIVOT_ORDERS, _FURTHER_ORDERS = 4, 16
#: A list of this many sets is long: they are compared with so many further ones before all are with each other.
_LONG_LIST, _FURTHER_PIVOTS = 32, 2


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``width`` words.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text of fewer
    words is one run; one without words, empty or null, has an empty set.
    """
    for _, _, data, at in text_slices(texts):
        word = ~_SPACE[data]
        before, after = np.zeros_like(word), np.zeros_like(word)
        before[1:], after[:-1] = word[:-1], word[1:]
        filled = at[:-1][at[1:] > at[:-1]]
        before[filled] = False
        after[at[1:][at[1:] > at[:-1]] - 1] = False
        starts, ends = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        words = SubstringHash(byte_values(fold_case=True)[data])(starts, ends)
        runs = words[:max(0, len(words) - width + 1)].copy()
        for k in range(1, width):
            runs = runs * _STEP + words[k:len(runs) + k]
        runs = mixed(runs)
        bounds = np.searchsorted(starts, at)
        for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - first >= width:
                yield np.unique(runs[first:end - width + 1])
            elif end > first:
                yield np.array([xxhash.xxh3_64_intdigest(words[first:end].tobytes())], np.uint64)
            else:
                yield words[:0]


def _least_overlap(n: int, m: int, similarity: int) -> int:
    return -(-similarity * (n + m) // (100 + similarity))


def _subset_sizes(n: int, boundary: int, similarity: int) -> set[int]:
    """Sizes of overlap that make a set of ``n`` similar to one of any size up to the boundary."""
    return {_least_overlap(n, m, similarity)
            for m in range(-(-similarity * n // 100), min(boundary, 100 * n // similarity) + 1)}


def _prefix(n: int, similarity: int) -> int:
    return n + (similarity * n) // -100 + 1


def choose_boundary(list_length: float, similarity: int = SIMILARITY) -> int:
    """The largest set size up to which enumerating subsets costs no more than scanning lists.

    A posting costs itself and one comparison with each other member of its list.
    """
    boundary = 1
    while sum(comb(boundary + 1, c) for c in _subset_sizes(boundary + 1, boundary + 1, similarity)) <= (
            _prefix(boundary + 1, similarity) * (1 + list_length)):
        boundary += 1
    return boundary


def frequent_values(values: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The values that occur ``least`` times, their counts, and the number of distinct values.

    ``values`` is sorted in place, and only the frequent ones are copied.
    """
    values.sort()
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    distinct = int(np.count_nonzero(first))
    often = first[:max(0, len(values) - least + 1)]
    often &= values[least - 1:] == values[:len(often)]
    start = np.flatnonzero(often)
    found = values[start]
    return found, np.searchsorted(values, found, side="right") - start, distinct


def _frequent(texts: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The most frequent shingles with their counts, and the mean length of the list a shingle is in.

    Counts are taken in each task over a few million shingles at a time and cover all texts; what occurs
    fewer than three times in such a stretch is rare. Repeated sets in a stretch count once.
    """
    def count(batches):
        held, seen, size = [], set(), 0

        def counted():
            values = np.concatenate(held)
            held.clear()
            values, n, distinct = frequent_values(values, 3)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(values.view(np.int64), 0)), pa.array(np.append(n, 0)),
                 pa.array(np.append(np.zeros(len(n), np.int64), distinct))], ["shingle", "n", "distinct"])

        for batch in batches:
            for s in shingle_sets(batch.column(0), width):
                mark = s.tobytes()[:64]
                if len(s) and mark not in seen:
                    seen.add(mark)
                    held.append(s)
                    size += len(s)
                if size >= _COUNT_ELEMENTS:
                    yield counted()
                    seen, size = set(), 0
        if held:
            yield counted()

    counts = written(texts.select("text").mapInArrow(count, "shingle long, n long, distinct long")
                     .groupBy("shingle").agg(F.sum("n").alias("n"), F.sum("distinct").alias("distinct")), "frequent")
    squares, distinct = counts.agg(F.sum(F.col("n") * F.col("n").cast("double")), F.sum("distinct")).first()
    top = counts.where("n > 0").orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toPandas()
    top = top.sort_values("shingle", key=lambda c: c.to_numpy().view(np.uint64))
    share = _prefix(100, SIMILARITY) / 100
    return (top["shingle"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64),
            share * (squares or 0) / max(distinct or 0, 1))


def _name(s: np.ndarray) -> int | None:
    """The same number for equal sets; none for an empty one."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).astype(np.int64)) if len(s) else None


def _sketch(s: np.ndarray) -> bytes:
    """One byte for the least hash in each of 128 ranges, 0 where there is none."""
    out = np.zeros(_SKETCH_BINS, np.uint8)
    if len(s):
        bins = (s >> np.uint64(57)).astype(np.int64)
        first = np.append(True, bins[1:] != bins[:-1])
        out[bins[first]] = (s[first] % np.uint64(255)).astype(np.uint8) + 1
    return out.tobytes()


def _parities(s: np.ndarray) -> np.ndarray:
    """One bit for each of 1024 ranges of hashes: whether an odd number of the set's lies there."""
    odd = np.bincount((s >> np.uint64(54)).astype(np.int64), minlength=64 * _PARITY_LONGS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _index(texts: DataFrame, width: int, similarity: int) -> DataFrame:
    """Per text its set's size, name, sketch and parities, and the keys under which similar sets meet.

    The first ``subsets`` keys stand for subsets; the others are shingles, the least frequent first. Of equal sets
    in a task only one has keys.
    """
    values, counts, list_length = _frequent(texts, width)
    boundary = choose_boundary(list_length, similarity)
    shared = texts.sparkSession.sparkContext.broadcast((values, counts))

    def keys(s: np.ndarray) -> tuple[int, np.ndarray]:
        n, found = len(s), []
        if n <= boundary:
            for size in sorted(_subset_sizes(n, boundary, similarity)):
                found += [xxhash.xxh3_64_intdigest(np.array(c, np.uint64).tobytes(), seed=size)
                          for c in combinations(s.tolist(), size)]
        subsets = len(found)
        if 100 * n // similarity > boundary:
            often, times = shared.value
            rank = np.zeros(n, np.int64)
            if len(often):
                place = np.minimum(np.searchsorted(often, s), len(often) - 1)
                rank = np.where(often[place] == s, times[place], 0)
            found += s[np.argsort(rank, kind="stable")[:_prefix(n, similarity)]].tolist()
        return subsets, np.array(found, np.uint64).view(np.int64)

    def index(batches):
        seen = set()
        for batch in batches:
            n, names, sketches, parities, lists = [], [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                n.append(len(s))
                name = _name(s)
                names.append(name)
                sketches.append(_sketch(s))
                parities.append(_parities(s))
                lists.append((0, s[:0].view(np.int64)) if name is None or name in seen else keys(s))
                seen.add(name)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(sketches, pa.binary()), pa.array(parities, pa.list_(pa.int64())),
                 pa.array([n for n, _ in lists], pa.int32()),
                 pa.array([k for _, k in lists], pa.list_(pa.int64()))],
                ["doc_id", "text_hash", "n_shingles", "node", "sketch", "parities", "subsets", "keys"])

    return written(texts.mapInArrow(
        index, "doc_id long, text_hash long, n_shingles long, node long, sketch binary, parities array<long>, "
               "subsets int, keys array<long>"), "shingle-index")


def _shared_postings(index: DataFrame) -> DataFrame:
    """``(node, key, before, pivot)`` for keys of several sets.

    ``before`` counts the set's shingles ahead of the key; a subset has no place in the order, so it counts as the
    first. ``pivot`` is the set with which the others of the key are compared first.
    """
    keys = index.select("node", "subsets", F.posexplode("keys").alias("place", "key")).select(
        "key", "node", F.greatest(F.col("place") - F.col("subsets"), F.lit(0)).alias("before")).repartition("key")
    of_key = Window.partitionBy("key")
    order = F.xxhash64(F.pmod("key", F.lit(_PIVOT_ORDERS)), "node")
    return keys.select("*", F.min("node").over(of_key).alias("least"), F.max("node").over(of_key).alias("most"),
                       F.min(F.struct(order, "node")).over(of_key).getField("node").alias("pivot")).where(
        "least < most").select("key", "node", "before", "pivot").dropDuplicates(["key", "node"])


def _open_lists(lists: DataFrame, links: DataFrame, turn: int) -> DataFrame:
    """Those ``lists(key, node, before, ahead)`` that hold sets of several groups, with each set's ``root``.

    ``pivot`` is the set with which a list's others are compared next, if they aren't of its group, ``pivot_root``.
    It is one that has links already, if there is any: those that have none are mostly far from all others.
    """
    group = written(connected_components(links), "groups").withColumnRenamed("id", "node")
    lists = lists.select("key", "node", "before", "ahead").join(group, "node", "left").select(
        "key", "node", "before", "ahead", F.coalesce("root", "node").alias("root"), F.isnull("root").alias("alone"))
    order = F.xxhash64(F.pmod("key", F.lit(_FURTHER_ORDERS)), F.lit(turn), "node")
    mixed_lists = lists.groupBy("key").agg(
        F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("size"),
        F.min(F.struct("alone", order, "node", "root")).alias("p")).where("least < most").select(
        "key", "size", F.col("p.node").alias("pivot"), F.col("p.root").alias("pivot_root"))
    return written(lists.drop("alone").join(mixed_lists, "key"), "open-lists")


def _near(x: str, y: str, similarity: int):
    """Whether the sizes and parities of two sets leave room for their similarity.

    Each range of hashes with unlike parities holds a shingle that only one of them has.
    """
    n, m = F.col(f"n_shingles_{x}"), F.col(f"n_shingles_{y}")
    unlike = sum(F.bit_count(F.col(f"parities_{x}")[i].bitwiseXOR(F.col(f"parities_{y}")[i]))
                 for i in range(_PARITY_LONGS))
    return (100 * F.least(n, m) >= similarity * F.greatest(n, m)) & (
        (100 + similarity) * unlike <= (100 - similarity) * (n + m))


def _may_link(similarity: int):
    """Whether two sets ``x`` and ``y`` that share a key can be similar.

    Both sets are in the same order. Of what stands before the key they have at most the shared keys in common,
    and from the key on at most the shorter rest.
    """
    common = F.least("ahead_x", "ahead_y") + F.least(*(F.col(f"n_shingles_{s}") - F.col(f"before_{s}") for s in "xy"))
    return ((100 + similarity) * common >= similarity * (F.col("n_shingles_x") + F.col("n_shingles_y"))) & _near(
        "x", "y", similarity)


def _alike(similarity: int):
    """Whether sets with two sketches and so many shingles together can be similar.

    Each range with unlike bytes holds a shingle that only one set has. For similar sets each filled range is
    alike with a chance of at least ``similarity`` percent; by Hoeffding's bound the allowance for bad luck grows
    as ranges get fewer, so that small sets pass.
    """
    @F.pandas_udf("boolean")
    def alike(x: pd.Series, y: pd.Series, shingles: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(c), np.uint8).reshape(-1, _SKETCH_BINS) for c in (x, y))
        filled, unlike = ((x > 0) | (y > 0)).sum(1), (x != y).sum(1)
        least = filled * similarity / 100 - np.sqrt(filled * _SKETCH_CERTAINTY / 2)
        return ((100 + similarity) * unlike <= (100 - similarity) * shingles) & (filled - unlike >= least)

    return alike


def _linked(texts: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, similarity: int) -> DataFrame:
    """Those pairs of set names ``(a, b)`` whose sets are similar: sketches sort out most, sets decide."""
    columns = "node", "n_shingles", "sketch", "parities", "doc_id"
    side = {x: sets.select(*(F.col(c).alias(f"{c}_{x}") for c in columns)) for x in "ab"}
    near = pairs.join(side["a"], F.col("a") == F.col("node_a")).join(side["b"], F.col("b") == F.col("node_b"))
    near = near.where(_near("a", "b", similarity)).where(_alike(similarity)(
            "sketch_a", "sketch_b", F.col("n_shingles_a") + F.col("n_shingles_b")))
    near = written(near.select("a", "b", "n_shingles_a", "n_shingles_b", "doc_id_a", "doc_id_b"), "near-pairs")
    wanted = written(near.select(F.explode(F.array(
        F.struct(F.col("doc_id_a").alias("doc_id"), F.col("a").alias("node")),
        F.struct(F.col("doc_id_b").alias("doc_id"), F.col("b").alias("node")))).alias("w")).select("w.*").distinct(),
        "compared")

    def elements(batches):
        for batch in batches:
            found = [(node, s.view(np.int64)) for node, s in zip(
                batch.column(0).to_pylist(), shingle_sets(batch.column(1), width)) if node == _name(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in found], pa.int64()),
                 pa.array([s for _, s in found], pa.list_(pa.int64()))], ["node", "elements"])

    whole = join_sized(texts, wanted, "doc_id", "inner", 48).select("node", "text").mapInArrow(
        elements, "node long, elements array<long>")
    whole = written(whole, "compared-sets").dropDuplicates(["node"])
    both = near.join(whole.select(F.col("node").alias("a"), F.col("elements").alias("x")), "a").join(
        whole.select(F.col("node").alias("b"), F.col("elements").alias("y")), "b")
    both = both.withColumn("shared", F.size(F.array_intersect("x", "y")))
    return written(both.where(100 * F.col("shared") >= similarity * (
        F.size("x") + F.size("y") - F.col("shared"))).select("a", "b").distinct(), "links")


def similar_text_groups(documents: DataFrame, width: int = SHINGLE_WORDS,
                        similarity: int = SIMILARITY) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for each row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest doc_id that the row reaches over links, itself included. Texts link
    when their Jaccard similarity over distinct ``width``-word shingles is at least ``similarity`` percent.
    Texts without words, null ones too, link with nothing. Repeated rows stay and share their component.
    A row without a doc_id is in a group only if its words equal those of a row that has one; else its
    component is null. Other columns are ignored.
    """
    return _grouped(documents, width, similarity).select("doc_id", "n_shingles", "component_id")


def _grouped(documents: DataFrame, width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """The groups with each row's ``text_hash`` and ``root``, which names its group even where ids are repeated."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                             F.xxhash64("text").alias("text_hash"))
    index = _index(texts, width, similarity)
    sets = written(index.where("node is not null").groupBy("node").agg(
        F.min_by(F.struct("doc_id", "n_shingles", "sketch", "parities"),
                 F.coalesce("doc_id", F.lit(2**63 - 1))).alias("s"),
        F.count("*").alias("copies")).select("node", "s.*", "copies"), "shingle-sets")

    postings = written(_shared_postings(index), "postings")
    pairs = postings.where("node <> pivot").select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct()
    links = _linked(texts, sets, pairs, width, similarity)

    # What a list's pivot links with is settled, so only the others are left to compare. Long lists get further pivots,
    # as most of a large group of near copies is linked by then and makes no pairs.
    shared_ahead = F.rank().over(Window.partitionBy("node").orderBy("before")) - 1
    rest = _open_lists(postings.withColumn("ahead", F.least("before", shared_ahead)).where("node <> pivot"), links, 0)
    long = F.col("size") >= _LONG_LIST
    for turn in range(1, _FURTHER_PIVOTS + 1):
        pairs = written(rest.where(long & (F.col("root") != F.col("pivot_root"))).select(
            F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct(), "pivot-pairs")
        if pairs.isEmpty():
            break
        links = links.union(_linked(texts, sets, pairs, width, similarity))
        rest = _open_lists(rest.where(~long | (F.col("node") != F.col("pivot"))), links, turn)
    rest = written(rest.join(sets.select("node", "n_shingles", "parities"), "node"), "open-sets")
    x, y = (rest.select("key", *(F.col(c).alias(f"{c}_{s}") for c in (
        "node", "root", "n_shingles", "parities", "before", "ahead"))) for s in "xy")
    pairs = x.join(y, "key").where("node_x < node_y and root_x <> root_y").where(_may_link(similarity))
    pairs = pairs.select(F.col("node_x").alias("a"), F.col("node_y").alias("b")).distinct()
    links = links.union(_linked(texts, sets, pairs, width, similarity))

    reached = connected_components(links).withColumnRenamed("id", "node").join(sets, "node")
    least = reached.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    reached = reached.join(least, "root").select("node", "component_id", "root")
    copies = sets.where("copies > 1").join(reached, "node", "left_anti").select(
        "node", F.col("doc_id").alias("component_id"), F.col("node").alias("root"))
    groups = written(reached.union(copies), "similar-groups")
    return join_sized(index.select("doc_id", "text_hash", "n_shingles", "node"), groups, "node", "left", 56).select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("root", "node").alias("root"))


def similar_documents(spark, root: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return similar_text_groups(read_table(spark, root, "documents"))


def drop_similar_documents(documents: DataFrame) -> DataFrame:
    """The documents without all but one, that of the smallest doc_id, of each group of near copies.

    Rows without a doc_id stay. Of rows that share that doc_id and group, or have no words, one stays; different
    texts under one doc_id are judged each by itself.
    """
    groups = written(_grouped(documents), "document-groups")
    key = F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")
    same = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    dropped = written(groups.where("doc_id <> component_id").select(*key).distinct(), "dropped")
    kept = join_sized(documents, dropped, same, "left_anti", 40)
    least = groups.where("doc_id = component_id")
    repeated = written(least.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    chosen = written(join_sized(least, repeated, "doc_id", "left_semi", 32).groupBy("doc_id", "root").agg(
        F.min("text_hash").alias("text_hash")).select(*key), "chosen")
    return join_sized(kept, repeated, "doc_id", "left_anti", 32).unionByName(
        join_sized(kept, chosen, same, "left_semi", 40).dropDuplicates(["doc_id", "text"]))

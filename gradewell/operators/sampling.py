"""Exact, seeded and partition-independent samples, splits and stratified folds.

Every row gets a 128-bit key from two content hashes salted with the seed and
the purpose (``sample``, ``split``, ``folds``), so the draw depends on the rows
and the seed only, never on partitioning, and a split is unrelated to a sample
with the same seed. Rows are ranked by that key within their stratum, and
segment boundaries sit at exact ranks (the first ``k`` rows are the sample, the
first ``ceil(t * n)`` are the test side, and fold ``i`` holds ranks
``[floor(i * n / k), floor((i + 1) * n / k))``).

No global sort is needed. The row at a boundary rank is found by counting rows
per key bucket (one small aggregation), then narrowing into the bucket holding
the boundary until it is small enough to list its distinct keys. Each pass
moves at most ``MAX_LISTED`` small rows to the driver.

Rows with equal keys are identical rows. When such a group straddles a
boundary, the required number of copies goes to each side; the copies are
produced from one representative row with ``spark.range`` so that even a group
holding a large share of the table is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from gradewell.functions.features import quoted

# Most rows (distinct keys or bucket counts) moved to the driver in one pass.
MAX_LISTED = 65_536
BUCKET_BITS = 16

_H1, _H2, _SEG = "_rank_h1", "_rank_h2", "_segment"


def _unambiguous(df: DataFrame, name: str) -> list[Column]:
    """What to hash of a column: hashes skip NULLs, so their places count, in nested values too."""
    nested = isinstance(df.schema[name].dataType, (ArrayType, MapType, StructType))
    value = F.to_json(F.struct(quoted(name)), {"ignoreNullFields": "false"}) if nested else quoted(name)
    return [quoted(name).isNull(), value]


def with_rank_keys(df: DataFrame, seed: int, salt: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Add two 64-bit content hashes of ``columns`` (default: all), salted by seed and purpose."""
    cols = [part for c in (columns if columns is not None else df.columns) for part in _unambiguous(df, c)]
    return df.withColumns({
        _H1: F.xxhash64(F.lit(f"{salt}:1"), F.lit(int(seed)), *cols),
        _H2: F.xxhash64(F.lit(f"{salt}:2"), F.lit(int(seed)), *cols),
    })


@dataclass
class _Cut:
    stratum: object
    rank: int            # rows of the stratum below this cut
    shift: int = 64      # the boundary lies among rows with (h1 >> shift) == prefix
    prefix: int = 0
    offset: int = 0      # rank of the boundary within that group
    key: tuple | None = None   # (h1, h2) of the boundary key; None for "below everything"
    below_at_key: int = 0      # copies of the boundary key that fall below the cut
    copies_at_key: int = 0


def _stratum_col(strata: str | None) -> Column:
    return F.col(strata) if strata else F.lit(0)


def _group_condition(stratum, shift: int, prefix: int, strata: str | None) -> Column:
    cond = _stratum_col(strata).eqNullSafe(F.lit(stratum))
    if shift < 64:
        cond = cond & (F.shiftright(F.col(_H1), shift) == F.lit(prefix))
    return cond


def _tagged(groups: list, strata: str | None) -> Column:
    """Index of the (disjoint) key group a row falls in, or NULL."""
    tag = None
    for i, (stratum, shift, prefix) in enumerate(groups):
        cond = _group_condition(stratum, shift, prefix, strata)
        tag = F.when(cond, F.lit(i)) if tag is None else tag.when(cond, F.lit(i))
    return tag


def _locate(keyed: DataFrame, cuts: list[_Cut], strata: str | None) -> None:
    """Find the exact boundary key of every cut, narrowing by key buckets.

    Each round is one aggregation over all pending key groups at once: groups
    still too large are split into 2^16 sub-buckets by the next bits of the key,
    and groups small enough have their distinct keys listed.
    """
    pending = [c for c in cuts if c.key is None and c.rank > 0]
    while pending:
        narrow, listable = [], []
        for c in pending:
            # At shift 0 the group shares one h1 value: its distinct keys are few.
            small = c.copies_at_key <= MAX_LISTED or c.shift == 0
            (listable if c.shift < 64 and small else narrow).append(c)
        if narrow:
            groups = sorted({(c.stratum, c.shift, c.prefix) for c in narrow}, key=repr)
            shifts = [max(g[1] - BUCKET_BITS, 0) for g in groups]
            tag = _tagged(groups, strata)
            sub = None
            for i, (g, new_shift) in enumerate(zip(groups, shifts)):
                piece = F.shiftright(F.col(_H1), new_shift)
                sub = F.when(tag == i, piece) if sub is None else sub.when(tag == i, piece)
            rows = (keyed.select(tag.alias("g"), sub.alias("b")).where(F.col("g").isNotNull())
                    .groupBy("g", "b").agg(F.count(F.lit(1)).alias("n")).collect())
            by_group: dict = {}
            for r in rows:
                by_group.setdefault(r["g"], []).append((r["b"], r["n"]))
            for c in narrow:
                i = groups.index((c.stratum, c.shift, c.prefix))
                seen = 0
                for b, n in sorted(by_group.get(i, [])):
                    if seen + n > c.offset:
                        c.shift, c.prefix, c.offset = shifts[i], b, c.offset - seen
                        c.copies_at_key = n  # rows in the new group
                        break
                    seen += n
        if listable:
            groups = sorted({(c.stratum, c.shift, c.prefix) for c in listable}, key=repr)
            tag = _tagged(groups, strata)
            rows = (keyed.select(tag.alias("g"), _H1, _H2).where(F.col("g").isNotNull())
                    .groupBy("g", _H1, _H2).agg(F.count(F.lit(1)).alias("n")).collect())
            by_group = {}
            for r in rows:
                by_group.setdefault(r["g"], []).append((r[_H1], r[_H2], r["n"]))
            for c in listable:
                i = groups.index((c.stratum, c.shift, c.prefix))
                seen = 0
                for h1, h2, n in sorted(by_group.get(i, [])):
                    if seen + n > c.offset:
                        c.key = (h1, h2)
                        c.below_at_key = c.offset - seen
                        c.copies_at_key = n
                        break
                    seen += n
                if c.key is None:
                    raise RuntimeError("boundary rank beyond the rows counted for its group")
        pending = [c for c in pending if c.key is None]


def _below(cut: _Cut) -> Column:
    """Rows strictly below the cut's boundary key (ties handled separately)."""
    if cut.rank <= 0:
        return F.lit(False)
    h1, h2 = cut.key
    return (F.col(_H1) < F.lit(h1)) | ((F.col(_H1) == F.lit(h1)) & (F.col(_H2) < F.lit(h2)))


def _at_key(cut: _Cut) -> Column:
    h1, h2 = cut.key
    return (F.col(_H1) == F.lit(h1)) & (F.col(_H2) == F.lit(h2))


def segment_by_rank(df: DataFrame, cut_ranks, seed: int, salt: str, strata: str | None = None,
                    key_columns: Sequence[str] | None = None, check_counts=None) -> DataFrame:
    """Add ``_segment``: how many of its stratum's cut ranks lie at or below the row's rank.

    ``cut_ranks`` is a callable of (stratum, row count) giving sorted cut ranks.
    Without ``strata`` there is one stratum. ``check_counts`` receives
    {stratum: rows} before any boundary is searched, to validate them.
    """
    keyed = with_rank_keys(df, seed, salt, key_columns)
    # The rank search scans only (stratum, key): keep that narrow projection while it runs.
    narrow = keyed.select(*([strata] if strata else []), _H1, _H2).persist()
    counts = (narrow.groupBy(_stratum_col(strata).alias("s")).agg(F.count(F.lit(1)).alias("n")).collect())
    if check_counts is not None:
        try:
            check_counts({r["s"]: r["n"] for r in counts})
        except Exception:
            narrow.unpersist()
            raise
    cuts: list[_Cut] = []
    for row in counts:
        stratum, n = row["s"], row["n"]
        for r in cut_ranks(stratum, n):
            r = min(max(int(r), 0), n)
            cut = _Cut(stratum=stratum, rank=r, offset=r)
            if r >= n:
                cut.rank, cut.key = n, None  # every row of the stratum is below
            cuts.append(cut)
    search = [c for c in cuts if 0 < c.rank < _count_of(counts, c.stratum)]
    _locate(narrow, search, strata)
    narrow.unpersist()

    stratum = _stratum_col(strata)
    seg = F.lit(0)
    straddling = []
    for c in cuts:
        n = _count_of(counts, c.stratum)
        in_stratum = stratum.eqNullSafe(F.lit(c.stratum))
        if c.rank <= 0:
            at_or_above = F.lit(True)
        elif c.rank >= n:
            at_or_above = F.lit(False)
        else:
            below = _below(c)
            if c.below_at_key == c.copies_at_key:
                below = below | _at_key(c)
            elif c.below_at_key > 0:
                straddling.append(c)
            at_or_above = ~below
        seg = seg + F.when(in_stratum & at_or_above, 1).otherwise(0)
    labelled = keyed.withColumn(_SEG, seg.cast("int"))
    if not straddling:
        return labelled.drop(_H1, _H2)
    # Identical rows that straddle a boundary: drop them, then emit the right
    # number of copies on each side from one representative row.
    groups: dict = {}
    for c in straddling:
        groups.setdefault((c.stratum, c.key), []).append(c)
    plain = labelled
    for (s_value, _), members in groups.items():
        plain = plain.where(~(stratum.eqNullSafe(F.lit(s_value)) & _at_key(members[0])))
    out = plain
    spark = df.sparkSession
    for (s_value, _), members in groups.items():
        tie = labelled.where(stratum.eqNullSafe(F.lit(s_value)) & _at_key(members[0]))
        # Every straddling cut counted these rows as above it; the first
        # below_at_key copies of each cut go one segment lower.
        top = _segment_of_key(members[0].key, [c for c in cuts if c.stratum == s_value],
                              _count_of(counts, s_value))
        lower = F.lit(0)
        for c in members:
            lower = lower + F.when(F.col("id") < F.lit(c.below_at_key), 1).otherwise(0)
        copies = spark.range(members[0].copies_at_key).select((F.lit(top) - lower).cast("int").alias(_SEG))
        rep = tie.drop(_SEG).limit(1)  # one row by construction
        made = copies.crossJoin(F.broadcast(rep)).select(*map(quoted, rep.columns), _SEG)
        out = out.unionByName(made)
    return out.drop(_H1, _H2)


def _segment_of_key(key: tuple, cuts: list, n: int) -> int:
    """Segment the labelling expression gives rows with ``key`` (straddling cuts count as above)."""
    seg = 0
    for c in cuts:
        if c.rank <= 0:
            seg += 1
        elif c.rank >= n:
            continue
        elif key > c.key or (key == c.key and c.below_at_key != c.copies_at_key):
            seg += 1
    return seg


def _count_of(counts, stratum) -> int:
    for r in counts:
        if r["s"] == stratum:
            return r["n"]
    return 0


def round_half_even(x: float) -> int:
    return int(Decimal(repr(x)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))


def sample_fraction(df: DataFrame, fraction: float | None, seed: int = 42) -> DataFrame:
    """Exactly round-half-even(fraction * n) rows without replacement; all rows when fraction is None."""
    if fraction is None:
        return df
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    cols = df.columns
    seg = segment_by_rank(df, lambda s, n: [round_half_even(fraction * n)], seed, "sample")
    return seg.where(F.col(_SEG) == 0).select(*map(quoted, cols))


def train_test_split(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                     flag: str = "is_test") -> DataFrame:
    """Every row once with ``flag``; exactly ceil(test_size * n) rows are test rows."""
    if not 0.0 <= test_size <= 1.0:
        raise ValueError(f"test_size must lie in [0, 1], got {test_size}")
    cols = df.columns
    seg = segment_by_rank(df, lambda s, n: [math.ceil(round(test_size * n, 9))], seed, "split")
    return seg.select(*map(quoted, cols), (F.col(_SEG) == 0).alias(flag))


class TooFewRowsError(ValueError):
    """Every class has fewer rows than folds."""


def stratified_folds(df: DataFrame, label: str, k: int = 3, seed: int = 42, fold: str = "fold") -> DataFrame:
    """Every row once with ``fold`` in 0..k-1; each class spreads floor/ceil(n_c / k) per fold."""
    if k < 2:
        raise ValueError("k must be at least 2")
    cols = df.columns

    def enough(sizes: dict) -> None:
        if sizes and all(n < k for n in sizes.values()):
            raise TooFewRowsError(f"every class has fewer than {k} rows: {sizes}")

    seg = segment_by_rank(df, lambda s, n: [(i * n) // k for i in range(1, k)], seed, "folds", strata=label,
                          check_counts=enough)
    return seg.select(*map(quoted, cols), F.col(_SEG).alias(fold))

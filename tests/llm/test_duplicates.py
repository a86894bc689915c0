"""Near copies and repeated passages against brute-force computations on small, partly odd texts."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from gradewell.llm import similarity_join
from gradewell.llm.common import written
from gradewell.llm.components import connected_components
from gradewell.llm.repeated_substrings import remove_repeated_passages, repeated_bytes
from gradewell.llm.similarity_join import choose_boundary, drop_similar_documents, similar_text_groups

TEXTS = "doc_id long, text string"


def made_up_texts():
    """Invented texts: near copies, shared passages, periodic and empty ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, rows = prose(30), [None, "", "  \n", "one two", "One  TWO", "a" * 400, "ab " * 150, "x" * 99, "x" * 99]
    for size in (6, 7, 9, 11, 12, 40, 90):
        base = prose(size).split()
        rows += [" ".join(base)] * 2
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(1, max(1, size // 12))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy[: rng.randint(size - 2, size)]))
    rows += [f"{prose(rng.randint(1, 40))} {passage} {prose(rng.randint(1, 40))}" for _ in range(25)]
    rng.shuffle(rows)
    return list(enumerate(rows))


def linked_groups(rows, similarity=75):
    def words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    sets, root = {}, {}
    for doc_id, text in rows:
        w = words(text)
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
        root[doc_id] = doc_id

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


def test_groups_match_all_pairs(spark):
    rows = made_up_texts()
    got = similar_text_groups(spark.createDataFrame(rows, TEXTS)).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == linked_groups(rows)


def test_copies_on_both_sides_of_the_threshold(spark):
    """Invented copies of one text, from hardly to strongly edited: some link, many just don't."""
    rng = random.Random(8)
    base, rows = [f"w{rng.randrange(10**6)}" for _ in range(150)], []
    for doc_id in range(160):
        copy = list(base)
        for _ in range(doc_id // 20):
            copy[rng.randrange(len(copy))] = f"w{rng.randrange(10**6)}"
        rows.append((doc_id, " ".join(copy[rng.randint(0, 5):])))
    groups = linked_groups(rows)
    assert 1 < len({root for _, root in groups.values()}) < 100
    got = similar_text_groups(spark.createDataFrame(rows, TEXTS)).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == groups


def test_one_document_of_each_group_stays(spark):
    rows = made_up_texts()
    frame = spark.createDataFrame([(d, t, "key") for d, t in rows] + [(None, "no id", None)],
                                  "doc_id long, text string, key string")
    kept = drop_similar_documents(frame)
    assert kept.columns == ["doc_id", "text", "key"]
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(
        {root for _, root in linked_groups(rows).values()})


def test_different_texts_of_one_id_stay(spark):
    """Invented rows that share an id: one has a near copy under a smaller id, the others stand alone."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (2, a + " end"), (2, b), (2, b), (2, b + " end"), (2, c), (3, c), (4, ""), (4, None)]
    kept = [tuple(r) for r in drop_similar_documents(spark.createDataFrame(rows, TEXTS)).collect()]
    assert len(kept) == 4 and {(1, a), (2, c)} < set(kept)
    assert len({(2, b), (2, b + " end")} & set(kept)) == len({(4, ""), (4, None)} & set(kept)) == 1


def test_pairs_at_a_lower_threshold_are_linked(spark):
    """Invented pairs of long texts that have just over half of their shingles in common."""
    rows = []
    for k in range(60):
        words = [f"w{k}x{i}" for i in range(304)]
        rows += [(2 * k, " ".join(words[:229])), (2 * k + 1, " ".join(words[75:]))]
    groups = linked_groups(rows, 50)
    assert len({root for _, root in groups.values()}) == 60
    got = similar_text_groups(spark.createDataFrame(rows, TEXTS), similarity=50).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == groups


def test_long_lists_make_fewer_pairs(spark, monkeypatch):
    """Invented copies of one text: many are too far from the first pivot, yet near to others."""
    rng = random.Random(4)
    base, rows = [f"w{i}" for i in range(150)], []
    for doc_id in range(300):
        copy = list(base)
        for _ in range(1 + doc_id % 4):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
        rows.append((doc_id, " ".join(copy)))
    made, groups = [], linked_groups(rows)

    def kept(df, name):
        df = written(df, name)
        if name == "open-sets":
            x, y = (df.selectExpr("key", f"node as {s}", f"root as root_{s}") for s in "xy")
            made.append(x.join(y, "key").where("x < y and root_x <> root_y").count())
        return df

    monkeypatch.setattr(similarity_join, "written", kept)
    for long_list in (32, 10**6):
        monkeypatch.setattr(similarity_join, "_LONG_LIST", long_list)
        got = similar_text_groups(spark.createDataFrame(rows, TEXTS)).collect()
        assert {r[0]: (r[1], r[2]) for r in got} == groups
    assert made[0] < made[1]


def test_frequent_values_match_a_plain_count():
    values = np.random.default_rng(2).integers(0, 40, 100).astype(np.uint64)
    for rows in (values, values[:2], values[:3], np.zeros(5, np.uint64)):
        distinct, n = np.unique(rows, return_counts=True)
        got = similarity_join.frequent_values(rows.copy(), 3)
        assert (got[0].tolist(), got[1].tolist(), got[2]) == (
            distinct[n >= 3].tolist(), n[n >= 3].tolist(), len(distinct))


def test_boundary_grows_with_list_length():
    assert choose_boundary(0.0) <= choose_boundary(5.0) < choose_boundary(1000.0)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 120)}


def without_repeats(rows, length=100):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_bytes_match_a_scan(spark):
    rows = made_up_texts()
    got = repeated_bytes(spark.createDataFrame(rows, TEXTS).repartition(5))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == without_repeats(rows)


def test_cut_texts_keep_their_columns(spark):
    frame = spark.createDataFrame([(2, "x" * 300, 300, "k"), (1, None, None, None)],
                                  "doc_id long, text string, n_chars long, core string")
    assert [tuple(r) for r in remove_repeated_passages(frame).orderBy("doc_id").collect()] == [
        (1, None, None, None), (2, "x", 1, "k")]


@pytest.mark.parametrize("operator", [similar_text_groups, repeated_bytes])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(written(spark.createDataFrame([], TEXTS), "empty")).count() == 0


def test_long_regular_words_stay_apart(spark):
    """Two different words of 2,048 letters whose order cancels out in sums of powers."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    frame = spark.createDataFrame([(1, word), (2, other), (3, word)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_text_groups(frame).collect()}
    assert got == {1: 1, 2: 2, 3: 1}

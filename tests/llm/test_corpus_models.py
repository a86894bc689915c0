"""Whitened vectors, scores of texts and mined phrases against plain computations on small, partly odd rows."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gradewell.llm import language_model, phrases, whitening

VECTORS = "vec_id long, embedding array<float>, label int"


def test_rank_one_updates_follow_the_matrix():
    rng = np.random.default_rng(1)
    values, vectors, whole = np.zeros(9), np.eye(9), np.zeros((9, 9))
    for i in range(40):
        added = rng.normal(size=9) * rng.choice([0, 1e-3, 1, 100])
        if i % 5 == 0:
            added = np.eye(9)[i % 9]
        values, vectors = whitening.rank_one_update(values, vectors, added)
        whole += np.outer(added, added)
        assert np.allclose(vectors.T @ np.diag(values) @ vectors, whole, rtol=0, atol=1e-12 * max(1, abs(whole).max()))
        assert np.allclose(vectors @ vectors.T, np.eye(9), rtol=0, atol=1e-12)


def test_whitened_rows_match_a_direct_decomposition(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=5) * [1, 2, 3, 4, 0]], 1) for i in range(300)]
    odd = [(900, None, 1), (901, [], 1), (902, [1.0, None, 1.0, 1.0, 1.0], 1), (903, [1.0, math.nan, 1.0, 1.0, 1.0], 1),
           (904, [1.0, math.inf, 1.0, 1.0, 1.0], 1), (905, [1.0, 2.0], 1)]
    frame = spark.createDataFrame([*rows, *odd, *[rows[0]] * 40, (None, rows[1][1], None)], VECTORS).repartition(7)
    vectors = whitening.whole_vectors(frame).cache()
    whitener = whitening.fit_whitener(vectors)
    assert whitening.identity_error(vectors, whitener) < 1e-9 and len(whitener.variances) == 4
    x = np.floor(64 * np.array([r[1] for r in [*rows, *[rows[0]] * 40, rows[1]]], np.float32).astype(float)) + 1_000_000
    centred = x - x.mean(0)
    variances, turn = np.linalg.eigh(centred.T @ centred / len(x))
    want = np.abs(centred @ turn[:, :0:-1] / np.sqrt(variances[:0:-1]))
    got = {r.vec_id: r for r in whitening.whiten(vectors, whitener).collect()}
    assert set(got) == {*range(300), None}
    far = ((len(x) * x.astype(int) - x.astype(int).sum(0)) ** 2).sum(1)
    for i in range(300):
        assert np.allclose(np.abs(got[i].whitened), want[i], atol=1e-8) and got[i].deviation == far[i]


def test_distances_past_64_bits_are_null(spark):
    frame = spark.createDataFrame([(1, [1e30, 0.0], 0), (2, [-1e30, 1.0], 0), (3, [0.0, 2.0], 0)], VECTORS)
    vectors = whitening.whole_vectors(frame)
    got = whitening.whiten(vectors, whitening.fit_whitener(vectors)).collect()
    assert [r.deviation for r in got if r.vec_id < 3] == [None, None]
    assert whitening.fit_whitener(vectors.where("false")) is None


def _scored(spark, rows):
    return language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"))


@pytest.mark.parametrize("frequent", [1 << 18, 3])
def test_base_scores_match_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    texts = [None, "", "a BÉ é\tA", "the end. The end.", "x" * 5000 + " " + "y" * 70, "a a new\x0bword"]
    rows = [(i, t, i % 4 != 1) for i, t in enumerate(texts)] + [(2, texts[2], True), (None, "a", False)]
    words = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for _, t, learn in rows if learn for w in words(t))
    total, types = sum(counts.values()), len(counts)
    want = sorted((str(i), len(words(t)), sum(counts[w] > 0 for w in words(t)), total, round(sum(
        math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in words(t)), 9)) for i, t, _ in rows)
    got = _scored(spark, rows).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 9)) for r in got) == want
    assert all(-1e6 < r.score <= 0 for r in got)
    assert _scored(spark, rows).where("false").count() == 0


def test_context_makes_held_out_texts_likelier(spark, small_root):
    got = language_model.document_scores(spark, small_root).where("held_out")
    better, rows = got.agg(F.sum((F.col("score") > F.col("base_score")).cast("int")), F.count("*")).first()
    assert rows > 20 and better >= 0.9 * rows


def test_chances_of_all_groups_add_up():
    groups = np.random.default_rng(3).integers(0, 40, 5000)
    model = language_model.Softmaxes(np.bincount(groups, minlength=language_model.WIDTH**2))
    contexts = language_model._contexts(groups, np.arange(0, 5000, 50), 0)
    model.learn(contexts, groups)
    every = np.arange(language_model.WIDTH**2)
    for at in (0, 7, 4999):
        assert np.isclose(np.exp(model.score([np.full(len(every), c[at]) for c in contexts], every)).sum(), 1, atol=1e-4)


def plain_collocations(rows, least, covered, top):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 5):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        chosen = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in chosen.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        ranked = []
        for p, a in chosen.items():
            if 100 * inside[p] < covered * a:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("sample", [0.5, 1e-9])
def test_phrases_match_a_plain_count(spark, monkeypatch, sample):
    monkeypatch.setattr(phrases, "SAMPLE", sample)
    rng = np.random.default_rng(5)
    words = ["A", "é", "É", "b", "b", "b", "no\x1csplit", "c\td", "b.", "a\n", "?", "long" * 30]
    rows = [(["en", "fr", None][i % 3], "  ".join(rng.choice(words, 40))) for i in range(120)]
    rows += [("en", None), ("en", ""), (None, ".."), *[("de", "one of the few")] * 9, *[("de", "the few")] * 2]
    frame = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    got = phrases.collocations(frame, least=6, covered=80, top=30).collect()
    assert sorted(tuple(r) for r in got) == plain_collocations(rows, 6, 80, 30)
    assert phrases.collocations(frame.where("false")).count() == 0


def test_words_of_large_batches_come_in_small_slices():
    texts = [f"word{i} and more" * 40 for i in range(4000)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "fr"] * 2000), pa.array(texts)], ["lang", "text"])
    slices = list(phrases._slices(batch))
    assert max(sum(map(len, words)) for _, words in slices) < 1 << 20
    for lang, first in (("en", 0), ("fr", 1)):
        got = [w for found, words in slices if found == lang for w in words]
        assert got == [w for t in texts[first::2] for w in [*phrases.words_of(t), b"."]]


def test_phrases_with_a_rare_part_are_not_counted():
    """Of these invented words, 'fox' is rare; 'the red' is frequent though it wasn't proposed."""
    hashes = [h for found in phrases.phrase_hashes("en", [b"the", b"red"]) for h in found.tolist()]

    def marks(some):
        bits = np.zeros(1 << 14, np.int64)
        for h in some:
            bits[h % (1 << 20) >> 6] |= np.left_shift(np.int64(1), h & 63)
        return phrases.Marks(bits)

    words = [b"the", b"red", b"fox", b".", b"the", b"red"]
    proposed, missed = marks(hashes[:2]), marks(hashes[2:])
    border = {(n, i) for n, at, _ in phrases.phrases_to_count("en", words, proposed) for i in at.tolist()}
    assert border == {(1, 2), (2, 0), (2, 4)}
    counted = {(n, i) for n, at, _ in phrases.phrases_to_count("en", words, proposed, missed) for i in at.tolist()}
    assert counted == {(1, 0), (1, 1), (1, 4), (1, 5), (2, 0), (2, 4)}

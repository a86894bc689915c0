"""Contamination, tokens, languages, quality, fingerprints, URLs, chats and packing on small, partly odd rows."""

import hashlib
import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gradewell.llm import chat_format, contamination, fingerprints, languages, packing, quality, token_counts, url_rules

TEXTS = "doc_id long, text string"
ODD = [None, "", " ", "a  b", "▁x", "</s><s>[INST] x²y³. ½", "\t\n a\r\n", "日本語 テキスト😀 ok", "١٢٣ abc_def 12ab",
       "\x00\x01", "e²e", "x" * 5000, "Été ÉTÉ one", "the end. The end."]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([*enumerate(ODD), (3, ODD[3])], TEXTS)


def item_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contamination_matches_a_scan(spark):
    docs = [(1, None), (2, ""), (3, "Été ÉTÉ one"), (4, "a B c"), (5, "x a b c a b c"), (6, "été été one"),
            (7, "0 " + " ".join("abcdefghijklmnop")), (8, " ".join("abcdefghi"))]
    items = [(1, "a b c"), (2, None), (3, ""), (4, "été ÉtÉ"), (5, "Été ÉTÉ"), (10, "b c"),
             (11, " ".join("zabcdefghijklz"))]
    want = {}
    for doc_id, text in docs:
        words, hit, found = item_words(text), set(), set()
        for item_id, item in items:
            w = item_words(item)
            n = min(10, len(w))
            for k, i in itertools.product(range(len(w) - n + 1 if n else 0), range(len(words) - n + 1)):
                if words[i:i + n] == w[k:k + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
        want[doc_id] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                        bool(hit))
    documents, benchmark = spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, "item_id long, text string")
    assert {r[0]: tuple(r[1:6]) for r in contamination.contamination(documents, benchmark).collect()} == want
    clean = contamination.drop_contaminated(documents, benchmark)
    assert {r.doc_id for r in clean.collect()} == {d for d, w in want.items() if not w[-1]}


def test_reordered_words_are_near(spark):
    docs = spark.createDataFrame([(1, "gamma beta alpha"), (2, "alpha " + "x " * 50 + "beta gamma")], TEXTS)
    items = spark.createDataFrame([(9, "alpha beta gamma")], "item_id long, text string")
    assert [r.doc_id for r in contamination.proximity_matches(docs, items, 3, 30).collect()] == [1]
    got = contamination.contamination(docs, items).orderBy("doc_id").collect()
    assert [(r.n_near, r.contaminated) for r in got] == [(1, False), (0, False)]


def test_items_with_unknown_words_are_not_near(spark):
    docs = spark.createDataFrame([(1, "the end"), (2, "the start")], TEXTS)
    items = spark.createDataFrame([(9, "the unheard word")], "item_id long, text string")
    assert contamination.proximity_matches(docs, items).count() == 0


@pytest.mark.parametrize("frequent", [1 << 18, 2])
def test_token_counts_are_the_librarys(odd, monkeypatch, frequent):
    import sentencepiece
    monkeypatch.setattr(token_counts, "FREQUENT_PRETOKENS", frequent)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        got = token_counts.count_tokens(odd, file.read()).collect()
    assert len(got) == len(ODD) + 1
    assert all(r.n_tokens == len(library.encode(ODD[r.doc_id] or "")) for r in got)
    assert all(r.n_bytes == len((ODD[r.doc_id] or "").encode()) for r in got)


@pytest.mark.parametrize("block", [64, 2])
def test_forward_backward_matches_all_label_sequences(monkeypatch, block):
    monkeypatch.setattr(languages, "_BLOCK", block)
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    want = np.zeros((5, 3))
    for y in itertools.product(range(3), repeat=5):
        chance = np.exp(scores[range(5), y].sum() + moves[y[:-1], y[1:]].sum()) * np.exp(moves[:, y[0]]).sum()
        want[range(5), y] += chance
    got, _ = languages.forward_backward(scores, np.array([0, 0, 5, 5]), moves)
    assert np.allclose(got, want / want.sum(1, keepdims=True))


def test_languages_of_held_out_documents(spark, small_root, odd):
    found = languages.document_languages(spark, small_root).join(
        spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    right, rows = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * rows
    tagger = languages.fit_tagger([("en", "the house and the garden"), ("fr", "la maison et le jardin")] * 20)
    got = {r.doc_id: r for r in languages.detect_languages(odd, tagger).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 9)] == ["und"] * 4 and got[13].lang_pred == "en"
    mixed = spark.createDataFrame([(1, "the garden and the house la maison et le jardin")], TEXTS)
    assert languages.label_words(mixed, tagger).first().languages == ["en"] * 5 + ["fr"] * 5


def test_quality_of_held_out_labels(spark, data_dir, odd):
    root = os.path.join(data_dir, "sf0.01")
    found = quality.scored_documents(spark, root).where("held_out").join(
        spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("quality is not null").toPandas()
    assert (found["predicted"] == found["quality"]).mean() >= 0.95
    nothing = quality.fit_ranker(np.zeros((0, len(quality.FEATURES))), np.zeros(0, bool))
    assert {r.score >= quality.ACCEPTED - 1e-9 for r in quality.score_quality(odd, nothing).collect()} == {True}


def test_texts_are_not_shuffled_to_their_labels(spark, capsys):
    texts = spark.createDataFrame([(1, "one"), (2, None), (2, "2 two"), (3, "three"), (None, "four")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (3, None), (None, 1), (9, 1)], "doc_id int, quality int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality.labelled_features(texts, labels)
        found.explain("formatted")
        moved = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        assert len(moved) == 2 and not [line for line in moved if "text#" in line]
        rows = sorted((r.good, r.features) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    one, none, two = quality.text_features(pa.array(["one", None, "2 two"])).tolist()
    assert rows == sorted([(True, one), (False, none), (True, none), (False, two), (True, two)])


def test_quality_is_learned_from_every_label(spark):
    """Made-up texts: of 30,000 labelled ones, only one is bad, and it alone is full of digits."""
    texts = spark.range(30_000, numPartitions=4).selectExpr(
        "id as doc_id", "if(id = 12345, '7 7 7 8 8 9', concat('some plain words ', char(97 + id % 26))) as text")
    ranker = quality.train_ranker(texts, texts.selectExpr("doc_id", "int(doc_id != 12345) as quality"))
    low = quality.score_quality(texts, ranker).where(F.col("score") < quality.ACCEPTED - 1e-9)
    assert [r.doc_id for r in low.collect()] == [12345]


def test_fingerprints_follow_the_share_of_equal_text(spark):
    text = " ".join(f"word{i * i % 97}x{i}" for i in range(300))
    rows = [(text, text), (text, text[: len(text) // 2] + text[: len(text) // 2].upper()), (text, text.upper()),
            (None, ""), ("", "a"), ("ab", "ab")]
    pair = spark.createDataFrame(rows, "a string, b string").select(*(fingerprints.fingerprint(F.col(c)).alias(
        c) for c in "ab"))
    same, half, other, empty, one, short = (r[0] for r in pair.select(fingerprints.likeness(
        F.col("a"), F.col("b"))).collect())
    assert same == empty == short == 1 and other == one == 0 and 0.15 < half < 0.55


def test_fingerprints_of_any_length_compare(spark):
    """Invented texts whose last third is replaced, and short ones that grow or change by a few words."""
    rng = np.random.default_rng(4)
    letters = lambda n, first, count: "".join(map(chr, rng.integers(first, first + count, n)))
    rows = [(t, t[: len(t) * 2 // 3] + letters(len(t) // 3, first, count)) for n in (30, 1200, 3000, 30000)
            for first, count in ((0x4E00, 3000), (97, 26), (0x1F600, 60)) for t in [letters(n, first, count)]]
    words = [letters(5, 97, 26) for _ in range(48)]
    rows += [(" ".join(words[:n]), " ".join(words[: n * 3 // 2])) for n in (8, 24, 30, 32)]
    pair = spark.createDataFrame(rows, "a string, b string")
    alike = fingerprints.likeness(*(fingerprints.fingerprint(F.col(c)) for c in "ab"))
    got = [r[0] for r in pair.select(alike).collect()]
    assert all(0.25 < x < 0.75 for x in got[:12]) and all(0.35 < x < 0.85 for x in got[12:]), got


def test_syncmers_don_t_depend_on_their_surroundings(spark):
    inner = [f"w{i}" for i in range(30)]
    row = spark.createDataFrame([(inner, ["x", "y", *inner, "z"])], "a array<string>, b array<string>").select(
        fingerprints.closed_syncmers(F.col("a")), fingerprints.closed_syncmers(F.col("b"))).first()
    assert {(a.position + 2, a.code) for a in row[0]} <= {(b.position, b.code) for b in row[1]} and row[0]


def test_urls_are_split_and_judged(spark):
    urls = [None, "nothing", "HTTP://A.Example.ORG/es/x?y", "x://org", "a://b://c/d", "http://www.com/fr/#a"]
    got = url_rules.judge_urls(spark.createDataFrame([*enumerate(urls), (5, urls[5])], "page_id long, url string"),
                               url_rules.SITE_RULES).collect()
    assert {(r.page_id, r.host, r.path, r.rule) for r in got} == {
        (0, "", "", None), (1, "", "", None), (2, "a.example.org", "/es/x", "example.org/es/"), (3, "org", "", None),
        (4, "b:", "//c/d", None), (5, "www.com", "/fr/", "com/fr/")} and len(got) == 7


def test_mined_rules_decide_where_none_is_stated(spark):
    urls = [f"http://{h}.com/{p}/{i}" for i in range(40) for h in "ab" for p in ("bad", "good")]
    urls += ["http://c.net/bad/1", "http://c.net/good/1"]
    got = url_rules.judge_urls(spark.createDataFrame(enumerate(urls), "page_id long, url string"),
                               {"com/bad/": "block", "com/good/": "allow"}, 0.05, 0.9)
    assert [r.verdict for r in got.where("rule is null").orderBy("page_id").collect()] == ["block", "allow"]


def test_chats_are_read_back_exactly(spark):
    # Invented turns that imitate a template's marks.
    turns = [(1, 0, "us\ner", "a\\b<|im_end|>\n<|im_start|>"), (1, 1, "assistant", "\\\\<\\|</s>\n<|im_end|>\n"),
             (2, 5, "assistant", "first"), (2, 7, "user", None), (None, None, None, None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    segments = chat_format.format_conversations(frame)
    got = {r.conv_id: r for r in chat_format.conversation_digests(segments).collect()}
    for conv in (1, 2, None):
        own = [t for t in turns if t[0] == conv]
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(
            f"{r or ''}\n{t or ''}\n" for _, _, r, t in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256("".join(
            t or "" for _, _, r, t in own if r == "assistant").encode()).hexdigest()
    # A conversation can't begin with the assistant; that a user follows is in order again.
    assert [r.in_order for r in segments.where("conv_id = 2 and segment = 1").orderBy("position").collect()] == [
        False, True]
    assert [got[conv].n_out_of_order for conv in (1, 2, None)] == [2, 1, 1]


def test_packing_places_every_byte_once(spark):
    texts = [None, "", *("x" * n for n in (1, 5, 8, 9, 16, 17, 40, 3, 3))]
    frame = spark.createDataFrame([*enumerate(texts), (4, "x" * 8)], TEXTS)
    got = packing.pack_texts(frame, F.octet_length("text"), (4, 8, 16), shard_texts=4).toPandas()
    assert got["length"].sum() == sum(len(t or "") for t in texts) + 8
    for _, one in got[got["length"] > 0].sort_values("offset").groupby("sequence_id"):
        assert (one["offset"].to_numpy() == np.append(0, one["length"].cumsum()[:-1])).all()
        assert one["capacity"].iloc[0] == min(c for c in (4, 8, 16) if c >= one["length"].sum())


def test_many_equal_rows_are_packed_in_several_shards(spark):
    frame = spark.createDataFrame([(None, None)] * 40 + [(1, "abc")] * 40, "doc_id long, text string")
    got = packing.pack_texts(frame, F.octet_length("text"), (4, 8), shard_texts=10).toPandas()
    assert len(got) == 80 and got["length"].sum() == 120
    assert (got["sequence_id"] // 2**32)[got["doc_id"] == 1].nunique() > 3


def test_deep_urls_are_judged_in_time(spark):
    """URLs that share twenty path segments and twenty host labels have few parts to mine rules from."""
    deep = ".".join(f"h{i}" for i in range(20)) + ".com/{}/" + "/".join(f"s{i}" for i in range(20))
    urls = [f"http://{deep.format(p)}/{i}" for i in range(30) for p in ("bad", "good")]
    urls += [u.replace(".com", ".net") for u in urls[:2]]
    frame = spark.createDataFrame(enumerate(urls), "page_id long, url string")
    got = url_rules.judge_urls(frame, {"com/bad/": "block", "com/good/": "allow"}, 0.05, 0.9)
    assert [r.verdict for r in got.where("rule is null").orderBy("page_id").collect()] == ["block", "allow"]


def test_unspaced_texts_are_learned_from_all_over(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(languages, "fit_tagger", learned.extend)
    text = "a" * 3000 + "b" * 3000 + "c" * 3000
    languages.train_tagger(spark.createDataFrame([(1, text, "xx")], TEXTS + ", lang string"))
    assert {c for _, words in learned for c in words} == {*"abc "} and len(learned) == languages.STRETCHES

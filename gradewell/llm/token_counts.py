"""Token counts of whole texts without tokenizing them: pieces are counted once for each distinct pre-token.

A pre-token is a stretch of text whose ends no piece of the vocabulary spans, so its pieces are the same wherever
it stands. The most frequent pre-tokens, a table of fixed size, are known to every task; the others are joined.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.llm.common import join_sized, most_frequent, written
from gradewell.sources.tables import read_table

#: Pre-tokens whose piece counts every task holds.
FREQUENT_PRETOKENS = 1 << 18
#: Distinct pre-tokens that a task gathers before it hands them on.
_HELD = 400_000
#: Never part of a longer piece, so a pre-token can be encoded behind it as if it stood inside a text.
_FENCE = "\n"


class PieceCounter:
    """Splits texts into pre-tokens and counts the pieces of each under a sentencepiece BPE model.

    Pre-tokens are spaces followed by a run of letters or of other characters. A model with pieces that mix the
    two, or that normalises its input, is refused.
    """

    def __init__(self, model: bytes):
        import sentencepiece
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._model.id_to_piece(i).replace("▁", " ") for i in range(self._model.get_piece_size())
                  if not (self._model.is_byte(i) or self._model.is_control(i) or self._model.is_unknown(i))]
        # Number signs such as a raised two count as letters elsewhere.
        self._split = re.compile(r" *(?:[^\W\d_²³¹]+|(?:[^\w ]|[\d_²³¹])+)| +").findall
        self._fence = len(self._model.encode(_FENCE))
        if any(_FENCE in p or len(self._split(p)) > 1 for p in pieces) or self.count(["Ａ"]) == self.count(["A"]):
            raise ValueError("the model's pieces don't keep to pre-tokens")

    def pretokens(self, text: str | None) -> list[str]:
        return self._split(" " + text.replace("▁", " ")) if text else []

    def count(self, pretokens: list[str]) -> list[int]:
        return [len(ids) - self._fence for ids in self._model.encode([_FENCE + p for p in pretokens], num_threads=1)]


def _key(pretoken: str) -> int:
    return xxhash.xxh3_64_intdigest(pretoken.encode("utf-8", "surrogatepass")) - 2**63


def _piece_table(texts: DataFrame, model) -> DataFrame:
    """``(key, pretoken, times, pieces)`` for every distinct pre-token of the corpus, as a written table."""
    def gather(batches):
        counter, seen = PieceCounter(model.value), Counter()

        def held():
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                              ["pretoken", "times"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(counter.pretokens(text.as_py()))
                if len(seen) > _HELD:
                    yield held()
                    seen.clear()
        yield held()

    def count(batches):
        counter = PieceCounter(model.value)
        for batch in batches:
            pretokens = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([_key(p) for p in pretokens], pa.int64()), *batch.columns,
                 pa.array(counter.count(pretokens), pa.int64())], ["key", "pretoken", "times", "pieces"])

    distinct = texts.mapInArrow(gather, "pretoken string, times long").groupBy("pretoken").agg(
        F.sum("times").alias("times"))
    return written(distinct.mapInArrow(count, "key long, pretoken string, times long, pieces long"), "pieces")


def count_tokens(documents: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for each row of ``documents(doc_id, text)``.

    Counts are those of the whole text under the sentencepiece BPE ``model``, without begin, end or other added
    tokens; names of special tokens inside a text are plain text. A null text counts as empty. Repeated rows
    and null doc_ids are kept; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    pieces = _piece_table(documents.select("text"), shared)
    top = most_frequent(pieces, "times", FREQUENT_PRETOKENS).select("pretoken", "pieces").toArrow()
    known = documents.sparkSession.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in top.columns))))

    def split(batches):
        counter, frequent, row = PieceCounter(shared.value), known.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes, sums, keys, times = [], [], [], []
            for text in batch.column(1).to_pylist():
                total, rare = 0, []
                for pretoken, n in Counter(counter.pretokens(text)).items():
                    count = frequent.get(pretoken)
                    if count is None:
                        rare.append((_key(pretoken), n))
                    else:
                        total += n * count
                sizes.append(len((text or "").encode("utf-8", "surrogatepass")))
                sums.append(total)
                keys.append([k for k, _ in rare])
                times.append([n for _, n in rare])
            rows = pa.array(range(row, row + len(batch)), pa.int64())
            row += len(batch)
            yield pa.RecordBatch.from_arrays(
                [rows, batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(times, pa.list_(pa.int64()))],
                ["row", "doc_id", "n_bytes", "known", "keys", "times"])

    texts = written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        split, "row long, doc_id long, n_bytes long, known long, keys array<long>, times array<long>"), "pretokens")
    rare = texts.select("row", F.explode(F.arrays_zip("keys", "times")).alias("p")).select(
        "row", F.col("p.keys").alias("key"), F.col("p.times").alias("times"))
    sums = written(join_sized(rare, pieces.select("key", "pieces"), "key", "inner", 48).groupBy("row").agg(
        F.sum(F.col("times") * F.col("pieces")).alias("others")), "rare-pieces")
    return join_sized(texts.select("row", "doc_id", "n_bytes", "known"), sums, "row", "left", 48).select(
        "doc_id", "n_bytes", (F.col("known") + F.coalesce("others", F.lit(0))).alias("n_tokens"))


def document_tokens(spark, root: str, tokenizer: str | None = None, limit: int = 4096) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizer`` is the path of a sentencepiece model, by default the 32k one in ``$TOKENIZER_DIR``.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        counts = count_tokens(read_table(spark, root, "documents"), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)

"""Benchmark passages in training texts, found through a distributed positional inverted index.

For every window of a benchmark item the term that is rarest in the corpus is looked up. The index holds the
postings of those terms: text, position and the words around it. Lists are joined at their offset in the item,
and the neighbouring words decide whether the whole window stands there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gradewell.llm.common import join_sized, written
from gradewell.sources.tables import read_table

WINDOW_WORDS = 10
#: Reworded passages: so many of an item's rarest terms within so many words.
NEAR_TERMS, NEAR_WORDS = 3, 30
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all other non-ASCII characters; none for a null text."""
    split = F.split(text, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(split, ""), F.array().cast("array<string>"))


def _folded(word: Column) -> Column:
    return F.translate(word, _UPPER, _LOWER)


def build_postings(documents: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """The positional index of ``terms(term)`` over ``documents(doc_id, text)``, as a written table.

    One row per occurrence: ``term, doc_id, text_hash, position`` and the up to ``reach`` words ``before``
    (nearest first) and ``after`` it. A-Z are lower-cased, other letters are left as they are.
    """
    each = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    each = each.select("*", F.posexplode("words").alias("position", "word"))
    found = join_sized(each.withColumn("term", F.lower("word")), terms.select(F.lower("term").alias("term")).distinct(),
                       "term", "inner", 64)
    before = F.reverse(F.slice("words", F.greatest(F.lit(1), F.col("position") + 1 - reach),
                               F.least(F.lit(reach), F.col("position"))))
    after = F.slice("words", F.col("position") + 2, F.lit(reach))
    return written(found.select(_folded(F.col("word")).alias("term"), "doc_id", "text_hash", "position", *(
        F.transform(side, _folded).alias(name) for name, side in (("before", before), ("after", after)))), "postings")


def _term_counts(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of the terms occurs in the corpus, by its lower-case form."""
    each = documents.select(F.explode(words(F.col("text"))).alias("word")).select(F.lower("word").alias("term"))
    return written(join_sized(each, terms, "term", "inner", 64).groupBy("term").agg(F.count("*").alias("n")), "terms")


def _item_words(items: DataFrame) -> DataFrame:
    listed = items.select("item_id", F.xxhash64("text").alias("item_hash"), F.transform(
        words(F.col("text")), _folded).alias("item_words"))
    return listed.select("*", F.posexplode("item_words").alias("item_position", "term"))


def _counted_words(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Each word of each item with ``n``, how often the corpus has it: 0 if never."""
    each = written(_item_words(items), "item-words")
    counts = _term_counts(documents, written(each.select(F.lower("term").alias("term")).distinct(), "item-terms"))
    each = each.join(counts.withColumnRenamed("term", "lowered"), F.lower("term") == F.col("lowered"), "left")
    return written(each.withColumn("n", F.coalesce("n", F.lit(0))).drop("lowered"), "counted-words")


def _rarest_terms(each: DataFrame, window: int) -> DataFrame:
    """For each window of each item the place of its rarest term, with the item's words around it."""
    ahead = W.partitionBy("item_id", "item_hash").orderBy("item_position").rowsBetween(0, window - 1)
    rarest = F.min(F.struct("n", "term", "item_position")).over(ahead)
    chosen = each.withColumn("rarest", rarest).where(
        (F.col("item_position") == 0) | (F.col("item_position") + window <= F.size("item_words")))
    place = F.col("rarest.item_position")
    return written(chosen.select(
        "item_id", "item_hash", F.col("rarest.term").alias("term"), F.least(
            F.lit(window), F.size("item_words")).alias("needed"),
        F.reverse(F.slice("item_words", F.greatest(F.lit(1), place + 2 - window), F.least(
            F.lit(window - 1), place))).alias("item_before"),
        F.slice("item_words", place + 2, F.lit(window - 1)).alias("item_after")).distinct(), "rarest-terms")


def _agreeing(a: str, b: str) -> Column:
    """How many words two lists share from their start on."""
    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return (F.array_position(F.concat(same, F.array(F.lit(False))), False) - 1).cast("int")


def phrase_matches(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, text_hash, item_id, first, last)``: word ranges of texts that hold windows of items.

    A window is ``window`` consecutive words of an item, or all words of a shorter one. Ranges may overlap.
    Texts and items without words match nothing.
    """
    terms = _rarest_terms(_counted_words(documents, items), window)
    return _phrases(build_postings(documents, terms, window - 1), terms)


def _phrases(postings: DataFrame, terms: DataFrame) -> DataFrame:
    found = join_sized(postings, terms, "term", "inner", 400).withColumns(
        {"left": _agreeing("before", "item_before"), "right": _agreeing("after", "item_after")})
    return found.where(F.col("left") + F.col("right") + 1 >= F.col("needed")).select(
        "doc_id", "text_hash", "item_id", (F.col("position") - F.col("left")).alias("first"),
        (F.col("position") + F.col("right")).alias("last"))


def proximity_matches(documents: DataFrame, items: DataFrame, terms: int = NEAR_TERMS,
                      within: int = NEAR_WORDS) -> DataFrame:
    """``(doc_id, text_hash, item_id)`` where an item's ``terms`` rarest distinct terms stand within so many words.

    Finds reworded or reordered passages that no exact window matches. Items with fewer terms need all,
    and an item with a term that no text has matches nothing.
    """
    rare = _rare_terms(_counted_words(documents, items), terms)
    return _nearby(build_postings(documents, rare, 0), rare, within)


def _rare_terms(each: DataFrame, terms: int) -> DataFrame:
    """The rarest distinct terms of each item, without items that have one the corpus lacks."""
    item = W.partitionBy("item_id", "item_hash")
    rare = each.select("item_id", "item_hash", "term", "n").distinct().withColumn(
        "rank", F.row_number().over(item.orderBy("n", "term"))).where(F.col("rank") <= terms)
    return written(rare.withColumns({"needed": F.count("*").over(item), "least": F.min("n").over(item)}).where(
        "least > 0").select("item_id", "item_hash", "term", "needed"), "rare-terms")


def _nearby(postings: DataFrame, rare: DataFrame, within: int) -> DataFrame:
    near = W.partitionBy("doc_id", "text_hash", "item_id", "item_hash").orderBy("position").rangeBetween(
        1 - within, 0)
    found = join_sized(postings, rare, "term", "inner", 100)
    return found.withColumn("terms", F.size(F.collect_set("term").over(near))).where("terms = needed").select(
        "doc_id", "text_hash", "item_id").distinct()


def _covered(ranges: Column) -> Column:
    """How many whole numbers lie in any of the sorted ranges ``(first, last)``."""
    none = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("reach"))

    def add(so_far, r):
        new = F.greatest(F.lit(0), r["last"] - F.greatest(r["first"], so_far["reach"] + 1) + 1)
        return F.struct((so_far["n"] + new).alias("n"), F.greatest(so_far["reach"], r["last"]).alias("reach"))

    return F.aggregate(ranges, none, add, lambda s: s["n"])


def contamination(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per text of ``documents(doc_id, text)``: its words, those in windows of ``items``, and the items.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near``; the digest is over the item_ids,
    sorted as strings and joined by commas. Null texts have no words; items without an item_id count as hits
    but not as items. ``n_near`` counts the items whose rarest terms stand close together in the text, as in
    reworded passages; it doesn't make a text contaminated. Rows that share doc_id and text share
    their result. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    each = _counted_words(texts, items.select("item_id", "text"))
    terms, rare = _rarest_terms(each, window), _rare_terms(each, NEAR_TERMS)
    postings = build_postings(texts, terms.select("term").union(rare.select("term")), window - 1)
    found = _phrases(postings, terms).unionByName(_nearby(postings, rare, NEAR_WORDS).withColumnRenamed(
        "item_id", "near_id"), allowMissingColumns=True)
    by_text = written(found.groupBy(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("_id"), "text_hash").agg(
        F.array_sort(F.collect_set(F.when(F.col("first").isNotNull(), F.struct("first", "last")))).alias("ranges"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        F.count_distinct("near_id").alias("near")).select(
        "_id", "text_hash", _covered(F.col("ranges")).alias("hit"), F.size("items").alias("items"),
        F.array_join("items", ",").alias("listed"), "near"), "hits")
    counted = texts.select("doc_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("_id"), F.xxhash64("text").alias(
        "text_hash"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    hit = F.coalesce("hit", F.lit(0)).cast("long")
    return join_sized(counted, by_text, ["_id", "text_hash"], "left", 200).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.coalesce("items", F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce("listed", F.lit("")), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        F.coalesce("near", F.lit(0)).cast("long").alias("n_near"))


def drop_contaminated(documents: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents in which no window of the items occurs, all columns kept."""
    found = written(phrase_matches(documents.select("doc_id", "text"), items, window).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct(), "contaminated")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return join_sized(documents, found, same, "left_anti", 48)


def contaminated_documents(spark, root: str) -> DataFrame:
    """Every document with the benchmark items that it gives away."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

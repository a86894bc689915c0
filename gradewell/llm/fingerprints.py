"""Fingerprints of texts from closed syncmers.

A k-mer of units is chosen if the least of its inner units stands at either edge. The choice depends on the
k-mer alone, so an edit disturbs only the k-mers that touch it, and equal passages give equal anchors wherever
they stand. Units are words, and pieces of characters where writing runs on without spaces. Each word alone decides
which it gives, so texts of any length compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Anchors that a fingerprint keeps: those of the least hashes, a fair sample of all of them.
FINGERPRINT_ANCHORS = 64
#: Longer words are cut into pieces of characters.
LONGEST_WORD = 16
#: So are words with five letters in a row of a script that puts no spaces between words.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}ー]{5}"
#: The four characters from each place on.
_PIECES = r"(?s)(?=(.{4}))."


def _chosen(units: Column) -> Column:
    """For each three units in a row, the code of their k-mer, or null if it isn't chosen."""
    def choose(h: Column) -> Column:
        n = F.greatest(F.size(h) - 2, F.lit(0))
        kmers = F.arrays_zip(F.slice(h, 1, n).alias("a"), F.slice(h, 2, n).alias("b"), F.slice(h, 3, n).alias("c"))
        return F.transform(kmers, lambda m: F.when(
            (m["b"] >= m["a"]) | (m["b"] >= m["c"]), F.xxhash64(m["a"], m["b"], m["c"])))

    # A one-element array binds the hashes to a name, so they are computed once.
    return F.transform(F.array(F.transform(units, lambda u: F.xxhash64(u))), choose)[0]


def closed_syncmers(units: Column) -> Column:
    """Anchors ``(position, code)`` of an array of strings, for matching passages by place."""
    placed = F.transform(_chosen(units), lambda code, at: F.struct(at.alias("position"), code.alias("code")))
    return F.filter(placed, lambda a: a["code"].isNotNull())


def _units(text: Column) -> Column:
    """The words of a text, long ones in overlapping pieces, between two empty units on either side.

    With those, the first and the last word always stand in a chosen k-mer, so even one word gives anchors.
    """
    def cut(word: Column) -> Column:
        # Five of those letters take 15 bytes, so most words need no closer look.
        long = (F.octet_length(word) >= 15) & ((F.char_length(word) > LONGEST_WORD) | word.rlike(_UNSPACED))
        return F.when(long, F.regexp_extract_all(word, F.lit(_PIECES), F.lit(1))).otherwise(F.array(word))

    edge = F.array(F.lit(""), F.lit(""))
    return F.concat(edge, F.flatten(F.transform(F.array_remove(F.split(text, r"\s+"), ""), cut)), edge)


def fingerprint(text: Column) -> Column:
    """A string of up to 64 sixteen-digit codes, equal for equal texts; white space only separates words.

    A null text counts as empty and has an empty fingerprint.
    """
    text = F.coalesce(text, F.lit(""))
    least = F.slice(F.sort_array(F.array_distinct(F.array_compact(_chosen(_units(text))))), 1, FINGERPRINT_ANCHORS)
    return F.when(text == "", "").otherwise(F.array_join(F.transform(
        least, lambda c: F.lpad(F.hex(c), 16, "0")), " "))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of anchors that two fingerprinted texts have in common, 0 to 1."""
    def compare(sides: Column) -> Column:
        x, y = sides["x"], sides["y"]
        number = lambda c: F.conv(c, 16, -10).cast("long")
        least = F.slice(F.transform(F.array_sort(F.transform(F.array_union(x, y), lambda c: F.struct(
            number(c).alias("n"), c.alias("c")))), lambda s: s["c"]), 1, FINGERPRINT_ANCHORS)
        return F.size(F.array_intersect(F.array_intersect(x, y), least)) / F.size(least)

    sides = F.array(F.struct(F.split(a, " ").alias("x"), F.split(b, " ").alias("y")))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.transform(sides, compare)[0])


def fingerprinted(texts: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The rows with the fingerprint of their text column added."""
    return texts.withColumn(name, fingerprint(F.col(text)))

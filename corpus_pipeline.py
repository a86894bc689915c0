"""From raw documents to packed training sequences, in stages that each write what they keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.llm.common import written
from gradewell.llm.contamination import drop_contaminated
from gradewell.llm.packing import pack_texts
from gradewell.llm.quality import drop_poor_documents
from gradewell.llm.repeated_substrings import remove_repeated_passages
from gradewell.llm.similarity_join import drop_similar_documents
from gradewell.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranker, learned from the labels, accepts."""
    return drop_poor_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_similar_documents(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in earlier ones; those with nothing left go."""
    cut = remove_repeated_passages(docs)
    return cut.where("text is null or trim(text) <> ''")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document in sequences of several permitted lengths."""
    return pack_texts(docs, F.octet_length("text"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs

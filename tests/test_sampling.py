"""Exact sizes, partition independence and identical-row handling of samples, splits and folds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import gradewell.operators.sampling as sampling
from gradewell.operators.sampling import (
    TooFewRowsError,
    round_half_even,
    sample_fraction,
    stratified_folds,
    train_test_split,
)


def test_round_half_even():
    assert [round_half_even(x) for x in (0.5, 1.5, 2.5, 3.5)] == [0, 2, 2, 4]


@pytest.mark.parametrize("n,fraction,expected", [(5, 0.5, 2), (7, 0.5, 4), (10, 0.5, 5), (10, 1.0, 10),
                                                 (10, 0.0, 0)])
def test_sample_sizes(spark, n, fraction, expected):
    df = spark.range(n).withColumnRenamed("id", "a")
    out = sample_fraction(df, fraction, 42)
    got = [r.a for r in out.collect()]
    assert len(got) == expected and len(set(got)) == expected


def test_no_fraction_keeps_everything(spark):
    df = spark.range(10)
    assert sample_fraction(df, None).count() == 10


def test_seed_zero_is_a_seed(spark):
    df = spark.range(200)
    a = sorted(r.id for r in sample_fraction(df, 0.3, 0).collect())
    b = sorted(r.id for r in sample_fraction(df, 0.3, 42).collect())
    assert len(a) == 60 and a != b


def test_split_sizes(spark):
    df = spark.range(11)
    out = train_test_split(df, 0.2, 42)
    counts = Counter(r.is_test for r in out.collect())
    assert counts == {True: 3, False: 8}


def test_same_rows_whatever_the_partitioning(spark):
    df = spark.range(3000).select((F.col("id") % 700).alias("x"), (F.col("id") % 3).alias("y"))
    a = Counter(tuple(r) for r in sample_fraction(df.repartition(2), 0.37, 7).collect())
    b = Counter(tuple(r) for r in sample_fraction(df.repartition(13), 0.37, 7).collect())
    assert a == b and sum(a.values()) == round_half_even(0.37 * 3000)


def test_narrowing_search_and_identical_rows(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_LISTED", 3)
    # many copies of a few rows force the boundary into a group of identical rows
    df = spark.range(5000).select((F.col("id") % 7).alias("x"))
    for fraction in (0.1, 0.5, 0.77):
        out = sample_fraction(df, fraction, 11)
        got = Counter(r.x for r in out.collect())
        assert sum(got.values()) == round_half_even(fraction * 5000)
        assert all(got[k] <= 5000 // 7 + 1 for k in got)
    split = train_test_split(df, 0.3, 5)
    side = Counter((r.x, r.is_test) for r in split.collect())
    assert sum(v for (x, t), v in side.items() if t) == 1500
    assert Counter(r.x for r in split.collect()) == Counter(r.x for r in df.collect())


def test_folds_are_balanced_per_class(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("label"), (F.col("id") * 7 % 101).alias("v"))
    out = stratified_folds(df, "label", 3, 42)
    per = Counter((r.label, r.fold) for r in out.collect())
    for c in range(3):
        n_c = sum(v for (l, _), v in per.items() if l == c)
        sizes = [per[(c, f)] for f in range(3)]
        assert sum(sizes) == n_c and max(sizes) - min(sizes) <= 1


def test_too_few_rows_for_folds(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 2.0), (0, 3.0), (1, 4.0)], "label int, v double")
    with pytest.raises(TooFewRowsError):
        stratified_folds(df, "label", 3)


def test_split_unrelated_to_sample(spark):
    df = spark.range(1000)
    s = {r.id for r in sample_fraction(df, 0.2, 42).collect()}
    t = {r.id for r in train_test_split(df, 0.2, 42).where("is_test").collect()}
    assert s != t


def test_rows_that_differ_only_in_their_nulls_stay_apart(spark):
    rows = [(None, 5, None), (5, None, []), (None, 5, []), (5, None, [None])] * 3
    split = train_test_split(spark.createDataFrame(rows, "a int, b int, c array<int>"), 0.5, seed=3)
    got = [tuple(r) for r in split.drop("is_test").collect()]
    assert sorted(got, key=str) == sorted(rows, key=str)

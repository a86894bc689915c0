"""Classification metrics over (label, prediction) columns.

Everything reduces to the confusion counts first: one aggregation with map-side
combining whose result has at most classes x classes rows. The per-class and
summary figures are then computed from that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, label: str = "nutrition_grade_fr",
                     prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """(by..., label, prediction, rows) for every pair that occurs."""
    return df.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def accuracy_summary(df: DataFrame, label: str = "nutrition_grade_fr",
                     prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """(by..., rows, correct, accuracy)."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == F.col(prediction)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")))


def _ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, label: str = "nutrition_grade_fr",
                          prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages.

    Classes are those seen among labels or predictions; undefined ratios are 0.
    """
    # The confusion counts are tiny; cache them so the input is scored once.
    conf = confusion_counts(df, label, prediction).cache()
    by_label = conf.groupBy(F.col("label").alias("c")).agg(
        F.sum("rows").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)).alias("tp"))
    by_pred = conf.groupBy(F.col("prediction").alias("c")).agg(F.sum("rows").alias("predicted"))
    classes = by_label.select("c").union(by_pred.select("c")).distinct()
    per = (classes.join(by_label, "c", "left").join(by_pred, "c", "left")
           .fillna(0, ["support", "tp", "predicted"]))
    p = _ratio(F.col("tp"), F.col("predicted"))
    r = _ratio(F.col("tp"), F.col("support"))
    per = per.select("c", "support", "tp", p.alias("precision"), r.alias("recall"))
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0)))
    per = per.cache()
    classes_out = per.select(F.col("c").cast("string").alias("label"), "precision", "recall", "f1",
                             F.col("support").cast("bigint").alias("support"))
    totals = per.agg(
        F.sum("support").alias("n"), F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = _ratio(F.col("tp"), F.col("n"))
    n = F.col("n").cast("bigint")
    def row(name, prec, rec, f1):
        return F.struct(F.lit(name).alias("label"), prec.alias("precision"), rec.alias("recall"),
                        f1.alias("f1"), n.alias("support"))

    summary = totals.select(F.inline(F.array(
        row("accuracy", acc, acc, acc),
        row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        row("weighted avg", _ratio(F.col("wp"), F.col("n")), _ratio(F.col("wr"), F.col("n")),
            _ratio(F.col("wf"), F.col("n"))),
    )))
    return classes_out.unionByName(summary)

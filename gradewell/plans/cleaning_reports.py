"""Cleaning steps and data-quality reports over the product export.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
tables registered under their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.columns import DEFAULT_ROLES, FEATURES, LABEL, MEASUREMENTS, PARTITION_COLUMNS
from gradewell.functions.features import any_missing, label_form
from gradewell.operators.cleaning import (
    add_ratio,
    drop_missing,
    encode_labels,
    filter_valid_labels,
)
from gradewell.operators.outliers import (
    attach_group_fences,
    filter_outliers,
    filter_outliers_grouped,
    group_fences,
    group_keep,
    whole_table_keep,
)
from gradewell.operators.preprocess import drop_missing_model_columns, preprocess, preprocess_funnel
from gradewell.operators.quantiles import approx_iqr_fences, iqr_fences, quantiles_long
from gradewell.plans import sqlparts as S
from gradewell.sources.tables import read_table

PRODUCTS = "food_products"
LEGACY = "legacy_products"


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PRODUCTS)


def preprocessed_products(spark: SparkSession, root: str, keys=()) -> DataFrame:
    """The model-ready table built from the product export."""
    return preprocess(products(spark, root), DEFAULT_ROLES, keys)


# ---------------------------------------------------------------- steps

def drop_missing_report(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and raw label of rows with no NULL or NaN among them."""
    return drop_missing_model_columns(products(spark, root))


DROP_MISSING_SQL = f"""
SELECT {S.MEASURE_LIST}, nutrition_grade_fr FROM food_products WHERE {S.COMPLETE_MODEL}
"""


def iqr_fences_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles and fences of each measurement over the complete rows."""
    complete = drop_missing_model_columns(products(spark, root))
    return iqr_fences(complete, MEASUREMENTS).select("feature", "q1", "q3", "iqr", "lower", "upper")


IQR_FENCES_SQL = "WITH complete AS (SELECT * FROM food_products WHERE " + S.COMPLETE_MODEL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3, "
    f"quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr, "
    f"quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lower, "
    f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS upper "
    f"FROM complete" for c in MEASUREMENTS)


def filter_outliers_report(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows inside every measurement's whole-table fences; label raw."""
    complete = drop_missing_model_columns(products(spark, root))
    return filter_outliers(complete, MEASUREMENTS)


FILTER_OUTLIERS_SQL = f"""
WITH complete AS (SELECT {S.MEASURE_LIST}, nutrition_grade_fr FROM food_products WHERE {S.COMPLETE_MODEL}),
f AS (SELECT {S.fence_columns()} FROM complete)
SELECT c.* FROM complete c, f WHERE {S.inside_fences()}
"""


def iqr_fences_grouped_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles and fences of each measurement per (year, country) group."""
    df = products(spark, root).select(*PARTITION_COLUMNS, *MEASUREMENTS)
    complete = drop_missing(df, MEASUREMENTS)
    return iqr_fences(complete, MEASUREMENTS, by=PARTITION_COLUMNS).select(
        "year", "country", "feature", F.col("rows").cast("bigint"), "q1", "q3", "iqr", "lower", "upper")


IQR_FENCES_GROUPED_SQL = "WITH complete AS (SELECT * FROM food_products WHERE " + S.COMPLETE_MEASURES + ")\n" + "\nUNION ALL\n".join(
    f"SELECT year, country, '{c}' AS feature, count(*) AS rows, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.75) AS q3, quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS iqr, "
    f"quantile_cont({c}, 0.25) - 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS lower, "
    f"quantile_cont({c}, 0.75) + 1.5 * (quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25)) AS upper "
    f"FROM complete GROUP BY year, country" for c in MEASUREMENTS)


def filter_outliers_grouped_report(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows inside their own country's fences, country kept."""
    df = products(spark, root).select("country", *MEASUREMENTS)
    complete = drop_missing(df, MEASUREMENTS)
    return filter_outliers_grouped(complete, by=["country"], columns=MEASUREMENTS)


FILTER_OUTLIERS_GROUPED_SQL = f"""
WITH complete AS (SELECT country, {S.MEASURE_LIST} FROM food_products WHERE {S.COMPLETE_MEASURES}),
f AS (SELECT country AS g, {S.fence_columns()} FROM complete GROUP BY country)
SELECT c.* FROM complete c JOIN f ON c.country = f.g WHERE {S.inside_fences()}
"""


def filter_valid_labels_report(spark: SparkSession, root: str) -> DataFrame:
    """Every column of the export, for rows whose lower-cased label is a-e."""
    return filter_valid_labels(products(spark, root))


FILTER_VALID_LABELS_SQL = """
SELECT * FROM food_products WHERE lower(nutrition_grade_fr) IN ('a', 'b', 'c', 'd', 'e')
"""


def encode_labels_report(spark: SparkSession, root: str) -> DataFrame:
    """Article code and class code (a=0 ... e=4) of rows with a valid label."""
    return encode_labels(products(spark, root).select("code", LABEL))


ENCODE_LABELS_SQL = f"""
SELECT code, CAST({S.GRADE_CODE} AS BIGINT) AS nutrition_grade_fr FROM food_products
WHERE {S.GRADE_CODE} >= 0
"""


def ratio_feature_report(spark: SparkSession, root: str) -> DataFrame:
    """Every row's code, fat, carbohydrates and the derived ratio."""
    return add_ratio(products(spark, root).select("code", "fat_100g", "carbohydrates_100g"))


RATIO_FEATURE_SQL = f"""
SELECT code, fat_100g, carbohydrates_100g, {S.RATIO} AS fat_carb_ratio FROM food_products
"""


def row_funnel_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded and left after each preprocessing step."""
    return preprocess_funnel(products(spark, root))


ROW_FUNNEL_SQL = f"""
WITH complete AS (SELECT {S.MEASURE_LIST}, nutrition_grade_fr FROM food_products WHERE {S.COMPLETE_MODEL}),
f AS (SELECT {S.fence_columns()} FROM complete),
kept AS (SELECT c.* FROM complete c, f WHERE {S.inside_fences()})
SELECT 0 AS step_no, 'loaded' AS step, (SELECT count(*) FROM food_products) AS rows
UNION ALL SELECT 1, 'drop_missing', (SELECT count(*) FROM complete)
UNION ALL SELECT 2, 'filter_outliers', (SELECT count(*) FROM kept)
UNION ALL SELECT 3, 'ratio_feature', (SELECT count(*) FROM kept)
UNION ALL SELECT 4, 'encode_labels', (SELECT count(*) FROM kept WHERE {S.GRADE_CODE} >= 0)
"""


# ---------------------------------------------------------------- grouped funnels

def _group_flags(spark: SparkSession, root: str):
    df = products(spark, root).select(*PARTITION_COLUMNS, *MEASUREMENTS)
    complete_pred = ~any_missing((c, None) for c in MEASUREMENTS)
    flagged = df.withColumn("_complete", complete_pred)
    complete = flagged.where("_complete")
    fences = group_fences(complete, MEASUREMENTS, PARTITION_COLUMNS)
    return flagged, complete, fences


def merge_funnel_by_group_report(spark: SparkSession, root: str) -> DataFrame:
    """Per (year, country): rows read, complete rows, rows kept by the group's own fences."""
    flagged, _, fences = _group_flags(spark, root)
    joined = flagged.join(
        fences, (flagged["year"].eqNullSafe(fences["_g_year"]))
        & (flagged["country"].eqNullSafe(fences["_g_country"])), "left")
    kept = F.col("_complete") & group_keep(MEASUREMENTS)
    return joined.groupBy("year", "country").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if("_complete").alias("complete"),
        F.count_if(kept).alias("kept"),
    )


MERGE_FUNNEL_BY_GROUP_SQL = f"""
WITH complete AS (SELECT * FROM food_products WHERE {S.COMPLETE_MEASURES}),
f AS (SELECT year AS gy, country AS gc, {S.fence_columns()} FROM complete GROUP BY year, country),
k AS (SELECT c.year, c.country, count(*) AS kept FROM complete c JOIN f ON c.year = f.gy AND c.country = f.gc
      WHERE {S.inside_fences()} GROUP BY c.year, c.country),
l AS (SELECT year, country, count(*) AS loaded,
             count(*) FILTER (WHERE {S.COMPLETE_MEASURES}) AS complete
      FROM food_products GROUP BY year, country)
SELECT l.year, l.country, l.loaded, l.complete, coalesce(k.kept, 0) AS kept
FROM l LEFT JOIN k ON l.year = k.year AND l.country = k.country
"""


def outlier_rates_by_group_report(spark: SparkSession, root: str) -> DataFrame:
    """Per (year, country): complete rows, rows kept by group fences and by whole-table fences."""
    flagged, complete, fences = _group_flags(spark, root)
    keep_global = whole_table_keep(complete, MEASUREMENTS)
    joined = attach_group_fences(complete, fences, PARTITION_COLUMNS)
    return joined.groupBy("year", "country").agg(
        F.count(F.lit(1)).alias("complete"),
        F.count_if(group_keep(MEASUREMENTS)).alias("kept_grouped"),
        F.count_if(keep_global).alias("kept_global"),
    )


OUTLIER_RATES_BY_GROUP_SQL = f"""
WITH complete AS (SELECT * FROM food_products WHERE {S.COMPLETE_MEASURES}),
fg AS (SELECT year AS gy, country AS gc, {S.fence_columns()} FROM complete GROUP BY year, country),
f AS (SELECT {S.fence_columns()} FROM complete)
SELECT c.year, c.country, count(*) AS complete,
       count(*) FILTER (WHERE {S.inside_fences('c', 'fg')}) AS kept_grouped,
       count(*) FILTER (WHERE {S.inside_fences('c', 'f')}) AS kept_global
FROM complete c JOIN fg ON c.year = fg.gy AND c.country = fg.gc, f
GROUP BY c.year, c.country
"""


# ---------------------------------------------------------------- summaries

def grade_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Per encoded grade of the cleaned table: rows, mean sugars, mean energy."""
    return preprocessed_products(spark, root).groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("sugars_100g").alias("mean_sugars"),
        F.avg("energy_kcal_100g").alias("mean_energy"),
    )


GRADE_SUMMARY_SQL = f"""
WITH p AS ({S.PREPROCESSED})
SELECT nutrition_grade_fr, count(*) AS rows, avg(sugars_100g) AS mean_sugars,
       avg(energy_kcal_100g) AS mean_energy
FROM p GROUP BY nutrition_grade_fr
"""


def label_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw labels counted by form: clean, upper, padded, null or other."""
    form = label_form(F.col(LABEL))
    return (
        products(spark, root).groupBy(form.alias("form")).agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("usable", F.col("form").isin("clean", "upper"))
    )


LABEL_QUALITY_REPORT_SQL = """
WITH t AS (
  SELECT CASE
    WHEN nutrition_grade_fr IS NULL THEN 'null'
    WHEN nutrition_grade_fr IN ('a','b','c','d','e') THEN 'clean'
    WHEN nutrition_grade_fr IN ('A','B','C','D','E') THEN 'upper'
    WHEN lower(regexp_replace(nutrition_grade_fr, '^\\s+|\\s+$', '', 'g')) IN ('a','b','c','d','e') THEN 'padded'
    ELSE 'other' END AS form
  FROM food_products)
SELECT form, count(*) AS rows, form IN ('clean', 'upper') AS usable FROM t GROUP BY form
"""


def missing_value_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Per measurement: rows, NULLs, NaNs, infinities, negative finite values, complete rows."""
    df = products(spark, root).select(*MEASUREMENTS)
    complete = ~any_missing((c, None) for c in MEASUREMENTS)
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("complete_rows")]
    for i, c in enumerate(MEASUREMENTS):
        col = F.col(c)
        infinite = col.isin(float("inf"), float("-inf"))
        aggs += [
            F.count_if(col.isNull()).alias(f"n{i}"),
            F.count_if(F.isnan(col)).alias(f"nan{i}"),
            F.count_if(infinite).alias(f"inf{i}"),
            F.count_if((col < 0) & ~infinite).alias(f"neg{i}"),
        ]
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col("rows"), F.col(f"n{i}").alias("nulls"),
                 F.col(f"nan{i}").alias("nans"), F.col(f"inf{i}").alias("infinite"),
                 F.col(f"neg{i}").alias("negative"), F.col("complete_rows"))
        for i, c in enumerate(MEASUREMENTS)
    ])
    return df.agg(*aggs).select(F.inline(entries))


MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE isnan({c})) AS nans, count(*) FILTER (WHERE isinf({c})) AS infinite, "
    f"count(*) FILTER (WHERE {c} < 0 AND NOT isinf({c})) AS negative, "
    f"count(*) FILTER (WHERE {S.COMPLETE_MEASURES}) AS complete_rows FROM food_products"
    for c in MEASUREMENTS)


def feature_summary_by_grade_report(spark: SparkSession, root: str) -> DataFrame:
    """Per grade and feature of the cleaned table: rows, mean and exact quartiles."""
    stats = quantiles_long(preprocessed_products(spark, root), FEATURES, (0.25, 0.5, 0.75), by=[LABEL])
    return stats.select(
        LABEL, "feature", F.col("rows").cast("bigint"), "mean",
        F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"))


FEATURE_SUMMARY_BY_GRADE_SQL = f"WITH p AS ({S.PREPROCESSED})\n" + "\nUNION ALL\n".join(
    f"SELECT nutrition_grade_fr, '{c}' AS feature, count({c}) AS rows, avg({c}) AS mean, "
    f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3 "
    f"FROM p GROUP BY nutrition_grade_fr" for c in FEATURES)


def approx_iqr_fences_report(spark: SparkSession, root: str, relative_rank_error: float = 0.001) -> DataFrame:
    """Quartiles and fences within a stated rank error, from a bounded-memory sketch."""
    complete = drop_missing_model_columns(products(spark, root))
    return approx_iqr_fences(complete, MEASUREMENTS, relative_rank_error).select(
        "feature", F.col("rows").cast("bigint"), "q1", "q3", "iqr", "lower", "upper")


# ---------------------------------------------------------------- unions

UNION_COLUMNS = ("code",) + MEASUREMENTS + (LABEL, "year", "country")


def union_exports(spark: SparkSession, root: str) -> DataFrame:
    """The legacy export below the current one by column name; absent columns NULL, ints widened."""
    current = products(spark, root).select(*UNION_COLUMNS)
    legacy_all = read_table(spark, root, LEGACY)
    legacy = legacy_all.select(*[c for c in UNION_COLUMNS if c in legacy_all.columns])
    unioned = current.unionByName(legacy, allowMissingColumns=True)
    return unioned.select(*[
        F.col(c).cast("double").alias(c) if c in MEASUREMENTS else F.col(c) for c in UNION_COLUMNS
    ])


UNION_BY_NAME_SQL = f"""
SELECT code, {S.MEASURE_LIST}, nutrition_grade_fr, year, country FROM food_products
UNION ALL
SELECT code, CAST(energy_kcal_100g AS DOUBLE), fat_100g, carbohydrates_100g, sodium_100g,
       CAST(NULL AS DOUBLE) AS fiber_100g, proteins_100g, sugars_100g, nutrition_grade_fr, year, country
FROM legacy_products
"""


# ---------------------------------------------------------------- job outputs

JOB_PREPROCESS_SQL = S.PREPROCESSED

JOB_MERGE_SQL = f"""
WITH complete AS (SELECT year, country, {S.MEASURE_LIST} FROM food_products WHERE {S.COMPLETE_MEASURES}),
f AS (SELECT year AS gy, country AS gc, {S.fence_columns()} FROM complete GROUP BY year, country)
SELECT {S.MEASURE_LIST}, {S.RATIO} AS fat_carb_ratio
FROM complete c JOIN f ON c.year = f.gy AND c.country = f.gc WHERE {S.inside_fences()}
"""

SCAN_DIRECTORY_SQL = """
SELECT *, NULL::BIGINT AS energy_100g, 'food_products' AS source FROM food_products
UNION ALL
SELECT code, product_name, NULL, NULL, NULL, NULL, CAST(energy_kcal_100g AS DOUBLE), fat_100g,
       carbohydrates_100g, sodium_100g, NULL, proteins_100g, sugars_100g, NULL, NULL, NULL,
       nutrition_grade_fr, NULL, NULL, year, country, energy_100g, 'legacy_products' FROM legacy_products
"""

SCAN_PARTITION_TREE_SQL = """
SELECT *, 'year=' || year || '/country=' || country AS file_group FROM food_products
"""

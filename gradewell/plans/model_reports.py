"""Reports that apply stored tree models to the product export.

Models are read from the ``tree_nodes`` and ``model_catalog`` tables. Scoring is a
narrow projection (see ``gradewell.ml.scoring``), so every report here is one scan
of the input plus small aggregations. The ``*_SQL`` constants restate the results
in DuckDB SQL with a recursive tree walk, independently of the Spark code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewell.columns import FEATURES, LABEL, MEASUREMENTS
from gradewell.ml.importance import feature_importance, ranked_importance
from gradewell.ml.scoring import (
    align_features,
    argmax_column,
    margins_column,
    predict,
    predict_proba,
    softmax_column,
    true_class_loss,
    with_features,
)
from gradewell.ml.trees import NODE_COLUMNS, TreeEnsemble
from gradewell.operators.metrics import accuracy_summary, classification_report, confusion_counts
from gradewell.plans import sqlparts as S
from gradewell.plans.cleaning_reports import preprocessed_products, products
from gradewell.session import work_path
from gradewell.sources.parquet import sink_csv
from gradewell.sources.tables import read_table

DEFAULT_MODEL_ID = 102


def load_model(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> TreeEnsemble:
    return TreeEnsemble.from_tables(read_table(spark, root, "tree_nodes"),
                                    read_table(spark, root, "model_catalog"), model_id)


def _scored(spark, root, model_id=DEFAULT_MODEL_ID, keys=()) -> DataFrame:
    model = load_model(spark, root, model_id)
    return predict(preprocessed_products(spark, root, keys), model)


# ---------------------------------------------------------------- scoring

def predict_batch_report(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Model-ready rows with the predicted class."""
    return _scored(spark, root, model_id)


def predict_proba_report(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Model-ready rows with class margins, softmax probabilities and prediction."""
    model = load_model(spark, root, model_id)
    return predict_proba(preprocessed_products(spark, root), model)


def align_features_report(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Article code and the model's features in training order, the ratio derived."""
    model = load_model(spark, root, model_id)
    return align_features(products(spark, root), model, keep=["code"])


def catalog_scores(df: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Any table with the measurements: add the ratio when absent, then the prediction."""
    return predict(df, model)


def score_catalog(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Every product record with its predicted class, labelled or not; nothing dropped."""
    model = load_model(spark, root, model_id)
    cols = ["code", "last_modified_t", *MEASUREMENTS, LABEL]
    scored = predict(products(spark, root).select(*cols), model)
    return scored.select(*cols, "prediction")


def job_score_catalog(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID,
                      output: str | None = None) -> DataFrame:
    """Score the whole export with a stored model and write it as Parquet (replacing old output)."""
    out = output or work_path(spark, "scored-catalog")
    score_catalog(spark, root, model_id).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- metrics

def accuracy_report(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """(model_id, rows, correct, accuracy) of a stored model on the model-ready rows."""
    return accuracy_summary(_scored(spark, root, model_id)).select(
        F.lit(model_id).cast("bigint").alias("model_id"), "rows", "correct", "accuracy")


def classification_report_report(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Per-class precision, recall, F1, support and the three summary rows."""
    return classification_report(_scored(spark, root, model_id))


def confusion_matrix_report(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Rows per (true class, predicted class) pair that occurs."""
    return confusion_counts(_scored(spark, root, model_id))


def grade_confusion_by_country_report(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Per country: rows per (true class, predicted class) pair that occurs, and their share of the true class."""
    counts = confusion_counts(_scored(spark, root, model_id, keys=("country",)), by=["country"])
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("country", "label")))


def log_loss_report(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Mean negative log-probability of the true class."""
    proba = predict_proba_report(spark, root, model_id)
    return proba.agg(F.count(F.lit(1)).alias("rows"),
                     F.avg(true_class_loss(F.col("probability"), F.col(LABEL))).alias("log_loss")) \
        .select(F.lit(model_id).cast("bigint").alias("model_id"), "rows", "log_loss")


def model_comparison_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and log loss of every catalogued model on the same rows, in one scan, ranked."""
    return compare_models(preprocessed_products(spark, root), stored_models(spark, root))


def stored_models(spark: SparkSession, root: str) -> list[TreeEnsemble]:
    return TreeEnsemble.all_from_tables(read_table(spark, root, "tree_nodes"), read_table(spark, root, "model_catalog"))


def compare_models(rows: DataFrame, models: list[TreeEnsemble]) -> DataFrame:
    """(model_id, name, rows, accuracy, log_loss, rank) of each model on the same rows. The most accurate comes first,
    the lowest model_id on ties, one without an id last."""
    for m in models:
        rows = with_features(rows, m)
    label = F.col(LABEL)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, m in enumerate(models):
        margins = margins_column(rows, m)
        rows = rows.withColumn(f"_m{i}", margins)
        mc = F.col(f"_m{i}")
        aggs += [F.count_if(argmax_column(mc) == label).alias(f"c{i}"),
                 F.avg(true_class_loss(softmax_column(mc), label)).alias(f"l{i}")]
    stats = rows.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(m.model_id).cast("bigint").alias("model_id"), F.lit(m.name).alias("name"),
                 F.col("rows"), F.try_divide(f"c{i}", "rows").alias("accuracy"),
                 F.col(f"l{i}").alias("log_loss"))
        for i, m in enumerate(models)
    ])
    order = Window.orderBy(F.col("accuracy").desc(), F.col("model_id").asc_nulls_last())
    return stats.select(F.inline(entries)).withColumn("rank", F.row_number().over(order).cast("int"))


def accuracy_by_country_report(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Per country: cleaned rows, correct predictions and accuracy; fences over all rows."""
    scored = _scored(spark, root, model_id, keys=("country",))
    return accuracy_summary(scored, by=["country"])


def prediction_mix_by_country_report(spark: SparkSession, root: str,
                                     model_id: int = DEFAULT_MODEL_ID) -> DataFrame:
    """Per country and predicted class over the whole export: rows and share of the country."""
    model = load_model(spark, root, model_id)
    scored = predict(products(spark, root).select("country", *MEASUREMENTS), model)
    counts = scored.groupBy("country", "prediction").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("country"))
    return counts.withColumn("share", F.col("rows") / total)


# ---------------------------------------------------------------- importance and storage

def feature_importance_report(spark: SparkSession, root: str) -> DataFrame:
    """Normalised average-gain importance of every listed feature of every model."""
    imp = feature_importance(read_table(spark, root, "tree_nodes"), read_table(spark, root, "model_catalog"))
    return imp.select("model_id", "feature", "importance")


def top_features_report(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The n most important features of each model, ranked."""
    imp = feature_importance(read_table(spark, root, "tree_nodes"), read_table(spark, root, "model_catalog"))
    return ranked_importance(imp, n).select("model_id", "rank", "feature", "importance")


def importance_ranking(model: TreeEnsemble, spark: SparkSession, top_n: int | None = None) -> DataFrame:
    """(rank, feature, importance) of one model, names taken from the model itself."""
    imp = feature_importance(model.nodes_frame(spark), model.catalog_frame(spark))
    return ranked_importance(imp, top_n).select("rank", "feature", "importance")


def job_importance(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID,
                   top_n: int | None = None, output: str | None = None) -> DataFrame:
    """Rank a stored model's features and write ``feature,importance`` as CSV in rank order."""
    model = load_model(spark, root, model_id)
    ranking = importance_ranking(model, spark, top_n).cache()
    out = output or work_path(spark, "importance")
    # The ranking has one row per model feature: a single sorted CSV file.
    sink_csv(ranking.select("rank", "feature", "importance"), out, order_by=["rank"], columns=["feature", "importance"])
    return ranking


def model_roundtrip(spark: SparkSession, root: str, model_id: int = DEFAULT_MODEL_ID,
                    path: str | None = None) -> DataFrame:
    """Save a stored model to a new path, load it back and return its nodes."""
    model = load_model(spark, root, model_id)
    target = path or work_path(spark, f"model-{model_id}")
    model.save(spark, target)
    loaded = TreeEnsemble.load(spark, target)
    return loaded.nodes_frame(spark).select("model_id", *NODE_COLUMNS)


# ---------------------------------------------------------------- DuckDB statements

def _feature_case(row: str, walk: str) -> str:
    whens = " ".join(f"WHEN '{f}' THEN {row}.{f}" for f in FEATURES)
    return f"(CASE {walk}.feature {whens} END)"


def scored_sql(rows_sql: str, model_id: int = DEFAULT_MODEL_ID) -> str:
    """DuckDB: rows_sql's rows with rid, label, per-class margins (list) and prediction."""
    v = _feature_case("p", "w")
    return f"""
WITH RECURSIVE p AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({rows_sql})),
n AS (SELECT * FROM tree_nodes WHERE model_id = {model_id}),
walk AS (
  SELECT p.rid, n.round, n.class_id, n.node_id, n.feature, n.threshold, n.default_left,
         n.left_id, n.right_id, n.leaf_value
  FROM p, n WHERE n.node_id = 0
  UNION ALL
  SELECT w.rid, c.round, c.class_id, c.node_id, c.feature, c.threshold, c.default_left,
         c.left_id, c.right_id, c.leaf_value
  FROM walk w JOIN p ON p.rid = w.rid
  JOIN n c ON c.round = w.round AND c.class_id = w.class_id AND c.node_id =
    CASE WHEN {v} IS NULL OR isnan({v}) THEN (CASE WHEN w.default_left THEN w.left_id ELSE w.right_id END)
         WHEN {v} < w.threshold THEN w.left_id ELSE w.right_id END
  WHERE w.feature IS NOT NULL),
m AS (SELECT rid, class_id, sum(leaf_value) AS margin FROM walk WHERE feature IS NULL GROUP BY rid, class_id),
pm AS (SELECT rid, first(class_id ORDER BY margin DESC, class_id) AS prediction,
              list(margin ORDER BY class_id) AS margins,
              max(margin) AS mx FROM m GROUP BY rid)
SELECT p.*, pm.prediction, pm.margins, pm.mx FROM p JOIN pm USING (rid)
"""


def _true_loss_sql(alias: str = "s") -> str:
    return (f"-ln(greatest(exp({alias}.margins[{alias}.nutrition_grade_fr + 1] - {alias}.mx) / "
            f"list_sum(list_transform({alias}.margins, lambda x: exp(x - {alias}.mx))), 1e-15))")


SCORED_PREPROCESSED_SQL = scored_sql(S.PREPROCESSED)

ACCURACY_SQL = f"""
WITH s AS ({SCORED_PREPROCESSED_SQL})
SELECT CAST({DEFAULT_MODEL_ID} AS BIGINT) AS model_id, count(*) AS rows,
       count(*) FILTER (WHERE prediction = nutrition_grade_fr) AS correct,
       count(*) FILTER (WHERE prediction = nutrition_grade_fr) / count(*) AS accuracy FROM s
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({SCORED_PREPROCESSED_SQL})
SELECT nutrition_grade_fr AS label, prediction, count(*) AS rows FROM s GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH s AS ({SCORED_PREPROCESSED_SQL}),
cls AS (SELECT nutrition_grade_fr AS c FROM s UNION SELECT prediction FROM s),
per AS (
  SELECT c, (SELECT count(*) FROM s WHERE nutrition_grade_fr = c) AS support,
         (SELECT count(*) FROM s WHERE prediction = c) AS predicted,
         (SELECT count(*) FROM s WHERE prediction = c AND nutrition_grade_fr = c) AS tp FROM cls),
pr AS (SELECT c, support, tp, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
              CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM per),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM pr)
SELECT CAST(c AS VARCHAR) AS label, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', sum(tp) / sum(support), sum(tp) / sum(support), sum(tp) / sum(support), sum(support) FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""

LOG_LOSS_SQL = f"""
WITH s AS ({SCORED_PREPROCESSED_SQL})
SELECT CAST({DEFAULT_MODEL_ID} AS BIGINT) AS model_id, count(*) AS rows, avg({_true_loss_sql()}) AS log_loss FROM s
"""

PREDICT_BATCH_SQL = f"""
WITH s AS ({SCORED_PREPROCESSED_SQL})
SELECT {S.MEASURE_LIST}, nutrition_grade_fr, fat_carb_ratio, CAST(prediction AS BIGINT) AS prediction FROM s
"""

SCORED_BY_COUNTRY_SQL = f"""
WITH pc AS (
  WITH complete AS (SELECT country, {S.MEASURE_LIST}, nutrition_grade_fr FROM food_products WHERE {S.COMPLETE_MODEL}),
  f AS (SELECT {S.fence_columns()} FROM complete),
  kept AS (SELECT c.* FROM complete c, f WHERE {S.inside_fences()})
  SELECT country, {S.MEASURE_LIST}, CAST({S.GRADE_CODE} AS BIGINT) AS nutrition_grade_fr, {S.RATIO} AS fat_carb_ratio
  FROM kept WHERE {S.GRADE_CODE} >= 0),
s AS ({scored_sql("SELECT * FROM pc")})
SELECT * FROM s
"""

ACCURACY_BY_COUNTRY_SQL = f"""
WITH s AS ({SCORED_BY_COUNTRY_SQL})
SELECT country, count(*) AS rows, count(*) FILTER (WHERE prediction = nutrition_grade_fr) AS correct,
       count(*) FILTER (WHERE prediction = nutrition_grade_fr) / count(*) AS accuracy FROM s GROUP BY country
"""

GRADE_CONFUSION_BY_COUNTRY_SQL = f"""
WITH c AS (SELECT country, nutrition_grade_fr AS label, CAST(prediction AS BIGINT) AS prediction, count(*) AS rows
           FROM ({SCORED_BY_COUNTRY_SQL}) GROUP BY ALL)
SELECT *, rows / sum(rows) OVER (PARTITION BY country, label) AS share FROM c
"""

PREDICTION_MIX_BY_COUNTRY_SQL = f"""
WITH s AS ({scored_sql(f"SELECT country, {S.MEASURE_LIST}, {S.RATIO} AS fat_carb_ratio FROM food_products")}),
c AS (SELECT country, prediction, count(*) AS rows FROM s GROUP BY ALL)
SELECT country, prediction, rows, rows / sum(rows) OVER (PARTITION BY country) AS share FROM c
"""

JOB_SCORE_CATALOG_SQL = f"""
WITH s AS ({scored_sql(f"SELECT code, last_modified_t, {S.MEASURE_LIST}, nutrition_grade_fr, {S.RATIO} AS fat_carb_ratio FROM food_products")})
SELECT code, last_modified_t, {S.MEASURE_LIST}, nutrition_grade_fr, CAST(prediction AS BIGINT) AS prediction FROM s
"""

ALIGN_FEATURES_SQL = f"""
SELECT code, {S.MEASURE_LIST}, {S.RATIO} AS fat_carb_ratio FROM food_products
"""

FEATURE_IMPORTANCE_SQL = """
WITH g AS (SELECT model_id, feature, avg(gain) AS raw FROM tree_nodes
           WHERE feature IS NOT NULL AND left_id IS NOT NULL GROUP BY ALL),
f AS (SELECT model_id, unnest(features) AS feature FROM model_catalog),
j AS (SELECT f.model_id, f.feature, coalesce(g.raw, 0) AS raw FROM f LEFT JOIN g USING (model_id, feature))
SELECT model_id, feature,
       CASE WHEN sum(raw) OVER (PARTITION BY model_id) > 0 THEN raw / sum(raw) OVER (PARTITION BY model_id)
            ELSE 0 END AS importance FROM j
"""

TOP_FEATURES_SQL = f"""
WITH i AS ({FEATURE_IMPORTANCE_SQL}),
r AS (SELECT model_id, CAST(row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature) AS INTEGER) AS rank,
             feature, importance FROM i)
SELECT * FROM r WHERE rank <= 3
"""

JOB_IMPORTANCE_SQL = f"""
WITH i AS ({FEATURE_IMPORTANCE_SQL})
SELECT CAST(row_number() OVER (ORDER BY importance DESC, feature) AS INTEGER) AS rank, feature, importance
FROM i WHERE model_id = {DEFAULT_MODEL_ID}
"""

MODEL_ROUNDTRIP_SQL = f"SELECT * FROM tree_nodes WHERE model_id = {DEFAULT_MODEL_ID}"

PREDICT_PROBA_SQL = f"""
WITH s AS ({SCORED_PREPROCESSED_SQL})
SELECT {S.MEASURE_LIST}, nutrition_grade_fr, fat_carb_ratio, margins,
       list_transform(margins, lambda x: exp(x - mx) / list_sum(list_transform(margins, lambda y: exp(y - mx))))
         AS probability,
       CAST(prediction AS BIGINT) AS prediction FROM s
"""

# The catalogued models of the stored tables.
CATALOGUED_MODELS = (101, 102, 103)

MODEL_COMPARISON_SQL = "WITH per AS (\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({m} AS BIGINT) AS model_id, count(*) AS rows, "
    f"avg(CASE WHEN s.prediction = s.nutrition_grade_fr THEN 1.0 ELSE 0.0 END) AS accuracy, "
    f"avg({_true_loss_sql()}) AS log_loss FROM ({scored_sql(S.PREPROCESSED, m)}) s"
    for m in CATALOGUED_MODELS) + """)
SELECT per.model_id, c.name, per.rows, per.accuracy, per.log_loss,
       CAST(row_number() OVER (ORDER BY per.accuracy DESC, per.model_id) AS INTEGER) AS rank
FROM per JOIN model_catalog c USING (model_id)
"""

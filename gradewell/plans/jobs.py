"""End-to-end data jobs: sample an export, preprocess it, merge a partition tree.

Each job reads explicit input paths, writes Parquet (replacing earlier output)
and returns the written table, read back lazily. Row counts that the jobs report
are logged and returned in a small summary.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewell.columns import DEFAULT_ROLES, MEASUREMENTS, ColumnRoles
from gradewell.operators.cleaning import add_ratio, drop_missing, require_columns
from gradewell.operators.outliers import filter_outliers_grouped
from gradewell.operators.preprocess import model_fences, preprocess, preprocess_funnel
from gradewell.operators.sampling import sample_fraction
from gradewell.session import work_path
from gradewell.sources.parquet import DEFAULT_REGION, count_files, locate, scan_directory, scan_partition_tree, sink_parquet
from gradewell.sources.tables import table_path

log = logging.getLogger(__name__)


@dataclass
class JobReport:
    """What a job wrote and the row counts it observed."""

    output: str
    counts: dict = field(default_factory=dict)


def sample_job(spark: SparkSession, input_path: str, output_path: str, fraction: float | None = None,
               seed: int = 42, bucket: str | None = None) -> JobReport:
    """Load a file or folder (local or object store), optionally sample exactly, write Parquet."""
    df = scan_directory(spark, input_path, bucket=bucket)
    sample_fraction(df, fraction, seed).write.mode("overwrite").parquet(output_path)
    counts = {"loaded": df.count(), "kept": spark.read.parquet(output_path).count()}
    log.info("sample: %s", counts)
    return JobReport(output_path, counts)


def preprocess_job(spark: SparkSession, input_path: str, output_path: str,
                   roles: ColumnRoles = DEFAULT_ROLES, bucket: str | None = None) -> JobReport:
    """Raw export (file or folder) -> model-ready Parquet, recording rows after each step."""
    df = scan_directory(spark, input_path, bucket=bucket)
    require_columns(df, roles.model_columns)
    # Take the fences once; the write and the funnel both compare against them.
    fences = model_fences(df, roles)
    sink_parquet(preprocess(df, roles, fences=fences), output_path)
    funnel = {r["step"]: r["rows"] for r in preprocess_funnel(df, roles, fences).collect()}
    log.info("preprocess funnel: %s", funnel)
    return JobReport(output_path, funnel)


def merge_clean(tree: DataFrame, file_column: str = "_file",
                measurements=MEASUREMENTS, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """Clean every file of a partition tree on its own and union the results.

    Only the measurements are read; rows with a missing value leave; each file's
    rows are tested against fences from that file's complete rows alone (grouped
    by the file path, never by task or split); the ratio is added last.
    """
    df = tree.select(F.col("_metadata.file_path").alias(file_column), *measurements)
    complete = drop_missing(df, measurements)
    kept = filter_outliers_grouped(complete, by=[file_column], columns=measurements)
    return add_ratio(kept.drop(file_column), roles)


def merge_job(spark: SparkSession, root: str, output_path: str, bucket: str | None = None,
              region: str = DEFAULT_REGION) -> JobReport:
    """Find ``year*/country*/*.parquet`` under ``root``, clean each file, write one merged table."""
    root = locate(spark, root, bucket, region)
    tree = scan_partition_tree(spark, root)
    files = count_files(spark, root)
    sink_parquet(merge_clean(tree), output_path)
    counts = {"files": files, "rows": spark.read.parquet(output_path).count()}
    log.info("merge: %s", counts)
    return JobReport(output_path, counts)


# ---------------------------------------------------------------- queries over a table folder

def job_sample(spark: SparkSession, root: str, fraction: float | None = 0.5, seed: int = 42) -> DataFrame:
    """Exact seeded sample of the product export, written and read back."""
    report = sample_job(spark, table_path(root, "food_products"), work_path(spark, "sample"), fraction, seed)
    return spark.read.parquet(report.output)


def job_preprocess(spark: SparkSession, root: str) -> DataFrame:
    """The model-ready table written by the preprocessing job, read back."""
    report = preprocess_job(spark, table_path(root, "food_products"), work_path(spark, "preprocessed"))
    return spark.read.parquet(report.output)

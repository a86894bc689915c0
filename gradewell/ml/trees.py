"""Tree-ensemble models stored as a node table plus one catalog row.

A model has ``num_class`` trees per boosting round, one per class; a class margin
is the sum of the leaf values its trees reach. The node layout is
``(round, class_id, node_id, feature, threshold, default_left, left_id,
right_id, leaf_value, gain, cover)``: a value ``< threshold`` goes left, a
missing value (NULL or NaN) goes the ``default_left`` way, and leaves carry
``leaf_value``.

A model is small (its nodes, never data rows), so it is held on the Spark driver
as a pandas frame and shipped to tasks inside expressions or a broadcast.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NODE_COLUMNS = ("round", "class_id", "node_id", "feature", "threshold", "default_left",
                "left_id", "right_id", "leaf_value", "gain", "cover")

NODE_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("default_left", T.BooleanType()),
    T.StructField("left_id", T.LongType()),
    T.StructField("right_id", T.LongType()),
    T.StructField("leaf_value", T.DoubleType()),
    T.StructField("gain", T.DoubleType()),
    T.StructField("cover", T.DoubleType()),
])

PARAMS_SCHEMA = T.StructType([
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("subsample", T.DoubleType()),
    T.StructField("colsample_bytree", T.DoubleType()),
])

CATALOG_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("num_class", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("params", PARAMS_SCHEMA),
])


class ModelNotFoundError(KeyError):
    """No catalog row or no nodes for the requested model."""


@dataclass
class TreeEnsemble:
    """A boosted-tree classifier: feature names in training order and its node table."""

    model_id: int
    features: list[str]
    num_class: int
    nodes: pd.DataFrame
    name: str = ""
    params: dict = field(default_factory=dict)
    trained_at: datetime | None = None

    # ------------------------------------------------------------ loading

    @classmethod
    def from_tables(cls, nodes: DataFrame, catalog: DataFrame, model_id: int) -> "TreeEnsemble":
        """Load one model from a node table and a catalog table (only that model's rows move)."""
        rows = catalog.where(F.col("model_id") == F.lit(model_id)).limit(2).collect()
        if not rows:
            raise ModelNotFoundError(f"model {model_id} has no catalog row")
        meta = rows[0].asDict(recursive=True)
        pdf = (nodes.where(F.col("model_id") == F.lit(model_id))
               .select(*NODE_COLUMNS).dropDuplicates().toPandas())
        if pdf.empty:
            raise ModelNotFoundError(f"model {model_id} has no nodes")
        return cls(
            model_id=int(meta["model_id"]), features=list(meta["features"]),
            num_class=int(meta["num_class"]), nodes=_normalise_nodes(pdf),
            name=meta.get("name") or "", params=dict(meta.get("params") or {}),
            trained_at=meta.get("trained_at"),
        )

    @classmethod
    def all_from_tables(cls, nodes: DataFrame, catalog: DataFrame) -> list["TreeEnsemble"]:
        ids = [r["model_id"] for r in catalog.select("model_id").distinct().collect()]
        return [cls.from_tables(nodes, catalog, i) for i in sorted(ids)]

    # ------------------------------------------------------------ views

    @property
    def node_count(self) -> int:
        return len(self.nodes)

    def trees(self):
        """Yield ((round, class_id), {node_id: row dict}) for every tree."""
        for key, grp in self.nodes.groupby(["round", "class_id"], sort=True):
            yield (int(key[0]), int(key[1])), {int(r["node_id"]): r for r in grp.to_dict("records")}

    def nodes_frame(self, spark: SparkSession, with_model_id: bool = True) -> DataFrame:
        records = [
            tuple(None if pd.isna(v) else (v.item() if hasattr(v, "item") else v) for v in row)
            for row in self.nodes[list(NODE_COLUMNS)].itertuples(index=False, name=None)
        ]
        df = spark.createDataFrame(records, schema=NODE_SCHEMA)
        if with_model_id:
            df = df.select(F.lit(self.model_id).cast("bigint").alias("model_id"), *NODE_COLUMNS)
        return df

    def catalog_row(self) -> tuple:
        p = self.params or {}
        params = (
            _opt_int(p.get("n_estimators")), _opt_int(p.get("max_depth")),
            _opt_float(p.get("learning_rate")), _opt_float(p.get("subsample")),
            _opt_float(p.get("colsample_bytree")),
        )
        return (int(self.model_id), self.name, self.trained_at, int(self.num_class),
                list(self.features), params)

    def catalog_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([self.catalog_row()], schema=CATALOG_SCHEMA)

    # ------------------------------------------------------------ persistence

    def save(self, spark: SparkSession, path: str) -> None:
        """Write ``<path>/nodes`` (Parquet) and ``<path>/metadata`` (JSON), replacing old ones."""
        self.nodes_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")
        meta = {
            "model_id": int(self.model_id), "name": self.name, "num_class": int(self.num_class),
            "features": list(self.features), "params": self.params,
            "trained_at": self.trained_at.astimezone(timezone.utc).isoformat() if self.trained_at else None,
        }
        spark.createDataFrame([(json.dumps(meta, default=_json_default),)], "value string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeEnsemble":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()["value"])
        pdf = spark.read.parquet(f"{path}/nodes").select(*NODE_COLUMNS).toPandas()
        trained_at = meta.get("trained_at")
        return cls(
            model_id=int(meta["model_id"]), features=list(meta["features"]),
            num_class=int(meta["num_class"]), nodes=_normalise_nodes(pdf), name=meta.get("name") or "",
            params=dict(meta.get("params") or {}),
            trained_at=datetime.fromisoformat(trained_at) if trained_at else None,
        )


def _opt_int(v):
    return None if v is None else int(v)


def _opt_float(v):
    return None if v is None else float(v)


def _json_default(v):
    if hasattr(v, "item"):
        return v.item()
    raise TypeError(type(v))


def _normalise_nodes(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf[list(NODE_COLUMNS)].copy()
    for c in ("round", "class_id"):
        pdf[c] = pdf[c].astype("int32")
    pdf["node_id"] = pdf["node_id"].astype("int64")
    for c in ("left_id", "right_id"):
        pdf[c] = pdf[c].astype("Int64")
    for c in ("threshold", "leaf_value", "gain", "cover"):
        pdf[c] = pdf[c].astype("float64")
    pdf["default_left"] = pdf["default_left"].astype("boolean")
    pdf["feature"] = pdf["feature"].astype("object").where(pdf["feature"].notna(), None)
    return pdf.sort_values(["round", "class_id", "node_id"]).reset_index(drop=True)

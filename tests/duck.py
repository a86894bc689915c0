"""Helpers to run DuckDB statements over a folder of tables and compare with Spark results."""

import datetime
import glob
import math
import os

import duckdb


def duck_rows(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(f)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.sql(sql).to_arrow_table().to_pylist()


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, places)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple((k, norm(x, places)) for k, x in sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def canon(rows, cols, places=6):
    out = [tuple(norm(r[c], places) for c in cols) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def close(a, b) -> bool:
    """Equal, with floats compared to a relative tolerance (sums may be added in any order)."""
    if hasattr(a, "asDict"):
        a = a.asDict()
    if hasattr(b, "asDict"):
        b = b.asDict()
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(close(a[k], b[k]) for k in a)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime):
        return norm(a) == norm(b)
    return a == b


def _pairs(rows, cols, places):
    keyed = [(tuple(norm(r[c], places) for c in cols), tuple(r[c] for c in cols)) for r in rows]
    return sorted(keyed, key=lambda p: tuple((x is None, str(x)) for x in p[0]))


def assert_same(spark_df, root, sql, places=6):
    cols = spark_df.columns
    got = _pairs([r.asDict() for r in spark_df.collect()], cols, places)
    want = _pairs(duck_rows(root, sql), cols, places)
    assert len(got) == len(want), f"rows: spark {len(got)} duckdb {len(want)}"
    diff = [(a[0], b[0]) for a, b in zip(got, want) if a[0] != b[0] and not close(a[1], b[1])]
    assert not diff, f"first differences: {diff[:3]}"

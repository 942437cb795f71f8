"""Small builders and comparisons shared by the tests."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import types as T

from topomend.schema import GEOM


def v(x, y, z=None):
    return {"x": float(x), "y": float(y), "z": None if z is None else float(z)}


def line(*pts, srid=5016):
    return {"kind": "line", "srid": srid, "parts": [[[v(*p) for p in pts]]]}


def polygon(*rings, srid=5016):
    return {"kind": "polygon", "srid": srid, "parts": [[[v(*p) for p in r] for r in rings]]}


def point(x, y, z=None, srid=5016):
    return {"kind": "point", "srid": srid, "parts": [[[v(x, y, z)]]]}


def layer(spark, rows, extra=()):
    """DataFrame (id, geom, *extra string columns) from (id, geom, *values) tuples."""
    fields = [T.StructField("id", T.LongType()), T.StructField("geom", GEOM)]
    fields += [T.StructField(name, T.StringType()) for name in extra]
    return spark.createDataFrame(rows, T.StructType(fields))


def _norm(value):
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, dict):
        return tuple(_norm(x) for _, x in sorted(value.items()))
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_datetime64()
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, np.generic):
        return value.item()
    return value


def frame_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key_part(x):
    if isinstance(x, float) and x.is_integer() and abs(x) < 2 ** 53:
        return repr(int(x))
    if isinstance(x, float):
        return f"{x:.6f}"
    return repr(x)


def _key(row):
    return tuple(_key_part(x) for x in row)


def assert_same_rows(got: list[tuple], want: list[tuple], rel=1e-9, abs_=1e-9):
    """Multisets of rows are equal, floats within a tolerance."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_), (a, b)
            else:
                assert x == y, (a, b)


def duckdb_rows(folder: str, sql: str, tables: list[str]) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()

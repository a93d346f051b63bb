"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.StructType):
        if isinstance(value, dict):
            vals = [value.get(f.name) for f in dtype.fields]
        else:
            vals = list(value)
        return tuple(_norm(v, f.dataType) for v, f in zip(vals, dtype.fields))
    if isinstance(dtype, T.ArrayType):
        return tuple(_norm(v, dtype.elementType) for v in value)
    if isinstance(dtype, T.MapType):
        items = value.items() if isinstance(value, dict) else value
        return tuple(sorted((_norm(k, dtype.keyType), _norm(v, dtype.valueType)) for k, v in items))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(f"{float(value):.9g}") + 0.0
    if isinstance(dtype, T.DecimalType):
        return decimal.Decimal(value).quantize(decimal.Decimal(1).scaleb(-dtype.scale))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return int(value)
    if isinstance(dtype, T.BooleanType):
        return bool(value)
    if isinstance(dtype, T.DateType):
        return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))
    return value


def normalized_rows(rows, schema: T.StructType) -> Counter:
    return Counter(_norm(r, schema) for r in rows)


def assert_same_rows(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """The Spark result and the SQL result hold the same multiset of rows."""
    schema = df.schema
    got = normalized_rows(df.collect(), schema)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    assert names == schema.fieldNames(), (names, schema.fieldNames())
    want = normalized_rows(rel.fetchall(), schema)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
    return sum(got.values())

"""Comparing Spark results with reference results as multisets of canonical rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["module_catalog", "field_mappings", "routing_rules", "crm_records", "sync_responses",
          "change_messages", "request_messages", "replica_records", "service_responses",
          "index_documents", "index_commands", "activity_docs"]


def _nested(x):
    """JSON value with strings that hold JSON objects or arrays decoded too."""
    if isinstance(x, dict):
        return {k: _nested(v) for k, v in x.items()}
    if isinstance(x, list):
        return [_nested(v) for v in x]
    if isinstance(x, str) and x.lstrip()[:1] in ("{", "["):
        try:
            return _nested(json.loads(x, parse_int=float))
        except ValueError:
            return x
    return x


def canon(v):
    if v is None:
        return None
    if isinstance(v, str):
        s = v.lstrip()
        if s[:1] in ("{", "["):
            try:
                return json.dumps(_nested(json.loads(v, parse_int=float)), sort_keys=True, ensure_ascii=False)
            except ValueError:
                return v
        return v
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    return v


def rows_of(records, columns):
    return Counter(tuple(canon(r[c]) for c in columns) for r in records)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()], cols


def assert_same(spark_df, expected, columns):
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], columns)
    exp = rows_of(expected, columns)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")

"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("ofndr", "ofndr_dob", "body_loc_cd", "ofndr_loc_hist", "ofndr_lgl_stat", "prsn_rlse", "ad_seg_typ",
          "dio_ofndr_bed", "parole_elig_dt", "ofndr_clfn", "dcpln_case", "wrk_prog_assign", "dio_bed", "ofndr_name")


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(location) / f"{t}.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(map(_norm, v))
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in cols]
    return [tuple(_norm(row[i]) for i in idx) for row in cur.fetchall()]


def bag_diff(a: list[tuple], b: list[tuple]) -> tuple[Counter, Counter]:
    ca, cb = Counter(a), Counter(b)
    return ca - cb, cb - ca


def assert_same_bag(df, con, sql: str) -> int:
    cols, got = spark_rows(df)
    want = duck_rows(con, sql, cols)
    extra, missing = bag_diff(got, want)
    assert not extra and not missing, (
        f"{len(got)} rows vs {len(want)} expected; only in Spark: {list(extra.items())[:5]}; "
        f"only in SQL: {list(missing.items())[:5]}")
    return len(got)

"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetch_df()


def _normal(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return datetime.datetime(value.year, value.month, value.day)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime()
    if hasattr(value, "item") and not isinstance(value, (list, tuple, str, bytes)):
        try:
            return value.item()
        except (ValueError, AttributeError):
            pass
    if hasattr(value, "tolist"):
        return value.tolist()
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns]
    out = []
    for record in frame.itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in record))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 4), ) if not isinstance(v, (list, dict)) else (False, "l", str(v)) for v in row)


def _near(va: float, vb: float, tol: float, tie_scale: int | None) -> bool:
    if abs(va - vb) <= tol * max(1.0, abs(vb)):
        return True
    if tie_scale is None:
        return False
    step = 10.0 ** -tie_scale
    return abs(abs(va - vb) - step) <= 1e-9 * max(1.0, abs(vb))


def assert_same_rows(spark_df, sql: str, data_dir: str, tol: float = 1e-6, columns: list[str] | None = None,
                     tie_scale: int | None = 2):
    """Both sides hold the same multiset of rows.

    Floats agree within ``tol``, or differ by one step of ``tie_scale`` decimals,
    which is how two correct roundings of a near-tie can differ.
    """
    got = spark_df.toPandas()
    want = duckdb_frame(sql, data_dir)
    columns = columns or list(got.columns)
    missing = [c for c in columns if c not in want.columns]
    assert not missing, f"SQL result lacks columns {missing}"
    a = sorted(_rows(got, columns), key=_sort_key)
    b = sorted(_rows(want, columns), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs SQL {len(b)}"
    bad = []
    for ra, rb in zip(a, b):
        for c, va, vb in zip(columns, ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    if va is not vb:
                        bad.append((c, ra, rb))
                elif not _near(float(va), float(vb), tol, tie_scale):
                    bad.append((c, ra, rb))
            elif va != vb:
                bad.append((c, ra, rb))
        if len(bad) > 5:
            break
    assert not bad, f"rows differ: {bad[:5]}"

"""Row comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os


def duckdb_rows(sf_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB over every Parquet table of ``sf_dir`` (as views named
    after the tables) and return normalised rows."""
    import duckdb

    con = duckdb.connect()
    for f in sorted(os.listdir(sf_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, f)}')")
    cur = con.execute(sql)
    return [tuple(normalise(v) for v in row) for row in cur.fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def normalise(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "asDict"):
        return tuple(normalise(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    if hasattr(v, "tolist"):
        return normalise(v.tolist())
    if hasattr(v, "hour") and hasattr(v, "date") and (v.hour, v.minute, v.second) == (0, 0, 0):
        return v.date()
    if type(v).__name__ == "Decimal":
        return float(v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    """Order-insensitive equality of two row lists, doubles to ``rel``."""
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert close(g, w, rel), f"row {g} != expected {w}"

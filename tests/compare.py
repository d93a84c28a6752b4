"""Compare a Spark result with a DuckDB result: column names and kinds, and rows, in
order where the SQL sorts them and as multisets otherwise."""

from __future__ import annotations

import math
import re

import duckdb

from basketry.sources.feeds import FEEDS


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per feed below ``data_dir``."""
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _plain(v):
    """Python value with numbers as float and sequences as tuples."""
    if v is None or isinstance(v, (bool, str)):
        return v
    if isinstance(v, (int, float)) or type(v).__name__ == "Decimal":
        return float(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        return (2, "nan") if math.isnan(v) else (3, f"{v:.5g}")
    if isinstance(v, tuple):
        return (4, tuple(_sort_key(x) for x in v))
    return (5, str(v))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def same_rows(got: list, want: list, rel: float = 1e-9, ordered: bool = False) -> tuple[bool, list]:
    a, b = ([tuple(_plain(v) for v in r) for r in rows] for rows in (got, want))
    if not ordered:
        a, b = (sorted(rows, key=lambda r: tuple(map(_sort_key, r))) for rows in (a, b))
    if len(a) != len(b):
        return False, [f"row counts {len(a)} vs {len(b)}"]
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    return not diffs, diffs[:3]


# Kinds of column types by how either engine's type names begin.
_KINDS = {"whole": "tinyint|smallint|int|bigint|hugeint", "fraction": "double|float|decimal", "text": "string|varchar",
          "time": "timestamp", "date": "date", "truth": "boolean"}


def _kind(type_name: str) -> str:
    name = type_name.lower()
    if name.startswith("array") or name.endswith("]"):
        return "list"
    return next(kind for kind, names in _KINDS.items() if re.match(names, name))


def assert_same(spark_df, con, sql: str, rel: float = 1e-9) -> None:
    """Column names, kinds of types and rows equal those of the SQL (floats within ``rel``);
    so does the order of rows if the statement ends in a sort."""
    got = spark_df.collect()
    rel_ = con.sql(sql)
    want = rel_.fetchall()
    assert list(spark_df.columns) == list(rel_.columns), (spark_df.columns, rel_.columns)
    kinds = [_kind(t) for _, t in spark_df.dtypes], [_kind(str(t)) for t in rel_.types]
    assert kinds[0] == kinds[1], (spark_df.dtypes, rel_.types)
    ok, diffs = same_rows(got, want, rel, ordered=bool(re.search(r"ORDER BY[^()]*$", sql)))
    assert ok, f"rows differ, first: {diffs}"

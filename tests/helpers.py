"""Shared helpers: build input tables in a scratch folder and compare results."""

from __future__ import annotations

import contextlib
import io
import math

import duckdb
import pyarrow as pa

from panelhouse.sources.tables import SCHEMAS, table_path

INPUT_TABLES = tuple(SCHEMAS)


def write_tables(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write the given rows as input tables (empty tables for the rest) under ``folder``."""
    for name in INPUT_TABLES:
        spark.createDataFrame(rows.get(name, []), SCHEMAS[name]).coalesce(1).write.parquet(table_path(folder, name))
    return folder


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{table_path(folder, name)}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def same_rows_as_sql(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Multiset comparison of a Spark result with a DuckDB statement, doubles compared to
    nine significant digits. The Spark side moves through Arrow."""
    spark_table = df.toArrow()
    con.register("spark_result", spark_table)
    ref = con.sql(sql).arrow()
    if isinstance(ref, pa.RecordBatchReader):
        ref = ref.read_all()
    con.register("sql_result", ref)
    if [c.lower() for c in spark_table.column_names] != [c.lower() for c in ref.column_names]:
        return False, f"columns differ: {spark_table.column_names} vs {ref.column_names}"

    def rounded(name: str, table) -> str:
        cols = []
        for field in table.schema:
            c = f'"{field.name}"'
            if pa.types.is_floating(field.type):
                c = f"CASE WHEN {c} = 0 THEN 0.0 ELSE round({c}, 9 - CAST(ceil(log10(abs({c}))) AS INTEGER)) END"
            elif pa.types.is_timestamp(field.type):
                c = f"CAST({c} AS TIMESTAMP)"
            cols.append(c)
        return f"SELECT {', '.join(cols)} FROM {name}"

    a, b = rounded("spark_result", spark_table), rounded("sql_result", ref)
    only_spark = con.sql(f"SELECT count(*) FROM ({a} EXCEPT ALL {b})").fetchall()[0][0]
    only_sql = con.sql(f"SELECT count(*) FROM ({b} EXCEPT ALL {a})").fetchall()[0][0]
    ok = only_spark == 0 and only_sql == 0
    return ok, f"{spark_table.num_rows} vs {ref.num_rows} rows; {only_spark} only in Spark, {only_sql} only in SQL"


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()

"""Appending to a warehouse table in a database over JDBC.

``sink_append`` writes in parallel, each task in batches of ``batchsize`` rows.
Spark commits each task's rows separately, so a failure can leave some rows in
the target. ``sink_atomic_append`` avoids that at scale: the rows go in
parallel to a new staging table, their count is checked against the rows meant
to be loaded (a retried task could otherwise add a second copy), and one
``INSERT ... SELECT`` naming the columns publishes them inside the database, in
that database's single transaction. The target's identity column is left out of
the column list, so the database fills it. Spark has no call for running such
a statement, so the caller passes ``execute``, which runs one SQL statement in
the target database and commits it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from bodega.sources.jdbc import Database


def _writer(df: DataFrame, db: Database, table: str, batchsize: int, mode: str):
    w = df.write.format("jdbc").mode(mode).option("url", db.url).option("dbtable", table).option(
        "batchsize", str(batchsize)
    )
    for k, v in db.properties.items():
        w = w.option(k, v)
    return w


def sink_append(df: DataFrame, db: Database, table: str, batchsize: int = 10_000) -> None:
    """Append ``df`` to ``table`` by column name, in parallel, committed per task."""
    _writer(df, db, table, batchsize, "append").save()


def sink_atomic_append(
    df: DataFrame,
    db: Database,
    table: str,
    execute: Callable[[str], None],
    expected_rows: int | None = None,
    batchsize: int = 10_000,
) -> int:
    """Append ``df`` to ``table`` so that either every row is added or none is; return the row count."""
    from bodega.sources.jdbc import scan_sql_query

    spark = df.sparkSession
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    try:
        _writer(df, db, staging, batchsize, "overwrite").save()
        staged = scan_sql_query(spark, db, f"SELECT COUNT(*) AS n FROM {staging}").first()[0]
        expected = df.count() if expected_rows is None else expected_rows
        if int(staged) != int(expected):
            raise RuntimeError(f"staging table holds {staged} rows, expected {expected}; nothing was published")
        cols = ", ".join(df.columns)
        execute(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        return int(staged)
    finally:
        execute(f"DROP TABLE IF EXISTS {staging}")

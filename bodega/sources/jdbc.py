"""Reading operational and warehouse tables straight from their databases over JDBC.

A ``Database`` names one connection (URL and driver properties); a job that uses
tables of two databases holds one per database and joins their DataFrames like
any others. Reads are parallel when a numeric or date partition column and its
bounds are given: Spark then issues ``num_partitions`` range queries at once,
each fetching ``fetchsize`` rows per round trip. Timestamps are read without a
time zone, as the source stores them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """One JDBC connection: URL plus driver properties (``user``, ``password``, ``driver``...)."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    fetchsize: int = 10_000


@dataclass(frozen=True)
class Partitioning:
    """Range split of a parallel read: column, inclusive bounds and number of queries."""

    column: str
    lower: int | str
    upper: int | str
    partitions: int


def _reader(spark: SparkSession, db: Database):
    r = (
        spark.read.format("jdbc")
        .option("url", db.url)
        .option("fetchsize", str(db.fetchsize))
        .option("preferTimestampNTZ", "true")
    )
    for k, v in db.properties.items():
        r = r.option(k, v)
    return r


def date_ranges(column: str, first_day: dt.date, last_day: dt.date, parts: int) -> list[str]:
    """Conditions that split the days from ``first_day`` to ``last_day`` into up to ``parts`` ranges.

    They work for columns with a time of day, have no gap or overlap, and cover the last day whole.
    """
    days = (last_day - first_day).days + 1
    parts = max(1, min(parts, days))
    cuts = [first_day + dt.timedelta(days=days * i // parts) for i in range(parts + 1)]
    return [f"{column} >= DATE '{a}' AND {column} < DATE '{b}'" for a, b in zip(cuts, cuts[1:], strict=False)]


def scan_sql_ranges(spark: SparkSession, db: Database, query: str, ranges: Sequence[str]) -> DataFrame:
    """Run ``query`` once for each condition of ``ranges`` in parallel; together they give its result."""
    options = {"fetchsize": str(db.fetchsize), "preferTimestampNTZ": "true", **db.properties}
    return spark.read.jdbc(db.url, f"({query}) bodega_q", predicates=list(ranges), properties=options)


def scan_sql_query(
    spark: SparkSession, db: Database, query: str, partitioning: Partitioning | None = None
) -> DataFrame:
    """Run ``query`` in the database and return its result.

    Without ``partitioning`` the query runs as one statement read by one task.
    With it, the query becomes a derived table and is read as parallel ranges of
    the partition column (which must be one of its output columns).
    """
    r = _reader(spark, db)
    if partitioning is None:
        return r.option("query", query).load()
    return (
        r.option("dbtable", f"({query}) bodega_q")
        .option("partitionColumn", partitioning.column)
        .option("lowerBound", str(partitioning.lower))
        .option("upperBound", str(partitioning.upper))
        .option("numPartitions", str(partitioning.partitions))
        .load()
    )


def scan_table(spark: SparkSession, db: Database, table: str, partitioning: Partitioning | None = None) -> DataFrame:
    """Read a whole table; selected columns and filters are pushed into the database's query."""
    r = _reader(spark, db).option("dbtable", table)
    if partitioning is not None:
        r = (
            r.option("partitionColumn", partitioning.column)
            .option("lowerBound", str(partitioning.lower))
            .option("upperBound", str(partitioning.upper))
            .option("numPartitions", str(partitioning.partitions))
        )
    return r.load()


def scan_columns(
    spark: SparkSession, db: Database, table: str, columns: Sequence[str], partitioning: Partitioning | None = None
) -> DataFrame:
    """Read named columns of a table; only those columns are fetched."""
    return scan_table(spark, db, table, partitioning).select(*columns)


def scan_cross_database(
    spark: SparkSession, databases: Mapping[str, Database], qualified: str, partitioning: Partitioning | None = None
) -> DataFrame:
    """Read ``database.table`` from the named database of ``databases``."""
    name, _, table = qualified.partition(".")
    if not table or name not in databases:
        raise KeyError(f"{qualified!r} names no known database; known: {sorted(databases)}")
    return scan_table(spark, databases[name], table, partitioning)

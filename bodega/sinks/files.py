"""File-table writers for the warehouse targets.

A target is a folder of Parquet files in shared storage. Spark's file commit
protocol makes each write a single job commit: tasks write to attempt folders
and their files are published only when every task has succeeded, so a load that
fails in any task (after Spark's own retries of lost executors) adds no row.

Columns are matched by name: a write is refused before any task starts if the
target's columns differ from the DataFrame's, and the DataFrame is re-selected in
the target's order so a reordered source cannot shift values between columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def existing_schema(spark: SparkSession, path: str) -> StructType | None:
    """Schema of the table at ``path``, or None when nothing has been written there yet."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def check_target_columns(df: DataFrame, target: StructType | None) -> DataFrame:
    """``df`` with its columns in the target's order; raise if the names differ.

    Column names compare exactly. Types are cast to the target's, which for the
    fact's decimals and integers is lossless; an overflow raises under ANSI mode.
    """
    if target is None:
        return df
    have, want = set(df.columns), [f.name for f in target.fields]
    missing, extra = [c for c in want if c not in have], [c for c in df.columns if c not in set(want)]
    if missing or extra:
        raise ValueError(f"columns do not match the target: missing {missing}, unknown {extra}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in target.fields])


def with_identity(df: DataFrame, path: str, identity: str) -> DataFrame:
    """Add an identity column numbering the new rows above the table's current maximum.

    Values are unique and increase from one load to the next, as a database
    identity does; like one, they are not dense. They are derived from each row's
    partition and position, so no row passes through one task to be numbered.
    """
    spark = df.sparkSession
    start = 1
    if existing_schema(spark, path) is not None:
        top = spark.read.parquet(path).select(F.max(identity)).first()[0]
        start = 1 if top is None else int(top) + 1
    return df.withColumn(identity, (F.monotonically_increasing_id() + F.lit(start)).cast("bigint"))


def append_table(df: DataFrame, path: str, identity: str | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path`` in one job commit, matching columns by name.

    With ``identity``, that column of the table is filled for the new rows (see
    ``with_identity``) and must not be in ``df``.
    """
    spark = df.sparkSession
    if identity:
        if identity in df.columns:
            raise ValueError(f"{identity} is filled by the load and must not be among the rows' columns")
        df = with_identity(df, path, identity)
    checked = check_target_columns(df, existing_schema(spark, path))
    _sized(checked).write.mode("append").parquet(path)


def _sized(df: DataFrame) -> DataFrame:
    """``df`` regrouped into partitions of AQE's advisory size before a write.

    A selective job over a large scan otherwise writes one small file per input
    split; the ``rebalance`` hint lets AQE coalesce (or split) the output instead.
    """
    return df.hint("rebalance")


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    _sized(df).write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Write ``df`` partitioned by ``partition_column``, replacing only the partitions it holds.

    Uses Spark's dynamic partition overwrite, set on this write alone: each written
    value's folder is swapped in at job commit and every other partition is left
    untouched. A ``rebalance`` hint groups the rows by partition value first, so each
    value gets a few files of AQE's advisory size instead of one file per task and
    value, and a value holding a large share of the rows is split across tasks.
    """
    (
        df.hint("rebalance", partition_column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )


def replace_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """``overwrite_partitions`` after checking ``df``'s columns against the table's."""
    checked = check_target_columns(df, existing_schema(df.sparkSession, path))
    overwrite_partitions(checked, path, partition_column)

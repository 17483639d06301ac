"""Streaming reads of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bodega.sources.tables import SCHEMAS, table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


DEFAULT_FILES_PER_TRIGGER = 100


def stream_files(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Read the Parquet table at ``path``, a folder of files or one file, as a stream of its files.

    A folder gives at most ``max_files_per_trigger`` files per micro-batch, so a catch-up
    run over a large backlog takes a bounded number of sizeable batches rather than one
    per file; a single file is streamed alone out of its parent folder.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream of its files, with its declared schema."""
    return stream_files(spark, table_path(folder, name), SCHEMAS[name], max_files_per_trigger)

"""Tables of named parts whose next version is published in one step.

A run writes fresh parts to a folder of its own, where no reader looks yet. Then it creates one small
file that lists all parts of the new version and the run that wrote each; parts that didn't change
stay where they are. A run that stops before this leaves the version before it in force, and one that
finds that another has published meanwhile fails instead of undoing it. Replaced parts stay on
storage for readers of earlier versions, until the owner of the table removes them.

Parts are date partitions (``column=value``) or whole tables. Date partitions that an ordinary
partitioned write left in the folder belong to the first version.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bodega.sinks.files import path_exists

VERSIONS = "_versions"
# The last line of a complete version; a file without it was never finished.
COMPLETE = "complete"


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder at ``path``, in order; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    hadoop_path, files = _file_system(spark, path)
    return sorted(status.getPath().getName() for status in files.listStatus(hadoop_path))


def current_version(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """The newest version number in use, and the parts in force with the run that wrote each."""
    numbers = [name for name in folders_in(spark, f"{path}/{VERSIONS}") if name.isdigit()]
    for name in reversed(numbers):
        lines = [row[0] for row in spark.read.text(f"{path}/{VERSIONS}/{name}").collect()]
        if lines and lines[-1] == COMPLETE:
            return int(numbers[-1]), dict(line.split("\t") for line in lines[:-1])
    plain = [name for name in folders_in(spark, path) if "=" in name and not name.startswith("run=")]
    return (int(numbers[-1]) if numbers else 0), dict.fromkeys(plain, "")


def new_run() -> str:
    """Name of a new folder for one run's parts."""
    return f"run={uuid.uuid4().hex}"


def publish(spark: SparkSession, path: str, base: int, parts: dict[str, str]) -> None:
    """Put ``parts`` in force as the version after ``base``; fails if there is one already."""
    hadoop_path, files = _file_system(spark, f"{path}/{VERSIONS}/{base + 1:010d}")
    out = files.create(hadoop_path, False)
    out.write(bytearray("\n".join([*(f"{part}\t{run}" for part, run in sorted(parts.items())), COMPLETE]), "utf-8"))
    out.close()


def read_partitions(spark: SparkSession, path: str, parts: dict[str, str]) -> DataFrame | None:
    """The rows of date partitions of a version; None if there are none."""
    plain = [f"{path}/{part}" for part, run in parts.items() if not run]
    written = [f"{path}/{run}/{part}" for part, run in parts.items() if run]
    frames = [spark.read.option("basePath", path).parquet(*paths) for paths in (plain, written) if paths]
    return reduce(DataFrame.unionByName, (frame.drop("run") for frame in frames)) if frames else None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows in force of a table of date partitions; None before its first version."""
    return read_partitions(spark, path, current_version(spark, path)[1])

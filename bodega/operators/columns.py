"""Column selection and naming.

Spark silently ignores unknown names in ``drop`` and ``withColumnsRenamed``; a
misspelt name would then leave a working column in a loaded table. These helpers
check every name first and raise on an unknown one.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame


def _check_known(df: DataFrame, names: Iterable[str], what: str) -> None:
    present = set(df.columns)
    unknown = [n for n in names if n not in present]
    if unknown:
        raise KeyError(f"cannot {what} unknown column(s) {unknown}; columns are {df.columns}")


def project_alias(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Select expressions under new names, in the mapping's order."""
    return df.select([expr.alias(name) for name, expr in columns.items()])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop named columns; an unknown name is an error."""
    columns = list(columns)
    _check_known(df, columns, "drop")
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; an unknown source name is an error."""
    _check_known(df, mapping.keys(), "rename")
    return df.withColumnsRenamed(dict(mapping))


def prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Prefix every column name."""
    return df.toDF(*[prefix + c for c in df.columns])

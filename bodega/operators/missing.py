"""Missing-value policies applied before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn float NaN into SQL null; other columns are left untouched."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def fill_missing(df: DataFrame, value: str = " ") -> DataFrame:
    """Replace nulls in string columns with ``value``; numbers, keys and decimals keep their nulls."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.na.fill(value, subset=text) if text else df


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Remove every row that has a null in any column."""
    return df.na.drop(how="any")

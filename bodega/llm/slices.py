"""Run a function over the texts of Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters handled at once; a longer text is handled alone and whole.
SLICE_CHARS = 2_000_000
# The setting for how much Spark hands to Python at once, its default, and what whole texts need.
BATCH_SETTING, BATCH_DEFAULT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 64 << 20, 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Have the session hand texts to Python in batches of 8 MB, unless it has a size of its own.

    Each batch is held several times over, by the executor, in Arrow and as Python strings, in
    every task at once, so batches of 64 MB take a large part of an executor.
    """
    if spark.conf.get(BATCH_SETTING).lower().rstrip("b") == str(BATCH_DEFAULT):
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def slices(texts: pd.Series, chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about ``chars`` characters."""
    part, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if part and size + len(text) > chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def over_slices(work: Callable[[list[str]], pd.DataFrame], schema: str, text: Column, chars: int = SLICE_CHARS, once: bool = False) -> Column:
    """A struct column computed by ``work`` from slices of ``text``; one row out per text.

    The rows of each slice go out before the next is begun, so a worker holds no more than one.
    With ``once`` the column isn't computed again, in further workers, for a filter on it.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from map(work, slices(batch, chars))

    bound_batches(SparkSession.active())
    column = F.pandas_udf(run, schema)
    return (column.asNondeterministic() if once else column)(text)

"""Grouped measures with the warehouse's null rules.

* Rows with a null group key are dropped before grouping when a caller asks for it
  (``drop_null_keys``), which is how the product reports treat a missing description.
* Sums skip nulls and give 0, not null, for a group whose values are all missing.
* Means of decimals are the exact decimal sum cast to double over the count of
  non-null values, null when there are none.

All of these plan as a partial (map-side) aggregate, a shuffle on the keys and a
final aggregate, so a hot key is combined inside each task before it moves.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def _cols(keys: Iterable[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def sum_or_zero(measure: str | Column) -> Column:
    """Sum skipping nulls, 0 when every value is null."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return F.coalesce(F.sum(m), F.lit(0))


def mean_as_double(measure: str | Column) -> Column:
    """Mean of the non-null values as a double: exact sum divided by count, null if none."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return F.try_divide(F.sum(m).cast("double"), F.count(m).cast("double"))


def _without_null_keys(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    cond = None
    for k in _cols(keys):
        cond = k.isNotNull() if cond is None else cond & k.isNotNull()
    return df if cond is None else df.where(cond)


def group_sum(
    df: DataFrame, keys: Sequence[str], measure: str, name: str | None = None, drop_null_keys: bool = True
) -> DataFrame:
    """Sum of ``measure`` per group; null keys dropped, all-null groups sum to 0."""
    src = _without_null_keys(df, keys) if drop_null_keys else df
    return src.groupBy(*keys).agg(sum_or_zero(measure).alias(name or measure))


def group_mean(
    df: DataFrame, keys: Sequence[str], measure: str, name: str | None = None, drop_null_keys: bool = True
) -> DataFrame:
    """Double mean of ``measure`` per group, not weighted; null when a group has no value."""
    src = _without_null_keys(df, keys) if drop_null_keys else df
    return src.groupBy(*keys).agg(mean_as_double(measure).alias(name or measure))


def group_count(
    df: DataFrame, keys: Sequence[str], name: str = "Conteo", drop_null_keys: bool = True
) -> DataFrame:
    """Row count per group."""
    src = _without_null_keys(df, keys) if drop_null_keys else df
    return src.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_counts_by_year(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Re-aggregate an already grouped measure by one key, such as per-status counts by year."""
    return df.groupBy(key).agg(sum_or_zero(measure).alias(measure))


def align_series(
    df: DataFrame, index: str, category: str, values: Mapping[str, str], measure: str | None = None
) -> DataFrame:
    """Put one series per category value side by side, aligned on ``index``.

    ``values`` maps each category value to its output column. With ``measure`` the
    series sums it; without, it counts rows. Gaps are 0. Only rows of the listed
    categories count, and only index values present in them appear.
    """
    cat = F.col(category)
    aggs = []
    for value, out in values.items():
        hit = cat == F.lit(value)
        if measure is None:
            aggs.append(F.count(F.when(hit, F.lit(1))).alias(out))
        else:
            aggs.append(sum_or_zero(F.when(hit, F.col(measure))).alias(out))
    return df.where(cat.isin(list(values))).groupBy(index).agg(*aggs)


def stage_row_counts(stages: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, Observation]]:
    """Attach a row-count observation to each stage of a pipeline.

    Returns the observed DataFrames (use them in place of the originals) and the
    observations; each reports ``rows`` once an action has run through its stage,
    so an audit costs no extra pass over the data.
    """
    observed, observations = {}, {}
    for name, df in stages.items():
        obs = Observation(name)
        observed[name] = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        observations[name] = obs
    return observed, observations

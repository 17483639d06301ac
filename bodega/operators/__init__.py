"""DataFrame-to-DataFrame transforms shared by the jobs in ``bodega.plans``."""

from bodega.operators.aggregates import (
    align_series,
    group_count,
    group_mean,
    group_sum,
    stage_row_counts,
    sum_counts_by_year,
    sum_or_zero,
)
from bodega.operators.columns import drop_columns, prefix_columns, project_alias, rename_columns
from bodega.operators.filters import filter_document_type, filter_not_free, filter_trailing_months, split_by_status
from bodega.operators.joins import enrich, lookup_key
from bodega.operators.missing import drop_incomplete_rows, fill_missing, nan_to_null
from bodega.operators.ordering import series_position, top_k, top_k_per_group

__all__ = [
    "align_series",
    "drop_columns",
    "drop_incomplete_rows",
    "enrich",
    "fill_missing",
    "filter_document_type",
    "filter_not_free",
    "filter_trailing_months",
    "group_count",
    "group_mean",
    "group_sum",
    "lookup_key",
    "nan_to_null",
    "prefix_columns",
    "project_alias",
    "rename_columns",
    "series_position",
    "split_by_status",
    "stage_row_counts",
    "sum_counts_by_year",
    "sum_or_zero",
    "top_k",
    "top_k_per_group",
]

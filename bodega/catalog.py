"""Every job by name, with the DuckDB statement that states its result where one exists.

Used by the command line (``python -m bodega``) and by the test-suite, which
compares each job with its statement.
"""

from __future__ import annotations

from collections.abc import Callable

from bodega import jobs
from bodega.plans import baskets, calls, demand, documents, estimates, matching, quality, returns, returns_reports, sales

# Jobs that only read their tables and return a result.
READ_JOBS: dict[str, Callable] = {
    name: getattr(jobs, name)
    for name in [
        "returns_extract",
        "returns_fact",
        "returns_matched_to_sales",
        "customer_activity_spells",
        "products_bought_together",
        "returns_allocated_to_sales",
        "accounts_probably_same",
        "sales_outlier_days",
        "product_demand_forecast",
        "product_abc_classes",
        "top_products_by_quantity",
        "top_products_by_average_sale",
        "price_vs_quantity",
        "calls_by_year",
        "price_quantity_fit",
        "price_quantity_by_product",
        "free_product_sales",
        "top_products_by_quantity_per_month",
        "sales_by_day",
        "sales_by_product",
        "sales_by_receipt",
        "receipt_size_distribution",
        "sales_moving_average_7d",
        "product_rank_by_month",
        "duplicate_sales_records",
        "sales_without_product",
        "product_catalog_conflicts",
        "calls_by_month",
        "calls_answer_rate_by_year",
        "calls_all_statuses_by_year",
        "calls_unmatched_dates",
        "calls_by_weekday_and_hour",
        "calls_peak_by_day",
        "calls_duration_by_month",
        "returns_by_document",
        "returns_by_month",
        "returns_by_status_and_payment",
        "returns_by_vat_class",
        "returns_by_company",
        "returns_by_employee",
        "returns_by_product",
        "returns_by_hour",
        "customer_return_frequency",
        "top_customers_by_return_value",
        "returns_cumulative_by_month",
        "unmatched_product_lines",
        "unmatched_customer_ids",
        "unmatched_employee_ids",
        "orphan_document_lines",
        "orphan_tax_rows",
        "tax_fanout_lines",
        "duplicate_customer_business_keys",
        "customer_identifier_normalized",
        "document_dimension",
        "line_amounts",
        "document_counts_by_type_and_month",
        "returns_vs_sales_monthly",
        "return_rate_by_product",
        "product_margin_after_returns",
        "approx_distinct_customers_by_month",
        "approx_distinct_products_by_day",
        "approx_value_quantiles_by_month",
        "approx_top_products",
        "returns_by_product_and_month",
        "returns_by_employee_and_status",
        "calls_status_spellings",
        "sales_by_month",
        "document_status_by_type",
        "sales_by_weekday",
        "calls_abandon_rate_by_month",
    ]
}

# Jobs that write a target (below the shared folder unless one is given) and
# return what they wrote or a summary of it; the streaming jobs run their stream
# until every present record is processed.
WRITE_JOBS: dict[str, Callable] = {
    name: getattr(jobs, name)
    for name in [
        "returns_load",
        "returns_window_reload",
        "returns_load_missing_choice",
        "warehouse_dimensions_refresh",
        "sales_fact_load",
        "returns_fact_partitioned_write",
        "report_tables_refresh",
        "streaming_returns_fact",
        "streaming_returns_with_late_headers",
        "streaming_sales_by_product",
        "streaming_daily_sales",
        "streaming_calls_by_year",
    ]
}

READ_JOBS["returns_fact_fill_missing"] = jobs.returns_fact_fill_missing
READ_JOBS["returns_fact_drop_incomplete"] = jobs.returns_fact_drop_incomplete

# DuckDB statements over the raw tables (registered as views under their names).
STATEMENTS: dict[str, str] = {
    "returns_extract": returns.RETURNS_EXTRACT_SQL,
    "returns_fact": returns.RETURNS_FACT_SQL,
    "returns_matched_to_sales": matching.RETURNS_MATCHED_TO_SALES_SQL,
    "customer_activity_spells": matching.CUSTOMER_ACTIVITY_SPELLS_SQL,
    "sales_outlier_days": demand.SALES_OUTLIER_DAYS_SQL,
    "product_abc_classes": demand.PRODUCT_ABC_CLASSES_SQL,
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "top_products_by_quantity": sales.TOP_PRODUCTS_BY_QUANTITY_SQL,
    "top_products_by_average_sale": sales.TOP_PRODUCTS_BY_AVERAGE_SALE_SQL,
    "price_vs_quantity": sales.PRICE_VS_QUANTITY_SQL,
    "calls_by_year": calls.CALLS_BY_YEAR_SQL,
    "price_quantity_fit": sales.PRICE_QUANTITY_FIT_SQL,
    "price_quantity_by_product": sales.PRICE_QUANTITY_BY_PRODUCT_SQL,
    "free_product_sales": sales.FREE_PRODUCT_SALES_SQL,
    "top_products_by_quantity_per_month": sales.TOP_PRODUCTS_BY_QUANTITY_PER_MONTH_SQL,
    "sales_by_day": sales.SALES_BY_DAY_SQL,
    "sales_by_product": sales.SALES_BY_PRODUCT_SQL,
    "sales_by_receipt": sales.SALES_BY_RECEIPT_SQL,
    "receipt_size_distribution": sales.RECEIPT_SIZE_DISTRIBUTION_SQL,
    "sales_moving_average_7d": sales.SALES_MOVING_AVERAGE_7D_SQL,
    "product_rank_by_month": sales.PRODUCT_RANK_BY_MONTH_SQL,
    "duplicate_sales_records": sales.DUPLICATE_SALES_RECORDS_SQL,
    "sales_without_product": sales.SALES_WITHOUT_PRODUCT_SQL,
    "product_catalog_conflicts": sales.PRODUCT_CATALOG_CONFLICTS_SQL,
    "calls_by_month": calls.CALLS_BY_MONTH_SQL,
    "calls_answer_rate_by_year": calls.CALLS_ANSWER_RATE_BY_YEAR_SQL,
    "calls_all_statuses_by_year": calls.CALLS_ALL_STATUSES_BY_YEAR_SQL,
    "calls_unmatched_dates": calls.CALLS_UNMATCHED_DATES_SQL,
    "calls_by_weekday_and_hour": calls.CALLS_BY_WEEKDAY_AND_HOUR_SQL,
    "calls_peak_by_day": calls.CALLS_PEAK_BY_DAY_SQL,
    "calls_duration_by_month": calls.CALLS_DURATION_BY_MONTH_SQL,
    "returns_by_document": returns_reports.RETURNS_BY_DOCUMENT_SQL,
    "returns_by_month": returns_reports.RETURNS_BY_MONTH_SQL,
    "returns_by_status_and_payment": returns_reports.RETURNS_BY_STATUS_AND_PAYMENT_SQL,
    "returns_by_vat_class": returns_reports.RETURNS_BY_VAT_CLASS_SQL,
    "returns_by_company": returns_reports.RETURNS_BY_COMPANY_SQL,
    "returns_by_employee": returns_reports.RETURNS_BY_EMPLOYEE_SQL,
    "returns_by_product": returns_reports.RETURNS_BY_PRODUCT_SQL,
    "returns_by_hour": returns_reports.RETURNS_BY_HOUR_SQL,
    "customer_return_frequency": returns_reports.CUSTOMER_RETURN_FREQUENCY_SQL,
    "top_customers_by_return_value": returns_reports.TOP_CUSTOMERS_BY_RETURN_VALUE_SQL,
    "returns_cumulative_by_month": returns_reports.RETURNS_CUMULATIVE_BY_MONTH_SQL,
    "unmatched_product_lines": quality.UNMATCHED_PRODUCT_LINES_SQL,
    "unmatched_customer_ids": quality.UNMATCHED_CUSTOMER_IDS_SQL,
    "unmatched_employee_ids": quality.UNMATCHED_EMPLOYEE_IDS_SQL,
    "orphan_document_lines": quality.ORPHAN_DOCUMENT_LINES_SQL,
    "orphan_tax_rows": quality.ORPHAN_TAX_ROWS_SQL,
    "tax_fanout_lines": quality.TAX_FANOUT_LINES_SQL,
    "duplicate_customer_business_keys": quality.DUPLICATE_CUSTOMER_BUSINESS_KEYS_SQL,
    "customer_identifier_normalized": quality.CUSTOMER_IDENTIFIER_NORMALIZED_SQL,
    "document_dimension": documents.DOCUMENT_DIMENSION_SQL,
    "line_amounts": documents.LINE_AMOUNTS_SQL,
    "document_counts_by_type_and_month": documents.DOCUMENT_COUNTS_BY_TYPE_AND_MONTH_SQL,
    "returns_vs_sales_monthly": documents.RETURNS_VS_SALES_MONTHLY_SQL,
    "return_rate_by_product": documents.RETURN_RATE_BY_PRODUCT_SQL,
    "product_margin_after_returns": documents.PRODUCT_MARGIN_AFTER_RETURNS_SQL,
    "approx_top_products": estimates.APPROX_TOP_PRODUCTS_SQL,
    "returns_by_product_and_month": returns_reports.RETURNS_BY_PRODUCT_AND_MONTH_SQL,
    "returns_by_employee_and_status": returns_reports.RETURNS_BY_EMPLOYEE_AND_STATUS_SQL,
    "calls_status_spellings": calls.CALLS_STATUS_SPELLINGS_SQL,
    "sales_by_month": sales.SALES_BY_MONTH_SQL,
    "document_status_by_type": documents.DOCUMENT_STATUS_BY_TYPE_SQL,
    "sales_by_weekday": sales.SALES_BY_WEEKDAY_SQL,
    "calls_abandon_rate_by_month": calls.CALLS_ABANDON_RATE_BY_MONTH_SQL,
    "returns_fact_fill_missing": returns.RETURNS_FACT_FILL_MISSING_SQL,
    "returns_fact_drop_incomplete": returns.RETURNS_FACT_DROP_INCOMPLETE_SQL,
}

"""Runnable jobs: each reads its tables from a folder and returns a DataFrame.

Every function takes ``(spark, folder)`` where ``folder`` holds one Parquet table
per name (``venta01.parquet``, ``vista_documento.parquet``...). Returns jobs take
optional run parameters; unset ones are resolved from the headers once per run
(see ``bodega.plans.params``). Jobs that write take an optional target; without
one they write below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bodega.operators.missing import drop_incomplete_rows, fill_missing
from bodega.plans import accounts as accounts_plan
from bodega.plans import allocation as allocation_plan
from bodega.plans import baskets as baskets_plan
from bodega.plans import calls as calls_plan
from bodega.plans import loads as loads_plan
from bodega.plans import refresh as refresh_plan
from bodega.plans import demand as demand_plan
from bodega.plans import dimensions as dimensions_plan
from bodega.plans import documents as documents_plan
from bodega.plans import estimates as estimates_plan
from bodega.plans import matching as matching_plan
from bodega.plans import quality as quality_plan
from bodega.plans import returns_reports as rr
from bodega.plans import returns as returns_plan
from bodega.plans import sales as sales_plan
from bodega.plans import sales_load as sales_load_plan
from bodega.plans.params import RETURN_PREFIX, SALE_PREFIX, ReturnsParams, document_types
from bodega.session import run_folder
from bodega.sources.tables import Tables
from bodega.streaming import jobs as stream_jobs
from bodega.streaming import sources as stream_sources


def _operational(t: Tables) -> returns_plan.OperationalTables:
    return returns_plan.OperationalTables(
        lines=t["vista_documento_detalle"],
        headers=t["vista_documento"],
        taxes=t["documento_detalle_impuesto"],
        accounts=t["cuenta"],
        contacts=t["contacto"],
    )


def _dimensions(t: Tables) -> returns_plan.Dimensions:
    return returns_plan.Dimensions(
        employees=t["dim_empleado"], customers=t["dim_cliente"], products=t["dim_producto"]
    )


def resolve_params(t: Tables, params: ReturnsParams | None = None) -> ReturnsParams:
    """Run parameters with every unset value resolved from the headers."""
    return (params or ReturnsParams()).resolved(t["vista_documento"])


def load_params(t: Tables, params: ReturnsParams | None, target: str | None) -> ReturnsParams:
    """Parameters of a load: given ones for a named ``target``, else resolved from the headers."""
    return resolve_params(t, params) if target is None else (params or ReturnsParams()).required()


def _extract(t: Tables, params: ReturnsParams | None) -> DataFrame:
    return returns_plan.returns_extract(_operational(t), resolve_params(t, params))


def _fact(t: Tables, params: ReturnsParams | None) -> DataFrame:
    return returns_plan.returns_fact(_extract(t, params), _dimensions(t))


# Returns ETL -----------------------------------------------------------------


def returns_extract(spark: SparkSession, folder: str, params: ReturnsParams | None = None) -> DataFrame:
    """Return-document lines of the trailing window with identifiers, decoded codes and exact amounts."""
    return _extract(Tables(spark, folder), params)


def returns_fact(spark: SparkSession, folder: str, params: ReturnsParams | None = None) -> DataFrame:
    """The 25-column returns fact with date, time, employee, customer and product keys."""
    return _fact(Tables(spark, folder), params)


def returns_matched_to_sales(
    spark: SparkSession, folder: str, return_type: str | None = None, sale_type: str | None = None
) -> DataFrame:
    """Every returned line with the customer's latest earlier purchase of that product."""
    t = Tables(spark, folder)
    if return_type is None or sale_type is None:
        found = document_types(t["vista_documento"], RETURN_PREFIX, SALE_PREFIX)
        return_type, sale_type = return_type or found[0], sale_type or found[1]
    return matching_plan.returns_matched_to_sales(t["vista_documento_detalle"], t["vista_documento"], return_type, sale_type)


def returns_allocated_to_sales(
    spark: SparkSession, folder: str, return_type: str | None = None, sale_type: str | None = None
) -> DataFrame:
    """Returned units settled against the units that each customer bought, oldest first."""
    t = Tables(spark, folder)
    if return_type is None or sale_type is None:
        found = document_types(t["vista_documento"], RETURN_PREFIX, SALE_PREFIX)
        return_type, sale_type = return_type or found[0], sale_type or found[1]
    return allocation_plan.returns_allocated_to_sales(t["vista_documento_detalle"], t["vista_documento"], return_type, sale_type)


def accounts_probably_same(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts grouped where their identification numbers are equal or a typing error apart."""
    return accounts_plan.accounts_probably_same(Tables(spark, folder)["cuenta"])


def customer_activity_spells(spark: SparkSession, folder: str, sale_type: str | None = None) -> DataFrame:
    """Periods in which each account kept buying, what it spent, and whether it has stopped since."""
    t = Tables(spark, folder)
    headers = t["vista_documento"]
    return matching_plan.customer_activity_spells(
        headers, t["vista_documento_detalle"], sale_type or document_types(headers, SALE_PREFIX)[0]
    )


# Sales reports ---------------------------------------------------------------


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that often share a receipt, and how much more often than chance."""
    return baskets_plan.products_bought_together(Tables(spark, folder)["venta01"])


def sales_outlier_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a product sold far more or far less than usual."""
    return demand_plan.sales_outlier_days(Tables(spark, folder)["venta01"])


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product expected in four weeks, beside what was sold in them."""
    return demand_plan.product_demand_forecast(Tables(spark, folder)["venta01"])


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each year's products in classes A, B and C by their share of sales value."""
    return demand_plan.product_abc_classes(Tables(spark, folder)["venta01"])


def top_products_by_quantity(spark: SparkSession, folder: str, k: int = sales_plan.REPORT_K) -> DataFrame:
    """The k non-free products with the most units sold."""
    t = Tables(spark, folder)
    return sales_plan.top_products_by_quantity(t["venta01"], t["producto"], k)


def top_products_by_average_sale(spark: SparkSession, folder: str, k: int = sales_plan.REPORT_K) -> DataFrame:
    """The k non-free products with the highest mean line value."""
    t = Tables(spark, folder)
    return sales_plan.top_products_by_average_sale(t["venta01"], t["producto"], k)


def price_vs_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Product price against line quantity, one point per sales line and product record."""
    t = Tables(spark, folder)
    return sales_plan.price_vs_quantity(t["venta01"], t["producto"])


def price_quantity_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of quantity against price."""
    t = Tables(spark, folder)
    return sales_plan.price_quantity_fit(t["venta01"], t["producto"])


def price_quantity_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per product code and price."""
    t = Tables(spark, folder)
    return sales_plan.price_quantity_by_product(t["venta01"], t["producto"])


def free_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Units and value handed out free of charge, per product code."""
    t = Tables(spark, folder)
    return sales_plan.free_product_sales(t["venta01"], t["producto"])


def top_products_by_quantity_per_month(spark: SparkSession, folder: str, k: int = sales_plan.REPORT_K) -> DataFrame:
    """The k best-selling non-free products of each month."""
    t = Tables(spark, folder)
    return sales_plan.top_products_by_quantity_per_month(t["venta01"], t["producto"], k)


def sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily lines, receipts, units and value."""
    return sales_plan.sales_by_day(Tables(spark, folder)["venta01"])


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly lines, receipts, units and value."""
    return sales_plan.sales_by_month(Tables(spark, folder)["venta01"])


def sales_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, receipts and value per day of the week."""
    t = Tables(spark, folder)
    return sales_plan.sales_by_weekday(t["venta01"], t["dim_fecha"])


def sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units, value and mean value per product code."""
    return sales_plan.sales_by_product(Tables(spark, folder)["venta01"])


def sales_by_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """Basket totals per receipt."""
    return sales_plan.sales_by_receipt(Tables(spark, folder)["venta01"])


def receipt_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts per number of lines."""
    return sales_plan.receipt_size_distribution(Tables(spark, folder)["venta01"])


def sales_moving_average_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Daily value with its trailing seven-day average."""
    return sales_plan.sales_moving_average_7d(Tables(spark, folder)["venta01"])


def product_rank_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly units per product code with its dense rank."""
    return sales_plan.product_rank_by_month(Tables(spark, folder)["venta01"])


def duplicate_sales_records(spark: SparkSession, folder: str) -> DataFrame:
    """Sales records held more than once."""
    return sales_plan.duplicate_sales_records(Tables(spark, folder)["venta01"])


def sales_without_product(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per product code missing from the product master."""
    t = Tables(spark, folder)
    return sales_plan.sales_without_product(t["venta01"], t["producto"])


def product_catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes listed more than once in the product master."""
    return sales_plan.product_catalog_conflicts(Tables(spark, folder)["producto"])


# Calls reports ---------------------------------------------------------------


def _calls(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return t["fact_atencion_telefonica"], t["dim_fecha"]


def calls_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Answered and unanswered calls per year."""
    return calls_plan.calls_by_year(*_calls(spark, folder))


def calls_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Answered, unanswered, other and total calls per month."""
    return calls_plan.calls_by_month(*_calls(spark, folder))


def calls_answer_rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of answered calls per year."""
    return calls_plan.calls_answer_rate_by_year(*_calls(spark, folder))


def calls_all_statuses_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per year and recorded status."""
    return calls_plan.calls_all_statuses_by_year(*_calls(spark, folder))


def calls_unmatched_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Call date keys missing from the calendar."""
    return calls_plan.calls_unmatched_dates(*_calls(spark, folder))


def calls_by_weekday_and_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and answered calls per weekday and hour."""
    return calls_plan.calls_by_weekday_and_hour(*_calls(spark, folder))


def calls_abandon_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, abandoned calls and their share per month."""
    return calls_plan.calls_abandon_rate_by_month(*_calls(spark, folder))


def calls_peak_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The most answered calls at the same moment of each date, and when."""
    return calls_plan.calls_peak_by_day(*_calls(spark, folder))


def calls_status_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded call statuses with counts and normalised forms."""
    return calls_plan.calls_status_spellings(Tables(spark, folder)["fact_atencion_telefonica"])


def calls_duration_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Answered call durations per month."""
    return calls_plan.calls_duration_by_month(*_calls(spark, folder))


# Returns summaries -------------------------------------------------------------
#
# Each summary rebuilds the fact for the run's window, or, given ``fact_table``,
# summarises that loaded fact table (all of its rows) instead.


def _fact_or_table(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None,
    fact_table: str | None,
) -> DataFrame:
    if fact_table is not None:
        return spark.read.parquet(fact_table).select(*returns_plan.FACT_COLUMNS)
    return returns_fact(spark, folder, params)


def returns_by_document(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """One summary row per return document of the window."""
    return rr.returns_by_document(_fact_or_table(spark, folder, params, fact_table))


def returns_by_month(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Monthly fact rows, documents, units and net value returned."""
    return rr.returns_by_month(_fact_or_table(spark, folder, params, fact_table))


def returns_by_status_and_payment(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Returns per decoded status and payment form."""
    return rr.returns_by_status_and_payment(_fact_or_table(spark, folder, params, fact_table))


def returns_by_vat_class(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Gross, VAT and net values returned per VAT class."""
    return rr.returns_by_vat_class(_fact_or_table(spark, folder, params, fact_table))


def returns_by_company(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Returns per company key."""
    return rr.returns_by_company(_fact_or_table(spark, folder, params, fact_table))


def returns_by_employee(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Returns per employee key, with a null-key group."""
    return rr.returns_by_employee(_fact_or_table(spark, folder, params, fact_table))


def returns_by_product(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Units and net value returned per product key."""
    return rr.returns_by_product(_fact_or_table(spark, folder, params, fact_table))


def returns_by_hour(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Returns per hour of issue."""
    return rr.returns_by_hour(_fact_or_table(spark, folder, params, fact_table))


def customer_return_frequency(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Per customer: documents, first and last date and net value returned."""
    return rr.customer_return_frequency(_fact_or_table(spark, folder, params, fact_table))


def top_customers_by_return_value(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    k: int = rr.TOP_CUSTOMERS_K,
    fact_table: str | None = None,
) -> DataFrame:
    """The k customers with the highest net value returned."""
    return rr.top_customers_by_return_value(_fact_or_table(spark, folder, params, fact_table), k)


def returns_cumulative_by_month(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Monthly net value returned with its running total."""
    return rr.returns_cumulative_by_month(_fact_or_table(spark, folder, params, fact_table))


def returns_by_product_and_month(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Units and net value returned per product key and month."""
    return rr.returns_by_product_and_month(_fact_or_table(spark, folder, params, fact_table))


def returns_by_employee_and_status(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Returns per employee key and decoded document status."""
    return rr.returns_by_employee_and_status(_fact_or_table(spark, folder, params, fact_table))


# Audits ------------------------------------------------------------------------


def unmatched_product_lines(spark: SparkSession, folder: str, params: ReturnsParams | None = None) -> DataFrame:
    """Product codes on return lines that the product dimension lacks."""
    t = Tables(spark, folder)
    return quality_plan.unmatched_product_lines(_extract(t, params), t["dim_producto"])


def unmatched_customer_ids(spark: SparkSession, folder: str, params: ReturnsParams | None = None) -> DataFrame:
    """Normalised customer IDs on returns with no customer."""
    t = Tables(spark, folder)
    return quality_plan.unmatched_customer_ids(_extract(t, params), t["dim_cliente"])


def unmatched_employee_ids(spark: SparkSession, folder: str, params: ReturnsParams | None = None) -> DataFrame:
    """Staff IDs on returns with no exact employee."""
    t = Tables(spark, folder)
    return quality_plan.unmatched_employee_ids(_extract(t, params), t["dim_empleado"])


def orphan_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Document lines without a header."""
    t = Tables(spark, folder)
    return quality_plan.orphan_document_lines(t["vista_documento_detalle"], t["vista_documento"])


def orphan_tax_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Tax rows pointing to no line."""
    t = Tables(spark, folder)
    return quality_plan.orphan_tax_rows(t["documento_detalle_impuesto"], t["vista_documento_detalle"])


def tax_fanout_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with more than one tax row."""
    t = Tables(spark, folder)
    return quality_plan.tax_fanout_lines(t["vista_documento_detalle"], t["documento_detalle_impuesto"])


def duplicate_customer_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer business keys held by several surrogate keys."""
    return quality_plan.duplicate_customer_business_keys(Tables(spark, folder)["dim_cliente"])


def customer_identifier_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts with their normalised ID and matching customer count."""
    t = Tables(spark, folder)
    return quality_plan.customer_identifier_normalized(t["cuenta"], t["dim_cliente"])


# Documents ---------------------------------------------------------------------


def document_dimension(spark: SparkSession, folder: str, params: ReturnsParams | None = None) -> DataFrame:
    """One conformed row per document header."""
    t = Tables(spark, folder)
    return documents_plan.document_dimension(t["vista_documento"], resolve_params(t, params).primary_warehouse)


def document_status_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Documents per type and decoded status."""
    return documents_plan.document_status_by_type(Tables(spark, folder)["vista_documento"])


def line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact net unit value and totals of every line."""
    return documents_plan.line_amounts(Tables(spark, folder)["vista_documento_detalle"])


def document_counts_by_type_and_month(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and lines per type and month."""
    t = Tables(spark, folder)
    return documents_plan.document_counts_by_type_and_month(t["vista_documento"], t["vista_documento_detalle"])


def returns_vs_sales_monthly(spark: SparkSession, folder: str, params: ReturnsParams | None = None) -> DataFrame:
    """Monthly value returned against value sold."""
    t = Tables(spark, folder)
    p = resolve_params(t, params)
    return documents_plan.returns_vs_sales_monthly(
        t["vista_documento_detalle"], t["vista_documento"], t["venta01"], p.document_type
    )


def return_rate_by_product(spark: SparkSession, folder: str, params: ReturnsParams | None = None) -> DataFrame:
    """Units returned against units sold per product code over the window's dates."""
    t = Tables(spark, folder)
    p = resolve_params(t, params)
    first_day, last_day = p.window_dates()
    return documents_plan.return_rate_by_product(_extract(t, p), t["venta01"], first_day, last_day)


def product_margin_after_returns(
    spark: SparkSession, folder: str, return_type: str | None = None, sale_type: str | None = None
) -> DataFrame:
    """Revenue less cost per year and product, with returns taken off; unset types come from the number prefixes."""
    t = Tables(spark, folder)
    headers, lines = t["vista_documento"], t["vista_documento_detalle"]
    if return_type is None or sale_type is None:
        kind, number = F.upper("CodDocumentoTipo"), F.col("PrefijoNumero")
        found = headers.agg(*(F.mode(F.when(number.startswith(p), kind), True) for p in ("DV", "FV"))).first()
        return_type, sale_type = return_type or found[0] or "", sale_type or found[1] or ""
    return documents_plan.product_margin_after_returns(headers, lines, return_type, sale_type)


# Estimates ---------------------------------------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and estimated distinct accounts per month."""
    return estimates_plan.approx_distinct_customers_by_month(Tables(spark, folder)["vista_documento"])


def approx_distinct_products_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and estimated distinct products per day."""
    return estimates_plan.approx_distinct_products_by_day(Tables(spark, folder)["venta01"])


def approx_value_quantiles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate line-value quantiles per month."""
    return estimates_plan.approx_value_quantiles_by_month(Tables(spark, folder)["venta01"])


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes on at least one percent of sales rows."""
    return estimates_plan.approx_top_products(Tables(spark, folder)["venta01"])


# Loads and writes ----------------------------------------------------------------


def returns_fact_fill_missing(spark: SparkSession, folder: str, params: ReturnsParams | None = None) -> DataFrame:
    """The returns fact with null text cells replaced by one space, as loaded."""
    return fill_missing(returns_fact(spark, folder, params), " ")


def returns_fact_drop_incomplete(spark: SparkSession, folder: str, params: ReturnsParams | None = None) -> DataFrame:
    """The returns fact restricted to rows with no null in any column."""
    return drop_incomplete_rows(returns_fact(spark, folder, params))


def returns_load(
    spark: SparkSession,
    folder: str,
    params: ReturnsParams | None = None,
    target: str | None = None,
    identity_column: str | None = None,
    missing: str = "null",
) -> DataFrame:
    """Append the returns fact to a warehouse table in one commit; return the stage counts.

    Without ``target`` the fact goes to a new table below the shared folder. ``missing``
    keeps nulls, fills text with a blank (``fill``) or leaves incomplete rows out (``drop``).
    """
    t = Tables(spark, folder)
    params = load_params(t, params, target)
    target = target or f"{run_folder(spark, 'returns-load')}/fact_devolucion"
    return loads_plan.returns_load(_extract(t, params), _dimensions(t), target, None, identity_column, missing)


def returns_fact_partitioned_write(
    spark: SparkSession, folder: str, params: ReturnsParams | None = None, target: str | None = None
) -> DataFrame:
    """Write the returns fact partitioned by date key, replacing only the dates written."""
    params = load_params(Tables(spark, folder), params, target)
    target = target or f"{run_folder(spark, 'returns-partitioned')}/fact_devolucion"
    return loads_plan.returns_fact_partitioned_write(returns_fact(spark, folder, params), target)


def returns_window_reload(
    spark: SparkSession, folder: str, params: ReturnsParams | None = None, target: str | None = None
) -> DataFrame:
    """Replace the target's rows for the window's dates with a fresh returns fact."""
    t = Tables(spark, folder)
    p = load_params(t, params, target)
    target = target or f"{run_folder(spark, 'returns-reload')}/fact_devolucion"
    first_day, last_day = p.window_dates()
    return loads_plan.returns_window_reload(_fact(t, p), target, first_day, last_day)


def returns_load_missing_choice(
    spark: SparkSession, folder: str, params: ReturnsParams | None = None, target: str | None = None
) -> DataFrame:
    """Load the returns fact once with each choice for missing values; rows and nulls per column."""
    t = Tables(spark, folder)
    extract = returns_plan.returns_extract(_operational(t), load_params(t, params, target))
    return loads_plan.load_each_choice(extract, _dimensions(t), target or run_folder(spark, "returns-choices"))


def warehouse_dimensions_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Add the customers, employees and products that the dimensions lack; one row per new member."""
    t, dimensions = Tables(spark, folder), dimensions_plan.dimensions()
    sources = {d.source: t[d.source] for d in dimensions.values()}
    held = {name: t[name] for name in dimensions}
    return dimensions_plan.refresh_dimensions(spark, sources, held, target or run_folder(spark, "dimensions"))


def sales_fact_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the register's sales with their keys, and set aside the records whose keys can't be found."""
    t = Tables(spark, folder)
    return sales_load_plan.sales_fact_load(
        spark, t["venta01"], t["dim_fecha"], t["dim_producto"], target or run_folder(spark, "sales-load")
    )


def report_tables_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Compute the four reports and replace each report's table; return rows written per report."""
    t = Tables(spark, folder)
    run = run_folder(spark, "reports")
    return refresh_plan.report_tables_refresh(
        t["venta01"],
        t["producto"],
        t["fact_atencion_telefonica"],
        t["dim_fecha"],
        target or f"{run}/reports",
        f"{run}/staging/sales_products",
    )


def returns_load_reconciliation(
    spark: SparkSession, folder: str, target: str, params: ReturnsParams | None = None
) -> DataFrame:
    """Rows that loads into the fact table at ``target`` missed or doubled, per date of the window."""
    t = Tables(spark, folder)
    p = resolve_params(t, params)
    return loads_plan.reconcile_load(spark.read.parquet(target), _fact(t, p), *p.window_dates())


# Streaming ---------------------------------------------------------------------


def _stream_folders(spark: SparkSession, purpose: str, target: str | None) -> tuple[str, str]:
    root = target or run_folder(spark, purpose)
    return f"{root}/table", f"{root}/checkpoint"


def streaming_returns_fact(
    spark: SparkSession, folder: str, params: ReturnsParams | None = None, target: str | None = None
) -> DataFrame:
    """Stream the document lines into returns fact rows; return the target's rows once caught up.

    Runs the stream until every line present has been processed, then reads the
    target. Re-running with the same ``target`` resumes from its checkpoint.
    """
    t = Tables(spark, folder)
    table, checkpoint = _stream_folders(spark, "stream-returns", target)
    lines = stream_sources.stream_table(spark, folder, "vista_documento_detalle")
    stream_jobs.start_returns_fact(
        lines, _operational(t), _dimensions(t), resolve_params(t, params), table, checkpoint, "available"
    )
    return spark.read.parquet(table)


def streaming_returns_with_late_headers(
    spark: SparkSession, folder: str, params: ReturnsParams | None = None, target: str | None = None
) -> DataFrame:
    """Stream document headers and lines, in any order, into returns fact rows; the target once caught up.

    A line waits in the stream's state for its header and a header for further lines, however
    long that takes. Re-running with the same ``target`` resumes from its checkpoint.
    """
    t = Tables(spark, folder)
    table, checkpoint = _stream_folders(spark, "stream-late-headers", target)
    lines = stream_sources.stream_table(spark, folder, "vista_documento_detalle")
    others = replace(_operational(t), headers=stream_sources.stream_table(spark, folder, "vista_documento"))
    stream_jobs.start_returns_fact(lines, others, _dimensions(t), resolve_params(t, params), table, checkpoint, "available")
    return spark.read.parquet(table)


def streaming_sales_by_product(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Running sales totals per product code, kept in the stream's state as register records arrive."""
    table, checkpoint = _stream_folders(spark, "stream-sales-product", target)
    sales = stream_sources.stream_table(spark, folder, "venta01")
    stream_jobs.start_snapshots(stream_jobs.sales_by_product_totals(sales), table, checkpoint)
    empty = stream_jobs.sales_by_product_totals(Tables(spark, folder)["venta01"].limit(0))
    return stream_jobs.latest_snapshot(spark, table, empty)


def streaming_daily_sales(
    spark: SparkSession, folder: str, target: str | None = None, compact: bool = True
) -> DataFrame:
    """Daily sales totals kept from the streamed register records, late uploads included.

    After catching up, the per-batch partials are compacted (``compact``), so the
    next read merges one compaction and the batches after it.
    """
    table, checkpoint = _stream_folders(spark, "stream-sales-day", target)
    compacted = f"{table}_compacted"
    sales = stream_sources.stream_table(spark, folder, "venta01")
    stream_jobs.start_partials(sales, stream_jobs.daily_sales_partial, table, checkpoint)
    if compact:
        stream_jobs.compact_partials(spark, table, compacted, ["FECHA", "NUMERO"])
    empty = stream_jobs.daily_sales_partial(Tables(spark, folder)["venta01"].limit(0))
    return stream_jobs.current_totals(spark, table, empty, stream_jobs.daily_sales_current, compacted)


def streaming_calls_by_year(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Answered and unanswered calls per year, kept in the stream's state as call records arrive."""
    t = Tables(spark, folder)
    table, checkpoint = _stream_folders(spark, "stream-calls-year", target)
    calls = stream_sources.stream_table(spark, folder, "fact_atencion_telefonica")
    stream_jobs.start_snapshots(stream_jobs.calls_by_year_totals(calls, t["dim_fecha"]), table, checkpoint)
    empty = stream_jobs.calls_by_year_totals(t["fact_atencion_telefonica"].limit(0), t["dim_fecha"])
    return stream_jobs.positioned_years(stream_jobs.latest_snapshot(spark, table, empty))

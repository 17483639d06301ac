"""Summaries of the returns fact: by document, month, status and payment, VAT class,
company, employee, product, hour and customer.

Every summary reads the fact rows as they stand: a line repeated by two tax rows or
by two matching dimension rows counts twice. Documents are counted as distinct
alternate keys ignoring letter case; Spark plans a distinct count as a first
aggregate on (group, document) and a second on the group, so a hot group (the
null employee key, say) is combined inside each task and never lands on one task
whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bodega.functions.dates import key_year_month
from bodega.operators.aggregates import sum_or_zero
from bodega.operators.ordering import top_k

TOP_CUSTOMERS_K = 10


def _documents() -> Column:
    return F.countDistinct(F.upper("DevolucionClaveAlterna")).alias("documents")


def _lines() -> Column:
    return F.count(F.lit(1)).alias("lines")


def _net() -> Column:
    return sum_or_zero("DevolucionValorNetoTotal").alias("net_total")


def returns_by_document(fact: DataFrame) -> DataFrame:
    """One row per return document: its number, date key, fact rows, units and net value."""
    return fact.groupBy(F.upper("DevolucionClaveAlterna").alias("document")).agg(
        F.min("DevolucionNumeroDocumento").alias("DevolucionNumeroDocumento"),
        F.min("DevolucionFechaClave").alias("DevolucionFechaClave"),
        _lines(),
        sum_or_zero("DevolucionCantidad").alias("quantity"),
        _net(),
    )


def returns_by_month(fact: DataFrame) -> DataFrame:
    """Fact rows, documents, units and net value per calendar month of the date key."""
    y, m = key_year_month("DevolucionFechaClave")
    return fact.groupBy(y, m).agg(_lines(), _documents(), sum_or_zero("DevolucionCantidad").alias("quantity"), _net())


def returns_by_status_and_payment(fact: DataFrame) -> DataFrame:
    """Fact rows, documents and net value per decoded status and payment form."""
    return fact.groupBy("DevolucionEstado", "DevolucionTipo").agg(_lines(), _documents(), _net())


def returns_by_vat_class(fact: DataFrame) -> DataFrame:
    """Gross, VAT and net totals per VAT class."""
    return fact.groupBy("DevolucionTipoIva").agg(
        _lines(),
        sum_or_zero("DevolucionValorBrutoTotal").alias("gross_total"),
        sum_or_zero("DevolucionValorIvaTotal").alias("vat_total"),
        _net(),
    )


def returns_by_company(fact: DataFrame) -> DataFrame:
    """Fact rows, documents and net value per company key."""
    return fact.groupBy("DevolucionEmpresaClave").agg(_lines(), _documents(), _net())


def returns_by_employee(fact: DataFrame) -> DataFrame:
    """Fact rows, documents and net value per employee key; rows without one form a null group."""
    return fact.groupBy("DevolucionEmpleadoClave").agg(_lines(), _documents(), _net())


def returns_by_product(fact: DataFrame) -> DataFrame:
    """Fact rows, units and net value per product key."""
    return fact.groupBy("DevolucionProductoClave").agg(
        _lines(), sum_or_zero("DevolucionCantidad").alias("quantity"), _net()
    )


def returns_by_hour(fact: DataFrame) -> DataFrame:
    """Fact rows, documents and net value per hour of issue."""
    hour = F.floor(F.col("DevolucionHoraClave") / 10000).cast("int").alias("hour")
    return fact.groupBy(hour).agg(_lines(), _documents(), _net())


def customer_return_frequency(fact: DataFrame) -> DataFrame:
    """Per customer key: return documents, first and last date key, and net value."""
    return (
        fact.where(F.col("DevolucionClienteClave").isNotNull())
        .groupBy("DevolucionClienteClave")
        .agg(
            _documents(),
            F.min("DevolucionFechaClave").alias("first_date"),
            F.max("DevolucionFechaClave").alias("last_date"),
            _net(),
        )
    )


def top_customers_by_return_value(fact: DataFrame, k: int = TOP_CUSTOMERS_K) -> DataFrame:
    """The ``k`` customers with the highest net value returned, with their document counts."""
    per_customer = (
        fact.where(F.col("DevolucionClienteClave").isNotNull())
        .groupBy("DevolucionClienteClave")
        .agg(_documents(), _net())
    )
    ranked = top_k(per_customer, [F.desc("net_total"), F.asc("DevolucionClienteClave")], k)
    return ranked.select("position", "DevolucionClienteClave", "documents", "net_total")


def returns_cumulative_by_month(fact: DataFrame) -> DataFrame:
    """Net value per month and its running total in calendar order.

    The running total is taken over the per-month aggregate, one row per month of
    the window, so the ordered window runs on a bounded input.
    """
    y, m = key_year_month("DevolucionFechaClave")
    monthly = fact.groupBy(y, m).agg(_net())
    w = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("cumulative_net_total", F.sum("net_total").over(w).cast("decimal(38,8)"))


def returns_by_product_and_month(fact: DataFrame) -> DataFrame:
    """Fact rows, units and net value per product key and calendar month."""
    y, m = key_year_month("DevolucionFechaClave")
    return fact.groupBy("DevolucionProductoClave", y, m).agg(
        _lines(), sum_or_zero("DevolucionCantidad").alias("quantity"), _net()
    )


def returns_by_employee_and_status(fact: DataFrame) -> DataFrame:
    """Fact rows, documents and net value per employee key (null included) and decoded status."""
    return fact.groupBy("DevolucionEmpleadoClave", "DevolucionEstado").agg(_lines(), _documents(), _net())


def _over_fact(select: str) -> str:
    from bodega.plans.returns import RETURNS_FACT_SQL

    return f"WITH f AS ({RETURNS_FACT_SQL})\n{select}"


_DOCS = "count(DISTINCT upper(DevolucionClaveAlterna)) AS documents"
_NET = "CAST(coalesce(sum(DevolucionValorNetoTotal), 0) AS DECIMAL(38,8)) AS net_total"
_QTY = "CAST(coalesce(sum(DevolucionCantidad), 0) AS DECIMAL(28,4)) AS quantity"
_YM = ("CAST(DevolucionFechaClave // 10000 AS INTEGER) AS year, "
       "CAST((DevolucionFechaClave // 100) % 100 AS INTEGER) AS month")

# DuckDB statements over the raw tables that state each summary of the fact.
RETURNS_BY_DOCUMENT_SQL = _over_fact(f"""
SELECT upper(DevolucionClaveAlterna) AS document, min(DevolucionNumeroDocumento) AS DevolucionNumeroDocumento,
       min(DevolucionFechaClave) AS DevolucionFechaClave, count(*) AS lines, {_QTY}, {_NET}
FROM f GROUP BY 1
""")

RETURNS_BY_MONTH_SQL = _over_fact(f"""
SELECT {_YM}, count(*) AS lines, {_DOCS}, {_QTY}, {_NET} FROM f GROUP BY 1, 2
""")

RETURNS_BY_STATUS_AND_PAYMENT_SQL = _over_fact(f"""
SELECT DevolucionEstado, DevolucionTipo, count(*) AS lines, {_DOCS}, {_NET} FROM f GROUP BY 1, 2
""")

RETURNS_BY_VAT_CLASS_SQL = _over_fact("""
SELECT DevolucionTipoIva, count(*) AS lines,
       CAST(coalesce(sum(DevolucionValorBrutoTotal), 0) AS DECIMAL(38,8)) AS gross_total,
       CAST(coalesce(sum(DevolucionValorIvaTotal), 0) AS DECIMAL(38,8)) AS vat_total,
       CAST(coalesce(sum(DevolucionValorNetoTotal), 0) AS DECIMAL(38,8)) AS net_total
FROM f GROUP BY 1
""")

RETURNS_BY_COMPANY_SQL = _over_fact(f"""
SELECT DevolucionEmpresaClave, count(*) AS lines, {_DOCS}, {_NET} FROM f GROUP BY 1
""")

RETURNS_BY_EMPLOYEE_SQL = _over_fact(f"""
SELECT DevolucionEmpleadoClave, count(*) AS lines, {_DOCS}, {_NET} FROM f GROUP BY 1
""")

RETURNS_BY_PRODUCT_SQL = _over_fact(f"""
SELECT DevolucionProductoClave, count(*) AS lines, {_QTY}, {_NET} FROM f GROUP BY 1
""")

RETURNS_BY_HOUR_SQL = _over_fact(f"""
SELECT CAST(DevolucionHoraClave // 10000 AS INTEGER) AS hour, count(*) AS lines, {_DOCS}, {_NET} FROM f GROUP BY 1
""")

CUSTOMER_RETURN_FREQUENCY_SQL = _over_fact(f"""
SELECT DevolucionClienteClave, {_DOCS}, min(DevolucionFechaClave) AS first_date,
       max(DevolucionFechaClave) AS last_date, {_NET}
FROM f WHERE DevolucionClienteClave IS NOT NULL GROUP BY 1
""")

TOP_CUSTOMERS_BY_RETURN_VALUE_SQL = _over_fact(f"""
, c AS (
  SELECT DevolucionClienteClave, {_DOCS}, {_NET}
  FROM f WHERE DevolucionClienteClave IS NOT NULL GROUP BY 1
  ORDER BY net_total DESC, DevolucionClienteClave LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY net_total DESC, DevolucionClienteClave) - 1 AS INTEGER) AS position,
       DevolucionClienteClave, documents, net_total
FROM c
""")

RETURNS_CUMULATIVE_BY_MONTH_SQL = _over_fact(f"""
, m AS (SELECT {_YM}, {_NET} FROM f GROUP BY 1, 2)
SELECT year, month, net_total,
       CAST(sum(net_total) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,8)) AS cumulative_net_total
FROM m
""")

RETURNS_BY_PRODUCT_AND_MONTH_SQL = _over_fact(f"""
SELECT DevolucionProductoClave, {_YM}, count(*) AS lines, {_QTY}, {_NET} FROM f GROUP BY 1, 2, 3
""")

RETURNS_BY_EMPLOYEE_AND_STATUS_SQL = _over_fact(f"""
SELECT DevolucionEmpleadoClave, DevolucionEstado, count(*) AS lines, {_DOCS}, {_NET} FROM f GROUP BY 1, 2
""")

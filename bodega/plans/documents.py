"""Conformed views of the operational documents: a document dimension, exact line
amounts, document and line counts, and returns set against register sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.functions.amounts import line_total, net_line_total, net_unit_value
from bodega.functions.codes import company_key, decode_payment, decode_status
from bodega.functions.dates import date_key, time_key, year_month
from bodega.operators.aggregates import sum_or_zero


def document_dimension(headers: DataFrame, primary_warehouse: str | None) -> DataFrame:
    """One row per header of any type with upper-cased GUIDs, decoded codes and date and time keys."""
    return headers.select(
        F.upper("CodDocumento").alias("CodDocumento"),
        F.upper("CodDocumentoTipo").alias("CodDocumentoTipo"),
        "PrefijoNumero",
        company_key("CodAlmacen", primary_warehouse or "").alias("EmpresaClave"),
        decode_status("Estado").alias("Estado"),
        decode_payment("FormaPago").alias("Tipo"),
        date_key("FechaDocumento").alias("FechaClave"),
        time_key("FechaDocumento").alias("HoraClave"),
    )


def document_status_by_type(headers: DataFrame) -> DataFrame:
    """Documents per upper-cased type and decoded status, with how many carry no account."""
    return headers.groupBy(
        F.upper("CodDocumentoTipo").alias("CodDocumentoTipo"), decode_status("Estado").alias("Estado")
    ).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("CodCuenta").isNull(), 1)).alias("without_account"),
    )


def line_amounts(lines: DataFrame) -> DataFrame:
    """Exact net unit value and the six line totals of every document line."""
    q = F.col("Cantidad")
    return lines.select(
        "CodDocumentoDetalle",
        net_unit_value("PrecioBrutoUnidad", "IvaUnidad").alias("ValorNetoUnidad"),
        line_total(q, "Costo").alias("ValorCostoTotal"),
        line_total(q, "PrecioListaUnidad").alias("ValorListaTotal"),
        line_total(q, "DescuentoUnidad").alias("ValorDescuentoTotal"),
        line_total(q, "PrecioBrutoUnidad").alias("ValorBrutoTotal"),
        line_total(q, "IvaUnidad").alias("ValorIvaTotal"),
        net_line_total(q, "PrecioBrutoUnidad", "IvaUnidad").alias("ValorNetoTotal"),
    )


def document_counts_by_type_and_month(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Headers and their lines per upper-cased document type and month of issue.

    Lines are first counted per document, so the join moves one row per document
    rather than one per line.
    """
    per_doc = lines.groupBy(F.upper("CodDocumento").alias("_doc")).agg(F.count(F.lit(1)).alias("_n"))
    y, m = year_month("FechaDocumento")
    joined = headers.join(per_doc, F.upper(headers["CodDocumento"]) == per_doc["_doc"], "left")
    return joined.groupBy(F.upper("CodDocumentoTipo").alias("CodDocumentoTipo"), y, m).agg(
        F.count(F.lit(1)).alias("documents"), sum_or_zero("_n").cast("bigint").alias("lines")
    )


def returns_vs_sales_monthly(
    lines: DataFrame, headers: DataFrame, sales: DataFrame, document_type: str | None
) -> DataFrame:
    """Monthly value returned (lines of the return type, once each) against value sold at the registers."""
    h = headers.where(F.upper("CodDocumentoTipo") == F.lit((document_type or "").upper())).select(
        F.upper("CodDocumento").alias("_doc"), "FechaDocumento"
    )
    returned = (
        lines.join(h, F.upper(lines["CodDocumento"]) == h["_doc"], "inner")
        .where(F.col("FechaDocumento").isNotNull())
        .groupBy(*year_month("FechaDocumento"))
        .agg(sum_or_zero(F.col("Cantidad") * F.col("PrecioBrutoUnidad")).cast("decimal(38,8)").alias("returned_value"))
    )
    sold = (
        sales.where(F.col("FECHA").isNotNull())
        .groupBy(*year_month("FECHA"))
        .agg(sum_or_zero("VALORBASE").alias("sales_value"))
    )
    return sold.join(returned, ["year", "month"], "full_outer").select(
        "year",
        "month",
        F.coalesce("sales_value", F.lit(0)).cast("decimal(28,4)").alias("sales_value"),
        F.coalesce("returned_value", F.lit(0)).cast("decimal(38,8)").alias("returned_value"),
    )


def return_rate_by_product(extract: DataFrame, sales: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Units returned (each extract line once) against units sold in the same dates, per product code."""
    per_line = extract.groupBy(F.upper("CodDocumentoDetalle").alias("_line")).agg(
        F.min("CodProducto").alias("product_code"), F.min("Cantidad").alias("_q")
    )
    returned = per_line.groupBy("product_code").agg(sum_or_zero("_q").alias("returned"))
    sold = (
        sales.where(F.col("FECHA").between(F.lit(first_day), F.lit(last_day)))
        .groupBy(F.col("COD_PRODUC").alias("product_code"))
        .agg(sum_or_zero("CANTIDAD").alias("sold"))
    )
    both = returned.join(sold, ["product_code"], "full_outer").select(
        "product_code",
        F.coalesce("returned", F.lit(0)).cast("decimal(28,4)").alias("returned"),
        F.coalesce("sold", F.lit(0)).cast("decimal(28,4)").alias("sold"),
    )
    return both.withColumn(
        "return_rate",
        F.when(F.col("sold") == 0, F.lit(None)).otherwise(F.col("returned").cast("double") / F.col("sold").cast("double")),
    )


def product_margin_after_returns(headers: DataFrame, lines: DataFrame, return_type: str, sale_type: str) -> DataFrame:
    """Revenue less cost per year and product code, returned goods taken off in the year of the return.

    A line without quantity, price or cost only counts as incomplete.
    """
    kind = F.upper("CodDocumentoTipo")
    dated = headers.where(kind.isin(return_type.upper(), sale_type.upper())).select(
        F.upper("CodDocumento").alias("_document"),
        F.year("FechaDocumento").alias("year"),
        (kind == return_type.upper()).alias("_returned"),
    )
    sold = lines.select(
        F.upper("CodDocumento").alias("_document"),
        F.col("CodProducto").alias("product_code"),
        F.col("Cantidad").alias("_units"),
        F.col("PrecioBrutoUnidad").alias("_price"),
        F.col("Costo").alias("_cost"),
    ).join(dated, "_document")
    complete = F.col("_units").isNotNull() & F.col("_price").isNotNull() & F.col("_cost").isNotNull()

    def total(amount, name: str, precision: str = "decimal(38,8)"):
        return F.coalesce(F.sum(F.when(complete, amount)), F.lit(0)).cast(precision).alias(name)

    def net(amount):
        return F.when(F.col("_returned"), -amount).otherwise(amount)

    return sold.groupBy("year", "product_code").agg(
        total(F.when(~F.col("_returned"), F.col("_units")), "units_sold", "decimal(28,4)"),
        total(F.when(F.col("_returned"), F.col("_units")), "units_returned", "decimal(28,4)"),
        total(net(F.col("_units") * F.col("_price")), "revenue"),
        total(net(F.col("_units") * F.col("_cost")), "cost"),
        total(net(F.col("_units") * (F.col("_price") - F.col("_cost"))), "margin"),
        F.count_if(~complete).alias("incomplete_lines"),
    )


# DuckDB statements over the raw tables.
def _params_sql() -> str:
    from bodega.plans.returns import RETURNS_PARAMS_SQL

    return RETURNS_PARAMS_SQL


DOCUMENT_DIMENSION_SQL = f"""
SELECT upper(h.CodDocumento) AS CodDocumento, upper(h.CodDocumentoTipo) AS CodDocumentoTipo, h.PrefijoNumero,
       CAST(CASE WHEN upper(h.CodAlmacen) = b.primary_warehouse THEN 1 ELSE 2 END AS INTEGER) AS EmpresaClave,
       CASE h.Estado WHEN 1 THEN 'Borrador' WHEN 2 THEN 'En Espera' WHEN 3 THEN 'Finalizado'
                     WHEN 4 THEN 'Cancelado' WHEN 5 THEN 'Anulado' ELSE 'No procesado' END AS Estado,
       CASE h.FormaPago WHEN 1 THEN 'Contado' WHEN 2 THEN 'Credito' ELSE 'Sin forma pago' END AS Tipo,
       CAST(year(FechaDocumento) * 10000 + month(FechaDocumento) * 100 + day(FechaDocumento) AS INTEGER) AS FechaClave,
       CAST(hour(FechaDocumento) * 10000 + minute(FechaDocumento) * 100 + second(FechaDocumento) AS INTEGER) AS HoraClave
FROM vista_documento h CROSS JOIN ({_params_sql()}) b
"""

LINE_AMOUNTS_SQL = """
SELECT CodDocumentoDetalle,
  CAST(PrecioBrutoUnidad + IvaUnidad AS DECIMAL(19,4)) AS ValorNetoUnidad,
  CAST(CAST(Cantidad AS DECIMAL(38,4)) * Costo AS DECIMAL(38,8)) AS ValorCostoTotal,
  CAST(CAST(Cantidad AS DECIMAL(38,4)) * PrecioListaUnidad AS DECIMAL(38,8)) AS ValorListaTotal,
  CAST(CAST(Cantidad AS DECIMAL(38,4)) * DescuentoUnidad AS DECIMAL(38,8)) AS ValorDescuentoTotal,
  CAST(CAST(Cantidad AS DECIMAL(38,4)) * PrecioBrutoUnidad AS DECIMAL(38,8)) AS ValorBrutoTotal,
  CAST(CAST(Cantidad AS DECIMAL(38,4)) * IvaUnidad AS DECIMAL(38,8)) AS ValorIvaTotal,
  CAST(CAST(PrecioBrutoUnidad AS DECIMAL(38,4)) * Cantidad + CAST(IvaUnidad AS DECIMAL(38,4)) * Cantidad
       AS DECIMAL(38,8)) AS ValorNetoTotal
FROM vista_documento_detalle
"""

DOCUMENT_COUNTS_BY_TYPE_AND_MONTH_SQL = """
SELECT upper(h.CodDocumentoTipo) AS CodDocumentoTipo, CAST(year(h.FechaDocumento) AS INTEGER) AS year,
       CAST(month(h.FechaDocumento) AS INTEGER) AS month, count(*) AS documents,
       CAST(coalesce(sum(n.n), 0) AS BIGINT) AS lines
FROM vista_documento h
LEFT JOIN (SELECT upper(CodDocumento) AS d, count(*) AS n FROM vista_documento_detalle GROUP BY 1) n
  ON upper(h.CodDocumento) = n.d
GROUP BY 1, 2, 3
"""

RETURNS_VS_SALES_MONTHLY_SQL = f"""
WITH b AS ({_params_sql()}),
r AS (
  SELECT CAST(year(h.FechaDocumento) AS INTEGER) AS year, CAST(month(h.FechaDocumento) AS INTEGER) AS month,
         CAST(coalesce(sum(CAST(l.Cantidad AS DECIMAL(38,4)) * l.PrecioBrutoUnidad), 0) AS DECIMAL(38,8)) AS returned_value
  FROM vista_documento_detalle l JOIN vista_documento h ON upper(l.CodDocumento) = upper(h.CodDocumento)
  WHERE upper(h.CodDocumentoTipo) = (SELECT document_type FROM b) AND h.FechaDocumento IS NOT NULL
  GROUP BY 1, 2
), s AS (
  SELECT CAST(year(FECHA) AS INTEGER) AS year, CAST(month(FECHA) AS INTEGER) AS month,
         CAST(coalesce(sum(VALORBASE), 0) AS DECIMAL(28,4)) AS sales_value
  FROM venta01 WHERE FECHA IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(s.year, r.year) AS year, coalesce(s.month, r.month) AS month,
       CAST(coalesce(s.sales_value, 0) AS DECIMAL(28,4)) AS sales_value,
       CAST(coalesce(r.returned_value, 0) AS DECIMAL(38,8)) AS returned_value
FROM s FULL OUTER JOIN r ON s.year = r.year AND s.month = r.month
"""


def _return_rate_sql() -> str:
    from bodega.plans.returns import RETURNS_EXTRACT_SQL

    return f"""
WITH e AS ({RETURNS_EXTRACT_SQL}),
b AS (SELECT CAST(lo AS DATE) AS lo, CAST(hi AS DATE) AS hi FROM ({_params_sql()}) p),
pl AS (SELECT upper(CodDocumentoDetalle) AS k, min(CodProducto) AS product_code, min(Cantidad) AS q FROM e GROUP BY 1),
r AS (SELECT product_code, coalesce(sum(q), 0) AS returned FROM pl GROUP BY 1),
s AS (SELECT COD_PRODUC AS product_code, coalesce(sum(CANTIDAD), 0) AS sold FROM venta01, b
      WHERE FECHA BETWEEN b.lo AND b.hi GROUP BY 1)
SELECT coalesce(r.product_code, s.product_code) AS product_code,
       CAST(coalesce(r.returned, 0) AS DECIMAL(28,4)) AS returned,
       CAST(coalesce(s.sold, 0) AS DECIMAL(28,4)) AS sold,
       CASE WHEN coalesce(s.sold, 0) = 0 THEN NULL
            ELSE CAST(coalesce(r.returned, 0) AS DOUBLE) / CAST(s.sold AS DOUBLE) END AS return_rate
FROM r FULL OUTER JOIN s ON r.product_code = s.product_code
"""


RETURN_RATE_BY_PRODUCT_SQL = _return_rate_sql()

DOCUMENT_STATUS_BY_TYPE_SQL = """
SELECT upper(CodDocumentoTipo) AS CodDocumentoTipo,
       CASE Estado WHEN 1 THEN 'Borrador' WHEN 2 THEN 'En Espera' WHEN 3 THEN 'Finalizado'
                   WHEN 4 THEN 'Cancelado' WHEN 5 THEN 'Anulado' ELSE 'No procesado' END AS Estado,
       count(*) AS documents, count(*) FILTER (WHERE CodCuenta IS NULL) AS without_account
FROM vista_documento GROUP BY 1, 2
"""

PRODUCT_MARGIN_AFTER_RETURNS_SQL = """
WITH types AS (
  SELECT mode(upper(CodDocumentoTipo)) FILTER (PrefijoNumero LIKE 'DV%') AS return_type,
         mode(upper(CodDocumentoTipo)) FILTER (PrefijoNumero LIKE 'FV%') AS sale_type
  FROM vista_documento),
moved AS (
  SELECT year(h.FechaDocumento) AS y, d.CodProducto AS code, upper(h.CodDocumentoTipo) = t.sale_type AS sale,
         CAST(d.Cantidad AS DECIMAL(38,4)) AS q, d.PrecioBrutoUnidad AS price, d.Costo AS unit_cost,
         d.Cantidad IS NULL OR d.PrecioBrutoUnidad IS NULL OR d.Costo IS NULL AS incomplete
  FROM vista_documento_detalle d JOIN vista_documento h ON upper(d.CodDocumento) = upper(h.CodDocumento), types t
  WHERE upper(h.CodDocumentoTipo) IN (t.return_type, t.sale_type)),
sums AS (
  SELECT y, code,
    coalesce(sum(q) FILTER (sale AND NOT incomplete), 0) AS sold,
    coalesce(sum(q) FILTER (NOT sale AND NOT incomplete), 0) AS returned,
    coalesce(sum(q * price) FILTER (sale AND NOT incomplete), 0)
      - coalesce(sum(q * price) FILTER (NOT sale AND NOT incomplete), 0) AS revenue,
    coalesce(sum(q * unit_cost) FILTER (sale AND NOT incomplete), 0)
      - coalesce(sum(q * unit_cost) FILTER (NOT sale AND NOT incomplete), 0) AS spent,
    count(*) FILTER (incomplete) AS n
  FROM moved GROUP BY y, code)
SELECT CAST(y AS INTEGER) AS year, code AS product_code, CAST(sold AS DECIMAL(28,4)) AS units_sold,
  CAST(returned AS DECIMAL(28,4)) AS units_returned, CAST(revenue AS DECIMAL(38,8)) AS revenue,
  CAST(spent AS DECIMAL(38,8)) AS cost, CAST(revenue - spent AS DECIMAL(38,8)) AS margin, n AS incomplete_lines
FROM sums
"""

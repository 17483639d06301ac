"""Trace returned lines to the purchases that they come from.

Each return looks for the customer's latest earlier sale of the same product. There is no
join by range: sales and returns are put in one order, and the last sale is carried forward.
It is carried within each day first, and from day to day over one row a day, so that an
account with a large share of all lines is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bodega.plans.params import type_sql


def typed_lines(lines: DataFrame, headers: DataFrame, return_type: str | None, sale_type: str | None) -> DataFrame:
    """Return and sale lines with ``account``, ``time`` and ``is_return`` from their headers."""
    kind = F.upper("CodDocumentoTipo")
    returns, sales = (F.coalesce(kind == F.lit(t and t.upper()), F.lit(False)) for t in (return_type, sale_type))
    h = headers.where(returns | sales).select(
        F.upper("CodDocumento").alias("_document"),
        F.upper("CodCuenta").alias("account"),
        F.col("FechaDocumento").alias("time"),
        returns.alias("is_return"),
    )
    return lines.join(h, F.upper(lines["CodDocumento"]) == h["_document"]).drop("_document")


def returns_matched_to_sales(
    lines: DataFrame, headers: DataFrame, return_type: str | None, sale_type: str | None
) -> DataFrame:
    """One row per return line with the customer's latest sale of that product not after it.

    Of sales at the same time the one with the greatest upper-cased line id counts. A sale may
    serve several returns. Lines without an account, product or time match nothing; document
    and account ids match ignoring case, product codes exactly. ``price_difference`` is the
    refunded unit price less the price paid.
    """
    day = ["account", "CodProducto", "day"]
    rows = typed_lines(lines, headers, return_type, sale_type).select(
        "account", "CodProducto", F.to_date("time").alias("day"), "time", "is_return", "CodDocumentoDetalle", "PrecioBrutoUnidad"
    )
    matchable = F.col("account").isNotNull() & F.col("CodProducto").isNotNull() & F.col("time").isNotNull()
    rows = rows.where(F.col("is_return") | matchable)
    line = F.col("CodDocumentoDetalle")
    sale = F.when(
        ~F.col("is_return"),
        F.struct("time", F.upper(line).alias("order"), line.alias("line"), F.col("PrecioBrutoUnidad").alias("price")),
    )
    # The frame ends with the rows of the same time, so a sale at the moment of the return counts.
    until_now = Window.partitionBy(*day).orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    returned = rows.withColumn("same_day", F.max(sale).over(until_now)).where("is_return")
    days_before = Window.partitionBy(*day[:2]).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last = rows.groupBy(*day).agg(F.max(sale).alias("last"))
    carried = last.select(*day, F.max("last").over(days_before).alias("carried")).where("carried IS NOT NULL")
    matched = returned.join(carried, day, "left").withColumn("sale", F.coalesce("same_day", "carried"))
    return matched.select(
        "CodDocumentoDetalle",
        F.col("time").alias("return_time"),
        F.col("sale.line").alias("sale_line"),
        F.col("sale.time").alias("sale_time"),
        (F.col("PrecioBrutoUnidad") - F.col("sale.price")).alias("price_difference"),
    )


RETURNS_MATCHED_TO_SALES_SQL = f"""
WITH typed AS (
  SELECT l.*, upper(h.CodCuenta) AS account, h.FechaDocumento AS time, upper(h.CodDocumentoTipo) AS kind
  FROM vista_documento_detalle l JOIN vista_documento h ON upper(l.CodDocumento) = upper(h.CodDocumento)
)
SELECT r.CodDocumentoDetalle, r.time AS return_time, s.CodDocumentoDetalle AS sale_line, s.time AS sale_time,
       CAST(r.PrecioBrutoUnidad - s.PrecioBrutoUnidad AS DECIMAL(19,4)) AS price_difference
FROM typed r LEFT JOIN LATERAL (
  SELECT * FROM typed s
  WHERE s.kind = ({type_sql("FV")}) AND s.account = r.account AND s.CodProducto = r.CodProducto AND s.time <= r.time
  ORDER BY s.time DESC, upper(s.CodDocumentoDetalle) DESC, s.CodDocumentoDetalle DESC, s.PrecioBrutoUnidad DESC NULLS LAST LIMIT 1
) s ON true
WHERE r.kind = ({type_sql("DV")})
"""


def customer_activity_spells(headers: DataFrame, lines: DataFrame, sale_type: str | None, gap_days: int = 90) -> DataFrame:
    """Spells in which an account kept buying, one row each, to see customers who stopped or came back.

    Sales of one account less than ``gap_days`` days apart form a spell; it has ``lapsed`` if the latest
    sale of any account is that much later than its last day. ``net_total`` is the spell's value with
    VAT; lines that lack an amount add nothing. Ids compare ignoring case; sales without account or
    date are left out. Sales are added up by day first, so the window over an account
    holds a row per day, however many documents it has.
    """
    value = F.col("Cantidad") * (F.col("PrecioBrutoUnidad") + F.col("IvaUnidad"))
    totals = lines.groupBy(F.upper("CodDocumento").alias("document")).agg(F.sum(value).alias("value"))
    sales = headers.where(F.upper("CodDocumentoTipo") == F.lit(sale_type and sale_type.upper())).select(
        F.upper("CodDocumento").alias("document"), F.upper("CodCuenta").alias("account"), F.to_date("FechaDocumento").alias("day")
    )
    sales = sales.where("account IS NOT NULL AND day IS NOT NULL")
    days = sales.join(totals, "document", "left").groupBy("account", "day").agg(F.count(F.lit(1)).alias("documents"), F.sum("value").alias("value"))
    by_day = Window.partitionBy("account").orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(by_day)) >= gap_days, F.lit(True))
    numbered = days.withColumn("starts", starts).withColumn("spell", F.sum(F.col("starts").cast("bigint")).over(by_day))
    latest = F.lit(sales.agg(F.max("day")).first()[0]).cast("date")
    return numbered.groupBy("account", "spell").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("documents").alias("documents"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(38,8)").alias("net_total"),
        (F.date_diff(latest, F.max("day")) >= gap_days).alias("lapsed"),
    )


CUSTOMER_ACTIVITY_SPELLS_SQL = f"""
WITH total AS (
  SELECT upper(CodDocumento) AS document, sum(Cantidad * (PrecioBrutoUnidad + IvaUnidad)) AS value FROM vista_documento_detalle GROUP BY 1
), sale AS (
  SELECT upper(CodCuenta) AS account, CAST(FechaDocumento AS DATE) AS day, value
  FROM vista_documento LEFT JOIN total ON document = upper(CodDocumento)
  WHERE upper(CodDocumentoTipo) = ({type_sql("FV")}) AND CodCuenta IS NOT NULL AND FechaDocumento IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY account ORDER BY day) < 90 THEN 0 ELSE 1 END AS starts FROM sale
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY account ORDER BY day, starts DESC ROWS UNBOUNDED PRECEDING) AS spell FROM marked
)
SELECT account, CAST(spell AS BIGINT) AS spell, min(day) AS first_day, max(day) AS last_day, count(*) AS documents,
       CAST(coalesce(sum(value), 0) AS DECIMAL(38,8)) AS net_total, (SELECT max(day) FROM sale) - max(day) >= 90 AS lapsed
FROM numbered GROUP BY account, spell
"""

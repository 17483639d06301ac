"""Settle returned units against the units that each customer bought, oldest first.

All sold units of an account and product are laid end to end on one line, in the order of their
sale, and so are the returned ones. A return takes the next units that are sold by then, so what
it takes is a stretch of the line of sold units, and the sales it takes from are those whose
stretches lie there. Where each stretch begins follows from running sums and one running
minimum. They are taken within each day first and carried from day to day over one row a day,
and the line is cut into blocks before stretches are compared, so a busy account and product
is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bodega.plans.matching import typed_lines

# Lines of one account and product that are compared in one task, on average.
BLOCK_LINES = 10_000
UNITS = "decimal(28,4)"


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with the stretch ``low`` to ``high`` of sold units that each one gives or takes.

    ``taken`` is where the last return of the account and product ends, and ``width`` the length
    of a block of that line.
    """
    item, day = ["account", "CodProducto"], ["account", "CodProducto", "day"]
    order = ["time", "is_return", F.upper("line"), "line", "price", "units"]
    here = Window.partitionBy(*day).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*day).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    returned = F.when(F.col("is_return"), F.col("units")).otherwise(F.lit(0)).cast("decimal(18,4)")
    local = rows.withColumns(
        {"sold": F.sum(F.col("units") - returned).over(here).cast(UNITS), "returned": F.sum(returned).over(here).cast(UNITS)}
    )
    # Units in stock after each return, below zero if more came back than was sold until then.
    local = local.withColumn("stock", F.when(F.col("is_return"), F.col("sold") - F.col("returned")).cast(UNITS))
    local = local.withColumns({"least": F.min("stock").over(here), "least_earlier": F.min("stock").over(earlier)})

    before = Window.partitionBy(*item).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*item)
    days = local.groupBy(*day).agg(
        F.max("sold").alias("day_sold"), F.max("returned").alias("day_returned"), F.min("stock").alias("day_least"), F.count(F.lit(1)).alias("lines")
    )
    zero = F.lit(0).cast(UNITS)
    days = days.withColumns(
        {
            "sold_before": F.coalesce(F.sum("day_sold").over(before), zero).cast(UNITS),
            "returned_before": F.coalesce(F.sum("day_returned").over(before), zero).cast(UNITS),
        }
    )
    days = days.withColumn("day_least", (F.col("day_least") + F.col("sold_before") - F.col("returned_before")).cast(UNITS))
    taken = F.sum("day_returned").over(whole) + F.least(zero, F.min("day_least").over(whole))
    days = days.withColumns(
        {
            "least_before": F.min("day_least").over(before),
            "taken": taken.cast(UNITS),
            "blocks": F.floor(F.sum("lines").over(whole) / BLOCK_LINES) + 1,
        }
    )
    days = days.withColumn("width", F.greatest(F.lit(1), F.ceil(F.col("taken") / F.col("blocks"))).cast("decimal(28,0)"))
    carried = days.select(*day, "sold_before", "returned_before", "least_before", "taken", "width")
    placed = local.join(carried, day)
    net = F.col("sold_before") - F.col("returned_before")
    # How far returns lag behind the units returned so far, as some found nothing in stock.
    lag, lag_earlier = (F.least(zero, F.col("least_before"), F.col(c) + net) for c in ("least", "least_earlier"))
    end = F.when(F.col("is_return"), F.col("returned_before") + F.col("returned") + lag).otherwise(F.col("sold_before") + F.col("sold"))
    begin = F.when(
        F.col("is_return"), F.col("returned_before") + F.col("returned") - F.col("units") + lag_earlier
    ).otherwise(F.col("sold_before") + F.col("sold") - F.col("units"))
    return placed.select(*item, "is_return", "line", "price", "units", begin.cast(UNITS).alias("low"), end.cast(UNITS).alias("high"), "taken", "width")


def returns_allocated_to_sales(
    lines: DataFrame, headers: DataFrame, return_type: str | None, sale_type: str | None
) -> DataFrame:
    """One row per return line and sale line that it takes units from, and one for units without a sale.

    Returns are served in the order of their time, then of their upper-cased line id. Each takes
    what is left of the same account's sales of the same product up to its own time, oldest
    first. No sold unit is returned twice, and the units of a return line add up to its quantity.
    Lines without a header or a quantity above 0 are left out; returns without an account, product or
    time have no sale. ``refund_difference`` is what was refunded for the units beyond the price paid.
    """
    rows = typed_lines(lines, headers, return_type, sale_type).where("Cantidad > 0")
    rows = rows.select(
        "account", "CodProducto", F.to_date("time").alias("day"), "time", "is_return",
        F.col("CodDocumentoDetalle").alias("line"), F.col("PrecioBrutoUnidad").alias("price"), F.col("Cantidad").alias("units"),
    )
    matchable = F.col("account").isNotNull() & F.col("CodProducto").isNotNull() & F.col("time").isNotNull()
    placed = _placed(rows.where(matchable))

    item, none = ["account", "CodProducto"], F.lit(None)
    pieces = placed.where("high > low AND low < taken").withColumn(
        "block", F.explode(F.expr("sequence(low div width, least(high, taken) div width)"))
    )
    start, edge = (((F.col("block") + i) * F.col("width")).cast(UNITS) for i in (0, 1))
    pieces = pieces.withColumns(
        {"from": F.greatest("low", start).cast(UNITS), "to": F.least("high", edge).cast(UNITS)}
    ).where("to > from")
    # Within a block the stretches of sales lie end to end, and so do those of returns. Between two
    # neighbouring ends lies one sale and one return: those that end next.
    ends = Window.partitionBy(*item, "block").orderBy(F.desc("to"), "is_return")
    side = F.struct("line", "price", "low")
    until = ends.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shared = pieces.select(
        *item,
        F.last(F.when(F.col("is_return"), side), True).over(until).alias("back"),
        F.last(F.when(~F.col("is_return"), side), True).over(until).alias("sale"),
        (F.col("to") - F.coalesce(F.lead("to").over(ends), "from")).alias("units"),
    ).where("units > 0 AND back IS NOT NULL AND sale IS NOT NULL")
    # A stretch that a block's edge cuts is put together again.
    shared = shared.groupBy(*item, "back", "sale").agg(F.sum("units").cast("decimal(18,4)").alias("units"))
    settled = shared.select(
        F.col("back.line").alias("return_line"),
        F.col("sale.line").alias("sale_line"),
        "units",
        (F.col("units") * (F.col("back.price") - F.col("sale.price"))).cast("decimal(38,8)").alias("refund_difference"),
    )
    open_ = placed.where("is_return").select("line", (F.col("units") - F.col("high") + F.col("low")).alias("units")).where("units > 0")
    open_ = open_.union(rows.where(F.col("is_return") & ~matchable).select("line", "units"))
    return settled.union(
        open_.select("line", none.cast("string"), F.col("units").cast("decimal(18,4)"), none.cast("decimal(38,8)"))
    )

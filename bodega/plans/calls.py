"""Phone-call reports: answered against unanswered calls by year, month, weekday and hour.

A call takes its calendar row from the date dimension by date key; calls whose key
the calendar lacks are not counted (they are listed by ``calls_unmatched_dates``).
Statuses compare exactly, so variant spellings count in neither series. The
calendar has one row per day, so Spark broadcasts it by its measured size and the
calls are never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bodega.operators.aggregates import align_series
from bodega.operators.ordering import series_position

ANSWERED = "Contestada"
UNANSWERED = "No contestada"
ABANDONED = "Abandonada"
STATUS = "AtencionTelefonicaEstado"


def calls_with_dates(calls: DataFrame, dates: DataFrame) -> DataFrame:
    """Calls with the calendar columns of their date key; unmatched calls are left out."""
    d = dates.select("FechaClave", "Anio", "Mes", "DiaSemana")
    return calls.join(d, calls["AtencionTelefonicaFechaClave"] == d["FechaClave"], "inner")


def _is(status: str):
    return F.col(STATUS) == F.lit(status)


def calls_by_year(calls: DataFrame, dates: DataFrame) -> DataFrame:
    """Answered and unanswered calls per year, side by side, positioned in year order.

    The per-year series has one row per calendar year, so numbering positions over
    it is a bounded, single-partition step.
    """
    series = align_series(
        calls_with_dates(calls, dates), "Anio", STATUS, {ANSWERED: "answered", UNANSWERED: "unanswered"}
    )
    positioned = series_position(series, [F.asc("Anio")])
    return positioned.select(
        "position",
        F.col("Anio").cast("int").alias("year"),
        F.col("answered").cast("bigint"),
        F.col("unanswered").cast("bigint"),
    )


def calls_by_month(calls: DataFrame, dates: DataFrame) -> DataFrame:
    """Answered, unanswered, other and total calls per calendar month."""
    j = calls_with_dates(calls, dates)
    return (
        j.groupBy(F.col("Anio").alias("year"), F.col("Mes").alias("month"))
        .agg(
            F.count(F.when(_is(ANSWERED), 1)).alias("answered"),
            F.count(F.when(_is(UNANSWERED), 1)).alias("unanswered"),
            F.count(F.lit(1)).alias("total"),
        )
        .select(
            "year",
            "month",
            "answered",
            "unanswered",
            (F.col("total") - F.col("answered") - F.col("unanswered")).alias("other"),
            "total",
        )
    )


def calls_answer_rate_by_year(calls: DataFrame, dates: DataFrame) -> DataFrame:
    """Share of answered calls per year among answered and unanswered ones."""
    j = calls_with_dates(calls, dates).where(_is(ANSWERED) | _is(UNANSWERED))
    g = j.groupBy(F.col("Anio").alias("year")).agg(
        F.count(F.when(_is(ANSWERED), 1)).alias("answered"),
        F.count(F.when(_is(UNANSWERED), 1)).alias("unanswered"),
    )
    return g.withColumn(
        "answer_rate", F.col("answered").cast("double") / (F.col("answered") + F.col("unanswered")).cast("double")
    )


def calls_all_statuses_by_year(calls: DataFrame, dates: DataFrame) -> DataFrame:
    """Calls per year and status exactly as recorded; a null status is its own group."""
    return (
        calls_with_dates(calls, dates)
        .groupBy(F.col("Anio").alias("year"), F.col(STATUS))
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def calls_unmatched_dates(calls: DataFrame, dates: DataFrame) -> DataFrame:
    """Date keys on calls that the calendar lacks, with the number of calls carrying each."""
    d = dates.select("FechaClave")
    missing = calls.join(d, calls["AtencionTelefonicaFechaClave"] == d["FechaClave"], "left_anti")
    return missing.groupBy("AtencionTelefonicaFechaClave").agg(F.count(F.lit(1)).alias("calls"))


def calls_by_weekday_and_hour(calls: DataFrame, dates: DataFrame) -> DataFrame:
    """Calls and answered calls per day of week (1 = Monday) and hour of day."""
    j = calls_with_dates(calls, dates)
    hour = F.floor(F.col("AtencionTelefonicaHoraClave") / 10000).cast("int").alias("hour")
    return j.groupBy(F.col("DiaSemana"), hour).agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(_is(ANSWERED), 1)).alias("answered")
    )


def calls_duration_by_month(calls: DataFrame, dates: DataFrame) -> DataFrame:
    """Answered calls per month with how many were timed and their mean and longest duration."""
    dur = F.col("AtencionTelefonicaDuracionSegundos")
    j = calls_with_dates(calls, dates).where(_is(ANSWERED))
    return j.groupBy(F.col("Anio").alias("year"), F.col("Mes").alias("month")).agg(
        F.count(F.lit(1)).alias("answered"),
        F.count(dur).alias("timed"),
        F.avg(dur.cast("double")).alias("mean_seconds"),
        F.max(dur).alias("max_seconds"),
    )


def calls_abandon_rate_by_month(calls: DataFrame, dates: DataFrame) -> DataFrame:
    """Calls per calendar month with how many were abandoned (status exactly
    ``Abandonada``) and their share of all the month's calls."""
    j = calls_with_dates(calls, dates)
    g = j.groupBy(F.col("Anio").alias("year"), F.col("Mes").alias("month")).agg(
        F.count(F.lit(1)).alias("calls"), F.count(F.when(_is(ABANDONED), 1)).alias("abandoned")
    )
    return g.withColumn("abandon_rate", F.col("abandoned").cast("double") / F.col("calls").cast("double"))


def calls_peak_by_day(calls: DataFrame, dates: DataFrame) -> DataFrame:
    """The most answered calls at the same second of each date, and the first second with so many.

    Calls are first summed up by the second at which they begin or end, so a date never
    has more than 86,400 rows to run through. A call past midnight counts on both dates.
    """
    clock, day = F.col("AtencionTelefonicaHoraClave"), 86_400
    hour, minute, second = F.floor(clock / 10_000), F.floor(clock / 100) % 100, clock % 100
    real = clock.between(0, 235_959) & (minute < 60) & (second < 60)
    answered = calls.where(_is(ANSWERED) & real & (F.col("AtencionTelefonicaDuracionSegundos") > 0))
    known = dates.select("FechaClave", F.unix_date("Fecha").cast("long").alias("_day"))
    begin = F.col("_day") * day + hour * 3600 + minute * 60 + second
    spans = answered.join(known, F.col("AtencionTelefonicaFechaClave") == F.col("FechaClave")).select(
        begin.alias("_begin"), (begin + F.col("AtencionTelefonicaDuracionSegundos")).alias("_end")
    )
    daily = spans.select(
        "_begin", "_end", F.explode(F.sequence(F.floor(F.col("_begin") / day), F.floor((F.col("_end") - 1) / day))).alias("_day")
    )
    first = F.greatest(F.col("_begin") - F.col("_day") * day, F.lit(0))
    after = F.least(F.col("_end") - F.col("_day") * day, F.lit(day))
    changes = F.array(
        F.struct(first.alias("at"), F.lit(1).alias("change")), F.struct(after.alias("at"), F.lit(-1).alias("change"))
    )
    steps = daily.select("_day", F.inline(changes)).groupBy("_day", "at").agg(F.sum("change").alias("change"))
    running = F.sum("change").over(Window.partitionBy("_day").orderBy("at"))
    peak = steps.select("_day", F.struct(running.alias("calls"), (-F.col("at")).alias("before")).alias("p"))
    peak = peak.groupBy("_day").agg(F.max("p").alias("p")).join(known, "_day")
    at = -F.col("p.before")
    time = F.floor(at / 3600) * 10_000 + F.floor(at / 60) % 60 * 100 + at % 60
    return peak.select("FechaClave", F.col("p.calls").alias("peak_calls"), time.cast("int").alias("peak_time"))


def calls_status_spellings(calls: DataFrame) -> DataFrame:
    """Every status as recorded with its call count, its normalised form, and whether the
    answered and unanswered series count it (they match the exact spellings only)."""
    from bodega.functions.text import strip_unicode_whitespace

    g = calls.groupBy(STATUS).agg(F.count(F.lit(1)).alias("calls"))
    return g.select(
        STATUS,
        "calls",
        F.lower(strip_unicode_whitespace(STATUS)).alias("normalized"),
        F.coalesce(F.col(STATUS).isin(ANSWERED, UNANSWERED), F.lit(False)).alias("counted"),
    )


# DuckDB statements over the raw tables that state what each report returns.
CALLS_WITH_DATES_SQL = """
SELECT c.*, d.Anio, d.Mes, d.DiaSemana
FROM fact_atencion_telefonica c JOIN dim_fecha d ON c.AtencionTelefonicaFechaClave = d.FechaClave
"""

CALLS_BY_YEAR_SQL = f"""
WITH s AS (
  SELECT Anio AS year,
         count(*) FILTER (WHERE AtencionTelefonicaEstado = 'Contestada') AS answered,
         count(*) FILTER (WHERE AtencionTelefonicaEstado = 'No contestada') AS unanswered
  FROM ({CALLS_WITH_DATES_SQL}) j
  WHERE AtencionTelefonicaEstado IN ('Contestada', 'No contestada')
  GROUP BY Anio
)
SELECT CAST(row_number() OVER (ORDER BY year) - 1 AS INTEGER) AS position, year, answered, unanswered FROM s
"""

CALLS_BY_MONTH_SQL = f"""
SELECT Anio AS year, Mes AS month,
       count(*) FILTER (WHERE AtencionTelefonicaEstado = 'Contestada') AS answered,
       count(*) FILTER (WHERE AtencionTelefonicaEstado = 'No contestada') AS unanswered,
       count(*) FILTER (WHERE AtencionTelefonicaEstado IS NULL
                         OR AtencionTelefonicaEstado NOT IN ('Contestada', 'No contestada')) AS other,
       count(*) AS total
FROM ({CALLS_WITH_DATES_SQL}) j GROUP BY Anio, Mes
"""

CALLS_ANSWER_RATE_BY_YEAR_SQL = f"""
SELECT year, answered, unanswered, CAST(answered AS DOUBLE) / (answered + unanswered) AS answer_rate
FROM (
  SELECT Anio AS year,
         count(*) FILTER (WHERE AtencionTelefonicaEstado = 'Contestada') AS answered,
         count(*) FILTER (WHERE AtencionTelefonicaEstado = 'No contestada') AS unanswered
  FROM ({CALLS_WITH_DATES_SQL}) j GROUP BY Anio
) s WHERE answered + unanswered > 0
"""

CALLS_ALL_STATUSES_BY_YEAR_SQL = f"""
SELECT Anio AS year, AtencionTelefonicaEstado, count(*) AS calls
FROM ({CALLS_WITH_DATES_SQL}) j GROUP BY Anio, AtencionTelefonicaEstado
"""

CALLS_UNMATCHED_DATES_SQL = """
SELECT AtencionTelefonicaFechaClave, count(*) AS calls
FROM fact_atencion_telefonica c
WHERE NOT EXISTS (SELECT 1 FROM dim_fecha d WHERE d.FechaClave = c.AtencionTelefonicaFechaClave)
GROUP BY AtencionTelefonicaFechaClave
"""

CALLS_BY_WEEKDAY_AND_HOUR_SQL = f"""
SELECT DiaSemana, CAST(floor(AtencionTelefonicaHoraClave / 10000) AS INTEGER) AS hour, count(*) AS calls,
       count(*) FILTER (WHERE AtencionTelefonicaEstado = 'Contestada') AS answered
FROM ({CALLS_WITH_DATES_SQL}) j GROUP BY 1, 2
"""

CALLS_DURATION_BY_MONTH_SQL = f"""
SELECT Anio AS year, Mes AS month, count(*) AS answered,
       count(AtencionTelefonicaDuracionSegundos) AS timed,
       avg(CAST(AtencionTelefonicaDuracionSegundos AS DOUBLE)) AS mean_seconds,
       max(AtencionTelefonicaDuracionSegundos) AS max_seconds
FROM ({CALLS_WITH_DATES_SQL}) j WHERE AtencionTelefonicaEstado = 'Contestada' GROUP BY Anio, Mes
"""

def _calls_spellings_sql() -> str:
    from bodega.plans.returns import _WHITESPACE_SQL

    return f"""
SELECT AtencionTelefonicaEstado, count(*) AS calls,
       lower(trim(AtencionTelefonicaEstado, {_WHITESPACE_SQL})) AS normalized,
       coalesce(AtencionTelefonicaEstado IN ('Contestada', 'No contestada'), false) AS counted
FROM fact_atencion_telefonica GROUP BY AtencionTelefonicaEstado
"""


CALLS_STATUS_SPELLINGS_SQL = _calls_spellings_sql()

CALLS_ABANDON_RATE_BY_MONTH_SQL = f"""
SELECT Anio AS year, Mes AS month, count(*) AS calls,
       count(*) FILTER (WHERE AtencionTelefonicaEstado = 'Abandonada') AS abandoned,
       CAST(count(*) FILTER (WHERE AtencionTelefonicaEstado = 'Abandonada') AS DOUBLE) / count(*) AS abandon_rate
FROM ({CALLS_WITH_DATES_SQL}) j GROUP BY Anio, Mes
"""

CALLS_PEAK_BY_DAY_SQL = """
WITH spans AS (
  SELECT begin, begin + seconds AS after FROM (
    SELECT CAST(epoch(f.Fecha) AS BIGINT) + h // 10000 * 3600 + h // 100 % 100 * 60 + h % 100 AS begin, seconds
    FROM (SELECT AtencionTelefonicaFechaClave AS k, AtencionTelefonicaHoraClave AS h,
                 AtencionTelefonicaDuracionSegundos AS seconds
          FROM fact_atencion_telefonica WHERE AtencionTelefonicaEstado = 'Contestada') c
    JOIN dim_fecha f ON f.FechaClave = c.k
    WHERE seconds > 0 AND h BETWEEN 0 AND 235959 AND h // 100 % 100 < 60 AND h % 100 < 60)),
moments AS (
  SELECT DISTINCT f.FechaClave, CAST(epoch(f.Fecha) AS BIGINT) AS midnight,
         greatest(s.begin, CAST(epoch(f.Fecha) AS BIGINT)) AS moment
  FROM spans s JOIN dim_fecha f ON s.begin < epoch(f.Fecha) + 86400 AND s.after > epoch(f.Fecha)),
busy AS (
  SELECT FechaClave, moment - midnight AS t, count(*) AS n
  FROM moments JOIN spans ON begin <= moment AND moment < after GROUP BY ALL)
SELECT FechaClave, n AS peak_calls, CAST(t // 3600 * 10000 + t // 60 % 60 * 100 + t % 60 AS INTEGER) AS peak_time
FROM busy QUALIFY row_number() OVER (PARTITION BY FechaClave ORDER BY n DESC, t) = 1
"""

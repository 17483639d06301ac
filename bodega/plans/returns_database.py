"""The returns extract run inside the operational database, read back in parallel.

``returns_extract_statement`` writes the extract as one SQL statement in portable
SQL (joins, ``CASE``, ``UPPER``, ``CAST``, timestamp literals), with the run's
parameters resolved and written as literals; GUID parameters are checked to be
GUIDs first, so nothing but a GUID reaches the statement text. The statement
returns the same 27 columns as ``bodega.plans.returns.returns_extract``.

``returns_extract_from_database`` sends it through Spark's JDBC reader, split into
parallel range queries on ``FechaDocumento`` over the run's window, so each task
fetches one slice of the window's dates.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession

from bodega.plans.params import ReturnsParams
from bodega.sources.jdbc import Database, date_ranges, scan_sql_ranges

_GUID = re.compile(r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$")

# Decoded labels, in the order of their codes (see bodega.functions.codes).
_STATUS_SQL = (
    "CASE h.Estado WHEN 1 THEN 'Borrador' WHEN 2 THEN 'En Espera' WHEN 3 THEN 'Finalizado' "
    "WHEN 4 THEN 'Cancelado' WHEN 5 THEN 'Anulado' ELSE 'No procesado' END"
)
_PAYMENT_SQL = "CASE h.FormaPago WHEN 1 THEN 'Contado' WHEN 2 THEN 'Credito' ELSE 'Sin forma pago' END"


def _guid(value: str | None, what: str) -> str:
    if value is None or not _GUID.match(value):
        raise ValueError(f"{what} must be a GUID, not {value!r}")
    return value.upper()


def _total(a: str, b: str) -> str:
    return f"CAST(CAST({a} AS DECIMAL(38,4)) * {b} AS DECIMAL(38,8))"


def returns_extract_statement(params: ReturnsParams) -> str:
    """The extract for resolved ``params`` as one SQL statement over the five operational tables."""
    if params.as_of is None:
        raise ValueError("as_of is not resolved")
    first_day, last_day = params.window_dates()
    doc_type = _guid(params.document_type, "document_type")
    warehouse = _guid(params.primary_warehouse, "primary_warehouse")
    lo = dt.datetime.combine(first_day, dt.time(0, 0, 0)).strftime("%Y-%m-%d %H:%M:%S")
    hi = dt.datetime.combine(last_day, dt.time(23, 59, 59)).strftime("%Y-%m-%d %H:%M:%S")
    q, g, v = "l.Cantidad", "l.PrecioBrutoUnidad", "l.IvaUnidad"
    return f"""SELECT
  CAST(CASE WHEN UPPER(h.CodAlmacen) = '{warehouse}' THEN 1 ELSE 2 END AS INTEGER) AS EmpresaClave,
  a.NumeroIdentificacion AS IdentificacionCuenta,
  co.NumeroIdentificacion AS IdentificacionEmpleado,
  h.PrefijoNumero AS NumeroDocumento,
  h.FechaDocumento,
  {_STATUS_SQL} AS Estado,
  {_PAYMENT_SQL} AS Tipo,
  l.CodDocumentoDetalle, l.CodDocumento, l.CodProducto, l.Cantidad,
  l.Orden AS NumeroLinea, l.Costo AS ValorCosto,
  l.PrecioListaUnidad AS ValorListaUnidad, l.DescuentoUnidad AS ValorDescuentoUnidad,
  l.PrecioBrutoUnidad AS ValorBrutoUnidad, l.IvaUnidad AS ValorIvaUnidad,
  l.ImpuestoUnidad AS ValorImpuestoUnidad, l.RetencionUnidad AS ValorRetencionUnidad,
  CAST({g} + {v} AS DECIMAL(19,4)) AS ValorNetoUnidad,
  {_total(q, "l.Costo")} AS ValorCostoTotal,
  {_total(q, g)} AS ValorBrutoTotal,
  CAST(CAST({g} AS DECIMAL(38,4)) * {q} + CAST({v} AS DECIMAL(38,4)) * {q} AS DECIMAL(38,8)) AS ValorNetoTotal,
  {_total(q, "l.PrecioListaUnidad")} AS ValorListaTotal,
  {_total(q, "l.DescuentoUnidad")} AS ValorDescuentoTotal,
  {_total(q, v)} AS ValorIvaTotal,
  CASE WHEN t.Tarifa = 0 THEN 'Excento' WHEN t.Tarifa > 0 THEN 'Gravado' ELSE 'Excluido' END AS TipoIva
FROM vista_documento_detalle l
JOIN vista_documento h ON UPPER(l.CodDocumento) = UPPER(h.CodDocumento)
LEFT JOIN documento_detalle_impuesto t ON UPPER(t.CodDocumentoDetalle) = UPPER(l.CodDocumentoDetalle)
LEFT JOIN cuenta a ON UPPER(h.CodCuenta) = UPPER(a.CodCuenta)
LEFT JOIN contacto co ON UPPER(h.CodResponsable) = UPPER(co.CodContacto)
WHERE UPPER(h.CodDocumentoTipo) = '{doc_type}'
  AND h.FechaDocumento BETWEEN TIMESTAMP '{lo}' AND TIMESTAMP '{hi}'"""


def returns_extract_from_database(
    spark: SparkSession, db: Database, params: ReturnsParams, partitions: int = 8
) -> DataFrame:
    """Run the extract in the database ``db`` and read its result in ``partitions`` parallel date ranges."""
    first_day, last_day = params.window_dates()
    ranges = date_ranges("FechaDocumento", first_day, last_day, partitions)
    return scan_sql_ranges(spark, db, returns_extract_statement(params), ranges)

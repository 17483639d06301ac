"""The returns fact: extract, key lookups and shaping.

``returns_extract`` joins document lines to their header, tax rows, account and
staff contact, keeps one document type in a trailing window of months, decodes the
codes and computes exact amounts (27 columns, one row per line and tax row).
``returns_fact`` adds date and time keys and looks up the employee, customer and
product surrogate keys, then names the 25 warehouse columns.

Plan shape: the header filter (type and date range) reaches the Parquet scan; the
filtered headers are a small fraction of all headers, so AQE usually broadcasts
them into the line scan. Lines, taxes, accounts and contacts join on case-folded
GUIDs. The three dimension lookups join on exact, null-safe keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bodega.functions.amounts import line_total, net_line_total, net_unit_value
from bodega.functions.codes import company_key, decode_payment, decode_status, vat_class
from bodega.functions.dates import date_key, time_key
from bodega.functions.text import UNICODE_WHITESPACE, normalize_identifier
from bodega.operators.columns import drop_columns, prefix_columns, project_alias, rename_columns
from bodega.operators.filters import trailing_months_predicate
from bodega.operators.joins import enrich, lookup_key
from bodega.plans.params import ReturnsParams

FACT_PREFIX = "Devolucion"

# Working columns removed from the fact after the lookups (names after the prefix).
FACT_DROPPED = [
    "DevolucionIdentificacionEmpleado",
    "DevolucionIdentificacionCuenta",
    "DevolucionCodDocumentoDetalle",
    "DevolucionCodProducto",
    "DevolucionValorImpuestoUnidad",
    "DevolucionValorRetencionUnidad",
    "DevolucionClienteClaveAlterna",
    "DevolucionEmpleadoClaveAlterna",
    "DevolucionProductoClaveAlterna",
]

# Renames applied after the prefix: the document GUID is the fact's alternate key.
FACT_RENAMED = {
    "DevolucionCodDocumento": "DevolucionClaveAlterna",
    "DevolucionValorCosto": "DevolucionValorCostoUnidad",
}

FACT_COLUMNS = [
    "DevolucionEmpresaClave",
    "DevolucionNumeroDocumento",
    "DevolucionEstado",
    "DevolucionTipo",
    "DevolucionClaveAlterna",
    "DevolucionCantidad",
    "DevolucionNumeroLinea",
    "DevolucionValorCostoUnidad",
    "DevolucionValorListaUnidad",
    "DevolucionValorDescuentoUnidad",
    "DevolucionValorBrutoUnidad",
    "DevolucionValorIvaUnidad",
    "DevolucionValorNetoUnidad",
    "DevolucionValorCostoTotal",
    "DevolucionValorBrutoTotal",
    "DevolucionValorNetoTotal",
    "DevolucionValorListaTotal",
    "DevolucionValorDescuentoTotal",
    "DevolucionValorIvaTotal",
    "DevolucionTipoIva",
    "DevolucionFechaClave",
    "DevolucionHoraClave",
    "DevolucionEmpleadoClave",
    "DevolucionClienteClave",
    "DevolucionProductoClave",
]


@dataclass(frozen=True)
class OperationalTables:
    """The five operational inputs of the extract."""

    lines: DataFrame
    headers: DataFrame
    taxes: DataFrame
    accounts: DataFrame
    contacts: DataFrame


def _extract_columns(l: DataFrame, h: DataFrame, t: DataFrame, primary_warehouse: str | None) -> dict[str, Column]:
    q = l["Cantidad"]
    return {
        "EmpresaClave": company_key(h["CodAlmacen"], primary_warehouse or ""),
        "IdentificacionCuenta": F.col("_cuenta_id"),
        "IdentificacionEmpleado": F.col("_contacto_id"),
        "NumeroDocumento": h["PrefijoNumero"],
        "FechaDocumento": h["FechaDocumento"],
        "Estado": decode_status(h["Estado"]),
        "Tipo": decode_payment(h["FormaPago"]),
        "CodDocumentoDetalle": l["CodDocumentoDetalle"],
        "CodDocumento": l["CodDocumento"],
        "CodProducto": l["CodProducto"],
        "Cantidad": q,
        "NumeroLinea": l["Orden"],
        "ValorCosto": l["Costo"],
        "ValorListaUnidad": l["PrecioListaUnidad"],
        "ValorDescuentoUnidad": l["DescuentoUnidad"],
        "ValorBrutoUnidad": l["PrecioBrutoUnidad"],
        "ValorIvaUnidad": l["IvaUnidad"],
        "ValorImpuestoUnidad": l["ImpuestoUnidad"],
        "ValorRetencionUnidad": l["RetencionUnidad"],
        "ValorNetoUnidad": net_unit_value(l["PrecioBrutoUnidad"], l["IvaUnidad"]),
        "ValorCostoTotal": line_total(q, l["Costo"]),
        "ValorBrutoTotal": line_total(q, l["PrecioBrutoUnidad"]),
        "ValorNetoTotal": net_line_total(q, l["PrecioBrutoUnidad"], l["IvaUnidad"]),
        "ValorListaTotal": line_total(q, l["PrecioListaUnidad"]),
        "ValorDescuentoTotal": line_total(q, l["DescuentoUnidad"]),
        "ValorIvaTotal": line_total(q, l["IvaUnidad"]),
        "TipoIva": vat_class(t["Tarifa"]),
    }


def window_headers(headers: DataFrame, params: ReturnsParams) -> DataFrame:
    """Headers of the run's document type issued inside its trailing window."""
    if params.document_type is None or params.as_of is None:
        return headers.where(F.lit(False))
    return headers.where(
        (F.upper("CodDocumentoTipo") == F.lit(params.document_type.upper()))
        & trailing_months_predicate("FechaDocumento", params.as_of, params.months)
    )


def returns_extract(src: OperationalTables, params: ReturnsParams) -> DataFrame:
    """Return-document lines of the window with header, tax rows, identifiers and amounts.

    One row per kept line and tax row: a line with two tax rows appears twice with
    its full amounts, and a line with none appears once with a null rate. Account
    and staff ID numbers are null when the header points to no account or contact.
    ``params`` must be resolved (see ``ReturnsParams.resolved``).
    """
    h = window_headers(src.headers, params).alias("h")
    l = src.lines.alias("l")
    t = src.taxes.alias("t")
    a = src.accounts.select(
        F.col("CodCuenta").alias("_cuenta_cod"), F.col("NumeroIdentificacion").alias("_cuenta_id")
    )
    c = src.contacts.select(
        F.col("CodContacto").alias("_contacto_cod"), F.col("NumeroIdentificacion").alias("_contacto_id")
    )
    # Account and staff contact join the window's headers first, at header grain
    # (several times fewer rows than lines and tax rows); the enriched headers then
    # join the lines (inner: the type and window filters reject lines without one),
    # and the lines their tax rows. All keys are case-folded GUIDs.
    headers = enrich(h, a, h["CodCuenta"], a["_cuenta_cod"], how="left", ignore_case=True)
    headers = enrich(headers, c, h["CodResponsable"], c["_contacto_cod"], how="left", ignore_case=True)
    joined = enrich(l, headers, l["CodDocumento"], h["CodDocumento"], how="inner", ignore_case=True)
    joined = enrich(joined, t, l["CodDocumentoDetalle"], t["CodDocumentoDetalle"], how="left", ignore_case=True)
    return project_alias(joined, _extract_columns(l, h, t, params.primary_warehouse))


@dataclass(frozen=True)
class Dimensions:
    """The three warehouse dimensions the fact looks up."""

    employees: DataFrame
    customers: DataFrame
    products: DataFrame


def with_time_keys(extract: DataFrame) -> DataFrame:
    """Add the date key, time key and customer business key; drop the timestamp."""
    keyed = extract.withColumns(
        {
            "FechaClave": date_key("FechaDocumento"),
            "HoraClave": time_key("FechaDocumento"),
            "ClienteClaveAlterna": normalize_identifier("IdentificacionCuenta"),
        }
    )
    return drop_columns(keyed, ["FechaDocumento"])


def lookup_employee(df: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee key by exact staff ID; a null ID takes the dimension's null-keyed member."""
    return lookup_key(df, employees, "IdentificacionEmpleado", "EmpleadoClaveAlterna", "EmpleadoClave", "null")


def lookup_customer(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer key by the normalised ID number; unmatched rows keep a null key."""
    d = customers.select(F.col("ClienteClaveAlterna").alias("_cli_alt"), F.col("ClienteClave"))
    return df.join(d, df["ClienteClaveAlterna"].eqNullSafe(d["_cli_alt"]), "left").drop("_cli_alt")


def lookup_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Product key by exact product code; lines with unknown products are dropped."""
    return lookup_key(df, products, "CodProducto", "ProductoClaveAlterna", "ProductoClave", "drop")


def shape_fact(df: DataFrame) -> DataFrame:
    """Prefix, drop the working columns, rename, and order the 25 fact columns."""
    shaped = rename_columns(drop_columns(prefix_columns(df, FACT_PREFIX), FACT_DROPPED), FACT_RENAMED)
    return shaped.select(
        *[
            F.col(c).cast("bigint").alias(c)
            if c in ("DevolucionEmpleadoClave", "DevolucionClienteClave", "DevolucionProductoClave")
            else F.col(c)
            for c in FACT_COLUMNS
        ]
    )


def fact_stages(extract: DataFrame, dims: Dimensions) -> dict[str, DataFrame]:
    """The pipeline's stages after the extract: each lookup in order, and the shaped fact."""
    keyed = with_time_keys(extract)
    employee = lookup_employee(keyed, dims.employees)
    customer = lookup_customer(employee, dims.customers)
    product = lookup_product(customer, dims.products)
    return {"employee": employee, "customer": customer, "product": product}


def returns_fact(extract: DataFrame, dims: Dimensions) -> DataFrame:
    """The 25-column returns fact built from the extract."""
    return shape_fact(fact_stages(extract, dims)["product"])


def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# DuckDB statements that state the extract and the fact over the raw tables, with the
# run parameters resolved from the headers exactly as ``ReturnsParams.resolved`` does.
RETURNS_PARAMS_SQL = """
SELECT
  (SELECT upper(CodDocumentoTipo) FROM vista_documento
    WHERE starts_with(PrefijoNumero, 'DV') AND CodDocumentoTipo IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS document_type,
  (SELECT upper(CodAlmacen) FROM vista_documento WHERE CodAlmacen IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS primary_warehouse,
  CAST(CAST((SELECT max(FechaDocumento) FROM vista_documento) AS DATE) - INTERVAL 6 MONTH AS TIMESTAMP) AS lo,
  CAST(CAST((SELECT max(FechaDocumento) FROM vista_documento) AS DATE) AS TIMESTAMP) + INTERVAL 86399 SECOND AS hi
"""

RETURNS_EXTRACT_SQL = f"""
SELECT
  CAST(CASE WHEN upper(h.CodAlmacen) = b.primary_warehouse THEN 1 ELSE 2 END AS INTEGER) AS EmpresaClave,
  a.NumeroIdentificacion AS IdentificacionCuenta,
  co.NumeroIdentificacion AS IdentificacionEmpleado,
  h.PrefijoNumero AS NumeroDocumento,
  h.FechaDocumento,
  CASE h.Estado WHEN 1 THEN 'Borrador' WHEN 2 THEN 'En Espera' WHEN 3 THEN 'Finalizado'
                WHEN 4 THEN 'Cancelado' WHEN 5 THEN 'Anulado' ELSE 'No procesado' END AS Estado,
  CASE h.FormaPago WHEN 1 THEN 'Contado' WHEN 2 THEN 'Credito' ELSE 'Sin forma pago' END AS Tipo,
  l.CodDocumentoDetalle, l.CodDocumento, l.CodProducto, l.Cantidad,
  l.Orden AS NumeroLinea, l.Costo AS ValorCosto,
  l.PrecioListaUnidad AS ValorListaUnidad, l.DescuentoUnidad AS ValorDescuentoUnidad,
  l.PrecioBrutoUnidad AS ValorBrutoUnidad, l.IvaUnidad AS ValorIvaUnidad,
  l.ImpuestoUnidad AS ValorImpuestoUnidad, l.RetencionUnidad AS ValorRetencionUnidad,
  CAST(l.PrecioBrutoUnidad + l.IvaUnidad AS DECIMAL(19,4)) AS ValorNetoUnidad,
  CAST(CAST(l.Cantidad AS DECIMAL(38,4)) * l.Costo AS DECIMAL(38,8)) AS ValorCostoTotal,
  CAST(CAST(l.Cantidad AS DECIMAL(38,4)) * l.PrecioBrutoUnidad AS DECIMAL(38,8)) AS ValorBrutoTotal,
  CAST(CAST(l.PrecioBrutoUnidad AS DECIMAL(38,4)) * l.Cantidad
       + CAST(l.IvaUnidad AS DECIMAL(38,4)) * l.Cantidad AS DECIMAL(38,8)) AS ValorNetoTotal,
  CAST(CAST(l.Cantidad AS DECIMAL(38,4)) * l.PrecioListaUnidad AS DECIMAL(38,8)) AS ValorListaTotal,
  CAST(CAST(l.Cantidad AS DECIMAL(38,4)) * l.DescuentoUnidad AS DECIMAL(38,8)) AS ValorDescuentoTotal,
  CAST(CAST(l.Cantidad AS DECIMAL(38,4)) * l.IvaUnidad AS DECIMAL(38,8)) AS ValorIvaTotal,
  CASE WHEN t.Tarifa = 0 THEN 'Excento' WHEN t.Tarifa > 0 THEN 'Gravado' ELSE 'Excluido' END AS TipoIva
FROM vista_documento_detalle l
JOIN vista_documento h ON upper(l.CodDocumento) = upper(h.CodDocumento)
CROSS JOIN ({RETURNS_PARAMS_SQL}) b
LEFT JOIN documento_detalle_impuesto t ON upper(t.CodDocumentoDetalle) = upper(l.CodDocumentoDetalle)
LEFT JOIN cuenta a ON upper(h.CodCuenta) = upper(a.CodCuenta)
LEFT JOIN contacto co ON upper(h.CodResponsable) = upper(co.CodContacto)
WHERE upper(h.CodDocumentoTipo) = b.document_type AND h.FechaDocumento BETWEEN b.lo AND b.hi
"""

_WHITESPACE_SQL = _sql_literal(UNICODE_WHITESPACE)

RETURNS_FACT_SQL = f"""
WITH k AS (
  SELECT e.*,
         CAST(year(FechaDocumento) * 10000 + month(FechaDocumento) * 100 + day(FechaDocumento) AS INTEGER) AS FechaClave,
         CAST(hour(FechaDocumento) * 10000 + minute(FechaDocumento) * 100 + second(FechaDocumento) AS INTEGER) AS HoraClave,
         trim(split_part(IdentificacionCuenta, '-', 1), {_WHITESPACE_SQL}) AS ClienteClaveAlterna
  FROM ({RETURNS_EXTRACT_SQL}) e
)
SELECT EmpresaClave AS DevolucionEmpresaClave, NumeroDocumento AS DevolucionNumeroDocumento,
       Estado AS DevolucionEstado, Tipo AS DevolucionTipo, CodDocumento AS DevolucionClaveAlterna,
       Cantidad AS DevolucionCantidad, NumeroLinea AS DevolucionNumeroLinea,
       ValorCosto AS DevolucionValorCostoUnidad, ValorListaUnidad AS DevolucionValorListaUnidad,
       ValorDescuentoUnidad AS DevolucionValorDescuentoUnidad, ValorBrutoUnidad AS DevolucionValorBrutoUnidad,
       ValorIvaUnidad AS DevolucionValorIvaUnidad, ValorNetoUnidad AS DevolucionValorNetoUnidad,
       ValorCostoTotal AS DevolucionValorCostoTotal, ValorBrutoTotal AS DevolucionValorBrutoTotal,
       ValorNetoTotal AS DevolucionValorNetoTotal, ValorListaTotal AS DevolucionValorListaTotal,
       ValorDescuentoTotal AS DevolucionValorDescuentoTotal, ValorIvaTotal AS DevolucionValorIvaTotal,
       TipoIva AS DevolucionTipoIva, FechaClave AS DevolucionFechaClave, HoraClave AS DevolucionHoraClave,
       CAST(de.EmpleadoClave AS BIGINT) AS DevolucionEmpleadoClave,
       CAST(dc.ClienteClave AS BIGINT) AS DevolucionClienteClave,
       CAST(dp.ProductoClave AS BIGINT) AS DevolucionProductoClave
FROM k
LEFT JOIN dim_empleado de ON k.IdentificacionEmpleado IS NOT DISTINCT FROM de.EmpleadoClaveAlterna
LEFT JOIN dim_cliente dc ON k.ClienteClaveAlterna IS NOT DISTINCT FROM dc.ClienteClaveAlterna
JOIN dim_producto dp ON k.CodProducto = dp.ProductoClaveAlterna
"""

_FACT_TEXT = ["DevolucionNumeroDocumento", "DevolucionEstado", "DevolucionTipo", "DevolucionClaveAlterna", "DevolucionTipoIva"]

RETURNS_FACT_FILL_MISSING_SQL = (
    "SELECT "
    + ", ".join(f"coalesce({c}, ' ') AS {c}" if c in _FACT_TEXT else c for c in FACT_COLUMNS)
    + f" FROM ({RETURNS_FACT_SQL}) f"
)

RETURNS_FACT_DROP_INCOMPLETE_SQL = (
    f"SELECT * FROM ({RETURNS_FACT_SQL}) f WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in FACT_COLUMNS)
)

"""Data-quality audits: what the returns fact loses, orphans and duplicated keys.

Each audit is an anti-join or a grouped count. Anti-joins compare the same keys
as the load does (case-folded GUIDs for operational links, exact text for the
warehouse business keys), so an audit lists exactly the rows the load would miss.
Lookups against a table are pre-aggregated to one row per key before joining, so
a key repeated on the other side never multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.functions.text import normalize_identifier


def unmatched_product_lines(extract: DataFrame, products: DataFrame) -> DataFrame:
    """Product codes on extract rows with no product in the dimension; the rows the fact drops."""
    p = products.select(F.col("ProductoClaveAlterna").alias("_alt"))
    missing = extract.join(p, extract["CodProducto"] == p["_alt"], "left_anti")
    return missing.groupBy("CodProducto").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(F.upper("CodDocumentoDetalle")).alias("lines")
    )


def unmatched_customer_ids(extract: DataFrame, customers: DataFrame) -> DataFrame:
    """Normalised customer IDs on extract rows that find no customer; a null ID is one row."""
    norm = extract.withColumn("normalized_id", normalize_identifier("IdentificacionCuenta"))
    c = customers.select(F.col("ClienteClaveAlterna").alias("_alt"))
    missing = norm.join(c, norm["normalized_id"].eqNullSafe(c["_alt"]), "left_anti")
    return missing.groupBy("normalized_id").agg(
        (
            F.countDistinct("IdentificacionCuenta")
            + F.max(F.when(F.col("IdentificacionCuenta").isNull(), 1).otherwise(0))
        ).cast("bigint").alias("raw_values"),
        F.count(F.lit(1)).alias("rows"),
    )


def unmatched_employee_ids(extract: DataFrame, employees: DataFrame) -> DataFrame:
    """Non-null staff IDs on extract rows with no exactly equal employee business key."""
    e = employees.select(F.col("EmpleadoClaveAlterna").alias("_alt"))
    ids = extract.where(F.col("IdentificacionEmpleado").isNotNull())
    missing = ids.join(e, ids["IdentificacionEmpleado"] == e["_alt"], "left_anti")
    return missing.groupBy("IdentificacionEmpleado").agg(F.count(F.lit(1)).alias("rows"))


def orphan_document_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Document lines whose header does not exist (GUIDs compared ignoring case)."""
    h = headers.select(F.upper("CodDocumento").alias("_doc"))
    return lines.join(h, F.upper(lines["CodDocumento"]) == h["_doc"], "left_anti").select(
        "CodDocumentoDetalle", "CodDocumento", "CodProducto"
    )


def orphan_tax_rows(taxes: DataFrame, lines: DataFrame) -> DataFrame:
    """Tax rows pointing to no line, counted per stored line GUID and rate."""
    l = lines.select(F.upper("CodDocumentoDetalle").alias("_line"))
    missing = taxes.join(l, F.upper(taxes["CodDocumentoDetalle"]) == l["_line"], "left_anti")
    return missing.groupBy("CodDocumentoDetalle", "Tarifa").agg(F.count(F.lit(1)).alias("rows"))


def tax_fanout_lines(lines: DataFrame, taxes: DataFrame) -> DataFrame:
    """Lines with two or more tax rows, with their row and distinct-rate counts."""
    per_line = (
        taxes.groupBy(F.upper("CodDocumentoDetalle").alias("_line"))
        .agg(F.count(F.lit(1)).alias("tax_rows"), F.countDistinct("Tarifa").alias("distinct_rates"))
        .where(F.col("tax_rows") >= 2)
    )
    return lines.join(per_line, F.upper(lines["CodDocumentoDetalle"]) == per_line["_line"], "inner").select(
        "CodDocumentoDetalle", "tax_rows", "distinct_rates"
    )


def duplicate_customer_business_keys(customers: DataFrame) -> DataFrame:
    """Customer business keys held by two or more surrogate keys."""
    return (
        customers.groupBy("ClienteClaveAlterna")
        .agg(
            F.count(F.lit(1)).alias("keys"),
            F.min("ClienteClave").alias("min_key"),
            F.max("ClienteClave").alias("max_key"),
        )
        .where(F.col("keys") >= 2)
    )


def customer_identifier_normalized(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Every account with its normalised ID and the number of customers holding that key."""
    per_key = customers.groupBy(F.col("ClienteClaveAlterna").alias("_alt")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    norm = accounts.withColumn("normalized_id", normalize_identifier("NumeroIdentificacion"))
    return norm.join(per_key, norm["normalized_id"] == per_key["_alt"], "left").select(
        "CodCuenta",
        "NumeroIdentificacion",
        "normalized_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("customer_keys"),
    )


def _over_extract(select: str) -> str:
    from bodega.plans.returns import RETURNS_EXTRACT_SQL

    return f"WITH e AS ({RETURNS_EXTRACT_SQL})\n{select}"


def _ws() -> str:
    from bodega.plans.returns import _WHITESPACE_SQL

    return _WHITESPACE_SQL


# DuckDB statements over the raw tables that state each audit.
UNMATCHED_PRODUCT_LINES_SQL = _over_extract("""
SELECT CodProducto, count(*) AS rows, count(DISTINCT upper(CodDocumentoDetalle)) AS lines
FROM e WHERE NOT EXISTS (SELECT 1 FROM dim_producto p WHERE p.ProductoClaveAlterna = e.CodProducto)
GROUP BY CodProducto
""")

UNMATCHED_CUSTOMER_IDS_SQL = _over_extract(f"""
, n AS (SELECT *, trim(split_part(IdentificacionCuenta, '-', 1), {_ws()}) AS normalized_id FROM e)
SELECT normalized_id,
       count(DISTINCT IdentificacionCuenta) + max(CASE WHEN IdentificacionCuenta IS NULL THEN 1 ELSE 0 END) AS raw_values,
       count(*) AS rows
FROM n WHERE NOT EXISTS (SELECT 1 FROM dim_cliente c WHERE c.ClienteClaveAlterna IS NOT DISTINCT FROM n.normalized_id)
GROUP BY normalized_id
""")

UNMATCHED_EMPLOYEE_IDS_SQL = _over_extract("""
SELECT IdentificacionEmpleado, count(*) AS rows
FROM e WHERE IdentificacionEmpleado IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_empleado d WHERE d.EmpleadoClaveAlterna = e.IdentificacionEmpleado)
GROUP BY IdentificacionEmpleado
""")

ORPHAN_DOCUMENT_LINES_SQL = """
SELECT CodDocumentoDetalle, CodDocumento, CodProducto FROM vista_documento_detalle l
WHERE NOT EXISTS (SELECT 1 FROM vista_documento h WHERE upper(h.CodDocumento) = upper(l.CodDocumento))
"""

ORPHAN_TAX_ROWS_SQL = """
SELECT CodDocumentoDetalle, Tarifa, count(*) AS rows FROM documento_detalle_impuesto t
WHERE NOT EXISTS (SELECT 1 FROM vista_documento_detalle l WHERE upper(l.CodDocumentoDetalle) = upper(t.CodDocumentoDetalle))
GROUP BY CodDocumentoDetalle, Tarifa
"""

TAX_FANOUT_LINES_SQL = """
SELECT l.CodDocumentoDetalle, t.tax_rows, t.distinct_rates
FROM vista_documento_detalle l
JOIN (SELECT upper(CodDocumentoDetalle) AS k, count(*) AS tax_rows, count(DISTINCT Tarifa) AS distinct_rates
      FROM documento_detalle_impuesto GROUP BY 1 HAVING count(*) >= 2) t
  ON upper(l.CodDocumentoDetalle) = t.k
"""

DUPLICATE_CUSTOMER_BUSINESS_KEYS_SQL = """
SELECT ClienteClaveAlterna, count(*) AS keys, min(ClienteClave) AS min_key, max(ClienteClave) AS max_key
FROM dim_cliente GROUP BY ClienteClaveAlterna HAVING count(*) >= 2
"""

CUSTOMER_IDENTIFIER_NORMALIZED_SQL = f"""
WITH n AS (SELECT CodCuenta, NumeroIdentificacion,
                  trim(split_part(NumeroIdentificacion, '-', 1), {_ws()}) AS normalized_id FROM cuenta)
SELECT n.CodCuenta, n.NumeroIdentificacion, n.normalized_id,
       (SELECT count(*) FROM dim_cliente c WHERE c.ClienteClaveAlterna = n.normalized_id) AS customer_keys
FROM n
"""

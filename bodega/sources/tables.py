"""Declared schemas of the operational and warehouse tables, and a reader for them.

Tables are read with their declared schema, so Spark does not open footers to
infer one, an empty folder still yields its columns, and a drifted file fails
loudly instead of changing a type downstream. Column pruning and filter pushdown
reach the Parquet scan from whatever the job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 4)
RATE = DecimalType(9, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    # Operational database: document headers, lines, line taxes, accounts, staff.
    "vista_documento": _schema(
        ("CodDocumento", StringType()),
        ("CodAlmacen", StringType()),
        ("PrefijoNumero", StringType()),
        ("FechaDocumento", TimestampNTZType()),
        ("Estado", IntegerType()),
        ("FormaPago", IntegerType()),
        ("CodCuenta", StringType()),
        ("CodResponsable", StringType()),
        ("CodDocumentoTipo", StringType()),
    ),
    "vista_documento_detalle": _schema(
        ("CodDocumentoDetalle", StringType()),
        ("CodDocumento", StringType()),
        ("CodProducto", StringType()),
        ("Cantidad", MONEY),
        ("Orden", IntegerType()),
        ("Costo", MONEY),
        ("PrecioListaUnidad", MONEY),
        ("DescuentoUnidad", MONEY),
        ("PrecioBrutoUnidad", MONEY),
        ("IvaUnidad", MONEY),
        ("ImpuestoUnidad", MONEY),
        ("RetencionUnidad", MONEY),
    ),
    "documento_detalle_impuesto": _schema(("CodDocumentoDetalle", StringType()), ("Tarifa", RATE)),
    "cuenta": _schema(("CodCuenta", StringType()), ("NumeroIdentificacion", StringType())),
    "contacto": _schema(("CodContacto", StringType()), ("NumeroIdentificacion", StringType())),
    # Warehouse dimensions and facts.
    "dim_cliente": _schema(("ClienteClave", LongType()), ("ClienteClaveAlterna", StringType())),
    "dim_empleado": _schema(("EmpleadoClave", LongType()), ("EmpleadoClaveAlterna", StringType())),
    "dim_producto": _schema(("ProductoClave", LongType()), ("ProductoClaveAlterna", StringType())),
    "dim_fecha": _schema(
        ("FechaClave", LongType()),
        ("Fecha", DateType()),
        ("Anio", IntegerType()),
        ("Trimestre", IntegerType()),
        ("Mes", IntegerType()),
        ("NombreMes", StringType()),
        ("Dia", IntegerType()),
        ("DiaSemana", IntegerType()),
        ("NombreDia", StringType()),
    ),
    "fact_atencion_telefonica": _schema(
        ("AtencionTelefonicaFechaClave", LongType()),
        ("AtencionTelefonicaHoraClave", IntegerType()),
        ("AtencionTelefonicaEstado", StringType()),
        ("AtencionTelefonicaDuracionSegundos", IntegerType()),
    ),
    # Point-of-sale register extracts.
    "venta01": _schema(
        ("NUMERO", StringType()),
        ("FECHA", DateType()),
        ("COD_PRODUC", StringType()),
        ("CANTIDAD", MONEY),
        ("VALORBASE", MONEY),
        ("_NullFlags", BinaryType()),
    ),
    "producto": _schema(
        ("COD_PRODUC", StringType()),
        ("DESCRIPCIO", StringType()),
        ("ESGRATUITO", BooleanType()),
        ("VENTA1", MONEY),
    ),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``: one Parquet file or folder per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder, each read at most once per instance.

    Reusing one instance lets a job that reads a table in several branches share
    one scan node, which Spark can then reuse as a single exchange.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

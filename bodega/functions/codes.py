"""Decoding of the operational system's integer codes into the warehouse's labels.

The labels are stored data, so their spelling (``Excento``, ``Credito``) is kept.
Every decoder falls through to its default for unknown codes and for null, which is
how a SQL ``IIF`` behaves when its condition is unknown.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Document status codes and their labels in the returns fact.
STATUS_LABELS = {1: "Borrador", 2: "En Espera", 3: "Finalizado", 4: "Cancelado", 5: "Anulado"}
STATUS_DEFAULT = "No procesado"

# Payment form codes and their labels in the returns fact.
PAYMENT_LABELS = {1: "Contado", 2: "Credito"}
PAYMENT_DEFAULT = "Sin forma pago"

# VAT class labels: rate zero, rate above zero, and anything else (negative or missing).
VAT_EXEMPT = "Excento"
VAT_TAXED = "Gravado"
VAT_EXCLUDED = "Excluido"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_codes(code: Column | str, mapping: Mapping[int, str], default: str) -> Column:
    """Map integer codes to labels; anything not in ``mapping`` (null included) gets ``default``."""
    code = _col(code)
    expr = None
    for key, label in mapping.items():
        expr = F.when(code == key, F.lit(label)) if expr is None else expr.when(code == key, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def decode_status(code: Column | str) -> Column:
    """Document status label: 1-5 are named, every other value and null are ``No procesado``."""
    return decode_codes(code, STATUS_LABELS, STATUS_DEFAULT)


def decode_payment(code: Column | str) -> Column:
    """Payment form label: 1 cash, 2 credit, anything else ``Sin forma pago``."""
    return decode_codes(code, PAYMENT_LABELS, PAYMENT_DEFAULT)


def company_key(warehouse: Column | str, primary_warehouse: str) -> Column:
    """1 for documents of the primary stock location, 2 for any other location or none.

    Stock-location GUIDs are compared ignoring letter case.
    """
    return (
        F.when(F.upper(_col(warehouse)) == F.lit(primary_warehouse.upper()), F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )


def vat_class(rate: Column | str) -> Column:
    """VAT class of a tax rate: zero is exempt, positive is taxed, negative or null is excluded."""
    rate = _col(rate)
    return (
        F.when(rate == 0, F.lit(VAT_EXEMPT))
        .when(rate > 0, F.lit(VAT_TAXED))
        .otherwise(F.lit(VAT_EXCLUDED))
    )

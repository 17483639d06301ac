"""Exact line amounts.

Inputs are ``DECIMAL(18,4)``. Spark types the product of two of them as
``DECIMAL(37,8)`` and the sum of two products as ``DECIMAL(38,8)``; every total is
cast to ``DECIMAL(38,8)`` so all totals share one type. No rounding happens, and any
null operand gives a null result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,8)"
NET_UNIT_TYPE = "decimal(19,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_unit_value(gross: Column | str, vat: Column | str) -> Column:
    """Gross unit price plus VAT per unit; discounts, other taxes and withholding play no part."""
    return (_col(gross) + _col(vat)).cast(NET_UNIT_TYPE)


def line_total(quantity: Column | str, unit_value: Column | str) -> Column:
    """Quantity times a per-unit value, exact."""
    return (_col(quantity) * _col(unit_value)).cast(TOTAL_TYPE)


def line_totals(quantity: Column | str, unit_values: dict[str, Column | str]) -> dict[str, Column]:
    """``quantity`` times each named per-unit value, as a mapping of output names to columns."""
    return {name: line_total(quantity, value) for name, value in unit_values.items()}


def net_line_total(quantity: Column | str, gross: Column | str, vat: Column | str) -> Column:
    """Gross total plus VAT total of a line; null if any input is null."""
    q = _col(quantity)
    return (_col(gross) * q + _col(vat) * q).cast(TOTAL_TYPE)

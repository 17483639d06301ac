"""Column-level building blocks: code decoding, exact amounts, date keys and text clean-up."""

from bodega.functions.amounts import line_total, line_totals, net_line_total, net_unit_value
from bodega.functions.codes import company_key, decode_codes, decode_payment, decode_status, vat_class
from bodega.functions.dates import date_key, day_bounds, shift_months, time_key, year_month
from bodega.functions.text import UNICODE_WHITESPACE, guid, normalize_identifier, product_label, strip_unicode_whitespace

__all__ = [
    "UNICODE_WHITESPACE",
    "company_key",
    "date_key",
    "day_bounds",
    "decode_codes",
    "decode_payment",
    "decode_status",
    "guid",
    "line_total",
    "line_totals",
    "net_line_total",
    "net_unit_value",
    "normalize_identifier",
    "product_label",
    "shift_months",
    "strip_unicode_whitespace",
    "time_key",
    "vat_class",
    "year_month",
]

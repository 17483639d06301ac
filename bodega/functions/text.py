"""Text clean-up: Unicode white space, identifier normalisation, labels and GUID keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() holds (29 of them). Spark's trim
# removes only the ASCII space, so identifiers are stripped with this set instead.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_whitespace(text: Column | str) -> Column:
    """Remove Unicode white space (tab, no-break space, ideographic space...) at both ends."""
    return F.btrim(_col(text), F.lit(UNICODE_WHITESPACE))


def normalize_identifier(text: Column | str, sep: str = "-") -> Column:
    """Business key of an ID number as typed: the text before the first ``sep``, stripped.

    ``' 860514327 -1'`` gives ``'860514327'``, ``'1-2-3'`` gives ``'1'``, ``'-5'`` gives
    empty text and null stays null. The suffix after the hyphen is a check digit.
    """
    return strip_unicode_whitespace(F.substring_index(_col(text), sep, 1))


def product_label(code: Column | str, description: Column | str) -> Column:
    """``code - description`` label of a product."""
    return F.concat_ws(" - ", _col(code), _col(description))


def guid(c: Column | str) -> Column:
    """Case-folded GUID, for comparing identifiers that the source stores in mixed case."""
    return F.upper(_col(c))

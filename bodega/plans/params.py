"""Run parameters of the returns job.

The operational system identifies the return document type and the primary stock
location by GUID. A run may pass them explicitly; otherwise they are resolved from
the data once per run with small aggregates (one row each reaches the driver):

* ``document_type``: the type GUID of headers whose number carries the return
  prefix ``DV``;
* ``primary_warehouse``: the stock location with the most documents;
* ``as_of``: the calendar day of the latest document, so that the trailing window
  covers the most recent months of activity.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Document number prefix of return documents.
RETURN_PREFIX = "DV"
SALE_PREFIX = "FV"
DEFAULT_MONTHS = 6


@dataclass(frozen=True)
class ReturnsParams:
    """Window and business GUIDs of one returns run."""

    as_of: dt.date | None = None
    months: int = DEFAULT_MONTHS
    document_type: str | None = None
    primary_warehouse: str | None = None

    def resolved(self, headers: DataFrame) -> ReturnsParams:
        """Fill every missing parameter from the document headers, in one pass over them.

        The most frequent values come from ``mode``, whose per-task state holds one
        counter per distinct value (six document types, a handful of locations);
        ties go to the lowest value, so the result does not depend on partitioning.
        """
        if None not in (self.as_of, self.document_type, self.primary_warehouse):
            return self
        is_return = F.col("PrefijoNumero").startswith(RETURN_PREFIX)
        row = headers.agg(
            F.mode(F.when(is_return, F.upper("CodDocumentoTipo")), True).alias("t"),
            F.mode(F.upper("CodAlmacen"), True).alias("w"),
            F.to_date(F.max("FechaDocumento")).alias("d"),
        ).first()
        return replace(
            self,
            document_type=self.document_type if self.document_type is not None else row["t"],
            primary_warehouse=self.primary_warehouse if self.primary_warehouse is not None else row["w"],
            as_of=self.as_of if self.as_of is not None else row["d"],
        )

    def required(self) -> ReturnsParams:
        """These parameters for a run that changes a lasting table: nothing is taken from the data.

        The document type and the primary location must be given; the window ends today
        unless ``as_of`` says otherwise.
        """
        missing = [n for n in ("document_type", "primary_warehouse") if getattr(self, n) is None]
        if missing:
            raise ValueError(f"a load into a named table needs {' and '.join(missing)}")
        return self if self.as_of is not None else replace(self, as_of=dt.date.today())

    def window_dates(self) -> tuple[dt.date | None, dt.date | None]:
        """First and last calendar day of the window (month end clamped); both None
        when there is no ``as_of`` (no documents to resolve it from)."""
        if self.as_of is None:
            return None, None
        return _shift_months_py(self.as_of, -self.months), self.as_of


def document_types(headers: DataFrame, *prefixes: str) -> list[str | None]:
    """The most frequent type GUID of documents with each number prefix, upper-cased; ties go to the lowest."""
    of = [F.mode(F.when(F.col("PrefijoNumero").startswith(p), F.upper("CodDocumentoTipo")), True).alias(p) for p in prefixes]
    return list(headers.agg(*of).first())


def type_sql(prefix: str) -> str:
    """The DuckDB query for what ``document_types`` returns for one prefix."""
    return f"""SELECT upper(CodDocumentoTipo) FROM vista_documento
    WHERE starts_with(PrefijoNumero, '{prefix}') AND CodDocumentoTipo IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"""


def _shift_months_py(day: dt.date, months: int) -> dt.date:
    y, m = divmod(day.year * 12 + (day.month - 1) + months, 12)
    m += 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(day.day, last))

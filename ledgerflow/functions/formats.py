"""Presentation formats of the upload table and the JSON reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_money_br(c: Column | str) -> Column:
    """Brazilian money text: 1234567.891 -> '1.234.567,89'; half-up to 2 decimals; null -> null."""
    rounded = F.round(_col(c).cast(T.DecimalType(38, 4)), 2)
    return F.translate(F.format_number(rounded, 2), ",.", ".,")


def format_period(c: Column | str, formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> Column:
    """A date as dd/MM/yyyy text. Date and timestamp values are formatted directly;
    text is parsed with the given patterns in turn; unparsable text -> null."""
    c = _col(c)
    parsed = F.coalesce(*[F.try_to_date(c.cast(T.StringType()), f) for f in formats])
    return F.date_format(parsed, "dd/MM/yyyy")


def format_date(c: Column | str) -> Column:
    """A date or timestamp column as dd/MM/yyyy text; null -> null."""
    return F.date_format(_col(c), "dd/MM/yyyy")

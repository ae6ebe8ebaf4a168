"""Key and code functions: lenient numeric codes, canonical join keys, ERP index
and the matrix keys of the upload table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same, if nothing but zeros follows the point.
WHOLE_TEXT = r"^[+-]?([0-9]+(\.0*)?|\.0+)\z"
_WIDE = T.DecimalType(38, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: Column | str) -> Column:
    """Text that is a decimal number as decimal(38,10); anything else -> null."""
    text = _col(c).cast(T.StringType())
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(_WIDE))


def numeric_code(c: Column | str) -> Column:
    """Lenient integer code: '0101' and '101.0' give 101; fractions, junk and null -> null."""
    whole = _col(c).cast(T.StringType()).rlike(WHOLE_TEXT)
    return F.when(whole, parse_decimal(c).try_cast(T.LongType()))


def truncated_code(c: Column | str) -> Column:
    """Lenient integer code truncated toward zero ('12345.7' -> 12345); junk -> null."""
    d = parse_decimal(c)
    t = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return t.try_cast(T.LongType())


def canonical_key(c: Column | str, data_type: T.DataType) -> Column:
    """Canonical join-key text of a value of the given type.

    Null or NaN -> null; a whole floating value -> integer text (76766029.0 ->
    '76766029'); other floats -> Spark's shortest round-trip text; integers ->
    their text; strings pass unchanged, untrimmed.
    """
    c = _col(c)
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        d = c.cast(T.DoubleType())
        bad = d.isNull() | F.isnan(d)
        whole = F.floor(d) == d
        return (
            F.when(bad, F.lit(None).cast(T.StringType()))
            .when(whole & (F.abs(d) < F.lit(1e38)), d.cast(T.DecimalType(38, 0)).cast(T.StringType()))
            .otherwise(d.cast(T.StringType()))
        )
    if isinstance(data_type, T.DecimalType) and data_type.scale > 0:
        whole = F.floor(c) == c
        return F.when(whole, c.cast(T.DecimalType(38, 0)).cast(T.StringType())).otherwise(
            c.cast(T.StringType())
        )
    return c.cast(T.StringType())


def erp_index(entry_id: Column | str, occurrence: Column | str) -> Column:
    """Entry id text for occurrence 0, else id + '_' + occurrence; null id -> null."""
    eid = _col(entry_id).cast(T.StringType())
    occ = _col(occurrence)
    return (
        F.when(eid.isNull(), F.lit(None).cast(T.StringType()))
        .when(occ == 0, eid)
        .otherwise(F.concat(eid, F.lit("_"), occ.cast(T.StringType())))
    )


def cv_matrix(class_code: Column | str, class_name: Column | str, null_text: str = "nan") -> Column:
    """class code + '-' + class name, a missing part rendered as ``null_text``."""
    return F.concat(
        F.coalesce(_col(class_code), F.lit(null_text)),
        F.lit("-"),
        F.coalesce(_col(class_name), F.lit(null_text)),
    )


def gc_matrix(account_group: Column | str, null_text: str = "nan") -> Column:
    """'GC-' + account group, a missing group rendered as ``null_text``."""
    return F.concat(F.lit("GC-"), F.coalesce(_col(account_group), F.lit(null_text)))

"""Column -> Column functions used by the operators."""

from ledgerflow.functions.codes import (
    canonical_key,
    cv_matrix,
    erp_index,
    gc_matrix,
    numeric_code,
    parse_decimal,
    truncated_code,
)
from ledgerflow.functions.formats import format_date, format_money_br, format_period
from ledgerflow.functions.text import (
    blank_sentinel,
    fold_text,
    is_ascii,
    memo_key,
    strip_whitespace,
    supplier_key,
    supplier_memo,
    text_after_first,
)

__all__ = [
    "blank_sentinel",
    "canonical_key",
    "cv_matrix",
    "erp_index",
    "fold_text",
    "format_date",
    "format_money_br",
    "format_period",
    "gc_matrix",
    "is_ascii",
    "memo_key",
    "numeric_code",
    "parse_decimal",
    "strip_whitespace",
    "supplier_key",
    "supplier_memo",
    "text_after_first",
    "truncated_code",
]

"""Column functions on small built rows, odd values included."""

from __future__ import annotations

import datetime
import random
import sys
import unicodedata
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow import functions as fx
from ledgerflow.functions.text import FAST_FOLD_BLOCKS
from tests.oracle import fold_text_py


def one_col(spark, values, dtype=T.StringType()):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("v", dtype, True)])
    return spark.createDataFrame(list(enumerate(values)), schema)


def apply(spark, fn, values, dtype=T.StringType()):
    df = one_col(spark, values, dtype)
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_fold_text_cases(spark):
    decomposed = unicodedata.normalize("NFD", "Cobrança")
    values = ["Cobrança", "Nº ﬁ", "øß", None, "SÃO  JOÃO\t", decomposed, "plain ASCII", "", "İ"]
    got = apply(spark, fx.fold_text, values)
    assert got[:5] == ["cobranca", "no fi", "øß", "", "sao  joao\t"]
    assert got[5] == "cobranca"
    assert got[6] == "plain ascii"
    assert got[7] == ""
    assert got == [fold_text_py(v) for v in values]


def test_fold_text_is_idempotent(spark):
    values = ["Ação ﬂuxo", "ÉÊÈ", "Ｆｕｌｌ", "x y", None]
    once = apply(spark, fx.fold_text, values)
    twice = apply(spark, fx.fold_text, once)
    assert once == twice


def test_strip_whitespace_removes_unicode_spaces(spark):
    values = ["a \t b", None, "a b　c\u001fd\u0085e", "x-y"]
    assert apply(spark, fx.strip_whitespace, values) == ["ab", "", "abcde", "x-y"]


def test_text_after_first(spark):
    assert apply(spark, lambda c: fx.text_after_first(c, "-"), ["a-b-c", "abc", "a-", None, "NF.1 – AÇÃO", "-x"]) == [
        "b-c", "abc", "", "", "NF.1 – AÇÃO", "x"
    ]


def test_text_after_longer_delimiter(spark):
    got = apply(spark, lambda c: fx.text_after_first(c, "::"), ["a::b::c", "abc", None])
    assert got == ["b::c", "abc", ""]


def test_blank_sentinel(spark):
    assert apply(spark, fx.blank_sentinel, ["0", " 0", "0.0", None, "x"]) == ["", " 0", "0.0", None, "x"]


def test_supplier_memo(spark):
    schema = "s string, m string"
    df = spark.createDataFrame([(None, "m"), (None, None), ("s", None), ("s", "m")], schema)
    got = [r[0] for r in df.select(fx.supplier_memo("s", "m")).collect()]
    assert got == ["_m", "_", "s_", "s_m"]


def test_numeric_code(spark):
    values = ["0101", "101.0", "abc", None, "1.5", "-7", "+8.00", "", " 12", "1e3", "99999999999999999999999"]
    assert apply(spark, fx.numeric_code, values) == [101, 101, None, None, None, -7, 8, None, None, None, None]


def test_truncated_code(spark):
    assert apply(spark, fx.truncated_code, ["12345.0", "012345", "12.9", "-3.7", "x"]) == [12345, 12345, 12, -3, None]


def test_format_money_br(spark):
    values = [Decimal("1234567.891"), Decimal("-1000"), Decimal("0"), None, Decimal("0.005"), Decimal("-0.5")]
    got = apply(spark, fx.format_money_br, values, T.DecimalType(18, 3))
    assert got == ["1.234.567,89", "-1.000,00", "0,00", None, "0,01", "-0,50"]


def test_format_period_from_text_and_date(spark):
    assert apply(spark, fx.format_period, ["2026-04-01", "junk", None]) == ["01/04/2026", None, None]
    got = apply(spark, fx.format_date, [datetime.date(2025, 12, 31), None], T.DateType())
    assert got == ["31/12/2025", None]


def test_canonical_key_types(spark):
    doubles = [76766029.0, 1.5, float("nan"), None, -3.0]
    got = apply(spark, lambda c: fx.canonical_key(c, T.DoubleType()), doubles, T.DoubleType())
    assert got == ["76766029", "1.5", None, None, "-3"]
    assert apply(spark, lambda c: fx.canonical_key(c, T.StringType()), ["1.0", "a "]) == ["1.0", "a "]
    assert apply(spark, lambda c: fx.canonical_key(c, T.LongType()), [7, None], T.LongType()) == ["7", None]


def test_erp_index_and_matrix_keys(spark):
    df = spark.createDataFrame(
        [(5, 0, "C", "N", "G"), (5, 2, None, "N", None), (None, 0, "C", None, "G")],
        "e long, o int, code string, name string, grp string",
    )
    rows = df.select(fx.erp_index("e", "o"), fx.cv_matrix("code", "name"), fx.gc_matrix("grp")).collect()
    assert [tuple(r) for r in rows] == [("5", "C-N", "GC-G"), ("5_2", "nan-N", "GC-nan"), (None, "C-nan", "GC-G")]


@pytest.mark.parametrize("key,expected", [("0", ""), ("São João", "sao joao"), (None, "")])
def test_supplier_key(spark, key, expected):
    assert apply(spark, fx.supplier_key, [key]) == [expected]


def test_memo_key(spark):
    assert apply(spark, fx.memo_key, ["NF.1-AÇÃO X - Y", "Custas", None]) == ["acaox-y", "custas", ""]


def test_fold_text_fast_path_matches_python_over_random_text(spark):
    rnd = random.Random(11)
    pools = [range(0x20, 0x7F), range(0xA0, 0x250), range(0x300, 0x370), range(0x1E00, 0x1F00),
             [0xFB01, 0xFB02, 0x2126, 0x2160, 0x3000, 0xFF21, 0x0130, 0x00BD, 0x03A3, 0x1F600]]
    values = []
    for _ in range(3000):
        n = rnd.randint(0, 12)
        values.append("".join(chr(rnd.choice(list(rnd.choice(pools)))) for _ in range(n)))
    values.append(None)
    assert apply(spark, fx.fold_text, values) == [fold_text_py(v) for v in values]


def test_fold_text_table_covers_every_fast_character(spark):
    values = [chr(cp) for lo, hi in FAST_FOLD_BLOCKS for cp in range(lo, hi + 1)]
    assert apply(spark, fx.fold_text, values) == [fold_text_py(v) for v in values]


def test_fold_text_of_every_character(spark):
    points = [cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp <= 0xDFFF]
    # In rows of text, so that neighbours are seen to stay apart.
    values = ["".join(map(chr, points[i:i + 64])) for i in range(0, len(points), 64)]
    got = apply(spark, fx.fold_text, values)
    assert [g for g, v in zip(got, values, strict=True) if g != fold_text_py(v)] == []


def test_fold_text_of_sigma_follows_its_place_in_the_word(spark):
    values = ["ΟΔΟΣ ΣΟΦΟΣ", "Σ", "ΑΣ-Α", "각 ΣΑΣ ½", "\U0001d6baΑ\U0001d6ba"]
    assert apply(spark, fx.fold_text, values) == [fold_text_py(v) for v in values]


def test_fold_text_needs_no_python_worker(spark):
    plan = one_col(spark, ["한글"]).select(fx.fold_text("v"))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan

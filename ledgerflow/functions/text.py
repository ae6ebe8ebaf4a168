"""Text functions that build the collection join keys and the scorer text feature.

All are Column -> Column and run on the JVM. Spark has no built-in for Unicode
compatibility decomposition, so ``fold_text`` works from tables that are built here
by rule from ``unicodedata``.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts, which is what "white space"
# means for the matching keys: ASCII controls TAB..CR, the file/group/record/unit
# separators U+001C..U+001F, SPACE, NEL, NBSP, OGHAM SPACE MARK, EN QUAD..HAIR
# SPACE, LINE and PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE and
# IDEOGRAPHIC SPACE.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def _fold_one(value: str) -> str:
    decomposed = unicodedata.normalize("NFKD", value)
    kept = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return kept.lower()


# Blocks whose characters fold one at a time: Basic Latin to Latin Extended-B,
# the combining diacritical marks, Latin Extended Additional and General Punctuation.
FAST_FOLD_BLOCKS = ((0x0000, 0x024F), (0x0300, 0x036F), (0x1E00, 0x1EFF), (0x2000, 0x206F))


def _fast_fold_table() -> tuple[str, str, str]:
    """(matching, replacement, regex of characters outside the table).

    Built from ``unicodedata`` by rule: every character of the blocks above whose
    fold is one character or none. Folding such text character by character
    equals folding it whole (decomposition is per character, combining marks are
    all removed, and lower-casing in these blocks is context-free), so Spark's
    ``translate`` folds it exactly. Text with other characters, or with some whose
    fold expands (ligatures, fractions, a few letters), takes ``_fold_any``.
    """
    mapped_from, mapped_to, deleted, domain = [], [], [], []
    for lo, hi in FAST_FOLD_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            folded = _fold_one(ch)
            if len(folded) > 1:
                continue
            domain.append(cp)
            if folded == ch:
                continue
            if folded:
                mapped_from.append(ch)
                mapped_to.append(folded)
            else:
                deleted.append(ch)
    ranges, start, prev = [], domain[0], domain[0]
    for cp in domain[1:] + [-1]:
        if cp != prev + 1:
            ranges.append(f"\\x{{{start:X}}}" if start == prev else f"\\x{{{start:X}}}-\\x{{{prev:X}}}")
            start = cp
        prev = cp
    return "".join(mapped_from) + "".join(deleted), "".join(mapped_to), "[^" + "".join(ranges) + "]"


FOLD_FROM, FOLD_TO, OUTSIDE_FAST_FOLD = _fast_fold_table()


# Hangul syllables decompose by rule: 19 initials, each with 21 vowels, each with 28 endings.
HANGUL = (0xAC00, 0xD7A3)
CAPITAL_SIGMA = "\N{GREEK CAPITAL LETTER SIGMA}"


def _whole_fold_tables() -> tuple[str, str, str, list[str]]:
    """(matching, replacement, expanding, expansions) for every character but Hangul syllables.

    The first two are for ``translate``; each of the ``expanding`` characters folds to the
    several characters at its place in ``expansions``. A capital sigma stays, since its
    lower case depends on the letters around it.
    """
    mapped, deleted, expanding = {}, [], {}
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if HANGUL[0] <= cp <= HANGUL[1] or 0xD800 <= cp <= 0xDFFF:
            continue
        folded = _fold_one(ch)
        if unicodedata.normalize("NFKD", ch) == CAPITAL_SIGMA:
            folded = CAPITAL_SIGMA
        if not folded:
            deleted.append(ch)
        elif len(folded) > 1:
            expanding[ch] = folded
        elif folded != ch:
            mapped[ch] = folded
    return "".join(mapped) + "".join(deleted), "".join(mapped.values()), "".join(expanding), list(expanding.values())


ANY_FROM, ANY_TO, EXPANDING, EXPANSIONS = _whole_fold_tables()


def _hangul_parts(c: Column) -> Column:
    """The letters of one Hangul syllable."""
    n = F.ascii(c) - HANGUL[0]
    initials, vowels, endings = (F.split(F.lit(",".join(map(chr, letters))), ",") for letters in (range(0x1100, 0x1113), range(0x1161, 0x1176), range(0x11A8, 0x11C3)))
    ending = F.when(n % 28 > 0, F.get(endings, n % 28 - 1)).otherwise("")
    return F.concat(F.get(initials, F.floor(n / 588).cast("int")), F.get(vowels, F.floor(n % 588 / 28).cast("int")), ending)


def _fold_any(c: Column) -> Column:
    """The fold of text of any characters, character by character."""

    def expanded(ch: Column) -> Column:
        place = F.instr(F.lit(EXPANDING), ch)
        hangul = ch.between(chr(HANGUL[0]), chr(HANGUL[1]))
        several = F.get(F.split(F.lit("\n".join(EXPANSIONS)), "\n"), place - 1)
        return F.when(ch < "\x80", ch).when(hangul, _hangul_parts(ch)).when(place > 0, several).otherwise(ch)

    folded = F.translate(F.array_join(F.transform(F.split(c, ""), expanded), ""), ANY_FROM, ANY_TO)
    return F.when(folded.contains(CAPITAL_SIGMA), F.lower(folded)).otherwise(folded)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_ascii(c: Column | str) -> Column:
    """True when every character is 7-bit ASCII (UTF-8 length equals char length)."""
    c = _col(c)
    return F.octet_length(c) == F.length(c)


def fold_text(c: Column | str) -> Column:
    """NFKD, drop characters with a non-zero combining class, lower-case; null -> ''.

    Text made only of characters in the fast-fold table is folded by one ``translate``.
    """
    c = _col(c)
    fast = ~c.rlike(OUTSIDE_FAST_FOLD)
    return F.coalesce(F.when(fast, F.translate(c, FOLD_FROM, FOLD_TO)).otherwise(_fold_any(c)), F.lit(""))


def strip_whitespace(c: Column | str) -> Column:
    """Remove every Unicode white-space character; null -> ''."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), WHITESPACE_CLASS, "")


def text_after_first(c: Column | str, delimiter: str = "-") -> Column:
    """Text after the first delimiter; the whole text if there is none; null -> ''."""
    c = F.coalesce(_col(c), F.lit(""))
    pos = F.instr(c, delimiter)
    return F.when(pos > 0, F.substr(c, pos + F.lit(len(delimiter)))).otherwise(c)


def blank_sentinel(c: Column | str, sentinel: str = "0") -> Column:
    """The sentinel value (supplier '0') becomes ''; anything else, null included, is unchanged."""
    c = _col(c)
    return F.when(c == F.lit(sentinel), F.lit("")).otherwise(c)


def supplier_memo(supplier: Column | str, memo: Column | str) -> Column:
    """supplier + '_' + memo, each null part as ''."""
    return F.concat(
        F.coalesce(_col(supplier), F.lit("")), F.lit("_"), F.coalesce(_col(memo), F.lit(""))
    )


def memo_key(memo: Column | str, delimiter: str = "-") -> Column:
    """Collection-line memo key: prefix cut, folded, white space removed."""
    return strip_whitespace(fold_text(text_after_first(memo, delimiter)))


def supplier_key(supplier: Column | str, sentinel: str = "0") -> Column:
    """Collection-line supplier key: '' for the sentinel, else folded (spaces kept)."""
    s = _col(supplier)
    return F.when(s == F.lit(sentinel), F.lit("")).otherwise(fold_text(s))

"""Column expressions for Persian text: digits, numbers, stripping, tokens.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Persian (U+06F0..U+06F9) and Arabic-Indic (U+0660..U+0669) digits, and the
# ASCII digits they map to.
PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ARABIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
ASCII_DIGITS = "0123456789"

# Unicode white space as Python's str.strip() sees it: the Unicode White_Space
# property plus the four ASCII information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"

# A word token: a maximal run of letters, marks and decimal digits, where a
# zero-width non-joiner, a full stop or an apostrophe between two such
# characters stays inside the token.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+(?:[\x{200C}.'][\p{L}\p{M}\p{Nd}]+)*"
# A prefix run: letters or decimal digits only; everything else splits.
RUN_PATTERN = r"[\p{L}\p{Nd}]+"

# Letter folding applied to search terms: Farsi yeh and yeh barree to Arabic
# yeh, keheh to kaf, heh with yeh above and heh goal to heh; hamza above is
# deleted.  Digits are not folded.
FOLD_FROM = "یےکۀۂ"
FOLD_TO = "ييكهه"

# A number after cleaning: optional minus, digits, at most one decimal point.
NUMBER_SHAPE = r"^-?[0-9]*\.?[0-9]*$"


def _empty() -> Column:
    return F.array().cast("array<string>")


def ascii_digits(col: Column) -> Column:
    """Map Persian and Arabic-Indic digits to ASCII digits."""
    return F.translate(F.translate(col, PERSIAN_DIGITS, ASCII_DIGITS), ARABIC_DIGITS, ASCII_DIGITS)


def parse_number(col: Column) -> Column:
    """Read a localised value such as '۱۲٬۵۰۰ تومان' as a double.

    Digits are mapped to ASCII, every character but digits, '.' and '-' is
    removed, and what remains must be an optional '-', digits and at most one
    '.', with at least one digit.  Separate digit runs are glued together
    ('۳ از ۵' reads 35) and the Persian decimal mark is dropped ('۸۵٫۵' reads
    855), as the listing store has always read them.  Anything else is null.
    """
    cleaned = F.regexp_replace(ascii_digits(col), r"[^0-9.\-]", "")
    ok = cleaned.rlike(NUMBER_SHAPE) & cleaned.rlike("[0-9]")
    return F.when(ok, cleaned.try_cast("double"))


def digits_only_int(col: Column) -> Column:
    """All digits of a value (Latin, Persian or Arabic) glued into an int; null when there are none."""
    d = F.regexp_replace(ascii_digits(col), "[^0-9]", "")
    return F.when(F.length(d) > 0, d.try_cast("int"))


def ustrip(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (keeps U+200C)."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def blank_to_null(col: Column) -> Column:
    """Strip a text value; an empty result becomes null."""
    s = ustrip(col)
    return F.when(F.length(s) > 0, s)


def fold(col: Column) -> Column:
    """Lower-case and fold the letter variants search treats as equal."""
    return F.translate(F.lower(col), FOLD_FROM, FOLD_TO)


def word_tokens(col: Column) -> Column:
    """Analysed search tokens of a text: word runs, lower-cased and folded.

    Tokens that fold to nothing (a lone hamza mark) are dropped.
    """
    raw = F.coalesce(F.regexp_extract_all(col, F.lit(WORD_PATTERN), 0), _empty())
    return F.filter(F.transform(raw, fold), lambda t: F.length(t) > 0)


def prefix_terms(col: Column, max_len: int = 15) -> Column:
    """Edge prefixes (length 1..max_len) of every letter-or-digit run, folded."""
    runs = F.filter(F.transform(F.coalesce(F.regexp_extract_all(col, F.lit(RUN_PATTERN), 0), _empty()), fold),
                    lambda t: F.length(t) > 0)
    return F.flatten(F.transform(
        runs,
        lambda r: F.transform(F.sequence(F.lit(1), F.least(F.length(r), F.lit(max_len))),
                              lambda n: F.substring(r, 1, n))))


def contains_any(col: Column, words) -> Column:
    """True when the text contains any of the words (null text: false)."""
    out = F.lit(False)
    for w in words:
        out = out | F.coalesce(col.contains(w), F.lit(False))
    return out

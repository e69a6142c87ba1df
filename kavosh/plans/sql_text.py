"""DuckDB expressions for the text rules, used by the SQL statements of job results.

Each mirrors a Spark column expression in ``kavosh.functions.text`` so the
SQL can state a job's result independently of the Spark code.
"""

from __future__ import annotations

from kavosh.functions.text import (ARABIC_DIGITS, ASCII_DIGITS, FOLD_FROM, FOLD_TO, PERSIAN_DIGITS,
                                   RUN_PATTERN, WORD_PATTERN)

# Python's str.strip() white space as a DuckDB (RE2) character class.
WS = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"


def strip(expr: str) -> str:
    """Leading and trailing Unicode white space removed."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def number(expr: str) -> str:
    """A localised value read as a double (null when it is not one)."""
    digits = (f"translate(translate({expr}, '{PERSIAN_DIGITS}', '{ASCII_DIGITS}'), "
              f"'{ARABIC_DIGITS}', '{ASCII_DIGITS}')")
    kept = f"regexp_replace({digits}, '[^0-9.\\-]', '', 'g')"
    return (f"CASE WHEN regexp_full_match({kept}, '-?[0-9]*\\.?[0-9]*') AND regexp_matches({kept}, '[0-9]') "
            f"THEN TRY_CAST({kept} AS DOUBLE) END")


def words(expr: str) -> str:
    """Analysed tokens of a text: word runs, lower-cased and folded."""
    pattern = WORD_PATTERN.replace("'", "''")
    return (f"list_filter(list_transform(regexp_extract_all(coalesce({expr}, ''), '{pattern}'), "
            f"lambda t: translate(lower(t), '{FOLD_FROM}', '{FOLD_TO}')), lambda t: length(t) > 0)")


def prefixes(expr: str) -> str:
    """Edge prefixes (1..15) of the folded letter-or-digit runs of a text."""
    runs = (f"list_filter(list_transform(regexp_extract_all(coalesce({expr}, ''), '{RUN_PATTERN}'), "
            f"lambda t: translate(lower(t), '{FOLD_FROM}', '{FOLD_TO}')), lambda t: length(t) > 0)")
    return (f"flatten(list_transform({runs}, lambda r: list_transform(range(1, least(length(r), 15) + 1), "
            f"lambda n: substring(r, 1, n))))")


def fold(expr: str) -> str:
    """Lower-cased and letter-folded text."""
    return f"translate(lower({expr}), '{FOLD_FROM}', '{FOLD_TO}')"

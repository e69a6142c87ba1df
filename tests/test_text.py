"""Number parsing, stripping, tokens and slugs."""

import pytest
from pyspark.sql import functions as F

from kavosh.functions.text import parse_number, prefix_terms, ustrip, word_tokens
from kavosh.operators.feed import slug_of

NUMBERS = [
    ("۱۲٬۵۰۰٬۰۰۰٬۰۰۰ تومان", 12500000000.0),
    ("١٢٠ متر", 120.0),
    ("۸۵.۵", 85.5),
    ("۸۵٫۵", 855.0),
    ("۳ از ۵", 35.0),
    ("قبل از ۱۳۷۰", 1370.0),
    ("+۴", 4.0),
    ("-۱", -1.0),
    ("بدون اتاق", None),
    ("توافقی", None),
    ("-", None),
    (".", None),
    ("1.2.3", None),
    ("۲-۳", None),
    ("", None),
    (None, None),
]


def test_parse_number_golden(spark):
    df = spark.createDataFrame([(s,) for s, _ in NUMBERS], "v string")
    got = [r[0] for r in df.select(parse_number(F.col("v"))).collect()]
    assert got == [n for _, n in NUMBERS]


def test_ustrip_keeps_zero_width_non_joiner(spark):
    df = spark.createDataFrame([("\t  می‌خواهم 　",), ("‌x",)], "v string")
    got = [r[0] for r in df.select(ustrip(F.col("v"))).collect()]
    assert got == ["می‌خواهم", "‌x"]


def test_word_tokens_and_folding(spark):
    df = spark.createDataFrame([("Red کیک‌ها 12.5 a.b it's ی",)], "v string")
    toks = df.select(word_tokens(F.col("v"))).first()[0]
    assert toks == ["red", "كيك‌ها", "12.5", "a.b", "it's", "ي"]


def test_prefix_terms_split_on_joiner(spark):
    df = spark.createDataFrame([("آب‌ها",), (None,)], "v string")
    got = [r[0] for r in df.select(prefix_terms(F.col("v"))).collect()]
    assert got[0] == ["آ", "آب", "ه", "ها"]
    assert got[1] == []


@pytest.mark.parametrize("title,token,expected", [
    ("a b/c~d*e", "t", "a-b/c~d%2Ae"),
    (None, "AbC", "property-AbC"),
    ("خانه نو", "t", "%D8%AE%D8%A7%D9%86%D9%87-%D9%86%D9%88"),
])
def test_slug(spark, title, token, expected):
    df = spark.createDataFrame([(title, token)], "title string, token string")
    assert df.select(slug_of(F.col("title"), F.col("token"))).first()[0] == expected

import pytest

from made_up import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, kept boolean"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented rows with nulls, empty and repeated texts, and columns named like results."""
    long_text = " ".join(prose(1, 3000))
    rows = [
        (1, " ".join(prose(2, 120)), "xx", "a", 7, True),
        (2, None, None, None, None, None),
        (3, "", "xx", "b", 0, False),
        (4, " \n\t ", "yy", "b", 0, False),
        (5, long_text, "yy", "a", 1, None),
        (6, long_text, "yy", "a", 1, None),
        (6, long_text, "yy", "a", 1, None),
        (None, "no id here", "xx", None, 1, True),
        (7, "ein é 中文 \U0001F600 wort", "xx", "c", 1, True),
        (8, "word", "yy", "c", 1, True),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

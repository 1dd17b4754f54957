"""Small made-up tables for the corpus operators."""

import pytest

LONG = " ".join(f"word{i % 977}x{i % 31}" for i in range(30_000))
TEXTS = [
    (1, "The council met on Monday to discuss the new harbour bridge and its cost for the town.", "en", "a"),
    (2, "The council met on Monday to discuss the new harbour bridge and its cost for the town.", "en", "b"),
    (3, "the COUNCIL met on monday to discuss the new harbour bridge and its cost for the town.", None, "a"),
    (4, "Der Rat der Stadt hat am Montag über die neue Brücke und ihre Kosten für die Bürger gesprochen.", "de", "a"),
    (5, None, "en", None), (6, "", None, "a"), (7, " \t\n ", "en", None), (8, "one two", "en", "b"), (9, "12345 !!", "en", "b"),
    (10, LONG, "en", "a"), (11, LONG + " end", "en", "a"), (12, "中文文本没有空格", None, None),
]


@pytest.fixture(scope="session")
def documents(spark):
    """Nulls, blank, short and very long texts, copies and near copies; with columns whose names operators use."""
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string, lang string, source string")
    return rows.selectExpr("*", "'mine' AS size", "'mine' AS score", "'mine' AS token", "'mine' AS block")

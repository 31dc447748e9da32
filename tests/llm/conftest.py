"""Small documents made up for these tests, with odd rows among them."""

import pytest

LINE = "the quick brown fox jumps over the lazy dog while seven wizards boil green tea for the guests "


@pytest.fixture(scope="session")
def docs(spark):
    """Null ids and texts, an empty and a blank text, repeated rows, and
    columns named like those the operators work with."""
    texts = [
        (1, LINE * 3 + "mail ann.lee@example.org or call +1 (212) 555-0142"),
        (2, LINE * 3 + "MAIL ann.lee@example.org or call +1 (212) 555-0142"),
        (3, "password = hunter2hunter2 and 4111 1111 1111 1111 at 10.0.0.255, not 10.0.0.256"),
        (4, None),
        (5, ""),
        (6, " \n\t "),
        (7, "déjà vu ▁ 漢字 😀 <|endoftext|> x"),
        (None, LINE * 2),
        (7, "déjà vu ▁ 漢字 😀 <|endoftext|> x"),
        (8, "a" * 30_000),
    ]
    rows = [(i, t, 0.5, "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, spans string, fingerprint string, known string").repartition(3)


@pytest.fixture(scope="session")
def none(docs):
    return docs.limit(0)


@pytest.fixture(scope="session", autouse=True)
def spark_session(spark):
    return spark

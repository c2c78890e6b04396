import pytest

#: Made-up rows: null, empty, blank and very long texts, repeated rows and ties.
LONG = " ".join(f"word{i % 997} and{i % 13}" for i in range(30_000))
ODD = [None, "", " \n\t ", "One short line.", "One short line.", LONG, "é ß 漢字 😀 don't", "x" * 50_000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Columns beyond id and text clash with names that the operators use themselves."""
    rows = [(i, t, "en", "s", 0, 0.5, i) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, item long")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)

import pytest


@pytest.fixture
def documents(spark):
    """Make a documents table from texts; ids count from 1."""

    def make(texts):
        rows = [(k + 1, text, "en", "host", len(text or "")) for k, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")

    return make

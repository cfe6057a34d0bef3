import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Builds a table of (doc_id, text) with further columns whose names could clash; all texts are made up."""

    def build(rows):
        return spark.createDataFrame([(i, t, "en", "x", 0, 0, "y") for i, t in rows], "doc_id long, text string, lang string, places string, score int, n_removed int, key string")

    return build

"""Small tables of odd rows, made up for these tests."""

import pytest

PROSE = "The quiet river runs past the old mill and down to the sea where small boats wait for the tide."
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard string, score string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and long texts, ties, repeated rows, and names the operators also use."""
    rows = [(1, PROSE, "en", "src0", 1, "a", "b"), (1, PROSE, "en", "src0", 1, "a", "b"), (2, None, None, None, None, None, None),
            (3, "", "en", "src1", 0, "a", "b"), (4, "word", "de", "src0", 4, "a", "b"), (None, PROSE, "en", "src2", 1, "a", "b"),
            (5, " \n\t ", "fr", "src0", 3, "a", "b"), (6, PROSE * 3000, "en", "src0", 1, "a", "b"),
            (7, "é ß 日本 🙂 \x00 end", "es", "src9", 9, "a", "b"), (1, "another text for the same id", "en", "src0", 1, "a", "b")]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (1, 1, 0), (4, 0, 1), (6, 1, 0), (7, None, None), (None, 1, 1)],
                                 "doc_id long, quality int, toxic int")

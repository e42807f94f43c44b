import pytest

# Made up for the tests: plain prose, copies, odd values and a column that shares its name with results.
PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree near the river bank"
ROWS = [
    (1, PROSE, "a"),
    (2, PROSE, "a"),
    (3, PROSE + " today", "b"),
    (4, None, None),
    (5, "", "a"),
    (6, " \n\t ", "b"),
    (7, "two words", None),
    (8, "two  WORDS", "b"),
    (9, "ñandú ▁ 東京 \U0001f600 <|endoftext|> </s>\n" + "x" * 3000, "c"),
    (10, " ".join(f"w{i % 700}" for i in range(30_000)), "c"),
    (10, " ".join(f"w{i % 700}" for i in range(30_000)), "c"),
    (None, "a row without an id has words as well", "a"),
]
SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame([(*r, 1) for r in ROWS], SCHEMA + ", n_words int").repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

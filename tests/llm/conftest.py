import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "fingerprint string, version int, spans string, key string, copies int, label int, size int, score double")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table like ``documents`` with further columns whose names the operators use themselves."""

    def build(rows):
        return spark.createDataFrame([(i, text, "en", source, None, "x", 1, "x", "x", 9, 1, 7, 0.5) for i, text, source in rows], SCHEMA)

    return build


# Texts made up for the tests.
PROSE = " ".join(f"word{i % 37} part{i * 7 % 53}" for i in range(120))
ODD_ROWS = [
    (1, PROSE, "a"), (2, PROSE, "a"), (2, PROSE, "a"), (3, PROSE + " more", None), (4, "", "b"), (5, None, "b"),
    (6, " \t\n ", ""), (7, "one", "b"), (None, "no id at all", "b"), (8, "long " * 60000, "c"), (9, "ÀÉ ß \U0001f600 x", "c"),
]

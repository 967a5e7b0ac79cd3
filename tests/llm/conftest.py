"""Rows that every operator on documents must bear: nulls, empty and long texts, repeated rows, clashing columns."""

import pytest

PROSE = (
    "The harbour master wrote down every ship that came in before noon. Nobody had asked for the list, but it was "
    "kept for forty years and filled eleven books. When the harbour closed, the books went to the town library, "
    "where a student found them and counted the ships by month, by flag and by the cargo that they carried home."
)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, kept int, shard string, n_words string, place int"


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Made-up documents; the last five columns clash with names that operators use."""
    extra = ("x", 7, None, "many", 1)
    rows = [
        (1, PROSE, "en", "web", 10, *extra),
        (1, PROSE, "en", "web", 10, *extra),
        (2, PROSE.replace("forty", "fifty"), "en", None, None, *extra),
        (3, None, None, None, None, *extra),
        (4, "", "en", "web", 0, *extra),
        (5, " \n\t ", None, "book", 4, *extra),
        (None, "Without an id " + PROSE[::-1], None, "book", 1, *extra),
        (6, (PROSE + "\n") * 400, "en", "book", 1, *extra),
        (7, "é😀 ß", "de", "web", 4, *extra),
        (8, "x" * 100_000, "en", "web", 100_000, *extra),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_rows(odd_rows):
    return odd_rows.limit(0)

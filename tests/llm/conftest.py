"""Fixtures for the training-data operators: small documents with odd rows, made up for the tests."""

import pytest

# doc_id, text, source, lang; text and ids with nulls, repeats and ties, very short and very long ones.
DOCS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank", "a", "en"),
    (2, "The quick brown fox jumps over the lazy dog near the river bank", "a", "en"),
    (2, "The quick brown fox jumps over the lazy dog near the river bank", "a", "en"),
    (3, None, "b", None),
    (4, "", None, "en"),
    (None, "  \n\t ", None, None),
    (5, "Le temps est beau et nous sommes avec nos amis au marché", "b", "fr"),
    (6, "12345 67890 !!!", "b", "fr"),
    (7, "naïve café 😀 日本語 <|endoftext|> x  y\n\n z ", None, "fr"),
    (8, "word " * 6000, "c", "en"),
    (9, "x" * 30000, "c", None),
]


@pytest.fixture(scope="session")
def docs(spark):
    """The rows above, with a column whose name the operators use inside as well."""
    rows = [(*r, len(r[1] or ""), "extra") for r in DOCS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint, "
                                       "size string").repartition(3)

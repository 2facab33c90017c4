import pytest

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars int, "
    "node string, root string, size string, portion string, digest string, list string, spans string"
)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls, empty and long texts, repeated rows and clashing columns."""
    texts = [
        (1, "The river runs past the old mill and the children play there", "en", "web"),
        (1, "The river runs past the old mill and the children play there", "en", "web"),
        (2, None, None, None),
        (3, "", "en", "web"),
        (4, " \n\t ", None, "books"),
        (5, "12345 ... !!! ½", "de", "books"),
        (6, "wort " * 60_000, "de", "books"),
        (7, "x" * 300_000, None, None),
        (None, "Der alte Mann geht mit dem Hund durch den Wald", "de", None),
        (None, None, None, None),
    ]
    rows = [(*t, len(t[1] or ""), *["clash"] * 7) for t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def documents_of(spark):
    """A function that makes a table of documents from texts, numbered from 0."""

    def make(texts, **columns):
        rows = [(i, t, *(v[i] for v in columns.values())) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, ", ".join(["doc_id long, text string", *(f"{c} string" for c in columns)]))

    return make

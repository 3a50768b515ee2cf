"""Corpus fixtures for the text operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})


def _write_corpus(output_dir, documents, labels):
    for name, rows, schema in [
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
    ]:
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_corpus(data_root):
    """A corpus with enough labelled documents to measure held-out accuracy reliably."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def texts(corpus):
    """The edge-case texts followed by the supplied ones; each text's index is its id."""
    return (
        EDGE_CASE_TEXTS
        + pq.read_table(f"{corpus}/documents.parquet")["text"].to_pylist()
    )


@pytest.fixture(scope="session")
def mixed_corpus(tmp_path_factory, texts):
    """A corpus directory with ``texts`` as its documents and nulls in its metadata and labels."""
    documents = [
        (i, text, ["en", "fr", None][i % 3], ["web", "web", "books", None][i % 4], None)
        for i, text in enumerate(texts)
    ]
    labels = [(i, [1, 1, None][i % 3], [0, None][i % 2]) for i in range(60)] + [
        (None, 0, 1)
    ]
    return _write_corpus(tmp_path_factory.mktemp("mixed"), documents, labels)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return _write_corpus(tmp_path_factory.mktemp("no-documents"), [], [])


@pytest.fixture(scope="session")
def documents(frame):
    """Build a DataFrame of texts with sequential ids starting at 0."""
    return lambda texts: frame(enumerate(texts), "doc_id long, text string")

"""Small document tables that the tests build; all texts are made up."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Builds a documents table from texts, or from (id, text, source) rows."""

    def build(rows):
        rows = [(i, r, "en", "a", len(r or "")) if not isinstance(r, tuple) else (r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for i, r in enumerate(rows)]
        return spark.createDataFrame(rows, SCHEMA)

    return build


@pytest.fixture(scope="session")
def sample_docs(spark):
    """The documents of the smallest scale."""
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))


#: Texts that are easily mishandled: NULL, empty, white space only, no word break, odd code points.
ODD_TEXTS = [None, "", " \t\n", "x", "a" * 5000, "é ß \U0001f600　z\x1c\x85 \r\n\n end  ", "A b A b A b A b", "\n\n\n"]

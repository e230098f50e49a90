from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, size string, print string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows.

    Two further columns carry names that the operators use inside.
    """

    def build(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1]), "x", None) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build

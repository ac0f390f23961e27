import hashlib

import pytest

TEXT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs."""
    def build(rows):
        return spark.createDataFrame(
            [(i, t, "en", f"s{k % 3}", len(t or "")) for k, (i, t) in enumerate(rows)], TEXT_SCHEMA)
    return build


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

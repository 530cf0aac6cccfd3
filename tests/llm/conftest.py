import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample documents as (doc_id, text) tuples."""
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return list(zip(documents["doc_id"], documents["text"]))

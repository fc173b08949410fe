import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(larger_sample_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{larger_sample_dir}/documents.parquet").to_pylist()
    }

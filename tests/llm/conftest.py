import pytest

from tests.llm.corpora import edge_case_documents, read_parquet_rows


@pytest.fixture
def fragmented(spark):
    """Use tiny Arrow batches and uncoalesced partitions so that groups and texts span their boundaries."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    """Return the sample documents as (doc_id, text) tuples."""
    return read_parquet_rows(sample_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="session")
def odd_docs():
    return edge_case_documents()

"""Test that the CLI writes a job's result and never overwrites existing output."""

import pytest
from pyspark.errors import AnalysisException

from layerload.llm.cli import main
from layerload.llm.queries import shard_documents
from tests.helpers import collect_sorted_rows


def test_writes_result_and_rejects_existing_output_path(spark, sample_dir, tmp_path):
    output = str(tmp_path / "shards")
    main(["shard_documents", sample_dir, output], spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(["shard_documents", sample_dir, output], spark)
    assert collect_sorted_rows(spark.read.parquet(output)) == collect_sorted_rows(
        shard_documents(spark, sample_dir)
    )

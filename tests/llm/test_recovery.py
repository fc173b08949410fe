"""Tests that every corpus job returns the same rows when stages are recomputed, as happens after executor loss."""

import pytest

from layerload.llm.cli import JOBS
from tests.helpers import losing_map_output, collect_sorted_rows


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_map_output_loss(
    spark, sample_dir, no_broadcast, job
):
    expected = collect_sorted_rows(job(spark, sample_dir))
    with losing_map_output(spark):
        assert collect_sorted_rows(job(spark, sample_dir)) == expected

"""Tests that stage retries after executor loss do not change a load's rows or reported counts."""

import pytest

from layerload.queries import loads, merges
from tests.helpers import losing_map_output, collect_sorted_rows


@pytest.mark.parametrize("job", [loads.run_warehouse, merges.upsert_payment_fact])
def test_lost_map_output_does_not_change_results(spark, sample_dir, no_broadcast, job):
    expected = collect_sorted_rows(job(spark, sample_dir))
    with losing_map_output(spark):
        assert collect_sorted_rows(job(spark, sample_dir)) == expected

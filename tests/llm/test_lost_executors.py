import pytest

from aerolag.llm import queries
from aerolag.llm.scratch import materialize
from aerolag.session import get_shared_dir
from tests.support import collect_sorted_rows
from tests.test_lost_executors import simulate_executor_loss


def test_output_materialized_in_shared_dir_survives_executor_loss(spark):
    materialized = materialize(
        spark.range(100).selectExpr("uuid() AS drawn").repartition(3), "drawn"
    )
    before = collect_sorted_rows(materialized)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(materialized) == before
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized.inputFiles()
    )


@pytest.mark.parametrize("query", [queries.source_mix, queries.shard_assignment])
def test_sampling_and_sharding_are_stable_after_executor_loss(
    spark, small_dir, as_if_huge, query
):
    result = query(spark, small_dir)
    before = collect_sorted_rows(result)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result) == before

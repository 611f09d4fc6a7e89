"""Tests that jobs clean up intermediate results as they run and never delete other data."""

import pytest

from lendmill.operators.graph import connected_components
from lendmill.runtime import (
    map_concurrently,
    release_materialized,
    materialize,
    temporary_steps,
)
from lendmill.sources.entities import TRANSACTIONS
from lendmill.streaming.transactions import maintain_velocities
from tests.data import make_edge_case_transactions, write_landing_file


def test_scope_releases_own_intermediates_across_threads_and_on_failure(
    spark, stored_steps
):
    existing_df = materialize(spark.range(1))
    with pytest.raises(RuntimeError, match="stopped"), temporary_steps():
        intermediate_dfs = map_concurrently(
            spark, lambda size: materialize(spark.range(size)), [2, 3]
        )
        with temporary_steps():
            result_df = materialize(
                materialize(intermediate_dfs[0].union(intermediate_dfs[1])),
                lasting=True,
            )
        assert len(stored_steps()) == 4
        raise RuntimeError("stopped")
    assert (len(stored_steps()), existing_df.count(), result_df.count()) == (2, 1, 5)


def test_release_deletes_only_materialized_copies(spark, tmp_path, stored_steps):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    materialized_df = materialize(input_df)
    for df in (input_df, materialized_df, materialized_df):
        release_materialized(df)
    assert input_df.count() == 3 and not stored_steps()


def test_connected_components_releases_edges_from_completed_iterations(
    spark, stored_steps
):
    components_df = connected_components(
        spark.range(6).selectExpr("id AS node", "id + 1 AS neighbour")
    )
    assert components_df.select("component").distinct().count() == 1
    assert not any(
        "neighbour" in spark.read.parquet(str(path)).columns for path in stored_steps()
    )


def test_stream_cleans_up_intermediate_results(warehouse, landing, stored_steps):
    records = make_edge_case_transactions(40, seed=1)
    for delivery_index in range(2):
        write_landing_file(
            landing,
            TRANSACTIONS,
            f"delivery{delivery_index}",
            records[delivery_index::2],
        )
        result_df = maintain_velocities(warehouse, landing)
    assert result_df.count() > 0 and not stored_steps()

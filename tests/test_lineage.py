"""Cleanup deletes intermediate results once they are no longer needed and leaves all other data intact."""

from pathlib import Path

import pytest

from brokerlake.operators import lineage
from brokerlake.operators.components import connected_components
from brokerlake.operators.lineage import advance, materialize, temporary_steps


@pytest.fixture
def steps(tmp_path, monkeypatch):
    """Return a function that lists the currently materialized intermediate results."""
    monkeypatch.setattr(lineage, "shared_folder", lambda spark: str(tmp_path))
    return lambda: sorted(tmp_path.glob("brokerlake/step-*"))


def test_advance_keeps_only_latest_state(spark, steps):
    state_df = materialize(spark.range(4))
    for _ in range(2):
        state_df = advance(
            state_df,
            lambda df: materialize(df.selectExpr("id * 2 AS id")).filter("id > 0"),
        )
    assert len(steps()) == 1
    assert sorted(row.id for row in state_df.collect()) == [4, 8, 12]


def test_advance_does_not_delete_table_read_from_path(spark, steps):
    materialize(spark.range(3))
    (step_dir,) = steps()
    assert advance(spark.read.parquet(str(step_dir)), lambda df: df).count() == 3
    assert Path(step_dir).exists()


def test_failed_step_preserves_previous_state(spark, steps):
    def failing_step(df):
        materialize(df)
        raise InterruptedError

    state_df = materialize(spark.range(3))
    with pytest.raises(InterruptedError):
        advance(state_df, failing_step)
    assert len(steps()) == 1 and state_df.count() == 3


def test_temporary_steps_deletes_only_results_created_in_context(spark, steps):
    existing_df = materialize(spark.range(3))
    with temporary_steps():
        assert advance(materialize(existing_df), lambda df: df).count() == 3
    assert len(steps()) == 1 and existing_df.count() == 3


def test_connected_components_keeps_only_final_iteration(spark, steps):
    edges_df = spark.range(12).selectExpr("id AS a", "id + 1 AS b")
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(range(13), 0)
    assert len(steps()) == 1

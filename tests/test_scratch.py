"""Tests for the scratch table lifecycle."""

from __future__ import annotations

from fieldtrail.runtime.scratch import (
    release_scratch_tables,
    materialize,
    materialize_step,
)
from tests.comparison import collect_sorted_tuples


def test_materialize_step_deletes_intermediate_tables(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "fieldtrail.runtime.scratch.shared_root", lambda _: str(tmp_path)
    )
    input_df = materialize(spark.range(4))
    result = materialize_step(
        spark, lambda: materialize(input_df.filter("id > 0")).filter("id < 3")
    )
    assert len(list(tmp_path.iterdir())) == 2
    assert (input_df.count(), collect_sorted_tuples(result)) == (4, [(1,), (2,)])
    release_scratch_tables(input_df, result)
    assert list(tmp_path.iterdir()) == []

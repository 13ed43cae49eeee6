"""Physical plans: joins, partial aggregation and where shuffles happen."""

from __future__ import annotations

import os

from linework.operators import aggregates, joins, udfs
from linework.sources import lines
from tests.conftest import lines_df, write_bytes


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _between(plan: str, upper: str, lower: str) -> list[str]:
    """Plan lines from the first line holding ``upper`` down to the next holding ``lower``."""
    rows = plan.splitlines()
    start = next(i for i, r in enumerate(rows) if upper in r)
    end = next(i for i in range(start, len(rows)) if lower in rows[i])
    return rows[start : end + 1]


def test_by_name_joins_map_side_then_partial_sums(spark):
    df = joins.population_by_name(lines_df(spark, ["aa,A"]), lines_df(spark, ["aa,x,X,1,5,1,1"]))
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    assert "partial_sum" in plan
    facts_path = _between(plan, "BroadcastHashJoin", "Scan ExistingRDD")
    assert not any("Exchange" in r for r in facts_path)


def test_by_code_aggregates_before_merge_join(spark):
    df = joins.population_by_code(lines_df(spark, ["aa,A"]), lines_df(spark, ["aa,x,X,1,5,1,1"]), "drop")
    plan = plan_of(df)
    assert "SortMergeJoin" in plan
    assert "LeftSemi" in plan and "BroadcastHashJoin" in plan
    assert "partial_sum" in plan


def test_text_lines_are_not_shuffled(spark, tmp_path):
    root = str(tmp_path)
    write_bytes(f"{root}/a.txt", b"one\ntwo\r\nthree")
    plan = plan_of(lines.read_positioned_lines(spark, root))
    assert "MapInArrow" in plan
    path = _between(plan, "MapInArrow", "Scan ExistingRDD")
    assert not any("Exchange" in r for r in path)


def test_user_aggregate_partials_before_shuffle(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "k string, v bigint")
    out = udfs.algebraic_aggregate(
        df, "k", "v", udfs.count_initial, udfs.count_merge, udfs.identity, "bigint", "bigint", "n"
    )
    plan = plan_of(out)
    exchange_at = plan.index("Exchange hashpartitioning")
    assert plan.index("MapInArrow") > exchange_at  # printed below the exchange, so it runs before it


def test_builtin_aggregates_are_partial(spark):
    df = spark.createDataFrame([("a", 1), ("a", None)], "k string, v bigint")
    assert "partial_max" in plan_of(aggregates.long_max(df, "k", "v", "m"))
    assert "partial_count" in plan_of(aggregates.group_profile(df, "k", "v"))


def test_selection_pushes_into_listing(spark, tmp_path):
    root = str(tmp_path)
    write_bytes(os.path.join(root, "keep.txt"), b"x\n")
    write_bytes(os.path.join(root, "skip.log"), b"y\n")
    plan = plan_of(lines.read_lines(spark, root, path_regex=r".*\.txt", min_size=1))
    assert "file_path" in plan and "file_size" in plan

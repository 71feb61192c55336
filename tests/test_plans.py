"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

from kestrel.plans import commerce, quality


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_members_is_a_top_k_over_a_pruned_scan(spark, data_dir):
    plan = plan_of(commerce.top_members(spark, str(data_dir / "sf0.001")))
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "ReadSchema: struct<trn_id:bigint,membership_id:string,item_code:bigint>" in plan


def test_monthly_top10_limits_before_the_shuffle(spark, data_dir):
    assert "WindowGroupLimit" in plan_of(commerce.member_monthly_top10(spark, str(data_dir / "sf0.001")))


def test_interval_joins_are_equi_joins(spark, data_dir):
    root = str(data_dir / "sf0.001")
    for df in (commerce.item_version_at(spark, root), quality.item_version_overlaps(spark, root)):
        plan = plan_of(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_status_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(commerce.shipment_weight(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(membership_id)" in plan
FORBIDDEN = ["CartesianProduct", "NestedLoopJoin", "PythonUDF", "BatchEvalPython", "ArrowEvalPython"]

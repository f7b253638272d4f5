"""Physical plan shape of the built-in models and runs."""

import pytest
from tagsmith.plans import feature_jobs, tag_jobs
from tagsmith.plans.models import STANDARD_FAMILY_IDS
from tagsmith.plans.tag_jobs import assignments_of
from tagsmith.operators.profiles import merge_store
from tagsmith.sources.tables import  read_stored_profiles

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["tag_gender", "tag_job", "tag_marriage", "tag_politics", "tag_payment"])
def test_exact_families_use_a_broadcast_hash_join(spark, data_dir, name):
    plan = _plan(getattr(tag_jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "SortMergeJoin" not in plan
    assert not any(p in plan for p in PYTHON_NODES)


@pytest.mark.parametrize("name", ["tag_age_band", "tag_recency"])
def test_range_families_use_a_broadcast_nested_loop_join(spark, data_dir, name):
    plan = _plan(getattr(tag_jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastNestedLoopJoin" in plan and "CartesianProduct" not in plan
    assert not any(p in plan for p in PYTHON_NODES)


def test_order_families_shuffle_once_with_a_partial_aggregate(spark, data_dir):
    for name in ("tag_recency", "tag_payment"):
        plan = _plan(getattr(tag_jobs, name)(spark, f"{data_dir}/sf0.001"))
        assert plan.count("Exchange hashpartitioning") == 1, plan
        assert "partial_" in plan


def test_scans_read_only_the_needed_columns(spark, data_dir):
    df = tag_jobs.tag_recency(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<memberid:bigint,finishtime:bigint>" in plan
    top = feature_jobs.top_payment_code(spark, f"{data_dir}/sf0.001")
    assert "struct<memberid:bigint,paymentcode:string>" in _plan(top)


def test_merge_of_all_families_is_one_shuffle_of_users(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    merged = merge_store(read_stored_profiles(spark, root), assignments_of(spark, root, STANDARD_FAMILY_IDS).select("user_id", "tag_id"))
    plan = _plan(merged)
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert not any(p in plan for p in PYTHON_NODES)

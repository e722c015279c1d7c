"""Plan shapes that matter at scale: pushdown, pruning, top-k without a global sort."""

from lumenvec.plans import presets, search
from lumenvec.plans.jobs import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flag_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(presets.COMMENTS.texts(tables(spark, sf001)))
    assert "PushedFilters: [Or(IsNull(embedding_needed),EqualTo(embedding_needed,true))]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "submitted_at" not in scan and "course_ref" not in scan


def test_top_k_ranks_with_a_group_limit(spark, sf001):
    t = tables(spark, sf001)
    df = search.similar_comments(t)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan
    assert "MapInArrow" in plan or "PythonMapInArrow" in plan

"""Physical plans: stored stages are read with partition pruning, and jobs
read only the columns they use."""
from ledgerlens.plans.study import Study


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spend_rows_prune_the_stored_panel(spark, odd):
    plan = _plan(Study.of(spark, odd).spend())
    assert "PartitionFilters: [isnotnull(record_type" in plan
    assert "trust_spend" in plan

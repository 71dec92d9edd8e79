"""Physical plans: one scan and two exchanges for the funnel, pushed filters, pruned columns,
no Python evaluation."""

import os


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(spark, df):
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_hourly_funnel_plan(spark, sf001):
    from adfunnel.plans import funnel
    df = funnel.hourly_funnel(spark, sf001)
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    formatted = _formatted(spark, df)
    assert "PushedFilters: [IsNotNull(job_id)]" in formatted
    assert "dl:" not in formatted and "ua:" not in formatted
    tree = formatted.split("\n\n")[0]
    assert tree.count("Exchange") == 2


def test_no_python_in_report_plans(spark, sf001):
    from adfunnel.plans import reports, warehouse
    for job in (reports.daily_job_funnel, reports.spend_rollup, reports.company_daily_spend,
                warehouse.reconcile_fact_with_log):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan, job.__name__


def test_company_attribution_aggregates_before_join(spark, sf001):
    from adfunnel.plans import reports
    formatted = reports.company_daily_spend(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    join_at = formatted.find("Join")
    assert join_at > 0
    assert "Aggregate" in formatted[join_at:]
    assert os.path.isdir(sf001)


def test_campaign_moves_read_the_log_once(spark, sf001):
    from adfunnel.plans import jobs
    formatted = _formatted(spark, jobs.campaign_move_effect(spark, sf001))
    tree = formatted.split("\n\n")[0]
    assert tree.count("Scan parquet") == 2  # the log and the changes
    assert "Join" not in tree
    assert "In(custom_track, [click,qualified])" in formatted


def test_nullable_stage_rows_move_events_once(spark, sf001):
    """One shuffle drops copies, one brings a key's events together."""
    from adfunnel.operators import dimensions
    from adfunnel.operators import events as ev
    from adfunnel.sources.tables import read_table
    events = ev.clean_events(read_table(spark, sf001, "tracking"), stages_only=True)
    assert _formatted(spark, dimensions.nullable_stage_rows(events)).split("\n\n")[0].count("Exchange") == 2

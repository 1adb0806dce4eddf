"""Physical plans: filters reach the scan, columns are pruned, partitions are pruned, no Python in report jobs."""

import pytest

from mirante.plans import api, costs, incidents, loads, usage


def plan_of(df) -> str:
    """The formatted physical plan, with scan details printed in full."""
    import contextlib
    import io

    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_usage_window_is_pushed(spark, tables_dir):
    plan = plan_of(usage.usage_counts(usage.usage_events(spark, tables_dir), "2024-06-28 10:00:00"))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThanOrEqual(created_at" in plan
    assert "ReadSchema: struct<created_at:timestamp_ntz,tipo_evento:string,resultado:string,parametros_adicionais:string>" in plan


@pytest.mark.parametrize("job", [
     loads.latest_load_status_job,
    usage.usage_counts_job, api.api_outcome_rates_job, costs.job_cost_brl_job, incidents.incident_summary_job,
])
def test_report_jobs_run_without_python(spark, tables_dir, job):
    plan = plan_of(job(spark, tables_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_global_rank_has_no_single_partition_window(spark, tables_dir):
    plan = plan_of(api.failed_requests_job(spark, tables_dir))
    # Only the per-range counts (one row per range) are gathered in one place.
    assert plan.count("SinglePartition") <= 1

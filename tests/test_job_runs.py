"""Jobs leave their tables in one place: a rerun replaces them, and results still being read stay whole."""

from __future__ import annotations

import os
import shutil

import pytest

from subscriberlens.plans import attribution, identity, jobs
from subscriberlens.session import job_folder
from subscriberlens.sources.runs import RUNS_KEPT, current_run, job_table, new_run
from subscriberlens.sources.sinks import materialize

from .conftest import bag, tables_dir

JOBS = {
    "experiment_readout": (jobs.run_experiment_readout_job, "variant_summary"),
    "trial_renewal": (jobs.run_trial_renewal_job, "renewal_matrix"),
    "recognition": (jobs.run_recognition_job, "user_recognition"),
    "paywall_conversion": (jobs.run_paywall_conversion_job, "daily_conversion"),
    "b2b_benchmark": (jobs.run_b2b_benchmark_job, "contract_engagement_tiles"),
    "order_sources": (attribution.run_order_source_job, "order_sources"),
    "persons": (identity.run_person_identity_job, "persons"),
}


@pytest.mark.parametrize("job", JOBS)
def test_rerun_replaces_the_tables_and_keeps_open_results(spark, job):
    run, table = JOBS[job]
    d = tables_dir("sf0.001")
    first = run(spark, d)
    before = current_run(spark, d, job)
    second = run(spark, d)
    after = current_run(spark, d, job)
    assert after.number == before.number + 1 and after.folder != before.folder
    rows = bag(first.collect())
    assert rows and rows == bag(second.collect()) == bag(job_table(spark, d, job, table).collect())
    assert len(os.listdir(job_folder(spark, d, job))) <= RUNS_KEPT
    assert sorted(os.listdir(after.folder)) == sorted(os.listdir(before.folder))


def test_runs_take_turns_and_a_failed_one_changes_nothing(spark):
    source = "built-source"
    with pytest.raises(LookupError):
        job_table(spark, source, "counting", "numbers")

    def count_to(n):
        with new_run(spark, source, "counting") as folder:
            result = materialize(spark.range(n), f"{folder}/numbers")
            if n == 3:
                raise ValueError("stopped before its last table")
            return result

    open_result = None
    for n in (1, 2, 3, 4, 5, 6):
        earlier, open_result = open_result, None
        if n == 3:
            with pytest.raises(ValueError):
                count_to(n)
            open_result = earlier
        else:
            open_result = count_to(n)
        assert job_table(spark, source, "counting", "numbers").count() == (2 if n == 3 else n)
        assert earlier is None or earlier.count() in (n - 1, n - 2)
    assert sorted(os.listdir(job_folder(spark, source, "counting"))) == [str(i) for i in range(RUNS_KEPT)]

"""Command line: run an end-to-end job or a load over a folder of tables.

    python -m subscriberlens experiment-readout /data/tables
    python -m subscriberlens b2b-benchmark /data/tables --show 20

Outputs go under the folder named by ``spark.checkpoint.dir`` (see
``subscriberlens.session.output_path``); the headline table is printed.
"""

from __future__ import annotations

import argparse

from .plans import ingest, jobs
from .session import build_session

JOBS = {
    "experiment-readout": jobs.run_experiment_readout_job,
    "trial-renewal": jobs.run_trial_renewal_job,
    "recognition": jobs.run_recognition_job,
    "paywall-conversion": jobs.run_paywall_conversion_job,
    "b2b-benchmark": jobs.run_b2b_benchmark_job,
    "load-pageviews": ingest.run_pageviews_ingest,
    "load-daily-status": ingest.run_user_daily_status_ingest,
    "upsert-subscriptions": ingest.run_subscriptions_upsert,
    "upsert-conversions": ingest.run_conversions_upsert,
    "merge-exposures": ingest.run_exposures_merge,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="subscriberlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows of the headline table to print")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    JOBS[args.job](spark, args.tables_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()

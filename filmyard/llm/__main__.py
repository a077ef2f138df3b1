"""Run one corpus job on a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from filmyard.jobs.registry import discover_jobs
from filmyard.llm import jobs
from filmyard.session import build_session
from filmyard.workspace import scratch_space, write_table

JOBS = discover_jobs(jobs)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job on the master configured by ``spark-submit``."""
    parser = argparse.ArgumentParser(prog="filmyard.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--data", required=True, help="folder of the documents and pages tables"
    )
    parser.add_argument(
        "--out", required=True, help="folder for the result and any archive"
    )
    args = parser.parse_args(argv)
    spark, job = build_session(), JOBS[args.job]
    options = {"out_dir": f"{args.out}/archive"} if job is jobs.archived_pages else {}
    with scratch_space(spark):
        write_table(job(spark, args.data, **options), f"{args.out}/{args.job}")


if __name__ == "__main__":
    main()

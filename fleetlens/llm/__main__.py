"""Run one corpus job and write its result as Parquet: ``python -m fleetlens.llm JOB DATA_DIR OUTPUT_DIR``."""

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fleetlens.llm.queries import (
    JOBS,
    SURROGATE_SECRET_CONFIG_KEY,
    indexed_neighbours,
    pseudonymized_texts,
    stored_token_ids,
)
from fleetlens.session import build_session
from fleetlens.sinks.output import OutputFolder

KEY_ENV_VAR = "SURROGATE_KEY"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="fleetlens.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "output_dir", help="gets the result as its subfolder 'table'"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    if options.job is pseudonymized_texts and not spark.conf.get(
        SURROGATE_SECRET_CONFIG_KEY, None
    ):
        if not os.environ.get(KEY_ENV_VAR):
            parser.error(
                f"Surrogates need a secret key, in {KEY_ENV_VAR} or in the setting {SURROGATE_SECRET_CONFIG_KEY}."
            )
        spark.conf.set(SURROGATE_SECRET_CONFIG_KEY, os.environ[KEY_ENV_VAR])
    job_kwargs = (
        {"output_dir": options.output_dir}
        if options.job in (stored_token_ids, indexed_neighbours)
        else {}
    )
    result = options.job(spark, options.data_dir, **job_kwargs)
    OutputFolder(spark, options.output_dir, options.data_dir).write_table(result)


if __name__ == "__main__":
    main()

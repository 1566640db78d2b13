"""Command line: run the layered pipeline, one stage per scheduler task or all at once.

    python -m carelake --config /data/pipeline.json                 # one-shot run
    python -m carelake --config /data/pipeline.json --stage bronze  # one stage
    python -m carelake --stage all --resume --run-id 2026-01-02T03:04:05+00:00

Without ``--config`` the configuration is the file named by ``PIPELINE_CONFIG_PATH``.
``--run-id`` (the run time, ISO 8601) ties the stages of one staged run together, so a
restarted run skips the stages it already finished.
"""

from __future__ import annotations

import argparse
import logging
import sys
from datetime import datetime

from pyspark.sql import SparkSession

from carelake.plans import pipeline

STAGES = {
    "extract": pipeline.run_stage_extract,
    "bronze": pipeline.run_stage_bronze,
    "silver": pipeline.run_stage_silver,
    "gold": pipeline.run_stage_gold,
    "kpis": pipeline.run_stage_kpis,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m carelake", description=__doc__.split("\n")[0])
    parser.add_argument("--config", help="pipeline configuration file (default: $PIPELINE_CONFIG_PATH)")
    parser.add_argument("--profile", help="storage profile (default: the configuration's 'profile' or local)")
    parser.add_argument("--stage", default="one-shot", choices=["one-shot", "all", *STAGES],
                        help="what to run (default: one-shot)")
    parser.add_argument("--resume", action="store_true", help="with --stage all, skip stages done for this run")
    parser.add_argument("--run-id", help="run time in ISO 8601, shared by the stages of one run")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName("carelake").getOrCreate()
    run_ts = datetime.fromisoformat(args.run_id) if args.run_id else None
    settings = pipeline.settings_from_config(args.config, args.profile, run_ts, spark)
    try:
        if args.stage == "one-shot":
            result = pipeline.run_one_shot(spark, settings=settings)
        elif args.stage == "all":
            results = pipeline.run_staged(spark, settings, resume=args.resume)
            result = next(reversed(results.values())) if results else None
        else:
            result = STAGES[args.stage](spark, settings)
    except ValueError as exc:
        logging.getLogger("carelake").error("%s", exc)
        return 1
    if result is not None:
        for row in result.collect():
            print("\t".join(str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())

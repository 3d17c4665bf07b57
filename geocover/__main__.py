"""Run one whole job from the command line.

    python -m geocover combine --tables /data/city --out /shared/out/combine-2026-04-01
    spark-submit --py-files geocover.zip geocover/__main__.py combine --tables /data/city

The session takes the master, shuffle partitions and ``spark.checkpoint.dir``
from the cluster's configuration and adds the library's defaults (adaptive
execution with skew-join splitting, UTC session time, no web UI).  Each job
writes into ``--out``, a folder that must not exist yet, or into a new folder
under the checkpoint folder when ``--out`` is not given.  The
folder written is printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from geocover.plans import jobs, publish
from geocover.session import DEFAULT_CONF, scratch_path
from geocover.streaming import incremental, late_answers

JOBS = {
    "provider-catalog": jobs.collect_provider_catalog,
    "provider-coverage": jobs.geocode_provider_coverage,
    "finish-coverage": jobs.finish_from_snapshot,
    "complete-coverage": jobs.estimate_missing_points,
    "publish": publish.publish_coverage_map,
    "refresh": publish.refresh_coverage_map,
    "combine": jobs.combine_coverage_export,
    "hierarchy": jobs.build_location_hierarchy,
    "tree": jobs.export_location_tree,
    "incremental": incremental.geocode_incrementally,
    "late-answers": late_answers.geocode_late_answers,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="geocover", description="Run one whole geocover job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder holding one Parquet table per input name")
    parser.add_argument("--out", default=None, help="new output folder (default: a fresh folder)")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"geocover-{args.job}")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    out = args.out or scratch_path(spark, args.job)
    result = JOBS[args.job](spark, args.tables, out)
    print(f"{args.job}: {result.count()} rows written under {out}")


if __name__ == "__main__":
    main()

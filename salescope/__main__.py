"""Command line: run one job over a folder of raw tables.

    spark-submit --py-files salescope.zip --conf spark.checkpoint.dir=<shared folder> \\
        salescope/__main__.py <job> <input folder> [--output <folder>] [--show N]

    python -m salescope <job> <input folder> [--output <folder>] [--show N]

Without ``--output`` the first rows are printed; with it the result is stored
as Parquet, replacing any earlier copy. A run whose data tests fail, or that
withholds a mart, ends with an error after its report.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from salescope.plans import insights, marts, reports
from salescope.streaming import events as streams


def jobs() -> dict:
    """Every public job taking ``(spark, root)``, by name."""
    found = {}
    for module in (marts, reports, insights, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            returns = inspect.signature(fn).return_annotation
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "root"] and returns == "DataFrame"
                    and name != "event_stream"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="salescope", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding the raw Parquet tables")
    parser.add_argument("--output", help="store the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"salescope-{args.job}").getOrCreate()
    df = available[args.job](spark, args.root)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    for verdict in {"passed", "released"} & set(df.columns):
        if not df.where(~df[verdict]).isEmpty():
            raise SystemExit(f"{args.job}: not everything {verdict}")


if __name__ == "__main__":
    main()

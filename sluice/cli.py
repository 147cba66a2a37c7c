"""Command line: run every dataflow of a spec file.

    python -m sluice spec.json --max-parallel 4
    spark-submit --py-files sluice.zip sluice/cli.py spec.json

The session comes from ``SparkSession.builder.getOrCreate()``, so settings
given to ``spark-submit`` apply.  When ``spark.sql.codegen.hugeMethodLimit``
is not set, the command sets it to 8000 so that wide rule sets run as
JIT-compiled code.  Each dataflow's status is printed; the exit code is 1
when any dataflow failed.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from sluice.plans.dataflow import run_all


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sluice", description="Run the dataflows of a spec file on Spark.")
    parser.add_argument("spec", help="JSON spec file with a 'dataflows' list")
    parser.add_argument("--max-parallel", type=int, default=4, help="dataflows run at the same time (default 4)")
    args = parser.parse_args(argv)
    if args.max_parallel <= 0:
        parser.error("--max-parallel must be greater than zero")
    with open(args.spec, encoding="utf-8") as f:
        spec = json.load(f)
    spark = SparkSession.builder.appName("sluice").getOrCreate()
    if not spark.sparkContext.getConf().contains("spark.sql.codegen.hugeMethodLimit"):
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    results = run_all(spark, spec, max_parallel=args.max_parallel)
    for r in results:
        line = f"{r.flow}\t{r.status}\taccepted={r.accepted_rows}\trejected={r.rejected_rows}"
        print(line if r.status == "OK" else f"{line}\t{r.error}")
    return 0 if all(r.status == "OK" for r in results) else 1


if __name__ == "__main__":
    sys.exit(main())

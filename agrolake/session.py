"""Session settings the jobs are tuned for, and a command line to run one job.

    python -m agrolake <job> <folder of landed tables> [--show N]

Adaptive execution re-plans joins and shuffle sizes from measured stage output
(coalescing small partitions, splitting skewed ones); the shared checkpoint
folder must be set by the cluster (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs expect; a cluster may raise the partition counts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(app: str = "agrolake", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def jobs() -> dict:
    from agrolake.plans import reports, runs
    from agrolake.streaming import flows

    found = {}
    for module in (reports, runs, flows):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    import argparse

    parser = argparse.ArgumentParser(prog="agrolake", description="Run one agrolake job over landed tables.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("source_dir")
    parser.add_argument("--root", help="folder of a lake or stream that lasts between runs, for jobs that keep one")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    spark = build_session(f"agrolake-{args.job}")
    kept = {"root": args.root} if args.root else {}
    jobs()[args.job](spark, args.source_dir, **kept).show(args.show, truncate=False)

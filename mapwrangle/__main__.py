"""Run one job from the command line: ``python -m mapwrangle <job> <source> [--out PATH]``.

Works the same under ``spark-submit``; the session comes from the environment. Without ``--out``
the result is shown; with it, the result is written as Parquet to PATH (which must not exist yet).
``osm_file_to_tables`` also takes ``--target``, a new folder for the five tables, and ``--strict``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from mapwrangle.plans import areas, cleaning, jobs, names, network, quality, reports, shaping, streams, updates, xml

MODULES = (cleaning, shaping, quality, reports, xml, names, network, areas, jobs, updates, streams)


def available_jobs() -> dict:
    """Every public job function ``(spark, source, ...) -> DataFrame`` of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name.endswith("_at"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:1] == ["spark"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv=None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="mapwrangle", description="Run a mapwrangle job.")
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument(
        "source",
        help="folder holding osm_node, osm_way, osm_relation, osm_extract_files (Parquet); "
        "for osm_file_to_tables the .osm file, for stored_tables_report the folder of the five tables",
    )
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--target", help="new folder for the tables that the job stores")
    parser.add_argument("--strict", action="store_true", help="fail on an invalid element instead of setting it aside")
    args = parser.parse_args(argv)
    job = registry[args.job]
    options = {name: value for name in ("target", "strict") if (value := getattr(args, name))}
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"mapwrangle-{args.job}").getOrCreate()
    result = job(spark, args.source, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()

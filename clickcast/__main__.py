"""Command line: ``python -m clickcast {train,test,predict,help} --input ... --output ... [--model ...]``.

``train`` fits the default forest on labelled impressions and writes the model folder to
``--output``; ``test`` scores labelled impressions with ``--model``, writes the CSV export and the
evaluation report; ``predict`` scores unlabelled requests and writes them with the predicted label.
Input is JSON lines (``--format json``, the default) or Parquet. Arguments are checked before a
session is started or any data is read.
"""

from __future__ import annotations

import argparse
import json
import sys

from clickcast.operators.models import MODEL_TYPES, RANDOM_FOREST
from clickcast.plans.training import COMMANDS, run_command, validate_command


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="clickcast", description="Click prediction on ad-impression logs.")
    p.add_argument("command", choices=[*COMMANDS, "help"])
    p.add_argument("--input")
    p.add_argument("--output")
    p.add_argument("--model")
    p.add_argument("--model-type", default=RANDOM_FOREST, choices=MODEL_TYPES)
    p.add_argument("--format", default="json", choices=["json", "parquet"])
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if args.command == "help":
        parser().print_help()
        return 0
    validate_command(args.command, args.input, args.output, args.model)

    from pyspark.sql import SparkSession

    from clickcast.sources.json_lines import read_impressions_json

    spark = SparkSession.builder.appName(f"clickcast-{args.command}").getOrCreate()

    def read_input():
        if args.format == "parquet":
            return spark.read.parquet(args.input)
        return read_impressions_json(spark, args.input)

    report = run_command(args.command, read_input, args.input, args.output, args.model, args.model_type)
    print(json.dumps(report))
    return 0


if __name__ == "__main__":
    sys.exit(main())

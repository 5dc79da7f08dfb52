"""Command line: run the scale, sample and knn commands as Spark jobs.

::

    python -m cardknn scale  DATA_DIR OUT_DIR
    python -m cardknn sample DATA_DIR OUT_DIR [P]     (default 0.7)
    python -m cardknn knn    DATA_DIR OUT_DIR [K]     (default 3)
    python -m cardknn scale  CSV_DIR  OUT_DIR --text
    python -m cardknn knn    TEXT_DIR OUT_DIR [K] --text

On a cluster: ``spark-submit --py-files cardknn.zip cardknn/__main__.py scale
DATA_DIR OUT_DIR`` and so on, with ``OUT_DIR`` on a shared file system.

``scale`` reads ``DATA_DIR/card_txns.parquet`` and stores the scaler and the
scaled dataset under ``OUT_DIR``; ``sample`` splits the stored scaled
dataset; ``knn`` classifies the stored test rows and prints the report. Each
command reads what the previous one stored, and a rerun replaces its own
outputs. ``normalize`` is accepted for ``scale``.

With ``--text``, ``scale`` reads comma-separated transaction files instead,
and ``knn`` the label-first folders ``stratified_train`` and
``stratified_test`` under ``TEXT_DIR``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cardknn.plans.pipeline import (
    knn_command,
    sample_command,
    scale_command,
    scale_text_command,
    split_from_text,
)
from cardknn.sources.reports import read_report
from cardknn.sources.storage import read_published
from cardknn.sources.tables import read_card_txns

COMMANDS = ("scale", "sample", "knn")


def parse(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="cardknn", description="kNN fraud classification on Spark")
    parser.add_argument("command", type=lambda s: "scale" if s.strip().lower() == "normalize" else s.strip().lower())
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("value", nargs="?", default=None, help="p for sample, k for knn")
    parser.add_argument("--text", action="store_true", help="read text files instead of stored tables")
    args = parser.parse_args(argv)
    if args.command not in COMMANDS:
        parser.error(f"unknown command {args.command!r}; use one of {', '.join(COMMANDS)}")
    if args.command == "scale" and args.value is not None:
        parser.error("scale takes no value")
    if args.command == "sample" and args.text:
        parser.error("sample reads what scale has stored")
    if args.command == "sample":
        args.value = 0.7 if args.value is None else float(args.value)
        if not 0.0 <= args.value <= 1.0:
            parser.error("p must lie in [0, 1]")
    if args.command == "knn":
        args.value = 3 if args.value is None else int(args.value)
        if args.value < 1:
            parser.error("k must be at least 1")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"cardknn-{args.command}").getOrCreate()
    if args.command == "scale" and args.text:
        scale_text_command(spark, args.data_dir, args.out_dir)
    elif args.command == "scale":
        scale_command(read_card_txns(spark, args.data_dir), args.out_dir)
    elif args.command == "sample":
        sample_command(read_published(spark, f"{args.out_dir}/scaled"), args.out_dir, p=args.value)
    else:
        if args.text:
            split = split_from_text(spark, args.data_dir, args.out_dir)
        else:
            split = read_published(spark, f"{args.out_dir}/split")
        knn_command(split, args.out_dir, k=args.value)
        for row in read_report(spark, f"{args.out_dir}/report").collect():
            print(f"{row['metric']}: {row['value']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

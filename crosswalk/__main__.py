"""Command line: run the end-to-end harmonisation.

    python -m crosswalk --export mms_export.parquet --rules cause_rules.parquet \
        --records urgencias.parquet --out harmonised/

or ``spark-submit`` this module with the same arguments.  Writes
``catalog``, ``dictionary``, ``curated`` and ``reports/<name>`` under ``--out``.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from crosswalk.plans.pipeline import harmonise


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crosswalk", description=__doc__.splitlines()[0])
    parser.add_argument("--export", required=True, help="classification export (Parquet)")
    parser.add_argument("--rules", required=True, help="ordered mapping rules (Parquet)")
    parser.add_argument("--records", required=True, help="records with free-text labels (Parquet)")
    parser.add_argument("--out", required=True, help="output folder")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = SparkSession.builder.appName("crosswalk").getOrCreate()
    curated = harmonise(spark, args.export, args.rules, args.records, args.out)
    logging.getLogger("crosswalk").info("curated records written to %s/curated (%s columns)", args.out, len(curated.columns))


if __name__ == "__main__":
    main()

"""Readers for the three raw inputs, each with its declared schema.

Reading with a declared schema (instead of inference) keeps a file with a
drifting type from silently changing the plan, and lets Catalyst prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswalk.schemas import EXPORT_SCHEMA, RECORD_SCHEMA, RULE_SCHEMA
from crosswalk.session import path_exists

EXPORT_TABLE = "mms_export"
RULE_TABLE = "cause_rules"
RECORD_TABLE = "urgencias"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def require(spark: SparkSession, *paths: str) -> None:
    """Raise before any work starts when an input is missing."""
    missing = [p for p in paths if not path_exists(spark, p)]
    if missing:
        raise FileNotFoundError("missing input: " + ", ".join(missing))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The classification export sheet (15 columns)."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The raw emergency-care records (17 columns), values unchanged."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """The ordered rule list (7 columns), without validation."""
    return spark.read.schema(RULE_SCHEMA).parquet(path)


def rule_table(rules: DataFrame) -> DataFrame:
    """Validate an ordered rule list and return it unchanged.

    Fails when any field is null or a ``rule_order`` repeats: "first rule
    wins" needs a total order.  The check is one aggregation over the rule
    list, whose partial aggregates keep the shuffle to one row per task.
    """
    checks = rules.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("rule_order").alias("orders"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in rules.columns],
    ).first()
    nulls = [c for c in rules.columns if checks[f"null_{c}"]]
    if nulls:
        raise ValueError(f"rules with a null field: {', '.join(nulls)}")
    if checks["orders"] != checks["n"]:
        raise ValueError(f"rule_order repeats: {checks['n'] - checks['orders']} duplicate(s)")
    return rules


def rules_from_list(spark: SparkSession, rules: list[tuple], step: int = 10) -> DataFrame:
    """A rule table from an ordered list of six-field rules.

    Each rule is ``(label, code, epidemiological group, management group,
    is_total, is_residual)``; its position in the list gives ``rule_order``
    (``step``, ``2 * step``, ...), so the first rule of a key wins.
    """
    rows = [(step * (i + 1), *rule) for i, rule in enumerate(rules)]
    return rule_table(spark.createDataFrame(rows, RULE_SCHEMA))


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rules kept as CSV with a header row, read with the declared schema and validated."""
    return rule_table(spark.read.schema(RULE_SCHEMA).option("header", True).option("mode", "FAILFAST").csv(path))


def load_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate the rule list."""
    return rule_table(read_rules(spark, path))

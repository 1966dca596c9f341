"""A stored table of latest loads, kept current by merging deliveries into it.

The table holds one curated row per natural key (establishment, form line,
week): the row with the latest load time.  It is stored by week (see
:mod:`crosswalk.plans.versions`).  A merge reads back only the weeks present in
the incoming rows, merges them by natural key and publishes the new weeks
together, so the cost of a delivery follows the weeks it touches, and a stop at
any point loses nothing.

Merging is idempotent (equal key and load time means identical rows), and a
late-arriving older load never replaces a newer stored row, so replaying a
delivery after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswalk.operators.common import stored
from crosswalk.operators.curate import latest_by_week
from crosswalk.plans.versions import WEEK, current_versions, of_parts, read_parts, replace_parts
from crosswalk.session import path_exists


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The stored latest-load table."""
    return read_parts(spark, table)


def merge_into_latest(spark: SparkSession, table: str, incoming: DataFrame, by_week: bool = False) -> DataFrame:
    """Merge curated ``incoming`` rows into the latest-load table at ``table``.

    ``by_week`` says that ``incoming`` comes from
    :func:`crosswalk.operators.curate.latest_by_week`, so that a new table takes
    it as it is.  Returns the weeks that were rewritten, one row each.
    """
    if not path_exists(spark, f"{table}/rows"):
        replace_parts(spark, table, incoming if by_week else latest_by_week(incoming), None, grouped=True)
        return current_versions(spark, table).select(WEEK)
    # Stored once: the weeks it touches and the merge both read it.
    incoming = stored(incoming, "incoming-loads")
    weeks = stored(incoming.select(WEEK).distinct(), "touched-weeks")
    before = of_parts(read_parts(spark, table, incoming.schema), weeks)
    merged = latest_by_week(before.select(*incoming.columns).unionByName(incoming))
    replace_parts(spark, table, merged, weeks, grouped=True)
    return weeks


def upsert_latest(
    spark: SparkSession, table: str, curated_deliveries: DataFrame, by_week: bool = False
) -> DataFrame:
    """Merge deliveries into the table and return the whole stored table,
    columns in the order of the deliveries."""
    merge_into_latest(spark, table, curated_deliveries, by_week)
    return read_latest(spark, table).select(*curated_deliveries.columns)

"""What the records said at an earlier time, before later loads corrected them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswalk.schemas import LOAD_TIME, NATURAL_KEY


def records_as_known_on(records: DataFrame, asked: DataFrame, columns: list[str]) -> DataFrame:
    """Each row of ``asked`` with the load that was valid then.

    ``asked`` holds establishments, form lines and weeks with a time
    ``consulta``; the answer is the latest load up to that time, with its load
    time and ``columns``, all null if there was none yet.  Loads and questions
    meet in one shuffle on the natural key: sorted by time, each question takes
    the last load before it, so no pair of them is ever formed.  Repeated
    questions get an answer each.
    """
    load = F.struct(LOAD_TIME, *columns)
    loads = records.select(*NATURAL_KEY, F.col(LOAD_TIME).alias("consulta"), load.alias("_load"), F.lit(False).alias("_asked"))
    rows = loads.unionByName(asked.select(*NATURAL_KEY, "consulta", F.lit(True).alias("_asked")), allowMissingColumns=True)
    # A load at the very time of a question is known by then.
    so_far = Window.partitionBy(*NATURAL_KEY).orderBy("consulta", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    answered = rows.withColumn("_load", F.last("_load", ignorenulls=True).over(so_far)).where("_asked")
    return answered.select(*NATURAL_KEY, "consulta", "_load.*")

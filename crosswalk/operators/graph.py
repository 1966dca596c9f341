"""Connected components of the label-key / form-line graph.

A form line (``IdCausa``) keeps its meaning across years while its printed
wording changes, so keys that the same lines connect are spellings of one
cause.  Nodes are the non-empty label keys and the form lines; each record
with a label adds an edge between its key and its line.

Lines that share a key are linked to the smallest line of that key, so a hot
line or key adds few links, and the components of these links are found in a
number of passes that grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswalk.operators.common import stored
from crosswalk.operators.components import connected_components
from crosswalk.schemas import LABEL_COLUMN


def key_line_edges(keyed: DataFrame, label_col: str = LABEL_COLUMN) -> DataFrame:
    """Distinct (key, line) pairs of records with a label and a non-empty key."""
    return (
        keyed.where(F.col(label_col).isNotNull() & (F.col("glosa_norm") != ""))
        .select("glosa_norm", "IdCausa")
        .distinct()
    )


def line_components(edges: DataFrame) -> DataFrame:
    """``(IdCausa, componente)``: each line with the smallest line id of its component."""
    first = edges.groupBy("glosa_norm").agg(F.min("IdCausa").alias("a"))
    links = edges.join(first, "glosa_norm").select("a", F.col("IdCausa").alias("b"))
    return connected_components(links).toDF("IdCausa", "componente")


def label_line_components(keyed: DataFrame, label_col: str = LABEL_COLUMN) -> DataFrame:
    """Per key: its component (smallest line id), and the component's line and key counts."""
    edges = stored(key_line_edges(keyed, label_col), "label-lines")
    lines = line_components(edges)
    keys = edges.join(lines, "IdCausa").groupBy("glosa_norm").agg(F.min("componente").alias("componente"))
    n_lines = lines.groupBy("componente").agg(F.count(F.lit(1)).alias("n_lineas"))
    n_keys = keys.groupBy("componente").agg(F.count(F.lit(1)).alias("n_llaves"))
    return keys.join(n_lines, "componente").join(n_keys, "componente").select(
        "glosa_norm", "componente", "n_lineas", "n_llaves"
    )

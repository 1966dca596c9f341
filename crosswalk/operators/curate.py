"""Attach dictionary columns to emergency-care records by their label key.

The records are the large table and are never shuffled for curation, so a
hot label (the total line holds about a tenth of all rows) costs nothing
extra.  Labels repeat massively (thousands of spellings over millions of
rows), so the regex work of the key is done once per distinct spelling:

1. the distinct spellings are collected by a partial aggregation over the
   label column alone (a cheap, column-pruned scan);
2. each spelling is keyed and looked up in the dictionary, giving a small
   spelling -> dictionary-entry map, which is stored for this run;
3. the map is joined to the records on the raw spelling.  Spark knows its size
   in bytes: below the broadcast threshold it costs one hash probe per record,
   above it a shuffle that adaptive execution splits where a label is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosswalk.functions.text import label_key, with_label_key
from crosswalk.operators.common import stored
from crosswalk.operators.dictionary import dictionary_key_collisions
from crosswalk.schemas import ATTACHED_COLUMNS, LABEL_COLUMN, LOAD_TIME, NATURAL_KEY

_KEY = "__label_key"
_LABEL = "__label_spelling"


# Up to so many rows, some tens of MB, a lookup is sent to every task where the records must stay in place.
SENT_ROWS = 100_000


class DuplicateKeyError(ValueError):
    """The dictionary holds a label key more than once."""


def _spellings(records: DataFrame, label_col: str) -> DataFrame:
    """Distinct non-null spellings of ``label_col`` with their key."""
    labels = records.select(F.col(label_col).alias(_LABEL)).where(F.col(_LABEL).isNotNull()).distinct()
    return labels.select(_LABEL, label_key(_LABEL).alias(_KEY))


def _join_spellings(records: DataFrame, spelling_map: DataFrame, label_col: str, columns: list[str]) -> DataFrame:
    joined = records.join(spelling_map, records[label_col] == spelling_map[_LABEL], "left")
    return joined.select(*[records[c] for c in records.columns], *[spelling_map[c] for c in columns])


def _sent(lookup: DataFrame) -> DataFrame | None:
    """``lookup``, to be sent to every task, or ``None`` if it is too large for that."""
    return F.broadcast(lookup) if lookup.count() <= SENT_ROWS else None


def derive_key(records: DataFrame, label_col: str = LABEL_COLUMN, name: str = "glosa_norm") -> DataFrame:
    """Records followed by the label key of ``label_col`` (null for a null label)."""
    keys = stored(_spellings(records, label_col).withColumnRenamed(_KEY, name), "label-keys")
    return _join_spellings(records, keys, label_col, [name])


def prepared_dictionary(dictionary: DataFrame) -> DataFrame:
    """The dictionary, stored for this run and checked before it meets the records.

    Fails when a key repeats, since every record with that key would be
    multiplied.
    """
    small = stored(dictionary, "dictionary")
    collisions = dictionary_key_collisions(small).limit(5).collect()
    if collisions:
        listed = ", ".join(f"{r['glosa_norm']!r} x{r['filas']}" for r in collisions)
        raise DuplicateKeyError(f"dictionary keys repeat: {listed}")
    return small


def attached_names(records: DataFrame) -> dict[str, str]:
    """The name each dictionary column takes next to the records' own columns.

    One that a record column already bears, ignoring case, gets the suffix ``_right``.
    """
    taken = {c.lower() for c in records.columns}
    return {c: (f"{c}_right" if c.lower() in taken else c) for c in ATTACHED_COLUMNS}


def curate(
    records: DataFrame,
    dictionary: DataFrame,
    label_col: str = LABEL_COLUMN,
    checked: bool = False,
    per_record: bool = False,
    spellings_from: DataFrame | None = None,
    grouped_by: str | None = None,
) -> DataFrame:
    """Every record, unchanged, followed by the ten dictionary columns.

    Rows with a null label, an empty key or no matching key keep the ten
    columns null; the row count equals the input's.  Pass ``checked=True``
    when ``dictionary`` already went through :func:`prepared_dictionary`,
    and ``per_record=True`` to key every record directly (for small tables and
    for a stream, which can be read once only).  ``spellings_from`` takes the
    spellings from another table that holds every one of ``records``, such as
    the raw table that ``records`` is derived from at some cost.  ``grouped_by``
    names a column whose equal values lie together in ``records`` and must do so
    in the result: the records then stay in place, or are grouped again if the
    lookup is too large to come to them.
    """
    lookup = dictionary if checked else prepared_dictionary(dictionary)
    names = attached_names(records)
    entries = lookup.select(F.col("glosa_norm").alias(_KEY), *[F.col(c).alias(n) for c, n in names.items()])
    if per_record:
        sent = _sent(entries) if grouped_by else None
        joined = with_label_key(records, label_col, _KEY).join(entries if sent is None else sent, _KEY, "left")
        joined = joined.select(*records.columns, *names.values())
        return joined.hint("rebalance", grouped_by) if grouped_by and sent is None else joined
    source = records if spellings_from is None else spellings_from
    # A left join: an inner one would let Spark filter the records by their key,
    # and so compute it for each of them, before they are made distinct.
    spelling_map = stored(_spellings(source, label_col).join(entries, _KEY, "left").drop(_KEY), "label-entries")
    sent = _sent(spelling_map) if grouped_by else None
    joined = _join_spellings(records, spelling_map if sent is None else sent, label_col, list(names.values()))
    return joined.hint("rebalance", grouped_by) if grouped_by and sent is None else joined


def join_label_lookup(records: DataFrame, dictionary: DataFrame, label_col: str = LABEL_COLUMN) -> DataFrame:
    """Per record: its identifiers, label, key, and the matched code and tier."""
    lookup = prepared_dictionary(dictionary)
    keyed = derive_key(records.select(*NATURAL_KEY, LOAD_TIME, label_col), label_col)
    entries = lookup.select("glosa_norm", "codigo_tallo_cie11", "precision_semantica")
    joined = keyed.join(entries, "glosa_norm", "left")
    return joined.select(
        "IdEstablecimiento",
        "IdCausa",
        "Fecha",
        "FechaCarga",
        label_col,
        "glosa_norm",
        "codigo_tallo_cie11",
        "precision_semantica",
    )


def latest_loads(records: DataFrame) -> DataFrame:
    """One row per natural key (establishment, form line, week): the latest load.

    Rows equal in the key and load time are identical copies, so any of them
    may stand for the group.  This is one shuffle on the natural key, which
    has no hot values (each key holds a handful of loads); Spark plans the
    ``row_number() == 1`` filter with a partial group limit before the shuffle.
    """
    return _latest_of(records, NATURAL_KEY)


def _latest_of(records: DataFrame, key: list[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(F.col(LOAD_TIME).desc())
    return records.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_by_week(records: DataFrame) -> DataFrame:
    """As :func:`latest_loads`, for whole rows that are then stored by week.

    The rows move once, into ranges of weeks and establishments of about equal
    size, and are sorted there by week.  So they can be written by week as they
    lie, and no row is sorted before it moves, which would spill large inputs.
    """
    ranges = records.repartitionByRange("Fecha", "IdEstablecimiento")
    return _latest_of(ranges, ["Fecha", "IdEstablecimiento", "IdCausa"])


def merge_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` by natural key, the later load winning.

    Idempotent: merging the same deliveries again changes nothing, and an
    older late arrival never replaces a newer stored row.
    """
    return latest_loads(stored.unionByName(incoming))

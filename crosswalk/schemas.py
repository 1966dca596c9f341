"""Declared schemas of the three raw inputs and the column orders of outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Classification export sheet, as decoded from the workbook.
EXPORT_SCHEMA = StructType(
    [
        StructField("FoundationURI", StringType()),
        StructField("LinearizationURI", StringType()),
        StructField("Code", StringType()),
        StructField("Title", StringType()),
        StructField("ClassKind", StringType()),
        StructField("DepthInKind", LongType()),
        StructField("IsResidual", StringType()),
        StructField("ChapterNo", StringType()),
        StructField("BrowserLink", StringType()),
        StructField("isLeaf", StringType()),
        StructField("Grouping1", StringType()),
        StructField("Grouping2", StringType()),
        StructField("Grouping3", StringType()),
        StructField("Grouping4", StringType()),
        StructField("Grouping5", StringType()),
    ]
)

# Ordered label-to-code rules; the earliest rule_order wins per label key.
RULE_SCHEMA = StructType(
    [
        StructField("rule_order", LongType()),
        StructField("glosa_original", StringType()),
        StructField("codigo", StringType()),
        StructField("grupo_epi", StringType()),
        StructField("grupo_gest", StringType()),
        StructField("es_total", BooleanType()),
        StructField("es_residual", BooleanType()),
    ]
)

# Weekly emergency-care counts per establishment and form line.
RECORD_SCHEMA = StructType(
    [
        StructField("IdEstablecimiento", LongType()),
        StructField("NombreEstablecimiento", StringType()),
        StructField("TipoEstablecimiento", StringType()),
        StructField("CodigoRegion", LongType()),
        StructField("IdCausa", LongType()),
        StructField("GlosaCausa", StringType()),
        StructField("Total", LongType()),
        StructField("Menores1", LongType()),
        StructField("De1a4", LongType()),
        StructField("De5a14", LongType()),
        StructField("De15a64", LongType()),
        StructField("De65ymas", LongType()),
        StructField("Fecha", DateType()),
        StructField("Anio", IntegerType()),
        StructField("Semana", IntegerType()),
        StructField("FechaCarga", TimestampType()),
        StructField("Archivo", StringType()),
    ]
)

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
LABEL_COLUMN = "GlosaCausa"
AGE_BANDS = ["Menores1", "De1a4", "De5a14", "De15a64", "De65ymas"]
# A delivery is identified by establishment, form line and week; the row with
# the latest load time is the valid one.
NATURAL_KEY = ["IdEstablecimiento", "IdCausa", "Fecha"]
LOAD_TIME = "FechaCarga"
DELIVERY_FILE = "Archivo"

CATALOG_COLUMNS = [
    "codigo_tallo",
    "descripcion",
    "capitulo",
    "nombre_capitulo",
    "profundidad",
    "es_hoja",
    "es_residual",
    "uri_mms",
    "uri_foundation",
]

DICTIONARY_COLUMNS = [
    "glosa_norm",
    "glosa_original",
    "codigo_tallo_cie11",
    "grupo_epidemiologico",
    "grupo_gestion_red",
    "es_total",
    "es_residual",
    "precision_semantica",
    "riesgo_quiebre_serie",
    "nombre_capitulo",
    "descripcion_cie11",
]
# The dictionary columns attached to each record (the key itself is not kept).
ATTACHED_COLUMNS = DICTIONARY_COLUMNS[1:]

# Target codes whose chapter changed between classification revisions, so
# their historical series break.
SERIES_BREAK_CODES = ("1E32", "8B20")
# Sentinel target of operational (non-clinical) form lines.
OPERATIONAL_CODE = "OP00"
# Targets that are not catalog codes by design: the operational sentinel and
# the chapter-level numbers used by aggregate rules.
UNRESOLVED_EXEMPT = ("OP00", "11", "12", "06", "22", "21")

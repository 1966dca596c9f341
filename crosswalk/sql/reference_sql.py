"""Reference SQL for the queries, for DuckDB over the raw tables as views.

Each constant states, in plain SQL, what one query returns; the tests run
it next to the Spark job on the same tables and compare rows.  The patterns
are RE2/Java-compatible spellings of the label-key steps (see
:mod:`crosswalk.functions.text`); DuckDB needs the ``'g'`` flag to replace
every match.
"""

from __future__ import annotations

# Unicode White_Space as a character class body.
_WS = r"\t-\r\x{85}\p{Z}"


def _label_key_sql(x: str) -> str:
    steps = [
        (r"\x{A0}", " "),
        (r"\A[ \x{A0}.-]+", ""),
        (rf"[{_WS}]*\([^)\n]*\)[{_WS}]*", " "),
        (rf"[{_WS}]*[A-Z][0-9]{{2}}[^\n]*\z", ""),
        (rf"\A[{_WS}]+|[{_WS}]+\z", ""),
    ]
    for pattern, repl in steps:
        x = f"regexp_replace({x}, '{pattern}', '{repl}', 'g')"
    return f"upper({x})"


# The catalog: coded export rows with their chapter title.
CATALOG_CTE = rf"""
chapters AS (
  SELECT DISTINCT ChapterNo AS capitulo, Title AS nombre_capitulo FROM mms_export WHERE ClassKind = 'chapter'
),
catalog AS (
  SELECT e.Code AS codigo_tallo,
         regexp_replace(e.Title, '\A[{_WS}-]+', '', 'g') AS descripcion,
         e.ChapterNo AS capitulo,
         c.nombre_capitulo,
         CAST(e.DepthInKind AS SMALLINT) AS profundidad,
         contains(lower(e.isLeaf), 'true') AS es_hoja,
         contains(lower(e.IsResidual), 'true') AS es_residual,
         e.LinearizationURI AS uri_mms,
         e.FoundationURI AS uri_foundation
  FROM mms_export e LEFT JOIN chapters c ON e.ChapterNo = c.capitulo
  WHERE e.Code IS NOT NULL AND regexp_replace(e.Code, '\A[{_WS}]+|[{_WS}]+\z', '', 'g') <> ''
)"""

# Rules with their key and rank within the key.
RANKED_RULES_CTE = f"""
keyed_rules AS (
  SELECT *, {_label_key_sql("glosa_original")} AS glosa_norm FROM cause_rules
),
ranked_rules AS (
  SELECT *, row_number() OVER (PARTITION BY glosa_norm ORDER BY rule_order) AS rn,
         min(rule_order) OVER (PARTITION BY glosa_norm) AS kept_rule_order
  FROM keyed_rules WHERE glosa_norm <> ''
)"""

# The dictionary: the first rule per key, graded and enriched.
DICTIONARY_CTE = f"""{CATALOG_CTE},{RANKED_RULES_CTE},
dictionary AS (
  SELECT r.glosa_norm, r.glosa_original, r.codigo AS codigo_tallo_cie11,
         r.grupo_epi AS grupo_epidemiologico, r.grupo_gest AS grupo_gestion_red,
         r.es_total, r.es_residual,
         CASE WHEN r.es_total THEN 'Agregada' WHEN r.es_residual THEN 'Proxy' ELSE 'Exacta' END AS precision_semantica,
         CASE WHEN r.codigo IN ('1E32', '8B20') THEN 'Alto' ELSE 'Bajo' END AS riesgo_quiebre_serie,
         coalesce(c.nombre_capitulo, '-') AS nombre_capitulo,
         coalesce(c.descripcion, r.grupo_epi) AS descripcion_cie11
  FROM ranked_rules r LEFT JOIN catalog c ON r.codigo = c.codigo_tallo
  WHERE r.rn = 1
)"""

# Records with their label key.
KEYED_RECORDS_CTE = f"""
keyed_records AS (
  SELECT *, {_label_key_sql("GlosaCausa")} AS glosa_norm FROM urgencias
)"""

_ATTACHED = """d.glosa_original, d.codigo_tallo_cie11, d.grupo_epidemiologico, d.grupo_gestion_red,
         d.es_total, d.es_residual, d.precision_semantica, d.riesgo_quiebre_serie,
         d.nombre_capitulo, d.descripcion_cie11"""

_RAW = """u.IdEstablecimiento, u.NombreEstablecimiento, u.TipoEstablecimiento, u.CodigoRegion, u.IdCausa,
         u.GlosaCausa, u.Total, u.Menores1, u.De1a4, u.De5a14, u.De15a64, u.De65ymas, u.Fecha, u.Anio,
         u.Semana, u.FechaCarga, u.Archivo"""

# Curated records: every record with the ten dictionary columns.
CURATED_CTE = f"""{DICTIONARY_CTE},{KEYED_RECORDS_CTE},
curated AS (
  SELECT {_RAW}, u.glosa_norm AS _key,
         {_ATTACHED}
  FROM keyed_records u LEFT JOIN dictionary d ON u.glosa_norm = d.glosa_norm
),
latest AS (
  SELECT * FROM curated
  QUALIFY row_number() OVER (PARTITION BY IdEstablecimiento, IdCausa, Fecha ORDER BY FechaCarga DESC) = 1
),
clinical_latest AS (
  SELECT * FROM latest
  WHERE codigo_tallo_cie11 IS NOT NULL AND codigo_tallo_cie11 <> 'OP00' AND NOT coalesce(es_total, false)
)"""

_CURATED_COLUMNS = """IdEstablecimiento, NombreEstablecimiento, TipoEstablecimiento, CodigoRegion, IdCausa,
       GlosaCausa, Total, Menores1, De1a4, De5a14, De15a64, De65ymas, Fecha, Anio, Semana, FechaCarga, Archivo,
       glosa_original, codigo_tallo_cie11, grupo_epidemiologico, grupo_gestion_red, es_total, es_residual,
       precision_semantica, riesgo_quiebre_serie, nombre_capitulo, descripcion_cie11"""


def _distinct_label_step(expr: str) -> str:
    return f"SELECT glosa, {expr} AS resultado FROM (SELECT DISTINCT GlosaCausa AS glosa FROM urgencias)"


BUILD_CATALOG = f"WITH {CATALOG_CTE} SELECT * FROM catalog"

CATALOG_PROFILE = f"""WITH {CATALOG_CTE}
SELECT count(*) AS codigos,
       count(DISTINCT coalesce(capitulo, chr(0) || 'null')) AS capitulos,
       count(*) FILTER (WHERE es_hoja) AS hojas,
       count(*) FILTER (WHERE es_residual) AS residuales
FROM catalog"""

CATALOG_CHAPTER_PROFILE = f"""WITH {CATALOG_CTE}
SELECT capitulo, count(*) AS codigos,
       count(*) FILTER (WHERE es_hoja) AS hojas,
       count(*) FILTER (WHERE es_residual) AS residuales,
       max(profundidad) AS max_profundidad
FROM catalog GROUP BY capitulo"""

CATALOG_CODE_COLLISIONS = f"""WITH {CATALOG_CTE}
SELECT codigo_tallo, count(*) AS filas, count(DISTINCT catalog) AS distintas
FROM catalog GROUP BY codigo_tallo HAVING count(*) >= 2"""

CHAPTER_LOOKUP = "SELECT DISTINCT ChapterNo AS capitulo, Title AS nombre_capitulo FROM mms_export WHERE ClassKind = 'chapter'"

CHAPTER_TITLE_CONFLICTS = """SELECT ChapterNo AS capitulo, list_sort(list(DISTINCT Title)) AS titulos
FROM mms_export WHERE ClassKind = 'chapter' GROUP BY ChapterNo HAVING count(DISTINCT Title) >= 2"""

JOIN_CHAPTER_NAME = f"WITH {CATALOG_CTE} SELECT codigo_tallo, capitulo, nombre_capitulo FROM catalog"

PROJECT_RENAME = """SELECT Code AS codigo_tallo, Title AS descripcion, ChapterNo AS capitulo, DepthInKind AS profundidad,
       isLeaf AS es_hoja, IsResidual AS es_residual, LinearizationURI AS uri_mms, FoundationURI AS uri_foundation
FROM mms_export"""

FILTER_EQUALS = "SELECT * FROM mms_export WHERE ClassKind = 'chapter'"

FILTER_NON_BLANK = rf"""SELECT * FROM mms_export
WHERE Code IS NOT NULL AND regexp_replace(Code, '\A[{_WS}]+|[{_WS}]+\z', '', 'g') <> ''"""

FILTER_NULL_NOT_IN = "SELECT * FROM mms_export WHERE ChapterNo IS NULL AND ClassKind NOT IN ('chapter', 'block')"

STRIP_DEPTH_MARKERS = rf"""SELECT LinearizationURI AS uri_mms, Title AS title,
       regexp_replace(Title, '\A[{_WS}-]+', '', 'g') AS descripcion FROM mms_export"""

TEXT_FLAG = """SELECT LinearizationURI AS uri_mms, isLeaf, IsResidual,
       contains(lower(isLeaf), 'true') AS es_hoja, contains(lower(IsResidual), 'true') AS es_residual
FROM mms_export"""

CHECKED_DEPTH = "SELECT LinearizationURI AS uri_mms, CAST(DepthInKind AS SMALLINT) AS profundidad FROM mms_export"

RULE_TABLE = "SELECT * FROM cause_rules"

PRECISION_TIER = """SELECT rule_order, es_total, es_residual,
       CASE WHEN es_total THEN 'Agregada' WHEN es_residual THEN 'Proxy' ELSE 'Exacta' END AS precision_semantica
FROM cause_rules"""

SERIES_BREAK_RISK = """SELECT rule_order, codigo,
       CASE WHEN codigo IN ('1E32', '8B20') THEN 'Alto' ELSE 'Bajo' END AS riesgo_quiebre_serie
FROM cause_rules"""

FIRST_RULE_PER_KEY = f"""WITH {RANKED_RULES_CTE}
SELECT glosa_norm, rule_order, glosa_original, codigo FROM ranked_rules WHERE rn = 1"""

SHADOWED_RULES = f"""WITH {RANKED_RULES_CTE}
SELECT rule_order, glosa_original, codigo, glosa_norm, kept_rule_order FROM ranked_rules WHERE rn > 1"""

REJECTED_RULES = f"""WITH {RANKED_RULES_CTE}
SELECT rule_order, glosa_original, codigo FROM keyed_rules WHERE glosa_norm = ''"""

CONFLICTING_RULES = f"""WITH {RANKED_RULES_CTE}
SELECT glosa_norm, list_sort(list(DISTINCT codigo)) AS codigos, count(*) AS n_reglas,
       arg_min(codigo, rule_order) AS kept_codigo
FROM ranked_rules GROUP BY glosa_norm HAVING count(DISTINCT codigo) >= 2"""

JOIN_CATALOG = f"""WITH {CATALOG_CTE}
SELECT r.rule_order, r.codigo, c.descripcion, c.nombre_capitulo
FROM cause_rules r LEFT JOIN catalog c ON r.codigo = c.codigo_tallo"""

NULL_FALLBACK = f"""WITH {CATALOG_CTE}
SELECT r.rule_order, r.codigo, coalesce(c.descripcion, r.grupo_epi) AS descripcion_cie11,
       coalesce(c.nombre_capitulo, '-') AS nombre_capitulo
FROM cause_rules r LEFT JOIN catalog c ON r.codigo = c.codigo_tallo"""

BUILD_DICTIONARY = f"WITH {DICTIONARY_CTE} SELECT * FROM dictionary"

UNRESOLVED_CODES = f"""WITH {DICTIONARY_CTE}
SELECT glosa_norm, glosa_original, codigo_tallo_cie11 FROM dictionary d
WHERE codigo_tallo_cie11 NOT IN ('OP00', '11', '12', '06', '22', '21')
  AND NOT EXISTS (SELECT 1 FROM catalog c WHERE c.codigo_tallo = d.codigo_tallo_cie11)"""

DICTIONARY_PROFILE = f"""WITH {DICTIONARY_CTE}
SELECT count(*) AS llaves,
       count(*) FILTER (WHERE precision_semantica = 'Exacta') AS exactas,
       count(*) FILTER (WHERE precision_semantica = 'Agregada') AS agregadas,
       count(*) FILTER (WHERE precision_semantica = 'Proxy') AS proxy,
       count(*) FILTER (WHERE riesgo_quiebre_serie = 'Alto') AS quiebre_alto
FROM dictionary"""

DICTIONARY_KEY_COLLISIONS = f"""WITH {DICTIONARY_CTE}
SELECT glosa_norm, count(*) AS filas FROM dictionary GROUP BY glosa_norm HAVING count(*) > 1"""

PARQUET_SCAN = "SELECT * FROM urgencias"

REPLACE_NBSP = _distinct_label_step(r"regexp_replace(glosa, '\x{A0}', ' ', 'g')")
STRIP_LABEL_PREFIX = _distinct_label_step(r"regexp_replace(glosa, '\A[ \x{A0}.-]+', '', 'g')")
STRIP_PARENTHETICALS = _distinct_label_step(rf"regexp_replace(glosa, '[{_WS}]*\([^)\n]*\)[{_WS}]*', ' ', 'g')")
STRIP_CODE_SUFFIX = _distinct_label_step(rf"regexp_replace(glosa, '[{_WS}]*[A-Z][0-9]{{2}}[^\n]*\z', '', 'g')")
TRIM_UPPER = _distinct_label_step(rf"upper(regexp_replace(glosa, '\A[{_WS}]+|[{_WS}]+\z', '', 'g'))")
LABEL_KEY = _distinct_label_step(_label_key_sql("glosa"))

DERIVE_AND_DROP = f"WITH {KEYED_RECORDS_CTE} SELECT * FROM keyed_records"

QUARANTINE_INCONSISTENT_COUNTS = """SELECT * FROM (
  SELECT *, CASE WHEN Total IS NULL THEN 'total_nulo'
                 WHEN Menores1 IS NULL OR De1a4 IS NULL OR De5a14 IS NULL OR De15a64 IS NULL OR De65ymas IS NULL
                 THEN 'banda_nula'
                 WHEN Total <> Menores1 + De1a4 + De5a14 + De15a64 + De65ymas THEN 'suma_distinta' END AS motivo
  FROM urgencias) WHERE motivo IS NOT NULL"""

DUPLICATE_DELIVERIES = """SELECT * FROM (
  SELECT IdEstablecimiento, NombreEstablecimiento, TipoEstablecimiento, CodigoRegion, IdCausa, GlosaCausa,
         Total, Menores1, De1a4, De5a14, De15a64, De65ymas, Fecha, Anio, Semana, FechaCarga, Archivo,
         count(*) AS copias
  FROM urgencias GROUP BY ALL) WHERE copias >= 2"""

LINE_LABEL_DRIFT = f"""WITH {KEYED_RECORDS_CTE}
SELECT IdCausa, Anio, count(*) AS registros, count(DISTINCT glosa_norm) AS llaves,
       count(DISTINCT GlosaCausa) AS etiquetas, count(*) FILTER (WHERE GlosaCausa IS NULL) AS nulas
FROM keyed_records GROUP BY IdCausa, Anio"""

CURATE_RECORDS = f"WITH {CURATED_CTE} SELECT {_CURATED_COLUMNS} FROM curated"

JOIN_LABEL_LOOKUP = f"""WITH {CURATED_CTE}
SELECT IdEstablecimiento, IdCausa, Fecha, FechaCarga, GlosaCausa, _key AS glosa_norm,
       codigo_tallo_cie11, precision_semantica FROM curated"""

MAPPING_COVERAGE = f"""WITH {CURATED_CTE}
SELECT count(*) AS total, count(codigo_tallo_cie11) AS mapped,
       count(*) - count(codigo_tallo_cie11) AS unmapped,
       CASE WHEN count(*) > 0 THEN count(codigo_tallo_cie11) / count(*) END AS ratio
FROM curated"""

COVERAGE_BY_PRECISION = f"""WITH {CURATED_CTE}
SELECT precision_semantica, count(*) AS registros, count(*) / sum(count(*)) OVER () AS share
FROM curated GROUP BY precision_semantica"""

CLINICAL_RECORDS = f"""WITH {CURATED_CTE}
SELECT {_CURATED_COLUMNS} FROM curated WHERE codigo_tallo_cie11 IS NOT NULL AND codigo_tallo_cie11 <> 'OP00'"""

ROLLUP_BY_CODE = f"""WITH {CURATED_CTE}
SELECT codigo_tallo_cie11, count(*) AS registros, CAST(sum(Total) AS BIGINT) AS casos
FROM curated GROUP BY codigo_tallo_cie11"""

SERIES_BREAK_SPLIT = f"""WITH {CURATED_CTE}
SELECT grupo_epidemiologico, count(*) AS registros,
       count(*) FILTER (WHERE riesgo_quiebre_serie = 'Alto') AS registros_alto
FROM curated GROUP BY grupo_epidemiologico"""

COVERAGE_BY_YEAR = f"""WITH {CURATED_CTE}
SELECT Anio, count(*) AS total, count(codigo_tallo_cie11) AS mapped,
       count(codigo_tallo_cie11) / count(*) AS ratio
FROM curated GROUP BY Anio"""

COVERAGE_BY_FACILITY_TYPE = f"""WITH {CURATED_CTE}
SELECT TipoEstablecimiento, count(*) AS total, count(codigo_tallo_cie11) AS mapped,
       count(codigo_tallo_cie11) / count(*) AS ratio
FROM curated GROUP BY TipoEstablecimiento"""

UNMAPPED_BY_LINE = f"""WITH {CURATED_CTE}
SELECT IdCausa, count(*) AS registros, count(*) FILTER (WHERE codigo_tallo_cie11 IS NULL) AS sin_mapear,
       count(*) FILTER (WHERE codigo_tallo_cie11 IS NULL) / count(*) AS ratio_sin_mapear
FROM curated GROUP BY IdCausa"""

LABEL_VARIANTS_PER_KEY = f"""WITH {CURATED_CTE}
SELECT _key AS glosa_norm, count(DISTINCT GlosaCausa) AS variantes, count(*) AS registros
FROM curated WHERE codigo_tallo_cie11 IS NOT NULL GROUP BY _key"""

RULE_USAGE_BY_YEAR = f"""WITH {CURATED_CTE}
SELECT _key AS glosa_norm, Anio, count(*) AS registros
FROM curated WHERE codigo_tallo_cie11 IS NOT NULL GROUP BY _key, Anio"""

UNUSED_RULES = f"""WITH {CURATED_CTE}
SELECT glosa_norm, glosa_original, codigo_tallo_cie11 FROM dictionary d
WHERE NOT EXISTS (SELECT 1 FROM keyed_records k WHERE k.glosa_norm = d.glosa_norm)"""

UNMAPPED_LABELS_RANKED = f"""WITH {CURATED_CTE}
SELECT glosa_norm, registros, variantes,
       CAST(row_number() OVER (ORDER BY registros DESC, glosa_norm ASC) AS INTEGER) AS rango
FROM (SELECT _key AS glosa_norm, count(*) AS registros, count(DISTINCT GlosaCausa) AS variantes
      FROM curated WHERE codigo_tallo_cie11 IS NULL AND GlosaCausa IS NOT NULL GROUP BY _key)"""

CURATE_LATEST_RECORDS = f"WITH {CURATED_CTE} SELECT {_CURATED_COLUMNS} FROM latest"

WEEKLY_CASES_BY_CODE = f"""WITH {CURATED_CTE}
SELECT codigo_tallo_cie11, Fecha, count(*) AS registros, CAST(sum(Total) AS BIGINT) AS casos
FROM clinical_latest GROUP BY codigo_tallo_cie11, Fecha"""

WEEKLY_CASES_BY_GROUP = f"""WITH {CURATED_CTE}
SELECT grupo_epidemiologico, Fecha, CAST(sum(Total) AS BIGINT) AS casos,
       CAST(sum(Menores1) AS BIGINT) AS menores1, CAST(sum(De1a4) AS BIGINT) AS de1a4,
       CAST(sum(De5a14) AS BIGINT) AS de5a14, CAST(sum(De15a64) AS BIGINT) AS de15a64,
       CAST(sum(De65ymas) AS BIGINT) AS de65ymas
FROM clinical_latest GROUP BY grupo_epidemiologico, Fecha"""

SERIES_BREAK_BY_YEAR = f"""WITH {CURATED_CTE}
SELECT Anio, riesgo_quiebre_serie, count(*) AS registros, CAST(sum(Total) AS BIGINT) AS casos
FROM clinical_latest GROUP BY Anio, riesgo_quiebre_serie"""

COVERAGE_BY_PRECISION_CASES = f"""WITH {CURATED_CTE}
SELECT precision_semantica, CAST(sum(Total) AS BIGINT) AS casos,
       CASE WHEN sum(sum(Total)) OVER () <> 0 THEN sum(Total) / sum(sum(Total)) OVER () END AS share
FROM latest GROUP BY precision_semantica"""

SUPERSEDED_LOADS = """WITH ranked AS (
  SELECT Archivo, FechaCarga, Total,
         max(FechaCarga) OVER (PARTITION BY IdEstablecimiento, IdCausa, Fecha) AS latest,
         first(Total ORDER BY FechaCarga DESC) OVER (PARTITION BY IdEstablecimiento, IdCausa, Fecha) AS latest_total
  FROM urgencias)
SELECT Archivo, count(*) AS reemplazadas, CAST(sum(latest_total - Total) AS BIGINT) AS diferencia_total
FROM ranked WHERE FechaCarga < latest GROUP BY Archivo"""

LABEL_LINE_COMPONENTS = f"""WITH RECURSIVE {KEYED_RECORDS_CTE.strip()},
edges AS (
  SELECT DISTINCT glosa_norm, IdCausa FROM keyed_records WHERE GlosaCausa IS NOT NULL AND glosa_norm <> ''
),
line_links AS (
  SELECT DISTINCT a.IdCausa AS src, b.IdCausa AS dst FROM edges a JOIN edges b ON a.glosa_norm = b.glosa_norm
),
reach(src, dst) AS (
  SELECT src, dst FROM line_links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN line_links l ON r.dst = l.src
),
line_component AS (SELECT src AS IdCausa, min(dst) AS componente FROM reach GROUP BY src),
key_component AS (
  SELECT e.glosa_norm, min(c.componente) AS componente
  FROM edges e JOIN line_component c ON e.IdCausa = c.IdCausa GROUP BY e.glosa_norm
)
SELECT k.glosa_norm, k.componente,
       (SELECT count(*) FROM line_component c WHERE c.componente = k.componente) AS n_lineas,
       (SELECT count(*) FROM key_component o WHERE o.componente = k.componente) AS n_llaves
FROM key_component k"""

REPORTING_GAPS = """WITH weeks AS (SELECT DISTINCT IdEstablecimiento, Fecha FROM urgencias),
span AS (
  SELECT IdEstablecimiento, min(Fecha) AS primera_semana, max(Fecha) AS ultima_semana, count(*) AS semanas_con_datos
  FROM weeks GROUP BY IdEstablecimiento
),
calendar AS (
  SELECT IdEstablecimiento, CAST(unnest(generate_series(primera_semana, ultima_semana, INTERVAL 7 DAY)) AS DATE) AS Fecha
  FROM span
),
missing AS (
  SELECT c.IdEstablecimiento, list_sort(list(c.Fecha)) AS semanas_faltantes
  FROM calendar c ANTI JOIN weeks w ON c.IdEstablecimiento = w.IdEstablecimiento AND c.Fecha = w.Fecha
  GROUP BY c.IdEstablecimiento
)
SELECT s.IdEstablecimiento, s.primera_semana, s.ultima_semana, s.semanas_con_datos,
       CAST(len(m.semanas_faltantes) AS BIGINT) AS n_faltantes, m.semanas_faltantes
FROM span s JOIN missing m ON s.IdEstablecimiento = m.IdEstablecimiento"""

# Counts are exact, ties broken by key, so the top 100 are fully determined.
APPROX_TOP_UNMAPPED_LABELS = f"""WITH {CURATED_CTE}
SELECT _key AS glosa_norm, count(*) AS registros
FROM curated WHERE codigo_tallo_cie11 IS NULL AND GlosaCausa IS NOT NULL
GROUP BY _key ORDER BY registros DESC, glosa_norm ASC LIMIT 100"""

COVERAGE_BY_REGION = f"""WITH {CURATED_CTE}
SELECT CodigoRegion, Anio, count(*) AS total, count(codigo_tallo_cie11) AS mapped,
       count(codigo_tallo_cie11) / count(*) AS ratio
FROM curated GROUP BY CodigoRegion, Anio"""

# Each load adds its attentions and takes back those of the load it replaces.
REPORTING_TRIANGLE = f"""WITH {CURATED_CTE},
loads AS (SELECT DISTINCT * FROM curated),
marked AS (
  SELECT *, codigo_tallo_cie11 IS NOT NULL AND codigo_tallo_cie11 <> 'OP00' AND NOT coalesce(es_total, false) AS clinical,
         lead(FechaCarga) OVER (PARTITION BY IdEstablecimiento, IdCausa, Fecha ORDER BY FechaCarga) AS replaced_at
  FROM loads
),
changes AS (
  SELECT grupo_epidemiologico, Fecha, FechaCarga AS changed_at, coalesce(Total, 0) AS cambio FROM marked WHERE clinical
  UNION ALL
  SELECT grupo_epidemiologico, Fecha, replaced_at, -coalesce(Total, 0) FROM marked WHERE clinical AND replaced_at IS NOT NULL
)
SELECT grupo_epidemiologico, Fecha,
       CAST(floor((epoch(changed_at) - epoch(Fecha + INTERVAL 7 DAY)) / 604800) AS INTEGER) AS semanas_retraso,
       sum(cambio) AS casos_netos
FROM changes GROUP BY ALL"""

ENDEMIC_CHANNEL = f"""WITH {CURATED_CTE},
weekly AS (
  SELECT grupo_epidemiologico, Anio, Semana, sum(Total) AS casos FROM clinical_latest GROUP BY ALL
),
banded AS (
  SELECT w.grupo_epidemiologico, w.Anio, w.Semana, any_value(w.casos) AS casos, count(e.casos) AS anios_previos,
         quantile_cont(e.casos, 0.25) AS q1, quantile_cont(e.casos, 0.5) AS q2, quantile_cont(e.casos, 0.75) AS q3
  FROM weekly w LEFT JOIN weekly e
    ON e.grupo_epidemiologico = w.grupo_epidemiologico AND e.Semana = w.Semana AND e.Anio < w.Anio
  GROUP BY ALL
)
SELECT *, CASE WHEN casos IS NULL OR q1 IS NULL THEN NULL WHEN casos > q3 THEN 'epidemia'
               WHEN casos > q2 THEN 'alarma' WHEN casos > q1 THEN 'seguridad' ELSE 'exito' END AS zona
FROM banded"""

# The review sheet without its suggested codes.
RULE_CANDIDATES_REVIEW = rf"""WITH {CURATED_CTE},
unmapped AS (
  SELECT _key AS glosa_norm, count(*) AS registros,
         list_distinct(regexp_extract_all(_key, '[\p{{L}}\p{{M}}\p{{Nd}}]+')) AS words
  FROM curated WHERE codigo_tallo_cie11 IS NULL AND GlosaCausa IS NOT NULL GROUP BY _key
),
pairs AS (
  SELECT u.glosa_norm, d.glosa_norm AS llave,
         len(list_intersect(u.words, regexp_extract_all(d.glosa_norm, '[\p{{L}}\p{{M}}\p{{Nd}}]+'))) AS n
  FROM unmapped u, dictionary d
),
best AS (SELECT *, max(n) OVER (PARTITION BY glosa_norm) AS most FROM pairs)
SELECT u.glosa_norm, u.registros, any_value(b.most) AS palabras_comunes,
       coalesce(list_sort(list(b.llave) FILTER (WHERE b.n = b.most AND b.n > 0)), []) AS llaves_parecidas
FROM unmapped u JOIN best b ON u.glosa_norm = b.glosa_norm GROUP BY u.glosa_norm, u.registros"""

# C: cases of a group and week known after each delay; n: entries up to it.
NOWCAST_WEEKLY_CASES = f"""WITH triangle AS ({REPORTING_TRIANGLE}),
last_load AS (SELECT max(FechaCarga) AS t FROM urgencias),
delays AS (SELECT unnest(range(0, (SELECT greatest(3, max(semanas_retraso)) + 2 FROM triangle))) AS j),
c AS (
  SELECT grupo_epidemiologico AS g, Fecha, j, sum(CASE WHEN semanas_retraso <= j THEN casos_netos ELSE 0 END) AS c,
         count(CASE WHEN semanas_retraso <= j THEN 1 END) AS n
  FROM triangle, delays GROUP BY ALL
),
asked AS (
  SELECT g, Fecha, j AS d, c, Fecha + 7 * (CAST(j AS INTEGER) + 2) AS t FROM c
  WHERE j <= 3 AND n > 0 AND Fecha + 7 * (CAST(j AS INTEGER) + 2) <= (SELECT t FROM last_load)
),
growth AS (
  SELECT a.g, a.Fecha, a.d, v.j, CASE WHEN sum(v.c) > 0 THEN sum(w.c) / sum(v.c) ELSE 1 END AS f
  FROM asked a JOIN c v ON v.g = a.g AND v.j >= a.d AND v.Fecha + 7 * (CAST(v.j AS INTEGER) + 3) <= a.t
  JOIN c w ON w.g = v.g AND w.Fecha = v.Fecha AND w.j = v.j + 1
  GROUP BY ALL
),
factors AS (SELECT g, Fecha, d, list(f ORDER BY j) AS f FROM growth GROUP BY ALL)
SELECT a.g AS grupo_epidemiologico, a.Fecha, CAST(a.d AS INTEGER) AS semanas_retraso, a.c AS casos_conocidos,
       list_reduce(list_prepend(CAST(a.c AS DOUBLE), coalesce(f.f, [])), lambda x, y: x * y) AS casos_estimados,
       (SELECT sum(casos_netos) FROM triangle x WHERE x.grupo_epidemiologico = a.g AND x.Fecha = a.Fecha) AS casos_finales
FROM asked a LEFT JOIN factors f USING (g, Fecha, d)"""

# The number of a real ISO week is its Monday's distance from a fixed one.
OUTBREAK_EPISODES = f"""WITH channel AS ({ENDEMIC_CHANNEL}),
weeks AS (
  SELECT *, date_trunc('week', make_date(Anio, 1, 4)) + to_days(7 * (Semana - 1)) AS monday FROM channel WHERE zona = 'epidemia'
),
numbered AS (
  SELECT *, CASE WHEN isoyear(monday) = Anio AND weekofyear(monday) = Semana
                 THEN date_diff('day', DATE '1970-01-05', monday) // 7 END AS week FROM weeks
),
runs AS (
  SELECT *, CASE WHEN week IS NULL THEN 100000 + Anio * 100 + Semana
                 ELSE week - row_number() OVER (PARTITION BY grupo_epidemiologico, week IS NULL ORDER BY week) END AS run
  FROM numbered
)
SELECT grupo_epidemiologico, min(Anio) AS anio_inicio, arg_min(Semana, Anio * 100 + Semana) AS semana_inicio,
       max(Anio) AS anio_fin, arg_max(Semana, Anio * 100 + Semana) AS semana_fin, count(*) AS semanas,
       sum(casos) AS casos, sum(casos - q3) AS exceso,
       arg_min(Anio, (-casos, Anio, Semana)) AS anio_pico, arg_min(Semana, (-casos, Anio, Semana)) AS semana_pico
FROM runs GROUP BY grupo_epidemiologico, week IS NULL, run"""

RECONCILE_SUBTOTALS = f"""WITH {CURATED_CTE},
lines AS (
  SELECT *, codigo_tallo_cie11 <> 'OP00' AND coalesce(es_total, false) AS is_sub,
         codigo_tallo_cie11 <> 'OP00' AND NOT coalesce(es_total, false) AS is_detail
  FROM latest
),
unmapped AS (
  SELECT IdEstablecimiento, Fecha, count(*) AS n FROM latest WHERE codigo_tallo_cie11 IS NULL GROUP BY ALL
),
sums AS (
  SELECT IdEstablecimiento, Fecha, grupo_gestion_red, sum(Total) FILTER (is_sub) AS subtotal,
         sum(Total) FILTER (is_detail) AS detalle, count(*) FILTER (is_detail) AS lineas_detalle
  FROM lines GROUP BY ALL HAVING count(*) FILTER (is_sub) > 0
)
SELECT s.IdEstablecimiento, s.Fecha, grupo_gestion_red, subtotal, detalle, subtotal - detalle AS diferencia,
       lineas_detalle, coalesce(u.n, 0) AS lineas_sin_codigo
FROM sums s LEFT JOIN unmapped u ON s.IdEstablecimiento = u.IdEstablecimiento AND s.Fecha = u.Fecha"""

STREAM_SILENT_ESTABLISHMENTS = """WITH loads AS (SELECT DISTINCT IdEstablecimiento, FechaCarga FROM urgencias)
SELECT IdEstablecimiento, FechaCarga AS ultima_carga, FechaCarga + INTERVAL 672 HOUR AS alerta
FROM (SELECT *, lead(FechaCarga) OVER (PARTITION BY IdEstablecimiento ORDER BY FechaCarga) AS siguiente FROM loads)
WHERE coalesce(siguiente > FechaCarga + INTERVAL 672 HOUR, true)
  AND FechaCarga + INTERVAL 672 HOUR < (SELECT max(FechaCarga) FROM loads)"""

COVERAGE_CUBE = f"""WITH {CURATED_CTE}
SELECT CodigoRegion, TipoEstablecimiento, Anio, grouping_id(CodigoRegion, TipoEstablecimiento, Anio) AS nivel,
       count(*) AS total, count(codigo_tallo_cie11) AS mapped, count(codigo_tallo_cie11) / count(*) AS ratio
FROM curated GROUP BY CUBE (CodigoRegion, TipoEstablecimiento, Anio)"""

RECORDS_AS_KNOWN_ON = """WITH asked AS (
  SELECT DISTINCT IdEstablecimiento, IdCausa, Fecha, Fecha + INTERVAL 21 DAY AS consulta FROM urgencias
)
SELECT IdEstablecimiento, IdCausa, Fecha, CAST(consulta AS TIMESTAMP) AS consulta, u.FechaCarga, u.GlosaCausa, u.Total
FROM asked a LEFT JOIN (SELECT DISTINCT IdEstablecimiento, IdCausa, Fecha, FechaCarga, GlosaCausa, Total FROM urgencias) u
  USING (IdEstablecimiento, IdCausa, Fecha)
WHERE u.FechaCarga <= a.consulta
QUALIFY row_number() OVER (PARTITION BY IdEstablecimiento, IdCausa, Fecha ORDER BY u.FechaCarga DESC) = 1
UNION ALL
SELECT IdEstablecimiento, IdCausa, Fecha, CAST(consulta AS TIMESTAMP), NULL, NULL, NULL FROM asked a
WHERE NOT EXISTS (FROM urgencias u WHERE u.IdEstablecimiento = a.IdEstablecimiento AND u.IdCausa = a.IdCausa
                  AND u.Fecha = a.Fecha AND u.FechaCarga <= a.consulta)"""

UPDATE_SERIES_BY_CHANGES = WEEKLY_CASES_BY_CODE

"""Jobs over delimited batches: headers, scans, schema inference and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrade.session import work_folder
from tabgrade.settings import MEASUREMENTS
from tabgrade.sources import delimited as DL
from tabgrade.sources import headers as H
from tabgrade.sources import ingest as IG
from tabgrade.sources import repairs as RP
from tabgrade.sources.tables import read_batches, read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return DL.delimited_lines(read_table(spark, root, "lab_batches"),
                              read_table(spark, root, "landing_lines"))


def _delimited_ids(spark: SparkSession, root: str) -> DataFrame:
    batches = read_table(spark, root, "lab_batches")
    return batches.where(F.col("arrives_as") == "delimited").select("batch_id")


def _seps(spark: SparkSession, root: str) -> DataFrame:
    batches = read_table(spark, root, "lab_batches")
    return batches.where(F.col("arrives_as") == "delimited").select("batch_id", "sep")


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each header position's raw and normalised name, flagging names that collide."""
    return H.header_fields(_lines(spark, root)).select(
        "batch_id", "position", "raw_name", "name", "collides")


def header_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Names a batch's header repeats, with their positions."""
    return H.header_collisions(H.header_fields(_lines(spark, root)))


def feature_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role of every header column: feature, label or ignored."""
    return H.column_roles(H.header_fields(_lines(spark, root)))


def align_features(spark: SparkSession, root: str) -> DataFrame:
    """Binding of each batch's columns to the training feature order by name."""
    return H.align(_delimited_ids(spark, root), H.header_fields(_lines(spark, root)))


def _write_files(spark: SparkSession, root: str) -> str:
    folder = work_folder(spark, "batch_files")
    DL.write_batch_files(_lines(spark, root), folder)
    return folder


def read_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Write each delimited batch as one file, scan the folder back and split the fields."""
    folder = _write_files(spark, root)
    return DL.read_delimited(spark, folder, _seps(spark, root))


def read_delimited_uri(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`read_delimited`, addressing every batch file by its full URI."""
    folder = _write_files(spark, root)
    written = _lines(spark, root).select("batch_id").distinct().orderBy("batch_id").collect()
    return DL.read_delimited(spark, folder, _seps(spark, root), batch_ids=[r.batch_id for r in written])


def schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Inferred type and nullability of every header column of every delimited batch."""
    lines = _lines(spark, root)
    return IG.infer_types(lines, H.header_fields(lines))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Measurements whose inferred type is not double, or that a header lacks."""
    lines = _lines(spark, root)
    return IG.type_drift(_delimited_ids(spark, root), IG.infer_types(lines, H.header_fields(lines)))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines ingestion rejects, with the reason."""
    lines = _lines(spark, root)
    return IG.rejected(IG.parse_lines(lines, H.header_fields(lines)))


def ingest_delimited_batches(spark: SparkSession, root: str) -> DataFrame:
    """Type every delimited batch by header name into a table (rejected lines to a
    quarantine table) and return the typed table as written."""
    lines = _lines(spark, root)
    folder = work_folder(spark, "ingest")
    typed, quarantine = f"{folder}/typed", f"{folder}/quarantine"
    IG.ingest(lines, H.header_fields(lines), typed, quarantine)
    return read_batches(spark, typed, IG.TYPED_SCHEMA).select(*IG.TYPED_COLUMNS)


def recover_rejected_lines(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Regain lines rejected only for decimal commas or a repeated column into a typed
    table at ``table`` and return it as written."""
    lines = _lines(spark, root)
    table = table or work_folder(spark, "recovered")
    RP.recover(lines, H.header_fields(lines), table)
    return read_batches(spark, table, RP.RECOVERED_SCHEMA).select(*IG.TYPED_COLUMNS, "repairs")


# Oracle SQL (DuckDB).  TRIM_WS, NORMALIZE and FIELDS restate the text rules:
# trim whitespace, drop quotes, case-fold, underscores for inner blanks, split
# on the batch separator after one trailing carriage return.

def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _normalize(x: str) -> str:
    unquoted = f"regexp_replace({_trim(x)}, '^\"+|\"+$', '', 'g')"
    return rf"regexp_replace(lower({_trim(unquoted)}), '\s+', '_', 'g')"


_FIELDS = rf"list_transform(string_split(regexp_replace(l.line, '\r$', ''), b.sep), lambda f: {_trim('f')})"

HEADER_FIELDS_SQL = f"""
lines AS (SELECT l.batch_id, l.line_no, l.line, b.sep, {_FIELDS} AS fields
          FROM landing_lines l JOIN lab_batches b ON l.batch_id = b.batch_id
          WHERE b.arrives_as = 'delimited'),
hdr AS (SELECT DISTINCT batch_id, fields FROM lines WHERE line_no = 1),
hf AS (SELECT batch_id, CAST(generate_subscripts(fields, 1) AS INTEGER) AS position,
              unnest(fields) AS raw_name FROM hdr),
named AS (SELECT batch_id, position, raw_name, {_normalize('raw_name')} AS name FROM hf),
fields AS (SELECT *, COUNT(*) OVER (PARTITION BY batch_id, name) > 1 AS collides FROM named)"""

NORMALIZE_HEADERS_SQL = "WITH " + HEADER_FIELDS_SQL + """
SELECT batch_id, position, raw_name, name, collides FROM fields"""

HEADER_COLLISIONS_SQL = "WITH " + HEADER_FIELDS_SQL + """
SELECT batch_id, name, list(position ORDER BY position) AS positions
FROM fields WHERE collides GROUP BY batch_id, name"""

_FEATURE_LIST = ", ".join(f"'{m}'" for m in MEASUREMENTS)

FEATURE_ROLES_SQL = "WITH " + HEADER_FIELDS_SQL + f"""
SELECT batch_id, position, name,
       CASE WHEN collides THEN 'ignored' WHEN name = 'quality' THEN 'label'
            WHEN name IN ({_FEATURE_LIST}) THEN 'feature' ELSE 'ignored' END AS role
FROM fields"""

ALIGN_FEATURES_SQL = "WITH " + HEADER_FIELDS_SQL + f""",
feats AS (SELECT unnest([{_FEATURE_LIST}]) AS feature,
                 CAST(generate_subscripts([{_FEATURE_LIST}], 1) AS INTEGER) AS k),
ids AS (SELECT batch_id FROM lab_batches WHERE arrives_as = 'delimited'),
grid AS (SELECT ids.batch_id, feats.feature, feats.k FROM ids, feats),
hits AS (SELECT g.batch_id, g.feature, g.k, COUNT(f.position) AS c, MIN(f.position) AS p
         FROM grid g LEFT JOIN fields f ON f.batch_id = g.batch_id AND f.name = g.feature
         GROUP BY ALL),
per AS (SELECT batch_id,
               list(CASE WHEN c = 1 THEN p END ORDER BY k) AS positions,
               list(feature ORDER BY k) FILTER (WHERE c = 0) AS missing
        FROM hits GROUP BY batch_id),
ext AS (SELECT batch_id,
               list(name ORDER BY position) FILTER (WHERE name NOT IN ({_FEATURE_LIST})
                                                      AND name <> 'quality') AS extra,
               bool_or(name = 'quality') AS has_label, bool_or(collides) AS any_collision
        FROM fields GROUP BY batch_id)
SELECT per.batch_id, per.positions, COALESCE(per.missing, []) AS missing,
       COALESCE(ext.extra, []) AS extra, COALESCE(ext.has_label, FALSE) AS has_label,
       COALESCE(per.missing, []) = [] AND NOT COALESCE(ext.any_collision, FALSE) AS ok
FROM per LEFT JOIN ext ON ext.batch_id = per.batch_id"""

READ_DELIMITED_SQL = rf"""
WITH lines AS (SELECT DISTINCT l.batch_id, l.line_no, l.line, b.sep
               FROM landing_lines l JOIN lab_batches b ON l.batch_id = b.batch_id
               WHERE b.arrives_as = 'delimited')
SELECT l.batch_id, l.line_no, CAST(len({_FIELDS}) AS INTEGER) AS n_fields, {_FIELDS} AS fields
FROM lines l JOIN lab_batches b ON l.batch_id = b.batch_id
WHERE l.line_no > 1 AND {_trim("regexp_replace(l.line, '\r$', '')")} <> ''"""

_DATA_SQL = HEADER_FIELDS_SQL + r""",
widths AS (SELECT batch_id, COUNT(*) AS n_header FROM fields GROUP BY batch_id),
data AS (SELECT DISTINCT batch_id, line_no, line, fields FROM lines
         WHERE line_no > 1 AND """ + _trim(r"regexp_replace(line, '\r$', '')") + " <> '')"

SCHEMA_REPORT_SQL = "WITH " + _DATA_SQL + r""",
ok AS (SELECT d.* FROM data d JOIN widths w ON w.batch_id = d.batch_id
       WHERE len(d.fields) = w.n_header),
cells AS (SELECT batch_id, CAST(generate_subscripts(fields, 1) AS INTEGER) AS position,
                 unnest(fields) AS f FROM ok),
stats AS (SELECT batch_id, position, COUNT(*) FILTER (WHERE f <> '') AS filled,
                 bool_and(f = '' OR (regexp_full_match(f, '[+-]?[0-9]+')
                          AND TRY_CAST(f AS BIGINT) BETWEEN -2147483648 AND 2147483647))
                   AS all_int,
                 bool_and(f = '' OR regexp_full_match(f, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
                   AS all_decimal,
                 bool_or(f = '') AS any_empty
          FROM cells GROUP BY ALL)
SELECT fields.batch_id, fields.position, fields.name,
       CASE WHEN COALESCE(filled, 0) = 0 THEN 'string' WHEN all_int THEN 'int'
            WHEN all_decimal THEN 'double' ELSE 'string' END AS type,
       COALESCE(any_empty, FALSE) AS nullable
FROM fields LEFT JOIN stats ON stats.batch_id = fields.batch_id
 AND stats.position = fields.position"""

SCHEMA_DRIFT_SQL = "WITH report AS (" + SCHEMA_REPORT_SQL.replace("WITH ", "WITH ", 1) + f"""),
names AS (SELECT unnest([{_FEATURE_LIST}]) AS name),
ids AS (SELECT batch_id FROM lab_batches WHERE arrives_as = 'delimited'),
first AS (SELECT batch_id, name, arg_min(type, position) AS type FROM report GROUP BY ALL)
SELECT ids.batch_id, names.name, first.type
FROM ids CROSS JOIN names LEFT JOIN first ON first.batch_id = ids.batch_id
 AND first.name = names.name
WHERE first.type IS NULL OR first.type <> 'double'"""

_DECIMAL_RE = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'"

_PARSED_SQL = _DATA_SQL + ",\nlayout AS (SELECT batch_id, COUNT(*) AS n_header, bool_or(collides) AS col,\n" + \
    ",\n".join(f"  MAX(position) FILTER (WHERE name = '{n}' AND NOT collides) AS p_{n},"
               f" COUNT(*) FILTER (WHERE name = '{n}') AS c_{n}"
               for n in (*MEASUREMENTS, "quality")) + \
    "\n  FROM fields GROUP BY batch_id),\n" + \
    "parsed AS (SELECT d.batch_id, d.line_no, regexp_replace(d.line, '\\r$', '') AS line,\n" + \
    ",\n".join(f"  CASE WHEN regexp_full_match(d.fields[p_{n}], {_DECIMAL_RE}) "
               f"THEN TRY_CAST(d.fields[p_{n}] AS DOUBLE) END AS {n}"
               for n in (*MEASUREMENTS, "quality")) + ",\n" + \
    "  CASE WHEN col OR " + " OR ".join(f"c_{n} = 0" for n in MEASUREMENTS) + \
    " THEN 'bad_header'\n       WHEN len(d.fields) <> n_header THEN 'field_count'\n" + \
    "       WHEN " + " OR ".join(
        f"(p_{n} IS NOT NULL AND NOT (lower(d.fields[p_{n}]) IN ('', 'na', 'n/a') "
        f"OR regexp_full_match(d.fields[p_{n}], {_DECIMAL_RE})))"
        for n in (*MEASUREMENTS, "quality")) + \
    "\n         OR (p_quality IS NOT NULL AND regexp_full_match(d.fields[p_quality], " + _DECIMAL_RE + \
    ") AND TRY_CAST(d.fields[p_quality] AS DOUBLE) <> floor(TRY_CAST(d.fields[p_quality] AS DOUBLE)))" + \
    " THEN 'not_numeric' END AS reason\n" + \
    "  FROM data d JOIN layout USING (batch_id))"

QUARANTINE_BAD_LINES_SQL = "WITH " + _PARSED_SQL + """
SELECT batch_id, line_no, reason, line FROM parsed WHERE reason IS NOT NULL"""

INGEST_DELIMITED_BATCHES_SQL = "WITH " + _PARSED_SQL + f"""
SELECT batch_id, line_no, {', '.join(MEASUREMENTS)}, CAST(quality AS INTEGER) AS quality
FROM parsed WHERE reason IS NULL"""

_FIELD_NAMES = ", ".join(f"'{n}'" for n in (*MEASUREMENTS, "quality"))

RECOVER_REJECTED_LINES_SQL = "WITH " + _DATA_SQL + f""",
heads AS (SELECT batch_id, COUNT(*) AS n_header, bool_or(collides) AS repeated FROM fields GROUP BY batch_id
          HAVING COUNT(DISTINCT name) FILTER (WHERE name IN ({_FEATURE_LIST})) = {len(MEASUREMENTS)}),
cells AS (SELECT d.batch_id, d.line_no, h.repeated, f.name, d.fields[f.position] AS raw,
                 b.sep <> ',' AND regexp_full_match(raw, '[+-]?[0-9]+,[0-9]+') AS comma,
                 CASE WHEN comma THEN replace(raw, ',', '.') ELSE raw END AS value
          FROM data d JOIN heads h USING (batch_id) JOIN fields f USING (batch_id) JOIN lab_batches b USING (batch_id)
          WHERE len(d.fields) = h.n_header AND f.name IN ({_FIELD_NAMES}) AND lower(raw) NOT IN ('', 'na', 'n/a')),
numbers AS (SELECT batch_id, line_no, name, bool_or(repeated) AS repeated, bool_or(comma) AS comma, MAX(TRY_CAST(value AS DOUBLE)) AS x,
                   bool_and(regexp_full_match(value, {_DECIMAL_RE})) AND x = MIN(TRY_CAST(value AS DOUBLE))
                   AND (name <> 'quality' OR x = floor(x)) AS good
            FROM cells GROUP BY batch_id, line_no, name)
SELECT batch_id, line_no, """ + ", ".join(f"MAX(x) FILTER (WHERE name = '{n}') AS {n}" for n in MEASUREMENTS) + """,
       CAST(MAX(x) FILTER (WHERE name = 'quality') AS INTEGER) AS quality,
       list_filter([CASE WHEN bool_or(comma) THEN 'decimal_comma' END, CASE WHEN bool_or(repeated) THEN 'repeated_column' END],
                   lambda r: r IS NOT NULL) AS repairs
FROM numbers GROUP BY batch_id, line_no HAVING bool_and(good) AND (bool_or(comma) OR bool_or(repeated))"""

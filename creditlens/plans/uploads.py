"""Typed rows and quarantine of the uploaded statistics-office files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.sources.filing_lines import parse_lines, quarantine_lines
from creditlens.sources.tables import Tables
from creditlens.sources.upload_schema import file_schemas


def ingest_filing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid uploaded data lines as typed rows, mapped by header name."""
    return parse_lines(Tables(spark, root).filing_lines)


def quarantine_filing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Uploaded data lines that cannot be parsed, with the reason."""
    return quarantine_lines(Tables(spark, root).filing_lines)


def uploaded_file_schema(spark: SparkSession, root: str) -> DataFrame:
    """Columns of every uploaded file with their types, missing values and unusable lines."""
    return file_schemas(Tables(spark, root).filing_lines)


def _parsed_lines_sql() -> str:
    tokens = ", ".join(f"'{t}'" for t in ["", "NA", "nan", "NaN", "N/A", "-", "#N/A"])
    return f"""
h AS (SELECT upload_id, regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS t
      FROM filing_lines WHERE line_no = 1),
hs AS (SELECT upload_id, CASE WHEN contains(t, ';') THEN ';' ELSE ',' END AS sep FROM h),
hn AS (SELECT h.upload_id, sep, list_transform(string_split(t, sep), lambda x: lower(trim(x))) AS names
       FROM h JOIN hs USING (upload_id)),
d AS (SELECT upload_id, line_no, line, regexp_replace(line, chr(13) || '$', '') AS t FROM filing_lines
      WHERE line_no > 1 AND trim(regexp_replace(line, chr(13) || '$', '')) <> ''),
f AS (SELECT d.upload_id, d.line_no, d.line, hn.names,
        list_transform(string_split(d.t, hn.sep), lambda x:
          CASE WHEN (CASE WHEN hn.sep = ';' THEN replace(regexp_replace(trim(x), '^"(.*)"$', '\\1'), ',', '.')
                          ELSE regexp_replace(trim(x), '^"(.*)"$', '\\1') END) IN ({tokens}) THEN NULL
               ELSE (CASE WHEN hn.sep = ';' THEN replace(regexp_replace(trim(x), '^"(.*)"$', '\\1'), ',', '.')
                          ELSE regexp_replace(trim(x), '^"(.*)"$', '\\1') END) END) AS vals
      FROM d JOIN hn USING (upload_id)),
v AS (SELECT *, CASE WHEN len(vals) <> len(names) THEN 'field_count'
        WHEN NOT list_bool_and(list_transform(list_zip(vals, names), lambda e:
             e[1] IS NULL OR (CASE WHEN e[2] = 'year' THEN regexp_full_match(e[1], '[+-]?[0-9]+')
                                   ELSE regexp_full_match(e[1], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') END)))
        THEN 'bad_value' END AS reason FROM f)"""


INGEST_FILING_LINES_SQL = "WITH " + _parsed_lines_sql() + """
SELECT upload_id, CAST(line_no AS INT) AS line_no, """ + ", ".join(
    f"CAST(vals[list_position(names, '{c}')] AS DOUBLE) AS {c}" for c in
    ["empl_num"] + [f"k{i}" for i in range(1, 21)]) + """,
  CAST(vals[list_position(names, 'year')] AS INT) AS year FROM v WHERE reason IS NULL"""

QUARANTINE_FILING_LINES_SQL = "WITH " + _parsed_lines_sql() + """
SELECT upload_id, CAST(line_no AS INT) AS line_no, reason, line FROM v WHERE reason IS NOT NULL"""

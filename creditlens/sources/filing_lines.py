"""Parsing of uploaded comma-separated ratio files stored one physical line per row.

Per upload, line 1 is the header: a leading U+FEFF and trailing carriage return
are removed, the separator is ';' when the header contains one and ',' otherwise,
and the trimmed, lower-cased names say which field is which.  Data lines are
split, fields trimmed and unquoted, decimal commas of ';' files turned into
points, and missing-value tokens turned into NULL.  A line is valid when its
field count matches the header and every present field is a decimal number
(the year an integer).  Everything is column expressions and one equi-join of
data lines to their upload's header; Spark broadcasts the header table when it
is small and splits a heavily loaded upload with adaptive skew handling.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.schema import MEASURE_COLUMNS

# Tokens that mean "missing" in uploaded files.
MISSING_TOKENS = ["", "NA", "nan", "NaN", "N/A", "-", "#N/A"]
DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER = r"^[+-]?[0-9]+$"
OUTPUT_COLUMNS = MEASURE_COLUMNS + ["year"]


def _strip_cr(c: Column) -> Column:
    return F.regexp_replace(c, "\r$", "")


def _split(text: Column, sep: Column) -> Column:
    return F.when(sep == ";", F.split(text, ";", -1)).otherwise(F.split(text, ",", -1))


def headers(lines: DataFrame) -> DataFrame:
    """One row per upload: separator and lower-cased field names of its header line."""
    text = F.regexp_replace(_strip_cr(F.col("line")), "^﻿", "")
    h = lines.where(F.col("line_no") == 1).select("upload_id", text.alias("_t"))
    sep = F.when(F.instr(F.col("_t"), ";") > 0, F.lit(";")).otherwise(F.lit(","))
    return h.select("upload_id", sep.alias("_sep"),
                    F.transform(_split(F.col("_t"), sep), lambda x: F.lower(F.trim(x))).alias("_names"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its parsed fields and a rejection reason (NULL if valid)."""
    data = lines.where(F.col("line_no") > 1).withColumn("_t", _strip_cr(F.col("line")))
    data = data.where(F.trim(F.col("_t")) != "")
    joined = data.join(headers(lines), "upload_id", "left")

    def clean(x: Column) -> Column:
        v = F.regexp_replace(F.trim(x), '^"(.*)"$', "$1")
        v = F.when(F.col("_sep") == ";", F.regexp_replace(v, ",", ".")).otherwise(v)
        return F.when(v.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(v)

    fields = F.transform(_split(F.col("_t"), F.col("_sep")), clean)
    parsed = joined.withColumn("_f", fields)
    year_pos = F.array_position(F.col("_names"), "year")
    ok_value = F.forall(
        F.arrays_zip(F.col("_f").alias("v"), F.sequence(F.lit(1), F.size("_f")).alias("i")),
        lambda e: e["v"].isNull() | F.when(e["i"] == year_pos, e["v"].rlike(INTEGER) & e["v"].try_cast("int").isNotNull())
        .otherwise(e["v"].rlike(DECIMAL)))
    count_ok = F.size("_f") == F.size("_names")
    # Without a header line the fields have no names to be counted against.
    reason = F.when(F.col("_names").isNull() | ~count_ok, F.lit("field_count")).when(~ok_value, F.lit("bad_value"))
    return parsed.withColumn("reason", reason)


def _field(name: str) -> Column:
    pos = F.array_position(F.col("_names"), name)
    return F.when(pos > 0, F.element_at(F.col("_f"), pos.cast("int")))


def _keep(reason_is: Column, row: Column) -> Column:
    """Rows where `reason_is` holds, as a generator rather than a filter.

    A filter on the rejection reason is pushed below the projection that splits
    and cleans each line, so the split would run once for the filter and once for
    the output; an inline of a one-element array (NULL when the row is dropped)
    keeps one evaluation.
    """
    return F.inline(F.when(reason_is, F.array(row)))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Valid data lines as typed rows: upload_id, line_no, empl_num, k1..k20, year."""
    values = [_field(c).cast("double").alias(c) for c in MEASURE_COLUMNS]
    row = F.struct(F.col("upload_id").cast("bigint").alias("upload_id"),
                   F.col("line_no").cast("int").alias("line_no"), *values,
                   _field("year").try_cast("int").alias("year"))
    return classify_lines(lines).select(_keep(F.col("reason").isNull(), row))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Rejected data lines with the reason and their original text."""
    row = F.struct(F.col("upload_id").cast("bigint").alias("upload_id"),
                   F.col("line_no").cast("int").alias("line_no"), "reason", "line")
    return classify_lines(lines).select(_keep(F.col("reason").isNotNull(), row))


def _done_uploads(spark: SparkSession, path: str) -> DataFrame | None:
    if not os.path.exists(path) and not path.startswith(("hdfs:", "s3", "gs:", "abfs")):
        return None
    try:
        return spark.read.parquet(path).select("upload_id").distinct()
    except Exception:
        return None


def run_ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> dict:
    """Parse uploads not yet ingested into `<out_dir>/parsed` and `<out_dir>/quarantine`.

    Both tables are partitioned by upload_id and written with dynamic partition
    overwrite, so rerunning after a stop rewrites an interrupted upload instead of
    duplicating it, and uploads already committed are skipped.  An upload counts as
    committed once its parsed partition exists; the quarantine is written first.
    """
    parsed_path, bad_path = f"{out_dir}/parsed", f"{out_dir}/quarantine"
    done = _done_uploads(spark, parsed_path)
    todo = lines if done is None else lines.join(done, "upload_id", "left_anti")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    todo = todo.persist()
    uploads = todo.select("upload_id").distinct().count()
    quarantine_lines(todo).write.mode("overwrite").partitionBy("upload_id").parquet(bad_path)
    parse_lines(todo).write.mode("overwrite").partitionBy("upload_id").parquet(parsed_path)
    todo.unpersist()
    return {"uploads": uploads, "parsed": parsed_path, "quarantine": bad_path}

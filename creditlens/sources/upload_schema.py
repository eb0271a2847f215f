"""What uploaded files hold, before they are loaded: columns, types, missing values, unusable lines.

A column's type follows from counts of values that look like whole and decimal numbers.  Counts
add up, so neither the order of lines nor their place in the table matters, and a very large
file is counted by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.sources.filing_lines import DECIMAL, INTEGER, MISSING_TOKENS


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _fields(text: Column, separator: Column) -> Column:
    """Fields without surrounding white space and then without enclosing quotes."""
    parts = F.when(separator == ";", F.split(text, ";", -1)).otherwise(F.split(text, ",", -1))
    return F.transform(parts, lambda x: F.regexp_replace(_trimmed(x), '(?s)^"(.*)"$', "$1"))


def file_schemas(lines: DataFrame) -> DataFrame:
    """One row per column of every upload in `lines` (upload_id, line_no, line).

    A line is unusable if its number of fields differs from the header's.  A file without a
    header gives one row with position 0 that counts all its lines as unusable.
    """
    text = F.regexp_replace("line", "\r$", "")
    header = F.max(F.when(F.col("line_no") == 1, F.regexp_replace(text, "^﻿", ""))).alias("header")
    separator = F.when(F.contains("header", F.lit(";")), ";").otherwise(",")
    names = F.transform(_fields(F.col("header"), F.col("separator")), F.lower)
    files = lines.groupBy("upload_id").agg(header).withColumn("separator", separator).select("upload_id", "separator", names.alias("names"))

    data = lines.where(F.col("line_no") != 1).select("upload_id", text.alias("text")).where(_trimmed(F.col("text")) != "")
    fields = F.transform(_fields(F.col("text"), F.col("separator")), lambda x, i: F.struct(
        (i + 1).alias("position"), F.when(F.col("separator") == ";", F.translate(x, ",", ".")).otherwise(x).alias("value")))
    unusable = F.array(F.struct(F.lit(0).alias("position"), F.lit(None).cast("string").alias("value")))
    usable = F.size(fields) == F.size("names")
    value, missing = F.col("value"), F.col("value").isin(MISSING_TOKENS)
    counts = (data.join(files, "upload_id").select("upload_id", F.inline(F.when(usable, fields).otherwise(unusable)))
              .groupBy("upload_id", "position").agg(
                  F.count("*").alias("lines"), F.count_if(missing).alias("missing"),
                  F.count_if(~missing & value.rlike(INTEGER)).alias("whole"), F.count_if(~missing & value.rlike(DECIMAL)).alias("decimal")))

    nothing = F.array(F.struct(F.lit(0).alias("position"), F.lit(None).cast("string").alias("name")))
    columns = files.select("upload_id", F.inline(F.when(F.col("names").isNull(), nothing).otherwise(
        F.transform("names", lambda x, i: F.struct((i + 1).alias("position"), x.alias("name"))))))
    bad = counts.where("position = 0").select("upload_id", F.col("lines").alias("bad_lines"))
    found = columns.join(counts.where("position > 0"), ["upload_id", "position"], "left").join(bad, "upload_id", "left")
    lines_, missing, whole, decimal, bad_lines = (F.coalesce(c, F.lit(0)).cast("long") for c in ("lines", "missing", "whole", "decimal", "bad_lines"))
    present = lines_ - missing
    kind = F.when(present == 0, None).when(whole == present, "integer").when(decimal == present, "decimal").otherwise("text")
    return found.select(F.col("upload_id").cast("long").alias("upload_id"), "position", "name", kind.alias("type"), present.alias("present"),
                        missing.alias("missing"), (present - decimal).alias("bad_values"), bad_lines.alias("bad_lines"))

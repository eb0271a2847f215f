"""Uploads and streams on input that arrives in other shapes than one clean file."""

import os
import uuid

from creditlens.plans import filings, streams
from creditlens.sources.filing_lines import parse_lines, quarantine_lines
from tests.conftest import data_root


def test_every_data_line_is_parsed_or_quarantined(spark):
    # Made up for the test: a year beyond an int, and an upload whose header never arrived.
    rows = [(1, 1, "k1,year"), (1, 2, "0.5,2008"), (1, 3, "0.5,99999999999"), (2, 2, "0.5,2008")]
    lines = spark.createDataFrame(rows, "upload_id long, line_no int, line string")
    assert [(r.upload_id, r.line_no, r.year) for r in parse_lines(lines).collect()] == [(1, 2, 2008)]
    rejected = {(r.upload_id, r.line_no): r.reason for r in quarantine_lines(lines).collect()}
    assert rejected == {(1, 3): "bad_value", (2, 2): "field_count"}


def test_streams_read_a_table_of_part_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"parts-{uuid.uuid4().hex}")
    source = spark.read.parquet(f"{data_root('sf0.001')}/ratio_filings.parquet")
    source.repartition(3).write.parquet(f"{root}/ratio_filings.parquet")
    assert streams.stream_filing_upsert(spark, root).count() == filings.curate_filings(spark, root).count()
    whole = streams.stream_ratio_monitor(spark, data_root("sf0.001")).collect()
    assert len(whole) > 0 and len(streams.stream_ratio_monitor(spark, root).collect()) == len(whole)

"""Restartable jobs: streams stopped and resumed, ingest rerun, exports."""

import os
import tempfile

import pyarrow.parquet as pq

from creditlens.operators.curation import current_filings
from creditlens.plans.jobs import run_score_and_grade
from creditlens.sources.export import csv_scan, read_stage
from creditlens.sources.filing_lines import run_ingest
from creditlens.sources.tables import Tables
from creditlens.streaming.monitor import read_monitor, start_monitor_stream
from creditlens.streaming.upsert import read_upserted, start_upsert_stream
from tests.conftest import data_root


def _split_deliveries(root, parts):
    """Copy ratio_filings into `parts` files in an arbitrary (reversed) order."""
    table = pq.read_table(os.path.join(root, "ratio_filings.parquet"))
    n = table.num_rows
    chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    return list(reversed(chunks))


def test_upsert_stream_survives_restarts(spark, scratch_dir):
    root = data_root("odd")
    work = tempfile.mkdtemp(dir=scratch_dir)
    src, target, ckpt = f"{work}/in", f"{work}/table", f"{work}/ckpt"
    os.makedirs(src)
    schema = Tables(spark, root).ratio_filings.schema
    chunks = _split_deliveries(root, 4)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, f"{src}/part-{i}.parquet")
        # Each run stops when the available files are processed: a stop and restart.
        start_upsert_stream(spark, src, schema, target, ckpt, max_files_per_trigger=1).awaitTermination()
    # A repeated run with nothing new must not change anything.
    start_upsert_stream(spark, src, schema, target, ckpt).awaitTermination()
    got = {tuple(r) for r in read_upserted(spark, target).collect()}
    want = {tuple(r) for r in current_filings(Tables(spark, root).ratio_filings)
            .select("firm_id", "fiscal_year", "filing_id", "revision", "submitted_at").collect()}
    assert got == want


def test_monitor_stream_counts_each_delivery_once(spark, scratch_dir):
    root = data_root("odd")
    work = tempfile.mkdtemp(dir=scratch_dir)
    src, target, ckpt = f"{work}/in", f"{work}/table", f"{work}/ckpt"
    os.makedirs(src)
    schema = Tables(spark, root).ratio_filings.schema
    chunks = _split_deliveries(root, 3)
    for i, chunk in enumerate(chunks + chunks[:1]):  # the last file replays an earlier one
        pq.write_table(chunk, f"{src}/part-{i}.parquet")
        start_monitor_stream(spark, src, schema, target, ckpt).awaitTermination()
    got = {r["column"]: r for r in read_monitor(spark, target).collect()}
    distinct = Tables(spark, root).ratio_filings.select("filing_id").distinct().count()
    assert got["k1"]["rows"] == distinct and got["empl_num"]["rows"] == distinct


def test_ingest_rerun_neither_repeats_nor_loses(spark, scratch_dir):
    root = data_root("sf0.001")
    out = tempfile.mkdtemp(dir=scratch_dir)
    lines = Tables(spark, root).filing_lines
    uploads = [r[0] for r in lines.select("upload_id").distinct().collect()]
    run_ingest(spark, lines.where(lines.upload_id == uploads[0]), out)
    run_ingest(spark, lines, out)
    run_ingest(spark, lines, out)
    parsed = spark.read.parquet(f"{out}/parsed")
    assert parsed.count() == parsed.select("upload_id", "line_no").distinct().count()
    from creditlens.sources.filing_lines import parse_lines
    assert parsed.count() == parse_lines(lines).count()


def test_score_job_writes_csv_and_table(spark, scratch_dir):
    root, out = data_root("sf0.001"), tempfile.mkdtemp(dir=scratch_dir)
    report = run_score_and_grade(spark, root, out)
    graded = read_stage(spark, f"{out}/graded")
    assert len(report["features"]) == 12 and graded.count() == current_filings(Tables(spark, root).ratio_filings).count()
    parts = [f for f in os.listdir(f"{out}/scored_csv") if f.endswith(".csv")]
    for part in parts:
        with open(f"{out}/scored_csv/{part}", "rb") as f:
            assert f.read(10) == b"\xef\xbb\xbffirm_id"
    assert csv_scan(spark, f"{out}/scored_csv").count() == graded.count()


def test_csv_scan_knows_missing_value_tokens(spark, scratch_dir):
    path = os.path.join(tempfile.mkdtemp(dir=scratch_dir), "in.csv")
    with open(path, "w") as f:
        f.write("name,k1\nN/A,1.5\nfirm,-\nother,#N/A\nlast,nan\n")
    rows = csv_scan(spark, path, "name string, k1 double").collect()
    assert [tuple(r) for r in rows] == [(None, 1.5), ("firm", None), ("other", None), ("last", None)]
    assert csv_scan(spark, path).schema["k1"].dataType.simpleString() == "double"

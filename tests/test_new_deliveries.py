"""Checks on new deliveries: file schemas, drift, and scores of a season that arrives as a stream."""

import math
import os
import random
import re
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from creditlens.plans.drift import stability
from creditlens.plans.streams import stream_new_season_scores
from creditlens.plans.uploads import uploaded_file_schema
from creditlens.sources.tables import Tables
from creditlens.sources.upload_schema import file_schemas
from creditlens.streaming.season_scores import read_scores, save_score_model, start_score_stream
from tests.conftest import data_root

MISSING = {"", "NA", "nan", "NaN", "N/A", "-", "#N/A"}
NUMBER = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def schemas(lines):
    """The same table from plain loops over (upload_id, line_no, line)."""
    files = defaultdict(lambda: [None, []])
    for upload, number, line in lines:
        line = line.removesuffix("\r")
        if number == 1:
            files[upload][0] = line.removeprefix("﻿")
        elif line.strip():
            files[upload][1].append(line)
    out = set()
    for upload, (header, data) in files.items():
        if header is None:
            out.add((upload, 0, None, None, 0, 0, 0, len(data)))
            continue
        mark = ";" if ";" in header else ","

        def fields(line):
            return [re.sub('(?s)^"(.*)"$', r"\1", x.strip()) for x in line.split(mark)]

        names = [x.lower() for x in fields(header)]
        good = [x for x in map(fields, data) if len(x) == len(names)]
        for i, name in enumerate(names):
            present = [x[i].replace(",", ".") for x in good if x[i] not in MISSING]
            decimals = sum(bool(NUMBER.fullmatch(x)) for x in present)
            kind = None if not present else "text" if decimals < len(present) else (
                "integer" if all(re.fullmatch(r"[+-]?\d+", x) for x in present) else "decimal")
            out.add((upload, i + 1, name, kind, len(present), len(good) - len(present), len(present) - decimals, len(data) - len(good)))
    return out


@pytest.mark.parametrize("root", ["odd", "sf0.01"])
def test_uploaded_file_schema(spark, root):
    table = pq.read_table(f"{data_root(root)}/filing_lines.parquet")
    lines = list(zip(*(table[c].to_pylist() for c in ("upload_id", "line_no", "line"))))
    got = uploaded_file_schema(spark, data_root(root)).collect()
    assert {tuple(r) for r in got} == schemas(lines) and len(got) == len(schemas(lines))


def test_schema_of_odd_files(spark):
    # Made up for the test: files without a header, without data, and with types that only one line decides.
    lines = [(1, 2, "1,2"), (1, 3, "  "), (2, 1, "A; \"B\" "), (3, 1, "a,b,c\r"), *((3, i, f"{i},{i},-") for i in range(2, 300)),
             (3, 300, '" 5",2.5,NA\r'), (3, 301, "1,2"), (2, 3, "")]
    random.Random(1).shuffle(lines)
    table = spark.createDataFrame(lines, "upload_id long, line_no long, line string")
    expected = schemas(lines)
    assert {(3, 1, "a", "text", 299, 0, 1, 1), (3, 3, "c", None, 0, 299, 0, 1), (1, 0, None, None, 0, 0, 0, 1)} <= expected
    for parts in (1, 7):
        assert {tuple(r) for r in file_schemas(table.repartition(parts)).collect()} == expected
    assert file_schemas(table.where("false")).count() == 0


def test_drift(spark):
    draw = random.Random(9)
    base = [("base", float(i), 1.0, None) for i in range(100)]
    new = [("same", float(i), 1.0, None) for i in range(100)] + [("moved", draw.choice([None, 5.0]), 2.0, 1.0) for _ in range(50)]
    rows = spark.createDataFrame(base + new, "period string, a double, b double, c double")
    got = {(r.column, r.period): r for r in stability(rows, ["a", "b", "c"], "period", "base", ["same", "moved", "none"]).collect()}
    assert len(got) == 9 and got["a", "same"].psi == got["b", "same"].psi == 0
    gone = sum(r[1] is None for r in new) / 50
    shares = [gone, 1 - gone] + [0.0001] * 9
    before = [0.0001, 0.1] + [0.1] * 9
    assert got["a", "moved"].missing_share == gone
    assert got["a", "moved"].psi == pytest.approx(sum((x - y) * math.log(x / y) for x, y in zip(shares, before)))
    assert got["b", "moved"].psi == pytest.approx(2 * (1 - 0.0001) * math.log(10_000))  # equal edges: from the first bin to the last
    assert got["c", "moved"].psi is None and got["a", "none"][2:] == (0, None, None)
    scaled = rows.selectExpr("period", "3 * a + 7 AS a")
    assert stability(scaled, ["a"], "period", "base", ["moved"]).first().psi == pytest.approx(got["a", "moved"].psi)


def test_drift_without_a_base_or_values(spark):
    rows = spark.createDataFrame([("new", 1.0, None), ("new", None, None), (None, 2.0, 1.0)], "period string, a double, b double")
    got = {r.column: tuple(r)[2:] for r in stability(rows, ["a", "b"], "period", "base", ["new"]).collect()}
    assert got == {"a": (2, 0.5, None), "b": (2, 1.0, None)}


def test_drift_follows_from_counts_read_once(spark, scratch_dir):
    source = f"{scratch_dir}/drift-rows"
    spark.range(400).selectExpr("IF(id < 200, 'base', 'new') AS period", "CAST(id % 100 AS double) AS a").write.parquet(source)
    rows = spark.read.parquet(source)
    found = stability(rows, ["a"], "period", "base", ["new"])
    assert not set(rows.inputFiles()) & set(found.inputFiles())
    assert found.first()[2:] == (200, 0.0, 0.0)


def test_season_scores_survive_restarts(spark, scratch_dir):
    root, work = data_root("odd"), tempfile.mkdtemp(dir=scratch_dir)
    deliveries = Tables(spark, root).ratio_filings
    os.makedirs(f"{work}/in")
    save_score_model(deliveries, f"{work}/model")
    table = pq.read_table(f"{root}/ratio_filings.parquet")
    for i in (3, 1, 0, 2, 1):  # in another order, one part twice, with a stop after each
        pq.write_table(table.take(list(range(i, table.num_rows, 4))), tempfile.mktemp(".parquet", dir=f"{work}/in"))
        start_score_stream(spark, f"{work}/in", deliveries.schema, f"{work}/model", f"{work}/table", f"{work}/checkpoint").awaitTermination()
    once = stream_new_season_scores(spark, root)
    again = read_scores(spark, f"{work}/table")
    assert again.count() == once.count() > 0 and again.exceptAll(once).isEmpty()

"""Helpers for tasks that scan Arrow batches sorted by a key, and for staged tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creditlens.session import checkpoint_root


def new_folder(spark: SparkSession) -> str:
    """A path for a table below spark.checkpoint.dir that nothing else uses."""
    return f"{checkpoint_root(spark)}/llm-{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Write `df` once below spark.checkpoint.dir and read it back.

    A lost executor then costs a re-read, and Spark knows the table's size when it
    chooses between a broadcast and a shuffle.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete runs of equal `key`, with the start index of each run.

    The input must be sorted by `key`.  The last run of a batch is held back until the
    next key appears, so a run is never cut at a batch's end.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut == 0 and rest and rest[-1].column(key)[-1].as_py() == keys[0]:
            rest.append(batch)
            continue
        yield from _with_starts([*rest, batch.slice(0, cut)], key)
        rest = [batch.slice(cut)]
    yield from _with_starts(rest, key)


def _with_starts(parts: list[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    table = pa.Table.from_batches(parts) if parts else None
    if table is not None and table.num_rows:
        keys = table.column(key).to_numpy()
        yield table, np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])


def record_batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

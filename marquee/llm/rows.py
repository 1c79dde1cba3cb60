"""Helpers shared by the corpus operators: bounded Arrow slices and staged tables."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.session import new_run_dir


def text_slices(batches, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices whose ``column`` holds about ``limit`` bytes at most.

    A slice has at least one row, so a longer single text comes alone. Working memory of a task then
    follows the longest text, not the number of rows Spark puts in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def with_fields(df: DataFrame, *fields: T.StructField) -> T.StructType:
    """Schema of ``df`` with ``fields`` appended."""
    return T.StructType([*df.schema.fields, *fields])


def apart_from(*used: str):
    """Let a function of documents name its working columns freely.

    It sees only the columns ``used`` under their names. All of the caller's columns, whatever they are
    called, come back as they were but for what the function does to those it uses.
    """
    def wrap(work):
        @functools.wraps(work)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            names = {c: c if c in used else f"_own{i}" for i, c in enumerate(docs.columns)}
            done = work(docs.withColumnsRenamed(names), *args, **options)
            return done.select(*[F.col(now).alias(c) for c, now in names.items()])

        return run

    return wrap


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared run folder and return the stored rows.

    Cuts the plan and survives lost executors, as every executor can read the stored files.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One delivered table of ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def with_row_place(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_index``, which name each stored row for good.

    They come from the files that ``df`` reads. Rows that do not come straight from files are stored
    first. Reading the returned frame twice gives each row the same place.
    """
    try:
        meta = df.metadataColumn("_metadata")
        found = df.withColumns({"_file": F.xxhash64(meta["file_path"]), "_index": meta["row_index"]})
        found.schema
        return found
    except AnalysisException:
        return with_row_place(stage(df, "rows"))

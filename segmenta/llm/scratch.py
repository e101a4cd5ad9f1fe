"""Intermediate tables of long jobs, kept where every executor can read them, and batch sizes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from segmenta.session import scratch_path

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession, most: str = "8m") -> None:
    """Bound the bytes that a task hands to Python at once, unless the session has a bound of its own.

    Spark's default of 64 MB is held several times over, by the task and its Python worker, which is
    too much for small executors. Spark reads the setting when a job starts, so it stays set.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, most)


def frugal(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The same function for mapInArrow, handing freed memory back to the system when it ends.

    Spark keeps Python workers for later tasks. What they have freed but still hold is missing to
    the executor, and adds up over the steps of a long job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in GNU's C library
        if trim:
            trim(0)

    return run


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to the shared checkpoint folder and read it back.

    This cuts the lineage as checkpoint() does, so a lost executor costs no recomputation, and the
    columnar files take less room than checkpointed rows.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, purpose)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)

"""Job results in a fixed place, replaced by each rerun.

A job keeps a few numbered runs side by side. A new run writes over the oldest
one and becomes the current one when all of its tables are complete, so readers
never see tables of two runs, a run that stops half-way changes nothing for
them, and a result that is still being read stays whole while the next
``RUNS_KEPT - 1`` runs write.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder
from .sinks import read_if_exists, write_table

RUNS_KEPT = 3
_RECORD = "number long, made_from long"


@dataclass(frozen=True)
class Run:
    """A complete run: its number, the state of the files it was made from (if noted) and its folder."""

    number: int
    made_from: int | None
    folder: str


def current_run(spark: SparkSession, tables_dir: str, job: str) -> Run | None:
    """The newest complete run of ``job`` over the source folder, or ``None`` before the first."""
    runs = []
    for place in range(RUNS_KEPT):
        folder = f"{job_folder(spark, tables_dir, job)}/{place}"
        record = read_if_exists(spark, f"{folder}/run", _RECORD)
        row = None if record is None else record.first()
        if row is not None:
            runs.append(Run(row["number"], row["made_from"], folder))
    return max(runs, key=lambda run: run.number, default=None)


@contextmanager
def new_run(spark: SparkSession, tables_dir: str, job: str, made_from: int | None = None) -> Iterator[str]:
    """The folder for the next run of ``job``; the run becomes current when the block ends without an error.

    One run of a job over a source folder may write at a time.
    """
    current = current_run(spark, tables_dir, job)
    number = current.number + 1 if current else 0
    folder = f"{job_folder(spark, tables_dir, job)}/{number % RUNS_KEPT}"
    yield folder
    write_table(spark.createDataFrame([(number, made_from)], _RECORD).coalesce(1), f"{folder}/run")


def job_table(spark: SparkSession, tables_dir: str, job: str, table: str) -> DataFrame:
    """A result table of the current run of ``job``."""
    run = current_run(spark, tables_dir, job)
    if run is None:
        raise LookupError(f"{job} has not run over {tables_dir}")
    return spark.read.parquet(f"{run.folder}/{table}")


def files_state(spark: SparkSession, paths: Sequence[str]) -> int:
    """A number that changes when files under ``paths`` are added, removed or replaced; reads no content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return files.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0] or 0

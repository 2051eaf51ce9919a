"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from swimmable.sources.folders import Folder

log = logging.getLogger(__name__)

_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar("scratch_in_scope")
_scratch_tables: WeakSet[DataFrame] = WeakSet()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names; only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="swimmable-")
        )
    return configured_dir or context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named folder in the shared workspace."""
    return Folder(spark, get_shared_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Folder:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new workspace folder."""
    folder = Folder(spark, output_dir) if output_dir else new_folder(spark, job_name)
    log.info("writing to %s", folder.path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete a block's scratch folders on exit. Its results must have been saved by then."""
    created_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder that is deleted when its ``scratch_scope`` or the application ends."""
    folder = new_folder(spark, "scratch")
    folder.create()
    folder.discard_at_exit()
    _scoped_scratch_folders.get([]).append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a ``scratch_folder`` and read them back, unless already materialized.

    Downstream steps benefit from column pruning, and joins get accurate size statistics.
    """
    if rows not in _scratch_tables:
        rows = scratch_folder(rows.sparkSession).store(rows)
        _scratch_tables.add(rows)
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a block, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

"""The workspace directory shared by all executors, which holds intermediate tables and default outputs."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wellpanel.sources.folders import resolve_hadoop_path
from wellpanel.sources.tables import (
    compute_table_fingerprint,
    resolve_table_path,
    write_table,
)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """This library's part of the folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder that lasts until
    the process ends. Either way, the context can take reliable checkpoints afterwards.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        base_dir = tempfile.mkdtemp(prefix="wellpanel-")
        atexit.register(shutil.rmtree, base_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base_dir)
    return f"{base_dir.rstrip('/')}/wellpanel"


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new output path in the workspace."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else _unique_folder_path(spark, "output")
    )


def readings_cache_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the cache directory for data derived from the readings, keyed by the table's fingerprint."""
    return f"{get_shared_folder(spark)}/readings/{compute_table_fingerprint(spark, resolve_table_path(spark, data_dir, 'well_readings'))}"


def resolve_model_folder(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> str:
    """Return ``model_dir`` if given, otherwise the cache directory for the current readings.

    With the default, jobs on the same readings share models, and any change to the readings invalidates them.
    """
    return (
        str(model_dir).rstrip("/")
        if model_dir
        else readings_cache_folder(spark, data_dir)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that multiple consumers can reuse it.

    It is written to the shared directory, so it survives executor loss. Unlike a checkpoint,
    Parquet allows column pruning for each consumer.
    """
    path = _unique_folder_path(df.sparkSession, "scratch")
    if (scratch_paths := _scratch_tables.get()) is not None:
        scratch_paths.append(path)
    return write_table(df, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate tables that this thread materialized inside the block.

    A job's result may still depend on them, so write or consume it inside the block.
    """
    scratch_paths: list[str] = []
    token = _scratch_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)

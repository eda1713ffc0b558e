"""SparkSession configuration tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for each column expression is slow on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many small steps overflow the default codegen cache of 100 compiled classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods above this bytecode size, so they run interpreted and much slower.
_COMPILED_METHOD_BYTES = 8000


def build_session(
    name: str = "wellpanel",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def for_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the codegen method size so that code generated for wide rows can be JIT-compiled."""
    previous_limit = spark.conf.get(_METHOD_LIMIT_SETTING)
    spark.conf.set(
        _METHOD_LIMIT_SETTING, min(int(previous_limit), _COMPILED_METHOD_BYTES)
    )
    try:
        yield
    finally:
        spark.conf.set(_METHOD_LIMIT_SETTING, previous_limit)

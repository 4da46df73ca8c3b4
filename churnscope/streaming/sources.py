"""Streams of the raw tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from churnscope.sources.tables import SCHEMAS, check_columns


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


#: Bytes of new files that one micro-batch takes at most, so a long backlog is worked off in steps.
BATCH_BYTES = 256 * 2**30


def _check_stored_columns(spark: SparkSession, path: str, table: str) -> None:
    """Raise if the files at ``path`` lack a declared column or hold it with another type; an empty folder passes."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    check_columns(stored, table)


def table_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame of ``table`` from the Parquet files at ``path``.

    ``path`` is a landing folder that receives new files, or a single file.
    The files already there are checked against the declared schema, which is
    then imposed on the stream. One micro-batch takes ``max_files_per_trigger``
    new files or, if that is not given, 256 GiB of them (in modification
    order, oldest first).
    """
    _check_stored_columns(spark, path, table)
    source = path
    if _is_file(spark, path):
        # A file source watches a folder; a one-file glob watches just this file.
        source = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(source)

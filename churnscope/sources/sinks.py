"""Writing results as tables: replace on rerun, or merge by key.

Results are stored as Parquet folders under an output root. A rerun replaces
a table instead of appending to it, so a job that stopped half-way and is run
again leaves exactly one copy of every row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return value or spark.conf.get("spark.checkpoint.dir", None)


def output_root(spark: SparkSession) -> str:
    """Shared folder for stored results: ``spark.checkpoint.dir``, else, on one machine, the SQL warehouse.

    A cluster needs ``spark.checkpoint.dir``, and this raises an error without
    it: Spark fills in a warehouse folder by itself, which lies on one machine.
    The configured base folder is used (not the per-application subfolder
    Spark checkpoints into), so a later run finds what an earlier one stored.
    """
    root = _configured_checkpoint_dir(spark)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    root = root or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the output root only if none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = _configured_checkpoint_dir(spark) or f"{output_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's checkpoint folder and read back from there.

    For results that several later steps read: the plan that built them runs
    once, and the stored copy survives the loss of an executor. The folder
    is the configured ``spark.checkpoint.dir``, set under the output root only
    when none is configured.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in the session's shared folder and read back.

    Later steps read the stored rows instead of running the plan again, and
    Spark knows the table's true size, so it broadcasts the table only when
    it is small.

    All tables of an application lie in one folder, ``intermediate/<application
    id>``, which can be deleted once its results are written elsewhere.
    """
    spark = df.sparkSession
    path = f"{output_root(spark)}/intermediate/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as Parquet at ``path``, replacing what a previous run stored there."""
    df.write.mode("overwrite").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a complete table (one with Spark's ``_SUCCESS`` marker) is stored at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


#: A merged table lies in two folders that are written in turn, so that one always holds a whole table.
MERGE_FOLDERS = ("a", "b")
MERGE_NUMBER = "_merge_number"


def _whole_merges(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """The merges stored under ``path`` that were written to the end, as (number, folder), oldest first."""
    whole = []
    for folder in MERGE_FOLDERS:
        if table_exists(spark, f"{path}/{folder}"):
            number = spark.read.parquet(f"{path}/{folder}").agg(F.max(MERGE_NUMBER)).first()[0]
            whole.append((number or 0, folder))
    return sorted(whole)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`merge_by_key` last stored whole at ``path``."""
    merges = _whole_merges(spark, path)
    if merges:
        return spark.read.parquet(f"{path}/{merges[-1][1]}").drop(MERGE_NUMBER)
    return spark.read.parquet(path)


def merge_by_key(spark: SparkSession, updates: DataFrame, path: str, key: str) -> DataFrame:
    """Upsert ``updates`` into the table at ``path`` by ``key`` and return the stored table.

    Rows of ``updates`` replace stored rows with the same key and new keys are
    inserted; stored keys absent from ``updates`` stay. ``updates`` must hold
    one row per key. The merged table is written beside the stored one and
    counts only once it is whole, so a merge that stops half-way loses
    nothing, and running it again leaves the same table.
    """
    merges = _whole_merges(spark, path)
    merged = updates
    if merges or table_exists(spark, path):
        stored = read_merged(spark, path)
        kept = stored.join(updates.select(key), key, "left_anti")
        merged = updates.unionByName(kept.select(*updates.columns))
    number, last = merges[-1] if merges else (0, MERGE_FOLDERS[1])
    target = next(folder for folder in MERGE_FOLDERS if folder != last)
    write_table(merged.withColumn(MERGE_NUMBER, F.lit(number + 1)), f"{path}/{target}")
    return read_merged(spark, path)

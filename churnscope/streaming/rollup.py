"""Exactly-once rollups of a stream into stored per-batch partial aggregates.

Each micro-batch is aggregated to a fine grain and written as its own
partition, ``<state>/partials/batch_id=<n>``. A batch that is replayed after a
failure overwrites exactly its own partition, and the stream's checkpoint
records which batches committed, so stored partials never double count. The
current result is a batch aggregation over all partials; it merges only
partial rows, never raw input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnscope.sources.sinks import table_exists


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, unless the session names another store.

    De-duplication remembers every key ever seen. Spark's default store holds
    all of them in executor memory; RocksDB holds them on disk.
    """
    if spark.conf.get(STATE_STORE, None):
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def partials_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/partials"


def checkpoint_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/_checkpoint"


def start_rollup(
    stream: DataFrame,
    grain: Sequence[str | Column],
    partials: Sequence[Column],
    state_dir: str,
    dedupe_key: str | None = None,
    side_outputs: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a query that stores each micro-batch's partial aggregate.

    ``dedupe_key`` drops re-delivered rows across all batches with Spark's
    streaming de-duplication state before aggregating. ``side_outputs`` maps a
    name to a function of the batch's partial rows whose result is stored the
    same way under ``<state>/<name>/batch_id=<n>``. With ``available_now`` the
    query takes everything present and stops; otherwise it keeps running.
    """
    source = stream.dropDuplicates([dedupe_key]) if dedupe_key else stream
    target = partials_path(state_dir)
    sides = dict(side_outputs or {})

    # Seed every stored table with an empty batch of the right schema, so the
    # result can be read before (or without) any data arriving.
    spark = stream.sparkSession
    empty = spark.createDataFrame([], stream.schema).groupBy(*grain).agg(*partials)
    seeds = {target: empty}
    seeds.update({f"{state_dir.rstrip('/')}/{name}": build(empty) for name, build in sides.items()})
    for folder, seed in seeds.items():
        if not table_exists(spark, f"{folder}/batch_id=-1"):
            seed.write.mode("overwrite").parquet(f"{folder}/batch_id=-1")

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(*grain).agg(*partials)
        if sides:
            rows.persist()  # the batch is aggregated once for all outputs
        rows.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        for name, build in sides.items():
            build(rows).write.mode("overwrite").parquet(f"{state_dir.rstrip('/')}/{name}/batch_id={batch_id}")
        rows.unpersist()

    writer = source.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_path(state_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(spark):
        return writer.start()


def read_partials(spark: SparkSession, state_dir: str, name: str = "partials") -> DataFrame:
    """The stored partial rows of every committed batch, with their ``batch_id``."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/{name}")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``available_now`` query to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

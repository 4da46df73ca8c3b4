"""Shards of bounded size by extendible hashing.

Every document has a binary address. A shard is a prefix of addresses, and a
prefix is split on its next bit only while the documents under it exceed the
byte limit. The shard of a document is therefore the shortest prefix of its
address whose documents fit, which two groupings and a join find for all
documents at once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.frames import stored

#: Bits of an address that come from the document's id; those after them tell rows that repeat an id apart.
KEY_BITS = 32
ROW_BITS = 64

#: Bits by which one pass looks past the depth that an even spread of the bytes would need.
SPARE_BITS = 4


def _binary(number: Column, digits: int) -> Column:
    return F.lpad(F.bin(number), digits, "0")


def assign_shards(
    docs: DataFrame, limit_bytes: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The shard of each document, such that the texts of a shard have ``limit_bytes`` bytes at most.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes`` (of the text
    in UTF-8), ``shard`` (the binary digits that the addresses of the shard
    share; empty if one shard holds everything), ``shard_bytes`` and
    ``shard_rows``. The id alone decides the address, so a document's shard
    changes only when that shard is split.

    A text longer than the limit gets a shard of its own. NULL texts have 0
    bytes. Rows that repeat an id, NULL included, lie together unless they
    exceed the limit; then they are split like any others. Other columns are
    ignored.
    """
    row = F.reverse(_binary(F.monotonically_increasing_id(), ROW_BITS))
    key = _binary(F.hash(F.col(id_column)).cast("long").bitwiseAND(F.lit(2**KEY_BITS - 1)), KEY_BITS)
    rest = stored(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
            F.concat(key, row).alias("address"),
        ),
        "shard-addresses",
    )
    total = rest.agg(F.sum("n_bytes")).first()[0] or 0
    step = max(0, math.ceil(math.log2(max(1, total / limit_bytes)))) + SPARE_BITS
    done, depth = [], 0
    while True:
        deepest = min(depth + step, KEY_BITS + ROW_BITS)
        rest = rest.withColumn("cell", F.substring("address", 1, deepest))
        shards = stored(_smallest_fitting_prefixes(rest, depth, deepest, limit_bytes), "shard-directory")
        done.append(
            rest.join(shards.where("shard is not null"), "cell").select(
                "doc_id", "n_bytes", "shard", "shard_bytes", "shard_rows"
            )
        )
        too_large = shards.where("shard is null").select("cell")
        if too_large.isEmpty():
            break
        rest = stored(rest.join(too_large, "cell", "left_semi").drop("cell"), "shard-addresses")
        depth = deepest
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def _smallest_fitting_prefixes(rows: DataFrame, depth: int, deepest: int, limit_bytes: int) -> DataFrame:
    """For each ``cell`` its shortest prefix, from ``depth`` bits on, that fits the limit; NULL if not even the cell fits."""
    cells = rows.groupBy("cell").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows"))
    prefixes = cells.withColumn("bits", F.explode(F.sequence(F.lit(depth), F.lit(deepest)))).withColumn(
        "prefix", F.expr("substring(cell, 1, bits)")
    )
    fitting = (
        prefixes.groupBy("prefix")
        .agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("shard_rows"))
        .where((F.col("shard_bytes") <= limit_bytes) | (F.col("shard_rows") == 1))
    )
    return (
        prefixes.select("cell", "bits", "prefix")
        .join(fitting, "prefix", "left")
        .groupBy("cell")
        .agg(
            F.min(F.when(F.col("shard_rows").isNotNull(), F.struct("bits", "prefix", "shard_bytes", "shard_rows"))).alias(
                "shard"
            )
        )
        .select("cell", F.col("shard.prefix").alias("shard"), "shard.shard_bytes", "shard.shard_rows")
    )


def write_shards(
    docs: DataFrame, shards: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Store ``docs`` under ``path``, one file for each shard of ``shards`` (as :func:`assign_shards` returns them).

    The shard's address is the folder name (``shard=0110``). Rows that repeat an
    id, NULL included, can lie in several shards. Those with texts of one size
    can stand for each other there, so they are numbered and matched in turn.
    """
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    turn = F.row_number().over(Window.partitionBy("key.id", "key.n_bytes").orderBy(F.lit(0)))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(F.col(id_column).alias("id"), size.alias("n_bytes")).alias("key"))
    places = shards.select("shard", F.struct(F.col("doc_id").alias("id"), "n_bytes").alias("key"))
    rows, places = rows.withColumn("turn", turn), places.withColumn("turn", turn).withColumnRenamed("key", "place")
    same = (
        F.col("key.id").eqNullSafe(F.col("place.id"))
        & (F.col("key.n_bytes") == F.col("place.n_bytes"))
        & (rows["turn"] == places["turn"])
    )
    placed = rows.join(places, same).select("row.*", "shard")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)

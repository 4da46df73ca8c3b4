"""Exact duplicates: texts that are equal once all white space is deleted.

Copies are merged in three steps, each of which compares whole texts and not
only their digests: every input task merges its own copies, the groups of a
digest are merged within random salts, and the winners of the salts are merged
across the table. However many copies a text has, no task gets more than one
row of it from each task before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that are deleted before texts are compared: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"

#: Parts into which the copies of one text are dealt before they are merged across the table.
SALTS = 16

_LARGEST_ID = 2**63 - 1

#: Above every difference of two ids; the length stands before these digits of a preference.
_ID_RANGE = "100000000000000000000BD"


def _preference(n_chars: Column, doc_id: Column) -> Column:
    """One number that is largest for the longest text and, among equally long ones, for the smallest id."""
    id_part = F.lit(_LARGEST_ID).cast("decimal(20,0)") - F.coalesce(doc_id, F.lit(_LARGEST_ID)).cast("decimal(20,0)")
    return n_chars.cast("decimal(10,0)") * F.expr(_ID_RANGE) + id_part


def _preferred_id(preference: Column) -> Column:
    return (F.lit(_LARGEST_ID).cast("decimal(20,0)") - preference % F.expr(_ID_RANGE)).cast("long")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of equal texts that each document belongs to, and the document of the group that stays.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the id of the
    document that stays), ``group_size``, ``kept`` and ``text_sha256`` (of the
    text without white space). The document with the most code points in its
    original text stays, then the one with the smallest id.

    A NULL text counts as empty, and all empty texts are equal. A row without
    an id stays only if its group has no row of the same length with an id.
    Rows that repeat an id are one document: ``kept`` is the same for all of
    them, and each counts in ``group_size``. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    content = F.translate(text, WHITE_SPACE, "")
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.length(text).alias("n_chars"),
        content.alias("content"),
        F.sha2(content, 256).alias("text_sha256"),
    )
    salted = (
        rows.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS)))
        .groupBy("text_sha256", "salt", "content")
        .agg(F.max(_preference(F.col("n_chars"), F.col("doc_id"))).alias("best"), F.count("*").alias("copies"))
    )
    groups = (
        salted.groupBy("text_sha256", "content")
        .agg(F.max("best").alias("best"), F.sum("copies").alias("group_size"))
        .select(
            "text_sha256",
            F.xxhash64("content").alias("content_hash"),
            "group_size",
            _preferred_id(F.col("best")).alias("keep_id"),
        )
    )
    members = rows.select("doc_id", "text_sha256", F.xxhash64("content").alias("content_hash"))
    return members.join(groups, ["text_sha256", "content_hash"]).select(
        "doc_id",
        F.nullif(F.col("keep_id"), F.lit(_LARGEST_ID)).alias("keep_id"),
        "group_size",
        (F.coalesce("doc_id", F.lit(_LARGEST_ID)) == F.col("keep_id")).alias("kept"),
        "text_sha256",
    )

"""Feature co-occurrence and account similarity over paid feature sets.

An account's feature set is the distinct non-NULL ``feature_name`` values (as
stored) over its paid usage. Both analyses work on those sets encoded as
arrays of vocabulary indices, one row per account, so what moves between
stages is a few integers per account rather than usage logs.

* Co-occurrence counts, for every pair of features, the accounts whose set
  holds both. Each task turns its accounts into an indicator matrix and takes
  its Gram matrix ``X^T X`` with numpy; only the non-zero upper triangle
  leaves the task, so a task emits at most one row per feature pair however
  many accounts it holds, and no account's pairs are ever written out.
* Similar accounts ranks, for every account, the five accounts with the
  highest Jaccard similarity. Accounts are hashed into blocks of bounded size
  and each (query block, candidate block) is one group of a cogroup. A set
  travels as a bitmap of a few words, and two sets share as many features as
  the AND of their bitmaps has bits. Two sets of ``a <= b`` features are at
  most ``a / b`` alike, so a task begins with the candidates of an account's
  own size and leaves out the sizes that cannot reach its fifth best score so
  far. Work per task is bounded by the block size, not by any account or
  feature, so a hot key cannot make a task larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from churnscope.functions.expressions import ratio
from churnscope.operators.usage import ACCOUNT_FEATURE_SETS_SQL, account_feature_sets
from churnscope.plans.sql_rounding import pct_sql
from churnscope.sources.sinks import checkpointed

NEIGHBOURS = 5
# Most accounts of a block, on average: bounds what a task holds.
BLOCK_ACCOUNTS = 1 << 18
# Query accounts are dealt into this many blocks even if fewer would hold them,
# as long as a block keeps SMALL_BLOCK accounts: a cluster then shares the work.
QUERY_BLOCKS = 32
SMALL_BLOCK = 1024
# Query and candidate rows compared in one step: bounds the matrix of counts.
QUERY_CHUNK = 128
CANDIDATE_CHUNK = 4096
# Candidates that give a first bound on an account's k-th best score.
FIRST_CANDIDATES = 512
EVEN_BITS = np.uint64(0x5555555555555555)
# Features per column block of the Gram matrix: bounds its memory per step.
GRAM_COLUMNS = 2048


def feature_vocabulary(usage: DataFrame, common_first: bool = False) -> DataFrame:
    """``feature_index, feature_name``: index 0, 1, ... in binary string order of the names.

    With ``common_first``, the names with the most usage logs come first.

    Taken from the usage log's one name column (a superset of the names in
    paid sets), so it never repeats the join of usage to subscriptions. The
    vocabulary is the product's feature catalogue: the window that numbers it
    sees one row per feature name, not per log.
    """
    order = [F.col("_logs").desc()] if common_first else []
    return (
        usage.where(F.col("feature_name").isNotNull())
        .groupBy("feature_name")
        .agg(F.count(F.lit(1)).alias("_logs"))
        .select(
            (F.row_number().over(Window.orderBy(*order, "feature_name")) - 1).alias("feature_index"),
            "feature_name",
        )
    )


def indexed_feature_sets(
    usage: DataFrame, subs: DataFrame, common_first: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Per account with a non-empty paid feature set, its features as vocabulary indices.

    Returns ``(sets, vocabulary)``: ``sets`` has ``account_id`` and
    ``features`` (``array<int>``, ascending, no repeats); ``vocabulary`` maps
    indices back to names, numbered as :func:`feature_vocabulary` says.
    """
    vocabulary = feature_vocabulary(usage, common_first)
    sets = (
        account_feature_sets(usage, subs)
        .join(vocabulary, "feature_name")
        .groupBy("account_id")
        .agg(F.array_sort(F.collect_list(F.col("feature_index").cast("int"))).alias("features"))
    )
    return sets, vocabulary


def indicator(features: pd.Series, width: int) -> np.ndarray:
    """Rows of 0/1 (float32) with a 1 at each listed index."""
    lengths = features.map(len).to_numpy()
    matrix = np.zeros((len(features), width), dtype=np.float32)
    if lengths.sum():
        rows = np.repeat(np.arange(len(features)), lengths)
        matrix[rows, np.concatenate(features.to_numpy()).astype(np.int64)] = 1.0
    return matrix


def pair_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch of accounts, accounts holding each pair of features (upper triangle of X^T X)."""
    for batch in batches:
        if batch.empty:
            continue
        codes = np.concatenate(batch["features"].to_numpy()).astype(np.int64)
        used, local = np.unique(codes, return_inverse=True)
        local_lists = pd.Series(np.split(local, np.cumsum(batch["features"].map(len).to_numpy())[:-1]))
        x = indicator(local_lists, len(used))
        parts = []
        for start in range(0, len(used), GRAM_COLUMNS):
            gram = x[:, start : start + GRAM_COLUMNS].T @ x[:, start:]
            a, b = np.nonzero(np.triu(gram, k=1))
            if len(a):
                parts.append(
                    pd.DataFrame(
                        {
                            "index_a": used[a + start].astype(np.int32),
                            "index_b": used[b + start].astype(np.int32),
                            "accounts": np.rint(gram[a, b]).astype(np.int64),
                        }
                    )
                )
        if parts:
            yield pd.concat(parts, ignore_index=True)


def feature_cooccurrence_pairs(usage: DataFrame, subs: DataFrame) -> DataFrame:
    """Accounts using each pair of features together on paid subscriptions.

    Columns ``feature_a, feature_b, accounts, share_pct``: one row per
    unordered pair of different feature names held together by at least one
    account's set, ``feature_a < feature_b`` in binary string order;
    ``share_pct`` is ``100 * accounts`` over the accounts with a non-empty
    set, rounded half away from zero to 2 decimals. Ordered by accounts
    descending, then the pair.

    Per-task pair counts are partial sums, merged by one aggregation whose
    input is at most (tasks x feature pairs) rows.
    """
    sets, vocabulary = indexed_feature_sets(usage, subs)
    total = sets.agg(F.count("*")).scalar()
    counts = (
        sets.select("features")
        .mapInPandas(pair_counts, "index_a int, index_b int, accounts long")
        .groupBy("index_a", "index_b")
        .agg(F.sum("accounts").alias("accounts"))
    )
    name_a = vocabulary.select(F.col("feature_index").alias("index_a"), F.col("feature_name").alias("feature_a"))
    name_b = vocabulary.select(F.col("feature_index").alias("index_b"), F.col("feature_name").alias("feature_b"))
    return (
        counts.join(name_a, "index_a")
        .join(name_b, "index_b")
        .select(
            "feature_a",
            "feature_b",
            "accounts",
            ratio(F.col("accounts"), total, 2, scale=100).alias("share_pct"),
        )
        .orderBy(F.col("accounts").desc(), "feature_a", "feature_b")
    )


@F.pandas_udf(BinaryType())
def bitmap(features: pd.Series) -> pd.Series:
    """Each list of vocabulary indices as little-endian 64-bit words with a bit per index."""
    width = 64 * (1 + max((int(f[-1]) for f in features if len(f)), default=0) // 64)
    return pd.Series([row.tobytes() for row in np.packbits(indicator(features, width) > 0, axis=1, bitorder="little")])


class _Sets:
    """Feature sets of one block, ordered by size, then by how many even indices they hold."""

    def __init__(self, ids: pd.Series, bitmaps: pd.Series):
        width = max(map(len, bitmaps))
        words = np.frombuffer(b"".join(b.ljust(width, b"\0") for b in bitmaps), dtype="<u8").reshape(len(ids), -1)
        sizes = np.bitwise_count(words).sum(axis=1, dtype=np.int64)
        even = np.bitwise_count(words & EVEN_BITS).sum(axis=1, dtype=np.int64)
        order = np.lexsort((even, sizes))
        self.ids, self.sizes, self.even = ids.to_numpy(dtype=np.int64)[order], sizes[order], even[order]
        # One contiguous row per word: a step reads one word of many sets.
        self.words = np.ascontiguousarray(words[order].T)
        # Where each (size, even) starts, and the end.
        changes = np.flatnonzero(np.diff(self.sizes) | np.diff(self.even)) + 1
        self.starts = np.concatenate([[0], changes, [len(ids)]])


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bits that two arrays of words have in common, summed over their first axis."""
    shared = np.bitwise_count(a[0] & b[0])
    if len(a) > 1:
        shared = shared.astype(np.int32)
        for x, y in zip(a[1:], b[1:], strict=True):
            shared += np.bitwise_count(x & y)
    return shared


def _block_top(query: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Top ``k`` neighbours of every query account among the candidates of one block.

    Ties keep the smaller ``neighbor_id``; an account is never its own
    neighbour.
    """
    if query.empty or candidates.empty:
        return pd.DataFrame({"account_id": [], "neighbor_id": [], "similarity": []})
    q = _Sets(query["query_id"], query["query_bits"])
    c = _Sets(candidates["candidate_id"], candidates["candidate_bits"])
    # Common words: all but the last ones that hold under one feature a set.
    held = np.bitwise_count(q.words).sum(axis=1, dtype=np.int64)
    common = next(n for n in range(1, len(held) + 1) if held[n:].sum() < len(q.ids))
    return pd.concat(
        [
            _top_of_run(q, slice(at, min(at + QUERY_CHUNK, end)), c, common, k)
            for start, end in zip(q.starts[:-1], q.starts[1:], strict=True)
            for at in range(start, end, QUERY_CHUNK)
        ],
        ignore_index=True,
    )


def _top_of_run(q: _Sets, rows: slice, c: _Sets, common: int, k: int) -> pd.DataFrame:
    """Top ``k`` neighbours among ``c`` of some sets of ``q`` that agree in size and in even indices.

    A score is bounded by the two sets' counts: they share at most the
    smaller number of even and the smaller number of odd indices. The sizes
    are taken by the highest score that they allow, and only candidates whose
    counts can reach one of the ``k``-th best scores so far are compared. The
    ``common`` first words decide which pairs are looked at in full: those
    that would reach it if they also shared all other features.
    """
    words = min(len(q.words), len(c.words))
    common = min(common, words)
    q_words, q_ids, size, even = q.words[:words, rows], q.ids[rows], q.sizes[rows.start], q.even[rows.start]
    other = size - np.bitwise_count(q_words[:common]).sum(axis=0, dtype=np.int64)
    # A first bound from the candidates with the most similar counts. One more
    # than k, since the account itself may be among them.
    kth = np.zeros(len(q_ids))
    middle = np.searchsorted(c.sizes, size) + np.searchsorted(c.even[c.sizes == size], even)
    near = slice(max(0, middle - FIRST_CANDIDATES // 2), middle + FIRST_CANDIDATES // 2)
    shared = _shared(q_words[:common, :, None], c.words[:common, None, near])
    if shared.shape[1] > k:
        kth = np.partition(shared / (size + c.sizes[near] - shared), -k - 1, axis=1)[:, -k - 1]

    starts = c.starts[:-1]
    sizes = c.sizes[starts]
    most = np.minimum(c.even[starts], even) + np.minimum(sizes - c.even[starts], size - even)
    highest = most / (size + sizes - most)
    found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    different = np.unique(sizes)
    for c_size in different[np.argsort(-np.minimum(different, size) / np.maximum(different, size), kind="stable")]:
        reach = np.flatnonzero((sizes == c_size) & (highest >= kth.min()) & (most > 0))
        if not len(reach):
            continue
        scores = np.arange(most[reach].max() + 1)
        scores = scores / (size + c_size - scores)
        needed = np.maximum(np.searchsorted(scores, kth), 1)
        open_rows = np.flatnonzero(needed < len(scores))
        before = len(found[0])
        for at in range(c.starts[reach[0]], c.starts[reach[-1] + 1], CANDIDATE_CHUNK):
            part = slice(at, min(at + CANDIDATE_CHUNK, c.starts[reach[-1] + 1]))
            shared = _shared(q_words[:common, open_rows, None], c.words[:common, None, part])
            least = np.maximum(needed - other, 0)[open_rows].astype(shared.dtype)
            hits = np.flatnonzero(shared >= least[:, None])
            if not len(hits):
                continue
            row, col = np.divmod(hits, shared.shape[1])
            total = shared.ravel()[hits].astype(np.int64)
            row, col = open_rows[row], col + at
            if common < words:
                total += _shared(q_words[common:, row], c.words[common:words, col])
            keep = (total >= needed[row]) & (q_ids[row] != c.ids[col])
            new = row[keep], c.ids[col[keep]], scores[total[keep]]
            found = tuple(np.concatenate(both) for both in zip(found, new, strict=True))
        if len(found[0]) == before:
            continue
        row, ids, score = found
        order = np.lexsort((ids, -score, row))
        place = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        found = tuple(values[order[place < k]] for values in found)
        last = order[place == k - 1]
        kth[row[last]] = np.maximum(kth[row[last]], score[last])
    return pd.DataFrame({"account_id": q_ids[found[0]], "neighbor_id": found[1], "similarity": found[2]})


def _blocked_top(accounts: DataFrame, k: int, block_accounts: int) -> DataFrame:
    """Exact top ``k`` neighbours of every account in ``accounts`` among the same rows.

    ``accounts`` has ``account_id, features`` and is stored, since it is
    counted first. Returns ``account_id, rank, neighbor_id, similarity``. An
    account goes as a short bitmap to every candidate block as a query, and to
    every query block as a candidate. Queries of equal counts go to the same
    query block, as they are compared together, but to no more than their
    share of it: the candidate block of an account is part of the choice.
    """
    rows = accounts.count()
    c_blocks = max(1, -(-rows // block_accounts))
    q_blocks = max(c_blocks, min(QUERY_BLOCKS, rows // SMALL_BLOCK))
    c_block = F.pmod(F.xxhash64("account_id"), F.lit(c_blocks)).cast("int")
    even = F.size(F.filter("features", lambda index: index % 2 == 0))
    q_block = F.pmod(F.xxhash64(F.size("features"), even, c_block), F.lit(q_blocks)).cast("int")
    sets = accounts.select(
        "account_id", q_block.alias("_q_block"), c_block.alias("_c_block"), bitmap("features").alias("_bits")
    )
    # Each side takes its own column names: the two are built from the same
    # rows, and a cogroup needs their columns to be distinct. The number of
    # partitions is given because a group is few bytes but much work: by size
    # alone, many groups would be put into one task.
    query = sets.select(
        F.col("_q_block").alias("q_block"),
        F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))).alias("c_block"),
        F.col("account_id").alias("query_id"),
        F.col("_bits").alias("query_bits"),
    ).repartition(q_blocks * c_blocks, "q_block", "c_block")
    candidates = sets.select(
        F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))).alias("q_block"),
        F.col("_c_block").alias("c_block"),
        F.col("account_id").alias("candidate_id"),
        F.col("_bits").alias("candidate_bits"),
    ).repartition(q_blocks * c_blocks, "q_block", "c_block")
    scored = (
        query.groupBy("q_block", "c_block")
        .cogroup(candidates.groupBy("q_block", "c_block"))
        .applyInPandas(lambda q, c: _block_top(q, c, k), "account_id long, neighbor_id long, similarity double")
    )
    return _ranked(scored, "account_id", k)


def _ranked(candidates: DataFrame, key: str, k: int) -> DataFrame:
    """Ranks 1 to ``k`` per ``key`` by similarity descending, then ``neighbor_id``."""
    order = Window.partitionBy(key).orderBy(F.col("similarity").desc(), "neighbor_id")
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(key, F.col("rank").cast("int"), "neighbor_id", "similarity")
    )


def similar_accounts(
    usage: DataFrame, subs: DataFrame, k: int = NEIGHBOURS, block_accounts: int = BLOCK_ACCOUNTS
) -> DataFrame:
    """For each account, the ``k`` accounts whose paid feature sets are most alike.

    Columns ``account_id, rank, neighbor_id, similarity``: Jaccard similarity
    of two different accounts with non-empty sets; per account, the others
    with similarity above 0 ranked by similarity descending, ties by
    ``neighbor_id`` ascending, ranks 1 to ``k``. Accounts without any
    similar account are absent.

    Accounts holding the same feature set are alike to everyone else in the
    same way, so within a set only its ``k + 1`` smallest account ids can
    appear in anyone's top ``k``. Those representatives go through the
    blocked search (:func:`_blocked_top`); every other member of a set gets
    the top ``k`` of the set's smallest account (similarity 1) together with
    that account's own list, which is exactly its top ``k`` among all
    accounts. A feature set shared by a large share of accounts therefore
    costs ``k + 1`` rows in the quadratic part, not its whole membership. The
    representatives are picked by a row number per set that Spark limits
    map-side, so no set's members are gathered in one task.
    """
    # One row per account, read by several steps below: stored once so the
    # join over the usage log runs once.
    sets = checkpointed(indexed_feature_sets(usage, subs, common_first=True)[0])
    position = F.row_number().over(Window.partitionBy("features").orderBy("account_id"))
    reps = checkpointed(sets.withColumn("_pos", position).where(F.col("_pos") <= k + 1))
    # Read twice below (as the result and as the sets' own lists): stored once
    # so the blocked search runs once.
    rep_neighbours = checkpointed(_blocked_top(reps.select("account_id", "features"), k, block_accounts))
    set_ids = reps.where(F.col("_pos") == 1).select("features", F.col("account_id").alias("set_id"))
    others = (
        sets.join(reps.select("account_id"), "account_id", "left_anti")
        .join(set_ids, "features")
        .select("account_id", "set_id")
    )
    own_lists = rep_neighbours.join(
        set_ids.select(F.col("set_id").alias("account_id")), "account_id", "left_semi"
    ).select(F.col("account_id").alias("set_id"), "neighbor_id", "similarity")
    set_lists = _ranked(
        own_lists.unionByName(
            set_ids.select("set_id", F.col("set_id").alias("neighbor_id"), F.lit(1.0).alias("similarity"))
        ),
        "set_id",
        k,
    )
    return rep_neighbours.unionByName(
        others.join(set_lists, "set_id").select("account_id", "rank", "neighbor_id", "similarity")
    )


# Reference SQL (DuckDB, tables as views by name) stating the same results
# from the account feature sets, used by the test suite.


FEATURE_COOCCURRENCE_PAIRS_SQL = f"""
WITH fs AS ({ACCOUNT_FEATURE_SETS_SQL}),
total AS (SELECT count(DISTINCT account_id) AS n FROM fs),
pairs AS (
  SELECT a.feature_name AS feature_a, b.feature_name AS feature_b, count(*) AS accounts
  FROM fs a JOIN fs b ON a.account_id = b.account_id AND a.feature_name < b.feature_name
  GROUP BY 1, 2
)
SELECT feature_a, feature_b, accounts, {pct_sql("accounts", "n")} AS share_pct
FROM pairs, total
"""

SIMILAR_ACCOUNTS_SQL = f"""
WITH fs AS ({ACCOUNT_FEATURE_SETS_SQL}),
sizes AS (SELECT account_id, count(*) AS n FROM fs GROUP BY 1),
inter AS (
  SELECT a.account_id, b.account_id AS neighbor_id, count(*) AS shared
  FROM fs a JOIN fs b ON a.feature_name = b.feature_name AND a.account_id <> b.account_id
  GROUP BY 1, 2
),
scored AS (
  SELECT i.account_id, i.neighbor_id,
         CAST(i.shared AS DOUBLE) / (sa.n + sb.n - i.shared) AS similarity
  FROM inter i
  JOIN sizes sa ON sa.account_id = i.account_id
  JOIN sizes sb ON sb.account_id = i.neighbor_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY similarity DESC, neighbor_id) AS rank
  FROM scored
)
SELECT account_id, CAST(rank AS INTEGER) AS rank, neighbor_id, similarity
FROM ranked WHERE rank <= {NEIGHBOURS}
"""

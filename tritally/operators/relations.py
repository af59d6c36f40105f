"""Joins, unions and latest-row selection that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.functions.columns import ColumnOrName
from tritally.session import checkpoint, materialize, get_shuffle_partitions

# Maximum size for a broadcast hint, in bytes of JSON. Files on disk are assumed to be a quarter of their JSON size.
BROADCAST_LIMIT_SETTING = "spark.tritally.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_FILE_COMPRESSION_RATIO = 4

ROWS_PER_SALT = 50_000
_MAX_SALTS = 100_000
# Any key outside the top 1000 holds under 0.1% of the rows.
_MAX_SALTED_KEYS = 1000
# When exact group sizes are known, many more and smaller groups can be salted.
_MEMBERS_PER_SALT = 256
_MAX_SALTED_GROUPS = 10_000

# Maximum number of 64-bit words per Bloom filter lane, regardless of the number of keys.
_FILTER_WORDS = 1 << 20
# A key sets one bit per lane. With 15 million keys, the false positive rate is 20% for one lane and 0.2% for four.
_DUPLICATE_FILTER_LANES = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate, based on file sizes for stored data. Unknown sizes are reported as huge."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def _auto_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the measured JSON size of `rows` is within the broadcast limit."""
    size_bytes = rows.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return size_bytes <= _broadcast_limit(rows.sparkSession)


def can_broadcast(lookup: DataFrame) -> bool:
    """Return whether a lookup's estimated or measured size allows a broadcast. False if auto-broadcast is disabled.

    The estimate is based on whole files and ignores filter selectivity.
    """
    threshold = _auto_broadcast_threshold(lookup.sparkSession)
    return threshold >= 0 and (
        estimate_size_bytes(lookup) <= threshold or fits_broadcast(lookup)
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint and measure a join side, and add a broadcast hint only if it is within the limit.

    Spark estimates an aggregate of a large table to be large too, and shuffles the other side before it has
    runtime statistics. Larger inputs are returned without a hint; they use a shuffle join, and adaptive query
    execution (AQE) handles the skew.
    """
    rows = checkpoint(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def broadcast_if_small_on_disk(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table, or a subset of one, if its file size is known and small enough."""
    fits = estimate_size_bytes(table) * _FILE_COMPRESSION_RATIO <= _broadcast_limit(
        table.sparkSession
    )
    return F.broadcast(table) if fits else table


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, so null keys match. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_right_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def join_salting_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    id_col: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join to a lookup, salting hot keys if it is too large to broadcast. Salting scans `rows` twice.

    Rows with a hot key are salted by `id_col`, and the lookup row is replicated for each salt. AQE is slow to
    detect this skew, because it measures compressed bytes and such rows compress very well. Hot key detection
    is approximate; the result does not depend on it.
    """
    if estimate_size_bytes(lookup) <= _auto_broadcast_threshold(rows.sparkSession):
        return rows.join(lookup, list(key), "left")
    key_hash = f"xxhash64({', '.join(key)})"
    top_keys = rows.agg(
        F.expr(f"approx_top_k({key_hash}, {_MAX_SALTED_KEYS}) AS counts")
    ).selectExpr("inline(counts)")
    hot_keys = checkpoint(
        top_keys.where(F.col("count") > rows_per_salt).selectExpr(
            "item AS _hash",
            f"least(ceil(count / {rows_per_salt}), {_MAX_SALTS}) AS _salts",
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salt_counts = df.join(
            F.broadcast(hot_keys), F.expr(f"{key_hash} = _hash"), "left"
        ).fillna(1, ["_salts"])
        return with_salt_counts.withColumn("_salt", F.expr(salt_expr)).drop(
            "_hash", "_salts"
        )

    replicated = add_salt(lookup, "explode(sequence(0, _salts - 1))")
    return (
        add_salt(rows, f"pmod(xxhash64({id_col}), _salts)")
        .join(replicated, [*key, "_salt"], "left")
        .drop("_salt")
    )


def join_skewed_groups(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    salt_by: Column,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join skewed `rows` to a table with one row per `key`.

    Rows in the largest groups are salted by `salt_by`, and the group's row is replicated for each salt. `sizes`
    (default: `groups`) is a materialized table whose `members` column holds the row count for each key.
    """
    max_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    large_groups = (groups if sizes is None else sizes).where(
        F.col("members") > _MEMBERS_PER_SALT
    )
    top_groups = (
        large_groups.select(key, "members")
        .orderBy(F.desc("members"), key)
        .limit(_MAX_SALTED_GROUPS)
    )
    hot_keys = F.broadcast(
        top_groups.selectExpr(
            key, f"least(ceil(members / {_MEMBERS_PER_SALT}), {max_salts}) AS _salts"
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = (
        rows.join(hot_keys, key, "left")
        .withColumn("_salt", F.pmod(F.xxhash64(salt_by), num_salts))
        .drop("_salts")
    )
    replicated = groups.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.drop("_salts"), [key, "_salt"], how).drop("_salt")


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into those definitely absent from `keys` and those that may match.

    This lets most of a table bypass a merge that affects few rows. Only a Bloom filter of bounded size is
    broadcast; beyond some tens of millions of keys it just sends more false positives to the merge.
    """
    key_hash = f"xxhash64({', '.join(key)})"
    return _split_by_bloom_filter(rows, _build_bloom_filter(keys, key_hash), key_hash)


def find_duplicate_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each `key_hash` that occurs more than once, with its `count`. Only hashes are aggregated and shuffled."""
    return rows.groupBy(F.xxhash64(*key).alias("key_hash")).count().where("count > 1")


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str], hashes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key is definitely unique and those whose key may be duplicated.

    Only the latter need grouping. Unless `hashes` is given, `find_duplicate_hashes` scans `rows` an extra time.
    """
    hashes = find_duplicate_hashes(rows, key) if hashes is None else hashes
    bloom_filter = materialize(
        _build_bloom_filter(hashes, "key_hash", _DUPLICATE_FILTER_LANES)
    )
    return _split_by_bloom_filter(rows, bloom_filter, f"xxhash64({', '.join(key)})")


def _bloom_word_and_bits(key_hash: str, lanes: int) -> tuple[Column, dict[str, Column]]:
    """Return the word index from the hash's low bits, and a bit mask per lane from successive sets of six high bits."""
    word_index = F.expr(f"pmod({key_hash}, {_FILTER_WORDS})")
    positions = (
        f"shiftrightunsigned({key_hash}, {58 - 6 * lane}) & 63" for lane in range(lanes)
    )
    return word_index, {
        f"_lane{lane}": F.expr(f"shiftleft(1L, int({pos}))")
        for lane, pos in enumerate(positions)
    }


def _build_bloom_filter(keys: DataFrame, key_hash: str, lanes: int = 1) -> DataFrame:
    word_index, masks = _bloom_word_and_bits(key_hash, lanes)
    return keys.groupBy(word_index.alias("_word")).agg(
        *(F.bit_or(mask).alias(lane) for lane, mask in masks.items())
    )


def _split_by_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key_hash: str
) -> tuple[DataFrame, DataFrame]:
    word_index, masks = _bloom_word_and_bits(
        key_hash, lanes=len(bloom_filter.columns) - 1
    )
    is_set = word_index == F.col("_word")
    for lane, mask in masks.items():
        is_set &= F.col(lane).bitwiseAND(mask) != 0
    return rows.join(F.broadcast(bloom_filter), is_set, "anti"), rows.join(
        F.broadcast(bloom_filter), is_set, "semi"
    )


def group_wide_rows(
    rows: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group by a composite string key, for aggregates over strings or structs.

    Spark uses sort-based aggregation for these, which is fast only when the first grouping column distinguishes
    the groups. A leading hash of the key ensures that; the full key still determines group membership.
    """
    return (
        rows.groupBy(F.xxhash64(*key).alias("_key_hash"), *key)
        .agg(*aggregates)
        .drop("_key_hash")
    )


def get_latest_rows(
    rows: DataFrame, key: Sequence[str], order: ColumnOrName, *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order`, preserving its nulls, plus any `aggregates` over the key's rows.

    Partial aggregation runs before the shuffle, so even a heavily duplicated key is shuffled once per task.
    """
    value_cols = [name for name in rows.columns if name not in key]
    grouped = group_wide_rows(
        rows, key, F.max_by(F.struct(*value_cols), order).alias("_latest"), *aggregates
    )
    return grouped.select(*key, "_latest.*", *grouped.columns[len(key) + 1 :])


def upsert_rows(
    existing: DataFrame,
    updates: DataFrame,
    id_col: str,
    deletes: DataFrame | None = None,
) -> DataFrame:
    """Upsert `updates` into `existing` on the unique `id_col`, dropping existing rows whose id is in `deletes`.

    Up to `_FILTER_WORDS` ids are broadcast directly, and `existing` is scanned once. Beyond that a Bloom filter
    is used instead, and `existing` is scanned a second time to recover the false positives.
    """
    ids = checkpoint(
        union_all(df.select(id_col) for df in (updates, deletes) if df is not None)
    )
    if ids.count() <= _FILTER_WORDS:
        unchanged_dfs = [
            existing.join(F.broadcast(ids), id_col, "anti").select(*existing.columns)
        ]
    else:
        unaffected, candidates = split_by_keys(existing, ids, [id_col])
        unchanged_dfs = [unaffected, candidates.join(ids, id_col, "anti")]
    return union_all([*unchanged_dfs, updates.select(*existing.columns)])

"""An exact similarity join for strings within edit distance two, without a cross join.

Each target string is split into equal segments. Two edits affect at most two of them, so for some choice of two
segments the rest of the target appears unchanged in the other string, shifted by any insertions or deletions.
Both sides emit a signature for each such choice, and only strings that share one are compared. This is the
partition filter of Li et al., "Pass-Join" (2011), with many segments kept rather than one: a signature then
covers most of a name, and a common suffix such as "dispensary" cannot generate candidates by itself.

Names that differ only in a serial number still fall into one large signature bucket. Such buckets are split before
joining: the two differing segments are segmented again, until the bucket is small or only two characters remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tritally.operators.relations import broadcast_if_small, union_all
from tritally.session import checkpoint

MAX_EDIT_DISTANCE = 2
NUM_SEGMENTS = 10
LARGE_BUCKET_THRESHOLD = 200


def _init_signatures(texts: DataFrame) -> DataFrame:
    """Deduplicate the strings and seed their signatures. Repartition, since each row will explode into many."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        texts.toDF("text")
        .distinct()
        .repartition(partitions)
        .selectExpr("text", "0L AS signature", "text AS rest")
    )


def _extend_signatures(texts: DataFrame, max_growth: int) -> DataFrame:
    """Hash all but two segments of `rest` into each `signature`. The two excluded segments become the new `rest`.

    Enumerates every way those two segments could grow or shrink by up to `max_growth` characters in total.
    """

    def boundary(segment: str) -> str:
        return f"CAST(({segment}) * CAST(target_length AS bigint) DIV segments AS int)"

    def substring(start: str, end: str) -> str:
        return f"substring(rest, {start} + 1, {end} - {start})"

    included = [
        substring("0", "first_start"),
        substring("first_end", "second_start"),
        substring("second_end", "length"),
    ]
    excluded = [
        substring("first_start", "first_end"),
        substring("second_start", "second_end"),
    ]
    edits_left = f"({max_growth} - abs(first_growth))"
    return (
        texts.selectExpr("*", "char_length(rest) AS length")
        .selectExpr(
            "*", f"explode(sequence(-{max_growth}, {max_growth})) AS first_growth"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first_growth - {edits_left}, first_growth + {edits_left})) AS growth",
        )
        .selectExpr("*", "length - growth AS target_length")
        .selectExpr(
            "*", f"least(greatest(target_length, 2), {NUM_SEGMENTS}) AS segments"
        )
        .selectExpr("*", "explode(sequence(0, segments - 2)) AS first")
        .selectExpr("*", "explode(sequence(first + 1, segments - 1)) AS second")
        .selectExpr(
            "*",
            f"{boundary('first')} AS first_start",
            f"{boundary('first + 1')} + first_growth AS first_end",
            f"{boundary('second')} + first_growth AS second_start",
            f"{boundary('second + 1')} + growth AS second_end",
        )
        .where(
            "target_length >= 0 AND first_end >= first_start AND second_end >= second_start"
        )
        .selectExpr(
            "text",
            f"xxhash64(signature, target_length, first, second, {', '.join(included)}) AS signature",
            f"concat({', '.join(excluded)}) AS rest",
        )
    )


def _join_on_signature(probes: DataFrame, targets: DataFrame) -> DataFrame:
    # Force a sort-merge join: the planner underestimates the exploded signatures and might broadcast them.
    probe_side = probes.selectExpr("signature", "text AS probe").hint("merge")
    return probe_side.join(
        targets.selectExpr("signature", "text AS target"), "signature"
    ).drop("signature")


def find_fuzzy_matches(
    probes: DataFrame, targets: DataFrame, crowd: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return every (`probe`, `target`) pair within two edits, with its exact Levenshtein `distance`.

    Both inputs have one string column. Duplicate strings are compared once. A probe costs thirteen times as much
    as a target, so pass the smaller side as `probes`. Signature buckets with more than `crowd` targets are split
    further; this threshold affects performance only, never the result.
    """
    probes, targets = _init_signatures(probes), _init_signatures(targets)
    candidates = []
    while True:
        probes, targets = _extend_signatures(
            probes, MAX_EDIT_DISTANCE
        ), _extend_signatures(targets, 0)
        bucket_sizes = (
            targets.where(F.length("rest") > MAX_EDIT_DISTANCE)
            .groupBy("signature")
            .count()
        )
        large_buckets = checkpoint(
            bucket_sizes.where(F.col("count") > crowd).select("signature")
        )
        if large_buckets.isEmpty():
            break
        large_buckets = broadcast_if_small(large_buckets)
        candidates.append(
            _join_on_signature(probes, targets.join(large_buckets, "signature", "anti"))
        )
        probes, targets = (
            checkpoint(df.join(large_buckets, "signature", "semi").distinct())
            for df in (probes, targets)
        )

    pairs = union_all([*candidates, _join_on_signature(probes, targets)]).distinct()
    return pairs.withColumn(
        "distance", F.levenshtein("probe", "target", MAX_EDIT_DISTANCE)
    ).where("distance >= 0")

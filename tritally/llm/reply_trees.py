"""Select the best root-to-leaf paths in reply trees using iterative self-joins. No Python runs on the executors.

Every message starts as a path of length one. Each round of pointer jumping self-joins the paths to double their
length until all reach their roots; a depth of one million takes twenty rounds. Leaves are then ranked by the score
and length of their full paths. Finally, the selected paths are expanded to one row per message by applying the jump
tables from longest to shortest. Only ids and scores are processed, and row size is independent of depth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tritally.operators.relations import join_salting_hot_keys, split_by_keys
from tritally.session import materialize, new_scratch_path

# Running totals along a path: message count, scored message count and sum of scores.
_SUM_COLUMNS = ("length", "scored", "total")
_PATH_COLUMNS = ("leaf", "branch", "score")


def node_key(id_column: str = "message_id") -> Column:
    """Return the composite key identifying a message across trees. Using a struct makes comparisons null-safe."""
    return F.struct("tree_id", F.col(id_column).alias("message_id"))


def select_best_paths(edges: DataFrame, num_branches: int = 1) -> DataFrame:
    """Return the messages on each tree's top `num_branches` paths: `node`, 0-based `position` and the path columns.

    `edges` has `tree_id`, `message_id`, `parent_id` and `score`; ids may be of any type. A path is identified by its
    `leaf`, and `branch` is its 1-based rank. Its `score` is the mean over its scored messages, so length alone gives
    no advantage. Unscored paths rank last; ties are broken by longer path, then by smaller leaf key.

    A message with a null or unknown parent is a root. Rows with the same ids, including null ids, are deduplicated to
    the minimum parent and maximum score. Messages in or below a cycle have no root and are excluded. Each task keeps
    only its local top leaves before the final ranking, so a single tree can hold a large share of all messages.
    """
    if num_branches < 1:
        raise ValueError("Choose at least one branch of each tree.")
    parent = F.min(F.when(F.isnotnull("parent_id"), node_key("parent_id"))).alias(
        "above"
    )
    messages = edges.groupBy(node_key().alias("node")).agg(
        parent, F.expr("max(nanvl(double(score), NULL)) AS score")
    )
    sums = (
        "1L AS length",
        "bigint(score IS NOT NULL) AS scored",
        "coalesce(score, 0D) AS total",
    )
    paths, jumps = _build_ancestor_jumps(messages.selectExpr("node", "above", *sums))
    if jumps:
        paths = paths.join(
            jumps[0].selectExpr("above AS node").distinct(), "node", "anti"
        )

    rank_window = Window.partitionBy("node.tree_id").orderBy(
        F.desc_nulls_last("score"), F.desc("length"), "node"
    )
    scored = paths.withColumn("score", F.try_divide("total", "scored"))
    ranked = scored.withColumn("branch", F.row_number().over(rank_window))
    selected = ranked.where(F.col("branch") <= num_branches).withColumn(
        "leaf", F.col("node")
    )
    return _expand_ancestors(
        materialize(
            selected.selectExpr(*_PATH_COLUMNS, "node", "length - 1 AS position")
        ),
        jumps,
    )


def _build_ancestor_jumps(paths: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's path to its root, and jump tables where table `k` holds ancestors `2 ** k` levels up."""
    spark = paths.sparkSession
    round_dirs = []
    jumps = []
    while True:
        metrics, tagged = Observation(), paths.withColumn(
            "round", F.lit(len(round_dirs))
        )
        round_dirs.append(new_scratch_path(spark, "paths"))
        observed = tagged.observe(
            metrics, F.count("above").alias("climbing"), F.count("*").alias("paths")
        )
        observed.write.parquet(round_dirs[-1])
        # Read all rounds in a single scan so the query plan does not grow with the number of rounds.
        latest, all_rounds = (
            spark.read.schema(tagged.schema).parquet(*dirs)
            for dirs in (round_dirs[-1:], round_dirs)
        )
        # A rooted tree has a message at every depth, so if no path completes in a round, only cycles remain.
        only_cycles_remain = (
            bool(jumps) and metrics.get["climbing"] == metrics.get["paths"]
        )
        if not metrics.get["climbing"] or only_cycles_remain:
            return all_rounds.where("above IS NULL"), jumps
        active = latest.where("above IS NOT NULL")
        longest = all_rounds.where(f"above IS NULL OR round = {len(jumps)}")
        jumps.append(active.select("node", "above"))
        ancestor_paths = longest.select("node", F.struct("above", *_SUM_COLUMNS)).toDF(
            "above", "upper"
        )
        _, matched = split_by_keys(ancestor_paths, active, ["above"])
        sums = (
            f"{name} + coalesce(upper.{name}, 0) AS {name}" for name in _SUM_COLUMNS
        )
        paths = join_salting_hot_keys(active, matched, ["above"], "node").selectExpr(
            "node", "upper.above", *sums
        )


def _expand_ancestors(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Return the leaves and all their ancestors. Each leaf is added at the largest stride that fits its depth."""
    nodes = leaves.limit(0)
    for level, jump in reversed(list(enumerate(jumps))):
        stride = 1 << level
        nodes = nodes.unionByName(
            leaves.where(F.col("position").between(stride, 2 * stride - 1))
        )
        with_ancestor = (
            f"stack(2, node, position, above, position - {stride}) AS (node, position)"
        )
        nodes = (
            nodes.join(jump, "node", "left")
            .selectExpr(*_PATH_COLUMNS, with_ancestor)
            .where("position >= 0")
        )
    return materialize(nodes.unionByName(leaves.where("position = 0")))

"""Mix sources to target weights at block granularity, using only DataFrame operations.

1. Concatenate each source's documents in a seeded order and split the words into fixed-length blocks.
2. Create one ticket for every block a source contributes, and shuffle the tickets across the slots of the output
   shards. A shard's source counts are therefore multinomial, conditional on every source meeting its target.
   Sampling with replacement would exceed the epoch limit.
3. Assign a source's n-th slot the n-th block of a pseudorandom permutation, which changes with each epoch.
4. Join slots to blocks on source and block index.

Planning operates on word counts. Texts are joined only when the mixed blocks or documents are requested.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tritally.llm.frames import explode_range, quoted, row_as_struct
from tritally.llm.text import text_digest, split_words
from tritally.operators.numbering import number_rows, with_offsets
from tritally.operators.relations import join_skewed_groups, split_by_keys
from tritally.session import materialize, get_shuffle_partitions

_SHUFFLE_ROUNDS = 24
_SOURCES_PER_BLOCK = 4096
_SPAN_TEXT_SQL = "array_join(slice(words, int(span.start) + 1, int(span.n_words)), ' ')"


@dataclass(frozen=True)
class MixSettings:
    """Mix configuration. `share` is the output-to-input word ratio, and `max_epochs` caps the passes over a source."""

    share: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    blocks_per_shard: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(f"Cannot mix with {self}.")


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted by name (code point order, nulls last)."""
    return F.lit([float(weight) for weight in weights])[
        F.expr(f"int(source_no % {len(weights)})")
    ]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Assign weights by source name, using `default` for unlisted sources."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(float(default)))


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan. Input rows are keyed by `entry` (row digest) and `copy` (zero-based duplicate index).

    `rows` holds each input row's `size` and `first_word` offset in its source, plus `source_size` and `target`.
    `slots` holds each `slot` with its `shard`, the sampled `source`, `epoch` and `block`, and the `block_words` used.
    """

    docs: DataFrame
    entries: DataFrame
    rows: DataFrame
    slots: DataFrame
    settings: MixSettings

    def spans(self) -> DataFrame:
        """Return the spans in each slot: `n_words` words of a row from word `start`, placed at `offset` in the block."""
        block_size = self.settings.block_words
        row_blocks = self.rows.where("size > 0").selectExpr(
            "entry",
            "copy",
            "doc_id",
            "source_no",
            "first_word",
            "size",
            f"explode(sequence(first_word div {block_size}, (first_word + size - 1) div {block_size})) AS block",
        )
        start_sql = f"greatest(first_word, block * {block_size})"
        spans = row_blocks.join(self.slots, ["source_no", "block"]).selectExpr(
            "shard",
            "slot",
            "source",
            "epoch",
            "entry",
            "copy",
            "doc_id",
            "size",
            f"{start_sql} - block * {block_size} AS offset",
            f"{start_sql} - first_word AS start",
            f"least(first_word + size, block * {block_size} + block_words) - {start_sql} AS n_words",
        )
        return spans.where("n_words > 0")

    def usage(self) -> DataFrame:
        """Return each input row's sampled word count (`taken`, including repeats), with its size and source totals."""
        sampled_counts = (
            self.spans().groupBy("entry", "copy").agg(F.sum("n_words").alias("taken"))
        )
        row_usage = self.rows.join(sampled_counts, ["entry", "copy"], "left").fillna(
            0, ["taken"]
        )
        return row_usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return the mixed blocks as `shard`, `slot`, `source` and `text`, with one line of text per document."""
        span_texts = (
            self._takes()
            .withColumn("words", split_words("row.text"))
            .selectExpr(
                f"inline(transform(spans, span -> struct(span.shard, span.slot, span.offset, {_SPAN_TEXT_SQL} AS text)))",
                "string(row.source) AS source",
            )
        )
        block_text = F.expr(
            "array_join(sort_array(collect_list(struct(offset, text))).text, '\\n') AS text"
        )
        return span_texts.groupBy("shard", "slot", "source").agg(block_text)

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, once for each epoch in which they are sampled.

        Fully sampled rows are unchanged. Partially sampled rows keep only the sampled words, one line per block.
        """
        partial_text_sql = f"transform(array(words), words -> array_join(transform(spans, span -> {_SPAN_TEXT_SQL}), '\\n'))[0]"
        sampled_rows = self._takes().withColumn("words", split_words("row.text"))
        text = F.when(F.col("whole"), F.col("row.text")).otherwise(
            F.expr(partial_text_sql)
        )
        return sampled_rows.select(
            F.col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _takes(self) -> DataFrame:
        """Return each sampled `row` with its `spans` per epoch. `whole` is true if they cover the entire text."""
        epoch_spans = (
            self.spans()
            .groupBy("entry", "copy", "epoch")
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(start, n_words, shard, slot, offset))) AS spans"
                ),
                F.expr("sum(n_words) = max(size) AS whole"),
            )
        )
        keyed_rows = self.docs.select(_row_digest(self.docs), row_as_struct(self.docs))
        unique_rows, duplicate_rows = split_by_keys(
            keyed_rows, self.entries.where("members > 1"), ["entry"]
        )
        deduplicated = unique_rows.unionByName(duplicate_rows.dropDuplicates(["entry"]))
        return join_skewed_groups(
            epoch_spans, deduplicated, "entry", F.col("copy"), sizes=self.entries
        )


def mix_sources(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> MixPlan:
    """Build a deterministic mix plan for `docs`, which must have `doc_id`, `source` and `text` columns.

    `weight` comes from `round_robin_weights` or `weights_by_name`. The word budget is allocated to sources by weight.
    Any allocation beyond a source's epoch limit is redistributed to the others, and the mix is shorter if none has
    capacity left. Each source meets its target to the nearest word.

    A null source is treated like any other. Null and empty texts have size 0 and are never sampled; a long text
    spans several blocks. Duplicate rows and rows with a null id are all included. Extra columns, under any name,
    pass through to `MixPlan.documents` and affect only tie-breaking. Empty input yields an empty mix.
    """
    doc_metadata = docs.select(
        _row_digest(docs),
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.expr("coalesce(concat('=', source), '') AS source_key"),
        F.size(split_words("text")).cast("long").alias("size"),
        F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("position"),
    )
    entries = materialize(
        doc_metadata.groupBy(doc_metadata.columns).agg(F.count("*").alias("members"))
    )
    source_sizes = entries.groupBy("source_key", "source").agg(
        F.expr("sum(size * members) AS source_size"), F.count("*").alias("members")
    )
    numbered = number_rows(
        source_sizes, [F.asc_nulls_last("source")], "source_no", after=-1
    ).rows
    sources = materialize(
        _with_target_word_counts(
            numbered.withColumn("weight", F.greatest(weight, F.lit(0.0))), settings
        )
    )
    return MixPlan(
        docs,
        entries,
        materialize(_with_word_offsets(entries, sources)),
        _sample_slot_sources(sources, settings),
        settings,
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through the pseudorandom permutation of `[0, size)` determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which is an exact permutation for any size.
    """

    def swap_or_not(current: Column, round_key: Column) -> Column:
        partner = F.pmod(F.pmod(round_key, size) - current, size)
        return F.when(
            F.xxhash64(round_key, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    round_keys = F.transform(
        F.lit(list(range(_SHUFFLE_ROUNDS))),
        lambda round_idx: F.xxhash64(key, round_idx),
    )
    return F.aggregate(round_keys, index.cast("long"), swap_or_not)


def _row_digest(docs: DataFrame) -> Column:
    columns = [
        F.xxhash64("text"),
        *(quoted(name) for name in docs.columns if name.lower() != "text"),
    ]
    return text_digest(
        F.to_json(F.array(*(column.cast("string") for column in columns)))
    ).alias("entry")


def _with_target_word_counts(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until no more sources reach capacity."""
    capacity = F.col("source_size") * float(settings.max_epochs)
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= capacity
        remaining_budget = F.sum("source_size") * settings.share - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        next_level = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(F.col("weight") * level, capacity)
            )
        level = next_level


def _with_word_offsets(entries: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each row's starting word offset within its source."""
    bucket_bits = (4 * get_shuffle_partitions(entries.sparkSession)).bit_length()
    entry_sizes = (
        entries.drop("source")
        .withColumn("words", F.expr("size * members"))
        .withColumnRenamed("members", "copies")
    )
    bucket = F.shiftright("position", 64 - bucket_bits)
    entry_offsets = with_offsets(
        entry_sizes, "source_key", bucket, ["position", "entry"], "words", "before"
    )
    rows = explode_range(
        join_skewed_groups(entry_offsets, sources, "source_key", F.col("position")),
        F.col("copies"),
        "copy",
    )
    return rows.selectExpr(
        "entry",
        "copy",
        "doc_id",
        "source",
        "source_no",
        "source_size",
        "target",
        "size",
        "before + copy * size AS first_word",
    )


def _sample_slot_sources(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample a source for each slot, then assign the slot the next block in that source's permutation."""
    block_size = settings.block_words
    seed = F.lit(settings.seed)
    quotas = sources.where("source_size > 0").selectExpr(
        "0 AS urn",
        "source_no",
        "source",
        "source_size",
        "bigint(round(target)) AS quota",
        f"(source_size + {block_size - 1}) div {block_size} AS blocks",
    )
    quotas = quotas.withColumn(
        "tickets",
        F.expr(
            f"quota div source_size * blocks + (quota % source_size + {block_size - 1}) div {block_size}"
        ),
    )
    slot_count = F.lit(quotas.select(F.sum("tickets")).first()[0] or 1).cast("long")
    source_offsets = with_offsets(
        quotas,
        "urn",
        F.expr(f"source_no div {_SOURCES_PER_BLOCK}"),
        ["source_no"],
        "tickets",
        "first",
    )
    slot_assignments = explode_range(
        source_offsets, F.col("tickets"), "ticket"
    ).withColumns(
        {
            "slot": permute_index(F.expr("first + ticket"), slot_count, seed),
            "one": F.lit(1),
        }
    )

    # The draw index is a running count per source: its slots in earlier shards plus its earlier slots in this shard.
    shard = F.expr(f"slot div {settings.blocks_per_shard}")
    draws = with_offsets(
        materialize(slot_assignments), "source_no", shard, ["slot"], "one", "draw"
    )
    # Repartition explicitly: the rows are so narrow that AQE would coalesce the permutation work into a few tasks.
    draws = draws.repartition(get_shuffle_partitions(sources.sparkSession), "slot")
    draws = draws.withColumns(
        {
            "shard": shard,
            "epoch": F.expr("draw div blocks"),
            "index": F.expr("draw % blocks"),
        }
    )

    # A source's partial block comes last in every epoch, so a draw's index determines how many words precede it.
    index = F.col("index")
    full_blocks = F.expr(f"source_size div {block_size}")
    block = F.when(
        index < full_blocks,
        permute_index(index, full_blocks, F.xxhash64(seed, "source", "epoch")),
    )
    remaining_words = F.expr(
        f"least(source_size, quota - epoch * source_size) - index * {block_size}"
    )
    return draws.select(
        "shard",
        "slot",
        "source_no",
        "source",
        "epoch",
        block.otherwise(index).alias("block"),
        F.least(remaining_words, F.lit(block_size)).alias("block_words"),
    )

"""Queries that apply each corpus operator to a full stored table with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tritally.llm.alignment import align_tokens
from tritally.llm.chat import ChatTemplate, format_conversations, extract_loss_text
from tritally.llm.encoders import load_encoder
from tritally.llm.mixing import round_robin_weights, mix_sources
from tritally.llm.near_duplicates import (
    SimilarityJoinSettings,
    near_duplicate_components,
)
from tritally.llm.neighbours import nearest_neighbours
from tritally.llm.packing import pack_documents, pack_tokens, training_costs
from tritally.llm.periodicity import collapse_runs
from tritally.llm.quality import score_quality
from tritally.llm.repeats import remove_repeats
from tritally.llm.resharding import ShardedTable, equal_capacities, reshard
from tritally.llm.text import normalise_whitespace
from tritally.llm.token_shards import write_token_shards
from tritally.llm.tokens import ByteBpe, count_tokens
from tritally.llm.toxicity import ToxicityModel, train_toxicity
from tritally.session import new_scratch_path
from tritally.sinks.folder import escape_glob_path

TOKENIZER_FILE = "byte_bpe_50k.json"
SECOND_TOKENIZER_FILE = "piece_bpe_32k.model"
END_OF_TEXT = b"<|endoftext|>"
SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
TOKEN_LIMIT = 1024
REPEAT_WINDOW_WORDS = 35
TOXICITY_THRESHOLD = 0.3
# Hold out a quarter of the labels from training to evaluate the scores.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `conversations`."""
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{name}.parquet"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the document files into 24 shards of roughly equal byte size and return the new shard assignments.

    A document's size is the UTF-8 byte length of its text, plus 8 bytes for its id.
    """
    size = F.expr("coalesce(bigint(octet_length(row.text)), 0) + 8")
    source = ShardedTable.of_files(
        read_table(spark, data_dir, "documents"), size, SHARDS
    )
    capacities = equal_capacities(sum(source.sizes.values()), SHARDS)
    resharded = reshard(
        spark, source, capacities, size, new_scratch_path(spark, "shards")
    )
    return resharded.read(spark).select(
        "row.doc_id",
        size.alias("size"),
        F.expr("crc32(coalesce(row.text, '')) AS text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base signals and `quality` per document. `kept` requires passing the base filter and `quality` >= 0.5."""
    scores = score_quality(read_table(spark, data_dir, "documents")).scores
    flagged = scores.withColumn(
        "base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    )
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return flagged.selectExpr(
        *base_cols, "NOT base_failed AND quality >= 0.5 AS kept", "quality"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 0.85 Jaccard similarity on 3-word shingles, marking each component's smallest id `kept`."""
    settings = SimilarityJoinSettings(shingle_words=3, similarity=0.85)
    components = near_duplicate_components(
        read_table(spark, data_dir, "documents"), settings
    )
    return components.withColumn("kept", F.expr("doc_id <=> component_id"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words; return word counts and a digest of each remaining text."""
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents"), REPEAT_WINDOW_WORDS
    )
    return cleaned.select(
        "row.doc_id", "n_removed", normalise_whitespace("row.text").alias("kept")
    ).selectExpr(
        "doc_id",
        "n_removed + octet_length(kept) - octet_length(replace(kept, ' ', '')) + int(kept != '') AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus, capped at two epochs per source."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), round_robin_weights(*SOURCE_WEIGHTS)
    ).usage()


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled sequences of 2,048 token ids and return the shard index."""
    tokenizer = ByteBpe.load(TOKENIZER_FILE)
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    return write_token_shards(
        docs, tokenizer, tokenizer.special_ids[END_OF_TEXT], output_dir, key="epoch-0"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the 1,024-token context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), ByteBpe.load(TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the stored documents, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").where(~F.expr(HOLDOUT_CONDITION))
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicting toxic for scores of 0.3 or higher."""
    score = toxicity_model(spark, data_dir).score("text").alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", F.expr(HOLDOUT_CONDITION).alias("held_out"), score
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack the documents' tokens, plus one end token per document, into sequences of 512 to 8,192 tokens."""
    tokenizer = ByteBpe.load(TOKENIZER_FILE)
    return pack_tokens(
        docs,
        tokenizer,
        tokenizer.special_ids[END_OF_TEXT],
        training_costs(SEQUENCE_LENGTHS),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, counting one end token per document."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), ByteBpe.load(TOKENIZER_FILE)
    )
    return pack_documents(
        counts.selectExpr("doc_id", "n_tokens + 1 AS n_tokens"),
        training_costs(SEQUENCE_LENGTHS),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's byte-level to SentencePiece token alignment and its links' corpus frequencies."""
    encoders = load_encoder(TOKENIZER_FILE), load_encoder(SECOND_TOKENIZER_FILE)
    summary = align_tokens(
        read_table(spark, data_dir, "documents"), *encoders
    ).describe()
    count_cols = (
        "n_a",
        "n_b",
        "n_groups",
        "n_groups AS n_links",
        "n_best",
        "count_sum",
    )
    return summary.selectExpr(
        "doc_id",
        *count_cols,
        "if(n_groups > 0, sha2(groups, 256), '') AS groups_sha256",
    )


def describe_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its most repeated run, and digests of the runs and collapsed text.

    Ties on repeat count go to the first run.
    """
    # Cross-multiply to compare length-to-period ratios exactly.
    top_run_expr = """aggregate(runs, get(runs, 0),
        (best, run) -> if(run.length * best.period > best.length * run.period, run, best))"""
    runs_csv_expr = "array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n'), '')"
    collapsed = collapse_runs(docs).withColumns(
        {"best": F.expr(top_run_expr), "kept": normalise_whitespace("row.text")}
    )
    return collapsed.selectExpr(
        "row.doc_id",
        "bigint(size(runs)) AS n_runs",
        "best.*",
        "1000 * best.length div best.period AS exponent_milli",
        f"sha2({runs_csv_expr}, 256) AS runs_sha256",
        "sha2(kept, 256) AS collapsed_sha256",
        "n_dropped",
    )


def describe_chats(turns: DataFrame) -> DataFrame:
    """Format the conversations and return digests of the turns and loss text parsed back from the output."""
    template = ChatTemplate()

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))

    loss_text = template.unescape(extract_loss_text("text", "loss_spans"))
    parsed_cols = {
        "turns": F.transform(template.read_turns("text"), serialize_turn),
        "learnt": loss_text,
    }
    return (
        format_conversations(turns, template)
        .withColumns(parsed_cols)
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            "sha2(array_join(turns, ''), 256) AS turns_sha256",
            "bigint(length(learnt)) AS loss_chars",
            "sha2(learnt, 256) AS loss_sha256",
            "bigint(length(text)) AS formatted_chars",
        )
    )

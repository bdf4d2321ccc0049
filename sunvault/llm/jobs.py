"""The operators applied to the raw ``documents`` table of a data folder."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunvault.llm import bytepair, chat, dialogue, language, leaks, mixing, neardup, quality, repeats, sharding, surrogates, tokens, trie
from sunvault.llm.text import digest_groups, utf8_size, words
from sunvault.session import work_dir
from sunvault.sources.tables import read_table


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in 16 shards whose row counts differ by one at most."""
    docs = read_table(spark, root, "documents")
    rows = docs.select(
        "doc_id",
        (utf8_size(F.col("text")) + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    work_dir(spark)
    docs = read_table(spark, root, "documents")
    # Counted once and stored: a few bytes a document instead of a second pass over the texts.
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size")).checkpoint()
    return mixing.mix_sources(sized, size=F.col("size")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def rate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality.apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word_chars", "symbols_per_word", "stop_words", "dup_line_ratio",
    )


def count_tokens(spark: SparkSession, root: str, vocabulary: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit``.

    ``vocabulary`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, root, "documents")
    counted = docs.select(
        "doc_id", utf8_size(F.col("text")).alias("n_bytes"), tokens.token_count(spark, F.col("text"), vocabulary).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each one as read back from the formatted text."""
    return chat.read_back(chat.format_conversations(turns))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit_on(docs.filter(~held_out))
    predicted = docs.select("doc_id", held_out.alias("held_out"), language.identify(docs, model).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with where and how closely: a row for each pair."""
    docs, items = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    hit = F.explode(leaks.find_leaks(docs, items)).alias("hit")
    return docs.select("doc_id", hit).select("doc_id", "hit.*")


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that occur before."""
    work_dir(spark)
    cut = repeats.remove_repeats(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    work_dir(spark)
    grouped = neardup.near_duplicates(read_table(spark, root, "documents"))
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def replace_personal_data(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """Every document's text with personal data replaced, and how many entities were.

    Without a ``key`` a secret one is drawn, so that nobody can compute the surrogates again; give one to get equal surrogates in several runs.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key or secrets.token_hex(32))


def encode_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids, and of the bytes that they decode to.

    ``vocabulary`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, root, "documents")
    encoded = docs.select("doc_id", bytepair.encode(spark, F.col("text"), vocabulary).alias("ids"))
    decoded = encoded.withColumn("bytes", bytepair.decode(spark, F.col("ids"), vocabulary))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def digest_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns of every conversation."""
    work_dir(turns.sparkSession)
    repairs = dialogue.find_repairs(turns).checkpoint()
    repaired = dialogue.apply_repairs(turns, repairs)
    digests = digest_groups(repaired.select(F.col("conv_id").alias("key"), F.concat("role", F.lit(":"), "text").alias("value")), "\n")
    joined = repairs.join(digests, repairs["conv_id"] == digests["key"], "left")
    return joined.select(*repairs.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def digest_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Prefix trie of the conversations, with a digest of the ids of those that end at each node."""
    work_dir(turns.sparkSession)
    paths = trie.conversation_paths(turns, conversations).checkpoint()
    ends = paths.select(F.col("ending").alias("key"), "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    digests = digest_groups(ends.select("key", F.col("conv_id").cast("string").alias("value")), ",")
    # Most nodes end no conversation; a key of their own keeps them from meeting in one task.
    nodes = trie.prefix_trie(paths).withColumn("key", F.coalesce("ending", F.concat_ws("/", "conv_id", "depth")))
    return nodes.join(digests, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

"""Prepare the raw documents as a training corpus: five stages, each over all that the one before kept.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but the last keep the columns of the
documents.  ``run`` stores every stage's result as Parquet in the session's shared work folder, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunvault.llm import language, leaks, mixing, neardup, sharding
from sunvault.llm.text import words
from sunvault.session import fresh_dir, work_dir
from sunvault.sources.tables import read_table

#: Least mean probability of a document's language.  All of about 2,800 held-out documents score higher; of 200 texts of random
#: letters over nine tenths score less.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in none of the corpus's labelled languages, or have no letter to tell one by."""
    model = language.fit_on(docs)
    return docs.withColumn("__score", language.identify(docs, model)["score"]).filter(F.col("__score") >= LEAST_SCORE).drop("__score")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    work_dir(spark)
    copies = neardup.near_duplicates(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    found = leaks.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.withColumn("__leaks", F.size(found)).filter("__leaks = 0").drop("__leaks")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's weight asks; repeated rows are wanted copies."""
    # The documents travel as one value, so that their own columns can't clash with those of the mix.
    whole = docs.select("doc_id", "source", F.struct("*").alias("doc"))
    mixed = mixing.mix_sources(whole, size=F.size(words(F.col("doc.text"))).cast("bigint")).filter("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the corpus into 16 even shards."""
    return sharding.assign_shards(docs, 16)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of data folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Token ids against the tiktoken library, and exact round trips.  All texts here are made up."""

from __future__ import annotations

import os
import random
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from sunvault.llm import bytepair


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def texts():
    rng = random.Random(4)
    alphabets = ["ab", "the an ", "aaab ", "日本語テキスト、", "éàü ß'sll ", "\n\t  x\r  ", "0123456789.,-", "abcdefghijklmnopqrstuvwxyz", "🙂👩‍🚀 "]
    yield from [None, "", " ", "<|endoftext|> it's", "a" * 30_000, "".join(rng.choice("etaoin") for _ in range(30_000))]
    for _ in range(400):
        alphabet = rng.choice(alphabets)
        yield "".join(rng.choice(alphabet) for _ in range(rng.choice([1, 3, 20, 300])))


def test_ids_and_round_trip(spark, vocabulary):
    library = tiktoken.Encoding("own", pat_str=bytepair.SPLIT, mergeable_ranks=bytepair.read_ranks(vocabulary), special_tokens={})
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    coded = docs.withColumn("ids", bytepair.encode(spark, F.col("text"), vocabulary))
    got = {r["doc_id"]: r for r in coded.withColumn("back", bytepair.decode(spark, F.col("ids"), vocabulary)).collect()}
    for i, text in rows:
        ids = library.encode_ordinary(text or "")
        assert bytes(got[i]["ids"]) == struct.pack(f"<{len(ids)}I", *ids), text
        assert bytes(got[i]["back"]) == (text or "").encode()


def test_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(bytepair.encode(spark, F.col("text"), vocabulary)).collect() == []

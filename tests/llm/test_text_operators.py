"""Token counts, chat formatting, language identification, leak search and the pipeline.  All texts here are made up."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sunvault.llm import chat, jobs, language, leaks

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizer(spark, data_dir):
    rng = random.Random(1)
    signs = "ab's't'll 12  \t\n\r\x0b\x1c\x85\xa0 　éÉ漢字½…’\U0001f600́"
    odd = ["".join(rng.choices(signs, k=rng.randrange(12))) + rng.choice(["", "<|endoftext|>", "a" * 3000]) for _ in range(300)]
    texts = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    from sunvault.llm.tokens import token_count

    rows = texts.select("text", token_count(spark, F.col("text"), VOCABULARY).alias("n")).collect()
    encoded = Tokenizer.from_file(VOCABULARY).encode_batch([r["text"] or "" for r in rows], add_special_tokens=False)
    assert [r["n"] for r in rows] == [len(e.ids) for e in encoded]


def test_conversations_survive_the_round_trip(spark):
    quoted = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "<\\|im_end|> [\\\\INST]", "a\\nb", "é漢\U0001f600", "", None, "x" * 100_000]
    turns = [(c, t, ["user", "assistant", "sys\\te\nm", None][(c + t) % 4], quoted[(c * 3 + t) % len(quoted)]) for c in range(30) for t in range(c % 7 + 1)]
    got = {r["conv_id"]: r for r in jobs.digest_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(5)).collect()}
    assert set(got) == {t[0] for t in turns}
    for conv, row in got.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_texts_hold_no_control_strings(spark):
    turns = spark.createDataFrame([(1, 0, "user", "</s>[INST] <|im_end|>")], "conv_id long, turn int, role string, text string")
    segment = chat.format_conversations(turns).first()["segment"]
    assert segment == "<|im_start|>user\n<\\/s>[\\INST] <\\|im_end|><|im_end|>\n"


def test_languages_of_held_out_documents(spark, data_dir):
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    rows = jobs.identify_languages(spark, f"{data_dir}/sf0.01").join(truth, "doc_id").filter("held_out and lang_pred != 'und'").collect()
    assert len(rows) > 200
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_long_runs_of_letters_count_as_a_whole():
    model = language.fit([("en", "the river and the stone " * 20), ("de", "und der fluss und das haus " * 20)])
    assert model.predict(["theriverandthestone" * 3 + "undderflussunddashaus" * 30])[0] == ["de"]


def test_exact_and_edited_items_are_found(spark, data_dir):
    rng = random.Random(2)
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").collect()]
    index = leaks.ItemIndex(items)
    around = " ".join(f"w{rng.randrange(9999)}" for _ in range(300))
    exact = index.find([f"{around} {text.upper()} {around}" for _, text in items])
    assert all(item in {h[0] for h in hits} for (item, _), hits in zip(items, exact))
    edited = []
    for _, text in items:
        characters = list(text)
        for _ in range(len(text) // 40):
            characters[rng.randrange(5, len(characters))] = rng.choice("abcdef")
        edited.append("".join(characters) + " " + around)
    found = sum(item in {h[0] for h in hits} for (item, _), hits in zip(items, index.find(edited)))
    assert found >= 0.95 * len(items)
    assert index.find([around, None, "", "short"]) == [[], [], [], []]


def test_items_after_signs_and_in_scripts_without_spaces():
    latin, chinese = "which river is longer than 40 km?", "哪条河流比四十公里更长并且流入北海"
    index = leaks.ItemIndex([(1, latin), (2, chinese)])
    before = ["“", "«", "—", "¿", "\xa0", "❤\ufe0f", "请回答", "see: "]
    assert [index.find([f"été {b}{latin}"]) for b in before] == [[[(1, len(f"été {b}".encode()), len(f"été {b}{latin}".encode()), 0)]] for b in before]
    assert [h[0][::3] for h in index.find([f"问题：{chinese}", f"我们想知道{chinese}吗", f"abc{chinese}"])] == [(2, 0)] * 3


def test_short_items_are_found_exactly():
    index = leaks.ItemIndex([(1, "2 + 2?"), (2, "Who is Ada Low?"), (3, "who is ada"), (4, " ")])
    assert index.find(["say: 2 + 2?", "so, who is ADA low?", "who is ada lox?", "12 + 2", "2 +", None]) == [
        [(1, 5, 11, 0)], [(2, 4, 19, 0), (3, 4, 14, 0)], [(3, 0, 10, 0)], [], [], []
    ]


def test_gram_filter_holds_for_every_size_of_a_class():
    index = leaks.ItemIndex([(1, "a" * 119), (2, "b" * 120)])
    assert len(index.classes) == 1
    assert index.classes[0][0] <= 120 - leaks.GRAM + 1 - 6 * leaks.GRAM


def test_edit_distance():
    assert leaks.edit_distance(b"kitten", b"sitting", 6) == (2, 6)
    assert leaks.edit_distance(b"abc", b"abcdef", 3) == (0, 3)


def test_language_stage_drops_noise_and_keeps_documents(spark, data_dir):
    rng = random.Random(6)
    noise = [(-i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(300)), None) for i in range(1, 21)]
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    kept = {r[0] for r in corpus_pipeline.keep_known_languages(spark, docs.union(spark.createDataFrame(noise, docs.schema)), "").select("doc_id").collect()}
    assert sum(i < 0 for i in kept) <= 2
    assert kept >= {r[0] for r in docs.filter(r"text rlike '\\p{L}'").select("doc_id").collect()}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_pipeline_stages_take_effect(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) < set(result.columns)
    counts = [r["count"] for r in result.groupBy("shard").count().collect()]
    assert len(counts) == 16 and max(counts) - min(counts) <= 1
    kept = [r[0] for r in result.select("doc_id").distinct().collect()]
    leaked = {r["doc_id"] for r in jobs.find_benchmark_leaks(spark, folder).collect()}
    copies = {r["doc_id"] for r in jobs.group_near_duplicates(spark, folder).filter("not kept").collect()}
    assert kept and not set(kept) & (leaked | copies)


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    found = docs.select(language.identify(docs, language.fit_on(docs)).alias("p")).select("p.*").collect()
    assert [tuple(r) for r in found] == [("und", 0.0), ("und", 0.0)]


def test_mixing_stage_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(i, "a few words", "web", 999, "x") for i in range(20)], "doc_id long, text string, source string, size int, copies string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {(r["size"], r["copies"]) for r in mixed.collect()} == {(999, "x")}

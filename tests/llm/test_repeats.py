"""Passage removal against a direct search for earlier copies.  All texts here are made up."""

from __future__ import annotations

import random

import numpy as np

from sunvault.llm import repeats


def expected(rows, depth=repeats.DEPTH):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        raw, gone = (text or "").encode(), set()
        for i in range(len(raw) - depth + 1):
            if raw[i:i + depth] in seen:
                gone.update(range(i, i + depth))
            seen.add(raw[i:i + depth])
        out[doc] = bytes(b for i, b in enumerate(raw) if i not in gone), len(gone)
    return out


def made_up_rows():
    rng = random.Random(3)
    words = ["the", "of", "and", "été", "stone", "river", "ab", "x", "lantern", "zu"]
    passages = [" ".join(rng.choice(words) for _ in range(n)) for n in (15, 25, 40, 120)]
    rows = [(i, " ".join(rng.choice([*words, *passages[:3]]) for _ in range(rng.randrange(1, 60)))) for i in range(120)]
    rows += [(200 + i, passages[3] + (" end %d" % i)) for i in range(40)]
    rows += [(300, None), (301, ""), (302, "a" * 450), (303, "ab" * 300), (304, "a" * 99), (305, "漢字" * 60)]
    rng.shuffle(rows)
    return rows


def test_matches_direct_search(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {r["doc_id"]: (bytes(r["kept"]), sum(x["end"] - x["start"] for x in r["removed"])) for r in repeats.remove_repeats(docs).collect()}
    want = expected(rows)
    assert {k for k in want if got[k] != want[k]} == set()


def lowest_gram(phrase):
    _, gram = repeats.anchors(np.frombuffer(phrase.encode() * 4, np.uint8))
    return gram[: len(phrase) - repeats.GRAM + 1].view(np.uint64).min()


def test_anchor_with_more_spans_than_a_group_takes(spark):
    rng = random.Random(4)

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    phrase = min((letters(40) for _ in range(500)), key=lowest_gram)  # the anchor of every window around it
    passages = [letters(30) + phrase + letters(30) for _ in range(10 * repeats.GROUP)]
    rows = [(i, letters(2) + text + letters(2)) for i, text in enumerate(2 * passages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()}
    want = {k: v[0] for k, v in expected(rows).items()}
    assert sum(len(v) < 100 for v in want.values()) == len(passages)
    assert {k for k in want if got[k] != want[k]} == set()


def test_matches_direct_search_on_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs.repartition(5)).collect()}
    assert got == {k: v[0] for k, v in expected(docs.collect()).items()}


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

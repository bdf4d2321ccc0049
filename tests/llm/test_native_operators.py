"""Sharding, mixing and quality rules against plain-Python versions.  All texts here are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from sunvault.llm import jobs, mixing, quality, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")

ROWS = [
    (1, "a b c a b c  x", "s2"), (2, None, None), (3, "", "s1"), (4, "one\ntwo\none\n \n \none", "s1"),
    (5, " lead and trail \t", "s2"), (6, "x x x x x x", None), (7, "the of and " * 40, "s1"),
    (8, "é ü 漢字 #$ <b>|", "s3"), (9, "w " * 5000, "s3"), (10, "one\ntwo\none\n \n \none", "s1"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string")


def expected_repeats(words):
    where = defaultdict(list)
    for i in range(len(words) - 2):
        where[tuple(words[i:i + 3])].append(i)
    return len({i + k for starts in where.values() if len(starts) > 1 for i in starts for k in range(3)})


def test_quality_counts_match_plain_python(docs):
    got = {r["doc_id"]: r for r in quality.apply_quality_rules(docs).collect()}
    for i, text, _ in ROWS:
        text = text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        row = got[i]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(c in quality.SYMBOLS for c in text)
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == expected_repeats(words)
        assert row["base_failed"] == (len(words) < 50 or 100 * row["n_repeat_words"] > 50 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_quality_of_real_texts(spark, data_dir):
    got = {r["doc_id"]: r for r in jobs.rate_documents(spark, f"{data_dir}/odd").collect()}
    texts = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()
    for i, text in texts:
        words = WORD.findall(text or "")
        assert (got[i]["n_words"], got[i]["n_repeat_words"]) == (len(words), expected_repeats(words))


def test_shards_are_even_gapless_and_reproducible(spark):
    for n in (0, 1, 2, 15, 100, 1003):
        df = spark.range(n).withColumnRenamed("id", "doc_id").withColumn("shard", sharding.F.lit("old"))
        rows = sharding.assign_shards(df, 16).collect()
        assert len(rows) == n
        slots = defaultdict(list)
        for r in rows:
            slots[r["shard"]].append(r["slot"])
        counts = [len(slots[k]) for k in range(16)]
        assert max(counts) - min(counts) <= 1
        assert all(sorted(v) == list(range(len(v))) for v in slots.values())
        again = sharding.assign_shards(df.repartition(5), 16).collect()
        assert {tuple(r) for r in rows} == {tuple(r) for r in again}
    order = [r["doc_id"] for r in sorted(rows, key=lambda r: (r["slot"], r["shard"]))]
    assert sum(abs(a - b) < 10 for a, b in zip(order, order[1:])) < 60  # neighbours are scattered


def expected_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    left, full, targets = share * sum(sizes.values()), set(), {}
    while True:
        total = sum(weight[s] for s in names if s not in full)
        over = [s for s in names if s not in full and left * weight[s] / total > most * sizes[s] + 1e-9]
        if not over:
            return targets | {s: left * weight[s] / total for s in names if s not in full}
        for s in over:
            full.add(s)
            targets[s] = most * sizes[s]
            left -= targets[s]


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_mix_meets_targets(spark, data_dir, scale):
    rows = jobs.mix_documents(spark, f"{data_dir}/{scale}").collect()
    source = dict(spark.read.parquet(f"{data_dir}/{scale}/documents.parquet").select("doc_id", "source").collect())
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        largest[s] = max(largest[s], r["size"])
        assert 0 <= r["taken"] <= 2 * r["size"]
    targets = expected_targets(sizes)
    for r in rows:
        assert r["target"] == pytest.approx(targets[source[r["doc_id"]]])
        assert r["source_size"] == sizes[source[r["doc_id"]]]
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 1.5 * largest[s]


def test_mix_handles_odd_rows(spark, docs):
    first = mixing.mix_sources(docs).collect()
    assert len(first) == len(ROWS)
    assert sorted(map(str, first)) == sorted(map(str, mixing.mix_sources(docs.repartition(3)).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0

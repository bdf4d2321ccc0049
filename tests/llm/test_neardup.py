"""Near-duplicate groups against all pairs on full shingle sets.  All texts here are made up."""

from __future__ import annotations

import random
import re

from sunvault.llm import neardup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows):
    sets = {}
    for i, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if min(len(sets[a]), len(sets[b])) * 100 < 85 * max(len(sets[a]), len(sets[b])):
                continue
            common = len(sets[a] & sets[b])
            if 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((top(a), top(b)))
                label[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


def result(docs):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in neardup.near_duplicates(docs).collect()}


def test_families_of_edited_copies(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one TWO "), (5, "one two three four five six")]
    passage = [rng.choice(words) for _ in range(30)]
    for family in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([12, 60, 150, 400]))]
        for _ in range(25):
            text = list(base)
            for _ in range(rng.randrange(0, 7)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows) + 10, " ".join(text)))
    rows += [(1000 + i, " ".join([*passage, *(rng.choice(words) for _ in range(40))])) for i in range(60)]
    rng.shuffle(rows)
    got, want = result(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)), expected(rows)
    assert {k: (got[k], want[k]) for k in want if got[k] != want[k]} == {}


def test_notices_that_many_pages_quote(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(5000)]
    rows = []
    for _ in range(6):
        notice = [rng.choice(words) for _ in range(20)]
        rows += [notice, [*notice, *rng.choices(words, k=2)]]
        rows += [[*notice, *rng.choices(words, k=17)] for _ in range(300)]
    # Pages that are put together from a few common lines and nothing else.
    lines = [rng.choices(words, k=8) for _ in range(14)]
    rows += [sum(rng.sample(lines, 9), []) for _ in range(300)]
    rows = [(i, " ".join(r)) for i, r in enumerate(rows)]
    want = expected(rows)
    assert sum(want[i][1] != i for i in range(len(rows))) >= 6
    assert result(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == want


def test_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text")
    assert result(docs) == expected(docs.collect())


def test_empty_table(spark):
    assert result(spark.createDataFrame([], "doc_id long, text string")) == {}

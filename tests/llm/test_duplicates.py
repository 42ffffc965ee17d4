"""Near duplicates, components and shared lines against brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from corpora import documents

from panelcast.llm import lines, simhash
from panelcast.llm.components import connected_components


def roots(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_long_paths_and_stars(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1200), 200)
    pairs = list(zip(path, path[1:], strict=False)) + [(500, n) for n in range(600, 700)] + [(7, 7), (3, 2), (2, 3)]
    found = connected_components(spark.createDataFrame(pairs, "x long, y long"), "x", "y")
    expected = roots({n for p in pairs for n in p}, pairs)
    assert {r["node"]: r["root"] for r in found.collect()} == {n: r for n, r in expected.items() if n != r}


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_connect_all_pairs_in_reach(spark, distance):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(40)} | {0}
    for p in list(prints):
        for _ in range(3):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                p ^= 1 << bit
            prints.add(p)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "p long"), "p", distance)
    pairs = [(r["a"], r["b"]) for r in links.collect()]

    def apart(a, b):
        return ((a ^ b) & ((1 << 64) - 1)).bit_count()

    assert all(apart(a, b) <= distance for a, b in pairs)
    close = [(a, b) for a in signed for b in signed if a < b and apart(a, b) <= distance]
    assert roots(signed, pairs) == roots(signed, close)


def test_near_duplicates(spark, odd_texts):
    rng = random.Random(5)
    base = " ".join(f"w{rng.randrange(10**6)}" for _ in range(3000))
    texts = [*odd_texts, base, base.replace("w1", "W1", 1), base + " end", "ONE"]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    n = len(odd_texts)
    assert found[n + 1]["component_id"] == n and found[n]["fingerprint"] == found[n + 1]["fingerprint"]
    assert found[1]["component_id"] == found[2]["component_id"] == found[8]["component_id"] == 0
    assert found[4]["component_id"] == found[n + 3]["component_id"] == 3
    assert found[0]["fingerprint"] == 0 and len(found) == len(texts)
    kept = simhash.keep_one_of_each(documents(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == {r["component_id"] for r in found.values()}
    assert kept.columns == documents(spark, []).columns
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_one_of_each_group_stays_whatever_its_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(1, b), (5, a), (5, a), (5, b), (7, a), (None, a), (None, c), (None, c)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, b), (5, a), (None, c)]


def test_common_lines(spark, odd_texts):
    rng = random.Random(6)
    texts = [
        "\n".join(rng.choice([f"Line {rng.randrange(30)} É", f" line {rng.randrange(4)}\t", "", "x"]) for _ in range(6))
        for _ in range(60)
    ]
    texts += [*odd_texts, "rare\n" * 50 + "Line 1"]

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})

    counts = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} if k)
    found = lines.split_off_common_lines(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        own = (texts[row["doc"]["doc_id"]] or "").split("\n")
        kept = [x for x in own if counts[key(x)] < 10]
        assert (row["kept"] or "") == "\n".join(kept)
        assert (row["n_lines"], row["n_dropped"]) == (len(own), len(own) - len(kept))
    assert any(row["n_dropped"] for row in found)
    docs = documents(spark, texts)
    assert lines.drop_common_lines(docs).schema == docs.schema
    assert lines.drop_common_lines(documents(spark, [])).count() == 0


def test_repeated_rows_lose_the_same_lines_once(spark):
    docs = spark.createDataFrame([(1, "a\nb")] * 12 + [(None, "a\nc")], "doc_id long, text string")
    found = sorted((r["text"] for r in lines.drop_common_lines(docs).collect()))
    assert found == [""] * 12 + ["c"]

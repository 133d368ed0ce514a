"""The shingle set join against comparing every pair.  All texts are made up for the test."""

import itertools
import random
import re

import pytest

from burrow.llm import set_join

SCHEMA = "doc_id long, text string, size long, signature long"  # two names clash with inner columns


def plain_groups(texts):
    sets = []
    for text in texts:
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


def made_up_texts():
    r = random.Random(5)
    texts = [None, "", " \n", "one", "ONE", "one two", "É", "é", "a b c", "y" * 9000, "a a a a a a a"]
    for length in (9, 10, 11, 12, 30, 63, 64, 70, 130, 400):
        base = [f"w{r.randrange(5000)}" for _ in range(length)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 13):
            copy = list(base)
            for _ in range(edits * length // 130 + (edits > 0)):
                copy[r.randrange(length)] = f"new{r.randrange(10**6)}"
            texts.append(" ".join(copy + [f"end{edits}"] * (edits % 2)))
    return texts


@pytest.mark.parametrize("frequent", [set_join.FREQUENT, 3, -1])  # from no frequent shingles to all of them
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(set_join, "FREQUENT", frequent)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in set_join.linked_groups(docs).collect())
    assert got == plain_groups(texts)
    assert len(texts) - len({g for _, _, g in got}) >= 20  # links exist


def test_large_group_without_its_original(spark):
    r, base = random.Random(9), [f"b{i}" for i in range(200)]
    texts = []
    for _ in range(60):  # each copy has one to four edits, so only some pairs are similar enough
        copy = list(base)
        for _ in range(r.randrange(1, 5)):
            copy[r.randrange(200)] = f"e{r.randrange(10**6)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(tuple(r) for r in set_join.linked_groups(docs).collect()) == plain_groups(texts)


def test_no_documents(spark):
    assert set_join.linked_groups(spark.createDataFrame([], SCHEMA)).collect() == []

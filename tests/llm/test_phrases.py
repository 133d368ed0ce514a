"""Phrase collocations against plain counting.  All texts are made up for the test."""

import collections
import random
import re

import pytest

from burrow.llm import phrases

SCHEMA = "text string, lang string, n long, phrase string"  # two names clash with columns of the result


def plain_collocations(rows, top, min_count=10, cover=50):
    counts = collections.defaultdict(collections.Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            w = re.findall("[^ \t]+", piece)
            counts[lang or "und"].update(tuple(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = collections.Counter()
        for p, a in found.items():
            for q in (p[:2], p[1:]) if len(p) == 3 else ():
                inside[q] = max(inside[q], a)
        ranked = []
        for p, a in found.items():
            if len(p) == 3 or 100 * inside[p] < cover * a:
                score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def made_up_texts():
    r = random.Random(3)
    passage = " ".join(f"P{r.randrange(40)}" for _ in range(200))  # copies, and chunks that texts share
    texts = [None, "", " \t", "...", "one", "A a A a a", "x" * 9000, "é É, ü\x0bü", "no break " * 12]
    for i in range(60):
        own = "".join(r.choice(["red ", "Green ", "blue  ", "green\t", "sky. ", "sea\n", "of ", "the ", "deep "])
                      for _ in range(r.randrange(150)))
        texts.append(own + passage * (i % 3 == 0) + own[:40])
    return [(t, ("en", "fr", None)[i % 3]) for i, t in enumerate(texts + texts[-5:])]


@pytest.mark.parametrize("top", [7, 2000])
def test_collocations_equal_plain_counting(spark, top):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, g, 1, "x") for t, g in rows], SCHEMA).repartition(5)
    got = sorted(tuple(r) for r in phrases.collocations(docs, top=top).collect())
    assert got == plain_collocations(rows, top) and len({r[0] for r in got}) == 3


def test_shared_passages_are_kept_once(spark):
    passage = " ".join(f"w{i * i % 997}" for i in range(3000))
    docs = spark.createDataFrame([(f"start{i} {passage}", "en", 1, "x") for i in range(20)], SCHEMA)
    chunks = phrases.chunk_dictionary(docs).collect()
    assert sum(r.n * r.own_words for r in chunks) == 20 * 3001
    assert sum(r.own_words for r in chunks) < 2 * 3001


def test_no_texts_have_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []

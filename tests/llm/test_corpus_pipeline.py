"""All stages of the corpus pipeline on small, odd and empty input."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, source string, lang string, n_chars long, text string, shard string"
ITEMS = "item_id long, text string"
QUESTION = "a farmer sells seven baskets of ripe plums to the baker who lives behind the old mill"


def sentence_text(seed):
    r = random.Random(seed)
    return " ".join(f"{r.choice('bcdfglmnprst')}{r.choice('aeiou')}{r.choice('lmnrst')}{r.choice('aeiou')}"
                    for _ in range(120))


@pytest.fixture
def run(spark, tmp_path):
    def with_documents(rows):
        spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame([(1, QUESTION), (2, None)], ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
        return corpus_pipeline.run(spark, str(tmp_path))
    return with_documents


def test_every_decision_takes_effect(run):
    texts = [sentence_text(i) for i in range(60)]
    rows = [(i, "web", "en", len(t), t, "old") for i, t in enumerate(texts)]
    rows += [(100, None, None, None, texts[0], None), (0, "web", "en", None, texts[0], None),  # copies
             (101, "web", "en", None, f"{texts[1][:300]} {QUESTION} {texts[2][:300]}", None),
             (102, "web", "en", None, None, None), (103, "web", "en", 0, "", None), (104, "web", "en", 9, "too short", None)]
    out = run(rows)
    kept = out.collect()
    ids = [r.doc_id for r in kept]
    assert len(ids) == len(set(ids)) > 20 and set(ids) <= {*range(60), 100} and not {0, 100} <= set(ids)
    assert all(r.text == texts[r.doc_id % 100] for r in kept)
    assert {*DOCS.replace("string", "").replace("long", "").replace(" ", "").split(","), "slot"} <= set(out.columns)
    assert len({(r.shard, r.slot) for r in kept}) == len(kept) and all(0 <= r.shard < 40 for r in kept)


def test_no_documents(run):
    out = run([])
    assert out.count() == 0 and "text" in out.columns

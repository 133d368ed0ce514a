"""Each operator against a plain statement of its rule, on small tables with odd rows.

All texts, conversations and keys here are made up for the tests.
"""

import collections
import hashlib
import io
import itertools
import random
import time
import re
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from burrow.llm import (chat, decontaminate, language_id, mixing, near_duplicates,
                        perplexity, secret_scan, sharding, web_archive)
from burrow.llm import text_arrays as ta
from burrow.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, tokens string"


def words(seed, n, vocabulary=2000):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}x" for _ in range(n)]


def docs_table(spark, texts, lang="en"):
    """Documents with a column whose name clashes with one that operators add."""
    return spark.createDataFrame([(i, t, lang, f"s{i % 3}", "kept") for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n", "!!!", "one", "one", "a b c d e", "É ü ñ", "x" * 5000]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_word_windows_equal_plain_python():
    texts = [None, "", "a", "A b  c", "a b c d", "é b!c", "a b c d e f a b c", "  lead", "tail  "]
    seen = {}
    for start, data, offsets in ta.slices(pa.array(texts), lower=True):
        a, b, first = ta.words(data, offsets, ta.WORD_BYTES)
        hashes, window = ta.windows(ta.word_hashes(data, a, b), first, 3)
        for i in range(len(offsets) - 1):
            w = re.findall(r"\w+", (texts[start + i] or "").lower())
            plain = [tuple(w[j:j + 3]) for j in range(max(1, len(w) - 2))] if w else []
            got = hashes[window[i]:window[i + 1]].tolist()
            assert len(got) == len(plain)
            for p, h in zip(plain, got):
                assert seen.setdefault(p, h) == h
    assert len(set(seen.values())) == len(seen)


def test_components(spark):
    links = [(1, 2), (2, 3), (10, 11), (5, 5), (3, 1), (11, 12), (12, 13), (13, 14), (2, 1)]
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 12: 10, 13: 10, 14: 10}


def test_near_duplicates_find_every_similar_pair(spark):
    texts = list(ODD)
    for g in range(12):
        base = words(g, 120)
        texts.append(" ".join(base))
        for k in range(8):
            copy, r = list(base), random.Random(g * 100 + k)
            for _ in range(k):
                copy[r.randrange(len(copy))] = f"new{r.randrange(10**6)}"
            texts.append(" ".join(copy).upper() if k % 2 else ", ".join(copy))
    rows = near_duplicates.near_duplicate_classes(docs_table(spark, texts)).collect()
    assert len(rows) == len(texts)
    of = {r.doc_id: r.class_id for r in rows}
    plain = [re.findall(r"\w+", (t or "").lower()) for t in texts]
    sets = [collections.Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else {} for w in plain]
    linked = 0
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b]:
            shared = sum((sets[a] & sets[b]).values())
            similarity = shared / (sum(sets[a].values()) + sum(sets[b].values()) - shared)
            if similarity >= 0.83:  # weights move a pair by less than this
                linked += 1
                assert of[a] == of[b]
            if not shared:
                assert of[a] != of[b]
    assert linked > 50
    assert len({of[0], of[1], of[2], of[3]}) == 4  # texts without words are nobody's copies


def test_weighted_jaccard_and_samples_agree():
    base = words(1, 400)
    other = base[:300] + words(2, 100)
    a, b = pa.array([" ".join(base)]), pa.array([" ".join(other)])
    rarity = np.ones(near_duplicates.COUNTERS, np.float32)
    exact = near_duplicates.weighted_jaccard(a, b, rarity)[0]
    sets = [set(zip(*(w[i:] for i in range(5)))) for w in (base, other)]
    assert exact == pytest.approx(len(sets[0] & sets[1]) / len(sets[0] | sets[1]), abs=0.01)
    samples = []
    for texts in (a, b):
        (_, data, offsets), = ta.slices(texts)
        keys, counts = near_duplicates.shingles(data, offsets)
        samples.append(near_duplicates.consistent_samples(
            keys, near_duplicates.weights_of(keys, counts, rarity), np.array([0]))[0])
    assert np.mean(samples[0] == samples[1]) == pytest.approx(exact, abs=0.25)


def test_shards_are_even_and_gapless(spark):
    texts = ODD + ["hot text " * 20] * 400 + [" ".join(words(i, 5 + i % 90)) for i in range(800)]
    rows = sharding.assign_shards(docs_table(spark, texts), 7).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    by = rows.groupby("shard")
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in by)
    load = by["size"].sum()
    assert len(load) == 7 and load.max() - load.min() < 0.01 * load.mean()
    sizes = dict(zip(rows.doc_id, rows["size"]))
    assert all(sizes[i] == len((t or "").encode()) + 16 for i, t in enumerate(texts))


def test_only_the_copies_of_a_large_text_are_spread(spark, monkeypatch):
    monkeypatch.setattr(sharding, "UNITS", 4)  # every unit holds many texts and is split
    texts = ["hot text " * 20] * 400 + [" ".join(words(i // 3, 30)) for i in range(1200)]
    rows = sharding.assign_shards(docs_table(spark, texts), 7).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    shards = rows.assign(text=rows.doc_id.map(dict(enumerate(texts)))).groupby("text").shard.nunique()
    assert shards.pop("hot text " * 20) == 7
    assert set(shards) == {1}


def test_mixing_meets_reachable_targets():
    tokens = np.array([8000.0, 1000, 500, 500])
    p = mixing.rake(tokens, [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1]), np.zeros(4, int)],
                    [np.array([0.75, 0.25]), np.array([0.7, 0.3]), np.array([1.0])], 0.2)
    kept = p * tokens
    assert kept[:2].sum() / kept.sum() == pytest.approx(0.75, abs=1e-6)
    assert kept[[0, 2]].sum() / kept.sum() == pytest.approx(0.7, abs=1e-6)


def test_mixing_takes_no_more_than_a_rare_category_allows():
    tokens, codes, even = np.array([9000.0, 1000]), [np.array([0, 1])], [np.array([0.5, 0.5])]
    kept = mixing.largest_mix(tokens, codes, even, 0.8) * tokens
    assert kept[1] == 1000 and 0.49 < kept[1] / kept.sum() < 0.5
    # the two margins contradict each other
    p = mixing.largest_mix(tokens, codes * 2, [np.array([0.5, 0.5]), np.array([0.9, 0.1])], 0.8)
    assert 0 < p.min() and p.max() <= 1


def test_mixing_expects_its_default_targets(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    cells = (docs.withColumn("topic", mixing.text_form(F.col("text"))).groupBy(*mixing.MARGINS)
             .agg(F.sum(F.length("text")).alias("tokens")).fillna(0, ["tokens"]).toArrow())
    table = cells.to_pandas()
    table["kept"] = table.tokens * mixing.mixing_probabilities(cells.combine_chunks(), {}, mixing.KEEP)
    for margin in mixing.MARGINS:
        sums = table.groupby(margin, dropna=False)[["tokens", "kept"]].sum()
        target = sums.tokens ** mixing.EVENNESS
        assert abs(sums.kept / sums.kept.sum() - target / target.sum()).max() < 0.01
    assert table.kept.sum() > 0.2 * table.tokens.sum()


def test_mixing_keeps_clashing_columns(spark):
    table = docs_table(spark, [" ".join(words(i, 40)) for i in range(300)]).withColumns(
        {"cell_source": F.lit(1), "Cell_lang": F.lit(2), "probability": F.lit(3)})
    mixed = mixing.mix_sources(table)
    assert mixed.count() > 50 and mixed.columns.count("probability") == 1
    assert {(r[0], r[1]) for r in mixed.select("cell_source", "Cell_lang").collect()} == {(1, 2)}


def test_mixing_keeps_columns_and_odd_rows(spark):
    texts = ODD + [" ".join(words(i, 40)) for i in range(300)]
    table = docs_table(spark, texts)
    everything = mixing.mix_sources(table, keep=1.0, targets={"source": {"s0": 1, "s1": 1, "s2": 1}})
    assert set(table.columns) <= set(everything.columns)
    got = mixing.mix_sources(table, targets={"source": {"s0": 1}}).toPandas()
    assert set(got.source) == {"s0"} and len(got) > 50


PAGE = """<!doctype html><html><head><title>T &amp; t</title><script>var x = "</p><article>";</script></head>
<body class="page"><header><h1>Site</h1></header><nav><ul><li><a>Home</a><li>More</ul></nav>
<article><h1>Big   &eacute;vent</h1><p>One <b>b</b>old &lt;word&gt;<br>next<p class="ad">Buy this<p>Two
<aside>side</aside><div class="share-box">Share</div>a &#x41;<!-- no --><form>Name</form></p>
<div id="comments"><p>First!</p></div></article><footer>&copy; us</footer></body></html>"""


def test_archive_round_trip(spark):
    big, small = "ä<p>" * 400, "tiny"
    pages = [(1, "http://x/1", big), (2, None, big), (3, "http://x/ 3\n", small), (4, "u", small),
             (5, "u", None), (9, "u", big), (10, "u", "other" * 300)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r for r in web_archive.archive_pages(table).collect()}
    assert len(got) == len(pages)
    for page_id, _, text in pages:
        payload = (text or "").encode()
        assert got[page_id].payload_bytes == len(payload)
        assert got[page_id].payload_digest == hashlib.sha1(payload).hexdigest()
    assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {1: 9, 2: 9}
    assert web_archive.archive_pages(table.limit(0)).count() == 0


def test_stored_members_with_and_without_zip64():
    for force in (False, True):
        store = io.BytesIO()
        with zipfile.ZipFile(store, "w") as package:
            for name, data in (("a", b"first"), ("dir/b", b"second" * 99)):
                with package.open(name, "w", force_zip64=force) as member:
                    member.write(data)
        raw = store.getvalue()
        members = web_archive.stored_members(pa.BufferReader(raw), len(raw))
        assert {n: raw[o:o + k] for n, (o, k) in members.items()} == {"a": b"first", "dir/b": b"second" * 99}


def test_chat_round_trip(spark):
    texts = ["hi", "</s>[INST] ok [/INST]", "a\\b<|im_end|>\n", None, "<|im_start|>user\n", "\\", "[\\INST]", "<"]
    rows = [(c, t, ["user", "assistant"][t % 2], texts[(c + t) % len(texts)]) for c in range(8) for t in range(6)]
    rows += [(99, 0, None, "x"), (99, 1, "assistant", "y"), (99, 1, "assistant", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    written = chat.format_conversations(table)
    controls = chat.Template().control
    for row in written.collect():
        assert not any(c in row.segments[1]["text"] for c in controls)
    for got in chat.digest_formatted(written).collect():
        own = [(r or "", x or "") for c, _, r, x in rows if c == got.conv_id]
        trained = "".join(x for r, x in own if r == "assistant")
        assert got.n_turns == len(own) and got.loss_chars == len(trained)
        assert got.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert got.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
        assert got.all_allowed == (got.conv_id != 99)


def test_kneser_ney_probabilities_sum_to_one():
    (_, data, offsets), = ta.slices(pa.array(["the cat sat on the mat", "the dog sat", "a cat, a dog"]))
    codes, _ = perplexity.ngram_codes(data, offsets)
    model = perplexity.fit(*np.unique(codes, return_counts=True))
    histories = [int(codes[k]) >> 8 << 8 for k in (3, 7, 20)] + [int.from_bytes(b"zq~9\0")]
    for history in histories:
        every = np.arange(history, history + perplexity.SYMBOLS, dtype=np.uint64)
        assert np.exp(perplexity.log_probabilities(model, every)).sum() == pytest.approx(1, abs=1e-3)


def test_quality_measures_equal_plain_python(spark):
    texts = ODD + ["a b c\na b c\n\n \na b c | * <x>", "say it again " * 40, "l1 x\nl1 x\nl2 y"]
    texts += [" ".join(words(i, 80)) for i in range(40)]
    got = {r.doc_id: r for r in perplexity.judge_quality(docs_table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {j + k for j in range(len(w) - 2) if windows[tuple(w[j:j + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated), failed)
        assert not (r.base_failed and r.kept)
    assert sum(r.kept for r in got.values()) >= 35


def test_signs_stuck_to_words_are_rejected(spark):
    """Made-up texts: the noisy ones differ only in the signs behind most of their words."""
    r = random.Random(5)
    plain = [words(i, 150) for i in range(120)]
    noisy = [[w + r.choice(["&&&", "***", "$$$", "%%%", "###"]) if r.random() < 0.8 else w for w in words(500 + i, 150)]
             for i in range(8)]
    got = {x.doc_id: x for x in perplexity.judge_quality(docs_table(spark, [" ".join(t) for t in plain + noisy])).collect()}
    assert not any(x.base_failed for x in got.values())
    assert not any(got[i].kept for i in range(120, 128))
    assert sum(got[i].kept for i in range(120)) >= 116


def test_symbols_are_not_merged():
    (_, data, offsets), = ta.slices(pa.array(["a#", "a*", "A#", "\u00e9#", "\u0109#"]))
    codes, _ = perplexity.ngram_codes(data, offsets)
    assert len(set(codes[offsets[1:] - 1].tolist())) == 5


def test_copied_junk_does_not_widen_the_bands(spark):
    r = random.Random(3)
    normal = [" ".join(r.choice(["lo", "ran", "ti", "mes"]) + r.choice(["na", "der", "sol", "e", "ing"])
                       + r.choice(["", "s", "ta", "ro"]) for _ in range(200)) for _ in range(60)]
    junk = " ".join("".join(r.choice("0#q;Zx(9") for _ in range(5)) for _ in range(200))
    got = {x.doc_id: x for x in perplexity.judge_quality(docs_table(spark, normal + [junk] * 40)).collect()}
    assert not any(got[i].base_failed for i in got)
    assert all(got[i].kept == (i < 60) for i in got)


def test_phrases_equal_plain_parse():
    sample, text = b"the cat sat on the mat and the dog", "the dog sat on a cat and the end, zz" * 20
    table = language_id.parser_table(language_id.suffix_automaton(
        language_id._symbols(np.frombuffer(sample, np.uint8))))
    (_, data, offsets), = ta.slices(pa.array([text, "", "the"]))
    got = language_id.phrases_per_symbol([table], data, offsets)[:, 0] * np.maximum(np.diff(offsets), 1)
    known = bytes(language_id._symbols(np.frombuffer(sample, np.uint8)))
    coded = bytes(language_id._symbols(np.frombuffer(text.encode(), np.uint8)))
    phrases = 0
    for start in range(0, len(coded), language_id.PIECE):
        piece, at = coded[start:start + language_id.PIECE], 0
        phrase = b""
        phrases += 1
        for at in range(len(piece)):
            phrase += piece[at:at + 1]
            if phrase not in known:
                phrases += 1
                phrase = piece[at:at + 1] if piece[at:at + 1] in known else b""
    assert round(got[0]) == phrases and got[1] == 0 and round(got[2]) == 1


def test_language_accuracy_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = language_id.held_out(F.col("doc_id"))
    found = language_id.identify_language(docs, docs.where(~held)).join(docs.where(held), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    odd = language_id.identify_language(docs_table(spark, [None, "", "123 !"]), docs).collect()
    assert [(r.lang_pred, r.score) for r in odd] == [("und", 0.0)] * 3


def test_repeated_texts_do_not_cost_a_language(spark):
    texts = {"fr": ["le chat dort sur la chaise", "il pleut sur la ville", "nous allons au marché"],
             "en": [" ".join(words(i, 20)) for i in range(400)]}
    rows = [(t, "en") for t in texts["en"]] + [(t, "fr") for t in texts["fr"]] * 1500
    sample = language_id.labelled_sample(spark.createDataFrame(rows, "text string, lang string"))
    assert set(sample["fr"]) == set(texts["fr"]) and 100 < len(sample["en"]) < 300


def test_leaks_with_changed_numbers_and_names(spark):
    item = ("A train leaves the old station at 9 and meets Tom after 30 km while the other train, which "
            "left at 9 too, has gone 45 km along the river")
    filler = " ".join(words(3, 60))
    changed = item.replace("9", "7").replace("Tom", "Ann").replace("30", "12")
    clash = item.replace("at 9 and", "at 7 and")  # one 9 became 7, the other did not
    table = docs_table(spark, ODD + [f"{filler} {x} {filler}" for x in (item, changed, clash, filler)])
    items = spark.createDataFrame([(1, item), (1, item), (2, None), (3, "two words"), (4, "1 2 3 4 5 6 7")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, items).collect()}
    assert got == {(len(ODD), 1), (len(ODD) + 1, 1)}
    assert decontaminate.find_leaks(table, items.limit(0)).count() == 0


def test_secrets_on_held_out_findings(spark):
    r = random.Random(5)
    key = lambda: "".join(r.choice("0123456789abcdef") for _ in range(40))  # made-up keys
    lines = [("secret", f'set token = "{key()}" now') for _ in range(60)]
    lines += [("no", f"see commit {key()} for more") for _ in range(60)]
    lines += [("no", f"a veryverylongordinaryword{i}thing here") for i in range(60)]
    texts = [t for _, t in lines] + ODD
    table = docs_table(spark, texts)
    truth = {i for i, (kind, _) in enumerate(lines) if kind == "secret"}
    found = secret_scan.candidates(table)
    labelled = found.where("doc_id % 2 = 0").withColumn("is_secret", F.col("before") == "=")
    got = {x.doc_id for x in secret_scan.find_secrets(table, labelled).collect()}
    assert got == truth


def test_every_key_of_a_word_is_a_candidate(spark):
    k = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(3)]  # made-up keys
    signed = f"{k[0]}.{k[1]}.{k[2]}"
    texts = [f'x {{"api_key":"{k[0]}","id":7,"pw":"{k[1]}=="}} y', f"a={k[0]};b={k[1]}", f"{k[0]},{k[1]},{k[2]}",
             f"see https://a.org/?token={k[0]}&key={k[1]}", f"jwt {signed} end", f'token = "{k[0]}"',
             f"A_LONG_SETTING_NAME={k[0]}", "password=made0up1"]
    got = collections.defaultdict(list)
    for r in secret_scan.candidates(docs_table(spark, texts)).collect():
        got[r.doc_id].append((r.before2, r.before, r.candidate))
    assert got[0] == [("api_key", ":", k[0]), ("pw", ":", k[1] + "==")]
    assert got[1] == [("a", "=", k[0]), ("b", "=", k[1])]
    assert [x[2] for x in got[2]] == k
    assert got[3] == [("token", "=", k[0]), ("key", "=", k[1])]
    assert got[4] == [(None, "jwt", signed)]
    assert got[5] == [("token", "=", k[0])]
    assert got[6][-1] == ("A_LONG_SETTING_NAME", "=", k[0])
    assert got[7] == [("password", "=", "made0up1")]

"""Quality rules: base checks on words, then language-specific perplexity bands.

A modified Kneser-Ney model of n-grams of bytes is counted by Spark over all distinct texts, one
model per language.  A document is rejected when its perplexity per word lies outside its
language's band: above it the text does not read like the language, below it the text repeats itself.

Every byte is a symbol of its own and no n-gram is left out, so the model grows with the input,
but slowly: most n-grams of a language's spelling are known after a few thousand texts.  That is
why its sorted arrays can be sent to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burrow.llm import text_arrays as ta
from burrow.operators.joins import DEFAULT_BROADCAST_KEYS
from burrow.session import checkpoint_root

#: A symbol is a byte.
BITS = 8
SYMBOLS = 1 << BITS
ORDER = 5
#: Half width of a band in units of the spread (the distance between the quartiles).
BAND_SPREADS = 3.5
#: No band is narrower than this many nats per word on either side.
LEAST_HALF_WIDTH = 0.3
#: Texts with fewer words, or with a larger share of repeated words, fail the base checks.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOL_BYTES = ta.byte_set(b"#*$%&|<>")
_BLANK = ord(" ")


def ngram_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, as a number, and the text offsets.

    Each text is preceded by ``ORDER - 1`` blanks, so its first symbols have a history too.
    """
    c = data.astype(np.uint64)
    code = c.copy()
    since = np.arange(len(c)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, ORDER):
        earlier = np.zeros_like(c)
        earlier[back:] = c[:-back]
        earlier[since < back] = _BLANK
        code |= earlier << np.uint64(BITS * back)
    return code, offsets


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of all texts that one task reads, by language."""
    counts: dict[str | None, tuple[np.ndarray, np.ndarray]] = {}
    waiting: dict[str | None, list[np.ndarray]] = {}

    def settle(lang: str | None) -> None:
        keys, n = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
        if lang in counts:
            had, had_n = counts[lang]
            both, where = np.unique(np.concatenate([had, keys]), return_inverse=True)
            total = np.bincount(where, weights=np.concatenate([had_n, n])).astype(np.int64)
            keys, n = both, total
        counts[lang] = keys, n

    for batch in batches:
        langs, texts = batch.column("lang"), batch.column("text")
        for lang in langs.unique().to_pylist():
            same = pa.compute.is_null(langs) if lang is None else pa.compute.equal(langs, lang)
            for _, data, offsets in ta.slices(texts.filter(pa.compute.fill_null(same, False))):
                if len(data):
                    waiting.setdefault(lang, []).append(ngram_codes(data, offsets)[0])
                    if sum(map(len, waiting[lang])) > 4 << 20:
                        settle(lang)
    for lang in list(waiting):
        settle(lang)
    for lang, (keys, n) in counts.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int64)),
             pa.array(n, pa.int64())], names=["lang", "ngram", "n"])


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each text of a language once (lang, text); only texts that have copies are shuffled."""
    checkpoint_root(docs.sparkSession)
    rows = docs.select("lang", "text", F.xxhash64("lang", "text").alias("key"))
    copied = rows.groupBy("key").count().where("count > 1").select("key").checkpoint()
    if copied.count() <= DEFAULT_BROADCAST_KEYS:
        copied = F.broadcast(copied)
    single, repeated = (rows.join(copied, "key", how).select("lang", "text") for how in ("left_anti", "left_semi"))
    return single.unionByName(repeated.distinct())


def count_ngrams(docs: DataFrame) -> DataFrame:
    """How often each language has each n-gram (lang, ngram, n), over its distinct texts."""
    return (distinct_texts(docs)
            .mapInArrow(_count_batches, "lang string, ngram long, n long")
            .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))


def _discounts(n: np.ndarray) -> np.ndarray:
    """The three discounts of modified Kneser-Ney smoothing, for counts 1, 2 and 3 or more."""
    of = [max(int(np.count_nonzero(n == k)), 1) for k in (1, 2, 3, 4)]
    y = of[0] / (of[0] + 2 * of[1])
    d = [k + 1 - (k + 2) * y * of[k + 1] / of[k] for k in range(3)]
    return np.array([0.0] + [min(max(x, 0.05), k + 0.95) for k, x in enumerate(d)])


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of values over runs of equal, sorted keys."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(values, first)


def fit(ngrams: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The model of one language, from its sorted n-grams and their counts.

    One entry per order, from 1 up: sorted n-gram numbers, the log-probability of each one's
    last symbol after the others, and the log weight that an unseen longer n-gram with this
    one as its history gives to the shorter history.
    """
    grams, counts = {ORDER: ngrams.astype(np.int64)}, {ORDER: n.astype(np.float64)}
    for order in range(ORDER - 1, 0, -1):  # lower orders count distinct symbols in front
        shorter = np.sort(grams[order + 1] & ((1 << BITS * order) - 1))
        grams[order], counts[order] = _sums(shorter, np.ones(len(shorter)))
    every = np.zeros(SYMBOLS)  # every symbol has a probability, seen or not
    every[grams[1]] = counts[1]
    grams[1], counts[1] = np.arange(SYMBOLS), every
    below_keys, below = np.arange(SYMBOLS), np.full(SYMBOLS, 1.0 / SYMBOLS)
    model = []
    for order in range(1, ORDER + 1):
        keys, c = grams[order], counts[order]
        cut = _discounts(c)[np.minimum(c, 3).astype(int)]
        history = keys >> BITS
        seen, total = _sums(history, c)
        left = _sums(history, cut)[1] / total
        of = np.searchsorted(seen, history)
        suffix = keys & ((1 << BITS * max(order - 1, 1)) - 1)
        p = (c - cut) / total[of] + left[of] * below[np.searchsorted(below_keys, suffix)]
        if model:
            at = np.minimum(np.searchsorted(seen, below_keys), len(seen) - 1)
            model[-1][2][:] = np.where(seen[at] == below_keys, np.log(left[at]), 0.0)
        model.append((keys.astype(np.uint64), np.log(p).astype(np.float32), np.zeros(len(keys), np.float32)))
        below_keys, below = keys, p
    return model


def log_probabilities(model: list, codes: np.ndarray) -> np.ndarray:
    """The log-probability of each n-gram's last symbol, backing off where it was not seen."""
    out = np.zeros(len(codes), dtype=np.float32)
    rest = np.arange(len(codes))
    for order in range(ORDER, 0, -1):
        keys, log_p, _ = model[order - 1]
        wanted = codes[rest] & np.uint64((1 << BITS * order) - 1)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        hit = keys[at] == wanted
        out[rest[hit]] += log_p[at[hit]]
        rest = rest[~hit]
        if not len(rest):
            break
        keys, _, left = model[order - 2]
        history = (codes[rest] >> np.uint64(BITS)) & np.uint64((1 << BITS * (order - 1)) - 1)
        at = np.minimum(np.searchsorted(keys, history), len(keys) - 1)
        out[rest] += np.where(keys[at] == history, left[at], 0.0)
    return out


def word_measures(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Words, code points in words, and words in repeated windows of three, for each text."""
    starts, ends, first = ta.words(data, offsets, ta.NON_BLANK_BYTES)
    code_points = ta.per_text(ta.NON_BLANK_BYTES[data] & ((data & 0xC0) != 0x80), offsets)
    n_words = np.diff(first)
    repeated = np.zeros(len(starts) + 1, dtype=np.int64)
    if len(starts):
        hashes = ta.word_hashes(data, starts, ends)
        owner = np.repeat(np.arange(len(n_words)), n_words)
        head = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, int)
        window = ta.mix(ta.mix(ta.mix(hashes[head] + owner[head].astype(np.uint64))
                               + hashes[head + 1]) + hashes[head + 2])
        by_hash = np.argsort(window)
        same = np.flatnonzero(window[by_hash][1:] == window[by_hash][:-1])
        found = head[np.unique(np.concatenate([by_hash[same], by_hash[same + 1]]))]
        covered = np.zeros(len(starts), dtype=bool)
        for step in range(3):
            covered[found + step] = True
        np.cumsum(covered, out=repeated[1:])
    return [n_words, code_points, repeated[first[1:]] - repeated[first[:-1]]]


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _score_batches(models):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = batch.column("text"), batch.column("lang").to_pylist()
            measures = [[], [], [], []]
            log_p = np.zeros(len(texts))
            n_spelled = np.zeros(len(texts), dtype=np.int64)
            empty = np.ones(len(texts), dtype=bool)
            for start, data, offsets in ta.slices(texts):
                for out, values in zip(measures, word_measures(data, offsets)):
                    out.append(values)
                measures[3].append(ta.per_text(_SYMBOL_BYTES[data], offsets))
                n = np.diff(offsets)
                empty[start:start + len(n)] = n == 0
                # signs stuck to a word must not count as letters of it or as words
                n_spelled[start:start + len(n)] = np.diff(ta.words(data, offsets, ta.WORD_BYTES)[2])
                codes = ngram_codes(data, offsets)[0]
                here = np.array([hash(x) for x in langs[start:start + len(n)]])
                of_text = np.zeros(len(codes), dtype=np.float32)
                for lang in set(langs[start:start + len(n)]):
                    if lang in models.value:
                        own = np.repeat(here == hash(lang), n)
                        of_text[own] = log_probabilities(models.value[lang], codes[own])
                total = np.concatenate([[0.0], np.cumsum(of_text, dtype=np.float64)])
                log_p[start:start + len(n)] = total[offsets[1:]] - total[offsets[:-1]]
            flat = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in measures]
            lines = [repeated_lines(x) for x in texts.to_pylist()]
            surprise = pa.array(-log_p / np.maximum(n_spelled, 1), mask=empty)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), batch.column("text_key"),
                 pa.array(flat[0], pa.int64()), pa.array(flat[1], pa.int64()),
                 pa.array(flat[3], pa.int64()), pa.array(lines, pa.int64()),
                 pa.array(flat[2], pa.int64()), surprise],
                names=["doc_id", "lang", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", "surprise"])
    return run


def collect_models(counts: DataFrame) -> dict:
    """The model of each language; ``counts`` grows with its spelling, not with its texts."""
    table = counts.toArrow()
    langs, ngrams = table["lang"].combine_chunks(), table["ngram"].to_numpy()
    n, codes = table["n"].to_numpy(), langs.dictionary_encode(null_encoding="encode")
    codes = codes.combine_chunks() if isinstance(codes, pa.ChunkedArray) else codes
    index = codes.indices.to_numpy()
    models = {}
    for i, lang in enumerate(codes.dictionary.to_pylist()):
        own = np.flatnonzero(index == i)
        own = own[np.argsort(ngrams[own])]
        models[lang] = fit(ngrams[own], n[own])
    return models


def judge_quality(docs: DataFrame, band_spreads: float = BAND_SPREADS) -> DataFrame:
    """One row per document with its word measures, its perplexity and the verdict.

    ``docs`` has doc_id, text and lang; other columns are left out.  Columns: doc_id, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, perplexity.

    - A null or empty text has no words, a null perplexity, and fails the base checks.
    - The perplexity is that of a word: a run of letters and digits, with the signs around it.
    - A null ``lang`` is a language of its own.  Repeated rows each get a row.
    - Only texts that pass the base checks set the bands, and copies of a text count once, so a
      text that is repeated often can't make itself normal.  A language without any such text
      has no band, and there the base checks alone decide.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    models = spark.sparkContext.broadcast(collect_models(count_ngrams(docs)))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    scored = (docs.select("doc_id", "lang", "text", F.xxhash64("text").alias("text_key"))
              .mapInArrow(_score_batches(models),
                          f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, "
                          "text_key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                          "n_repeat_words long, surprise double")
              .withColumn("base_failed", failed)
              .checkpoint())
    q = F.percentile_approx("surprise", [0.25, 0.5, 0.75], 1000)
    half = F.greatest(F.lit(LEAST_HALF_WIDTH), band_spreads * (F.col("q")[2] - F.col("q")[0]))
    bands = (scored.where(~F.col("base_failed")).groupBy("lang", "text_key")
             .agg(F.min("surprise").alias("surprise")).groupBy("lang").agg(q.alias("q"))
             .select(F.col("lang").alias("band_lang"), (F.col("q")[1] - half).alias("low"),
                     (F.col("q")[1] + half).alias("high")))
    inside = F.coalesce(F.col("surprise").between(F.col("low"), F.col("high")), F.lit(True))
    return (scored.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", (~F.col("base_failed") & inside).alias("kept"),
                    F.exp("surprise").alias("perplexity"), "lang"))

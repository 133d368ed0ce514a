"""Language identification by cross-parsing: whose text explains this text in fewest phrases.

For each language a suffix automaton is built from a bounded sample of labelled text.  A text
is parsed against it greedily into the longest phrases that occur in the sample.  The fewer
phrases a language needs per symbol, the better it explains the text.

Greedy parsing restarts at the root where no longer match exists, so it is itself a finite
automaton.  Its transition table lets many pieces of text be parsed in step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burrow.llm import text_arrays as ta

#: The fitted sample: about so many labelled documents per language, an excerpt of each, and
#: at most so many bytes of them in the automaton.
SAMPLE_DOCS = 200
EXCERPT_CHARS = 2000
SAMPLE_BYTES = 40_000
#: Texts are parsed in pieces of this many symbols, each starting a new phrase.
PIECE = 256
UNKNOWN = "und"

_LETTER = r"\p{L}"


def _symbols(data: np.ndarray) -> np.ndarray:
    """Bytes as 64 symbols: letters, one blank for all other ASCII, and non-ASCII bytes."""
    table = np.zeros(256, dtype=np.uint8)
    for i in range(26):
        table[ord("a") + i] = table[ord("A") + i] = 1 + i
    table[128:] = 27 + np.arange(128) % 37
    return table[data]


def suffix_automaton(symbols: np.ndarray) -> np.ndarray:
    """Transitions (state, symbol) of the suffix automaton of a text; -1 where there is none."""
    go = np.full((2 * len(symbols) + 2, 64), -1, dtype=np.int32)
    link, length, last, size = [-1], [0], 0, 1
    for c in symbols.tolist():
        new, size = size, size + 1
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and go[p, c] == -1:
            go[p, c] = new
            p = link[p]
        if p != -1:
            q = int(go[p, c])
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy, size = size, size + 1
                length.append(length[p] + 1)
                link.append(link[q])
                go[copy] = go[q]
                while p != -1 and go[p, c] == q:
                    go[p, c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return go[:size]


def parser_table(go: np.ndarray) -> np.ndarray:
    """Transitions of the greedy parser: next state times two, plus one if a phrase ended.

    A symbol that never occurs in the sample is a phrase of its own.
    """
    root = np.maximum(go[0], 0)
    return np.where(go >= 0, go * 2, root * 2 + 1).astype(np.int32)


def count_phrases(table: np.ndarray, pieces: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Phrases in each piece.  ``pieces`` has one column per piece, longest pieces first."""
    flat = table.ravel()
    state = np.zeros(pieces.shape[1], dtype=np.int32)
    phrases = np.ones(pieces.shape[1], dtype=np.int32)
    live = np.searchsorted(-lengths, -np.arange(len(pieces)), side="left")
    for step, n in enumerate(live.tolist()):
        if not n:
            break
        found = flat[(state[:n] << 6) + pieces[step, :n]]
        phrases[:n] += found & 1
        state[:n] = found >> 1
    return phrases


def phrases_per_symbol(tables: list[np.ndarray], data: np.ndarray, offsets: np.ndarray
                       ) -> np.ndarray:
    """For each text of a slice and each language: phrases divided by symbols."""
    symbols, sizes = _symbols(data), np.diff(offsets)
    n_pieces = -(-sizes // PIECE)
    owner = np.repeat(np.arange(len(sizes)), n_pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
    start = offsets[owner] + number * PIECE
    length = np.minimum(offsets[owner + 1] - start, PIECE)
    order = np.argsort(-length, kind="stable")
    at = start[order] + np.arange(PIECE)[:, None]
    pieces = symbols[np.minimum(at, max(len(symbols) - 1, 0))] if len(owner) else at
    out = np.zeros((len(sizes), len(tables)))
    for k, table in enumerate(tables):
        n = count_phrases(table, pieces, length[order])
        out[:, k] = np.bincount(owner[order], weights=n, minlength=len(sizes))
    return out / np.maximum(sizes, 1)[:, None]


def labelled_sample(labelled: DataFrame) -> dict[str, list[str]]:
    """Excerpts of about ``SAMPLE_DOCS`` different texts of each language, drawn by a hash.

    Texts are counted once however often they repeat, so no language is missed.

    An excerpt starts at a place that the hash picks, so long texts are not judged by their
    openings.
    """
    draw = F.xxhash64("text")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    sizes = usable.select("lang", draw.alias("draw")).distinct().groupBy("lang").agg(F.count("*").alias("texts"))
    share = F.pmod(draw, F.lit(1 << 20)) * F.col("texts") < F.lit(SAMPLE_DOCS << 20)
    room = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
    begin = (F.pmod(F.shiftright(draw, 20), room) + 1).cast("int")
    rows = (usable.join(F.broadcast(sizes), "lang").where(share)  # a row per language
            .select("lang", F.substring("text", begin, F.lit(EXCERPT_CHARS)).alias("part"),
                    draw.alias("draw"))
            .distinct().toArrow().sort_by([("lang", "ascending"), ("draw", "ascending")]))
    sample: dict[str, list[str]] = {}
    for lang, part in zip(rows["lang"].to_pylist(), rows["part"].to_pylist()):
        sample.setdefault(lang, []).append(part)
    return sample


def fit(sample: dict[str, list[str]]) -> tuple[list[str], list[np.ndarray]]:
    """Languages in name order, and the parser table of each, from equally long samples."""
    joined = {k: " ".join(v).encode() for k, v in sample.items()}
    size = min([SAMPLE_BYTES, *(max(len(v), 10_000) for v in joined.values())])
    langs = sorted(joined)
    return langs, [parser_table(suffix_automaton(_symbols(np.frombuffer(joined[k][:size], np.uint8))))
                   for k in langs]


def _predict_batches(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, tables = model.value
        for batch in batches:
            texts = batch.column("text")
            parts = [phrases_per_symbol(tables, d, o) for _, d, o in ta.slices(texts)] if langs else []
            has_letter = pc.fill_null(pc.match_substring_regex(texts, _LETTER), False)
            if parts:
                cost = np.concatenate(parts)
                best = np.argmin(cost, axis=1)
                least = cost[np.arange(len(cost)), best]
                # against the mean of the others: 0 for no lead, towards 1 for a clear one
                rest = (cost.sum(axis=1) - least) / max(len(langs) - 1, 1)
                lead = np.where(rest > 0, 1 - least / np.where(rest > 0, rest, 1), 0.0)
                score = lead if len(langs) > 1 else np.ones(len(cost))
                names = pa.array(langs, pa.string()).take(pa.array(best))
            else:
                score, names = np.zeros(len(texts)), pa.nulls(len(texts), pa.string())
            known = pc.and_(has_letter, pc.is_valid(names))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.if_else(known, names, UNKNOWN),
                 pc.if_else(known, pa.array(np.clip(score, 0.0, 1.0)), 0.0)],
                names=["doc_id", "lang_pred", "score"])
    return run


def identify_language(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every text of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    ``labelled`` (text, lang) is what the languages are learned from.  The score is the lead
    over the other languages, from 0 to 1.  Ties go to the first language in name order.  A
    null text, one without a letter, and any text if nothing is labelled give ``und`` and 0.
    Repeated rows each get a row.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(fit(labelled_sample(labelled.select("text", "lang"))))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _predict_batches(model), f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds == 0

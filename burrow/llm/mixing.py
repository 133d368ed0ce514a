"""Mix sources, languages and topics to target weights by iterative proportional fitting.

The tokens of each combination of source, language and topic are counted.  Raking then finds a
sampling probability for each combination such that the expected tokens meet the target share of
every source, every language and every topic.  Each document is drawn with its probability.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARGINS = ("source", "lang", "topic")
#: Default targets are the actual shares to this power: below 1 it evens them out.
EVENNESS = 0.7
#: Share of all tokens that the sample keeps at most.
KEEP = 0.8
#: How far a share may end from its target; the sample is as large as this allows.
TOLERANCE = 0.005
ROUNDS = 200
#: Combinations that are raked on the driver at most; more is an error.
MAX_CELLS = 1_000_000


def text_form(text: Column) -> Column:
    """A stand-in for a topic where none is known: table, symbols, list or prose."""
    size = F.greatest(F.length(text), F.lit(1))
    share = lambda sign: 1 - F.length(F.replace(text, F.lit(sign), F.lit(""))) / size
    return (F.when(text.isNull(), None).when(share("|") > 0.02, "table")
            .when(share("*") + share("#") + share("%") > 0.05, "symbols")
            .when(share("\n") > 0.02, "list").otherwise("prose"))


def rake(tokens: np.ndarray, codes: list[np.ndarray], shares: list[np.ndarray], keep: float
         ) -> np.ndarray:
    """A probability for each cell, so that expected tokens meet the shares of each margin.

    ``codes`` holds each cell's category in each margin.  Where a category has too few tokens
    for its share, all of them are taken.
    """
    p = np.full(len(tokens), min(keep, 1.0))
    wanted = keep * tokens.sum()
    for _ in range(ROUNDS):
        before = p.copy()
        for code, share in zip(codes, shares):
            now = np.bincount(code, p * tokens, len(share))
            p = np.minimum(1.0, p * np.where(now > 0, wanted * share / np.where(now > 0, now, 1), 1)[code])
        if np.abs(p - before).max(initial=0) < 1e-9:
            break
    return p


def largest_mix(tokens: np.ndarray, codes: list[np.ndarray], shares: list[np.ndarray], keep: float
                ) -> np.ndarray:
    """:func:`rake` at the greatest kept share, up to ``keep``, that still meets the targets.

    A rare category can't supply its share of a large sample.  Targets that no sample meets, such
    as margins that contradict each other, are met as closely as a very small one would.
    """
    def attempt(kept: float) -> tuple[np.ndarray, float]:
        p = rake(tokens, codes, shares, kept)
        total = max((p * tokens).sum(), 1e-300)
        return p, max(np.abs(np.bincount(c, p * tokens, len(s)) / total - s).max() for c, s in zip(codes, shares))

    low, high = keep / (1 << 20), keep
    best, least = attempt(low)
    p, off = attempt(high)
    if off <= least + TOLERANCE:
        return p
    while high / low > 1.01:
        middle = (low * high) ** 0.5
        p, off = attempt(middle)
        if off <= least + TOLERANCE:
            low, best = middle, p
        else:
            high = middle
    return best


def mixing_probabilities(cells: pa.Table, targets: Mapping[str, Mapping], keep: float) -> np.ndarray:
    tokens = cells["tokens"].to_numpy().astype(float)
    codes, shares = [], []
    for margin in MARGINS:
        column = cells[margin].combine_chunks().dictionary_encode(null_encoding="encode")
        code = column.indices.to_numpy()
        if margin in targets:
            share = np.array([float(targets[margin].get(x, 0)) for x in column.dictionary.to_pylist()])
        else:
            share = np.bincount(code, tokens) ** EVENNESS
        codes.append(code)
        shares.append(share / max(share.sum(), 1e-300))
    return largest_mix(tokens, codes, shares, keep) if tokens.sum() else np.full(len(tokens), min(keep, 1.0))


def mix_sources(docs: DataFrame, topic: Column | None = None,
                targets: Mapping[str, Mapping] | None = None, keep: float = KEEP,
                seed: int = 1) -> DataFrame:
    """Sample ``docs`` to the target weights: its columns, then topic, tokens and probability.

    ``docs`` has doc_id, text, source and lang; ``topic`` defaults to the text's form.
    ``targets`` gives weights for the values of "source", "lang" or "topic"; a value without a
    weight is left out, and a margin without weights gets its actual shares, evened out.
    ``keep`` is the share of all tokens to keep at most; less is kept where the targets need it.
    Tokens are blanks plus one.

    A null source, language or topic is a value of its own.  Null texts have no tokens and
    follow their combination.  A document's draw depends on its id and ``seed`` alone, so
    repeated rows stay or go together.  An input column named topic, tokens or probability is
    replaced.
    """
    text = F.col("text")
    blanks = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    marked = docs.withColumn("topic", text_form(text) if topic is None else topic).withColumn(
        "tokens", F.coalesce(blanks + 1, F.lit(0)).cast("long"))
    cells = (marked.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))
             .limit(MAX_CELLS + 1).toArrow().combine_chunks())
    if cells.num_rows > MAX_CELLS:
        raise ValueError(f"more than {MAX_CELLS} combinations of source, language and topic")
    p = pa.array(mixing_probabilities(cells, targets or {}, keep), pa.float64())
    names = [f"cell_{m}" for m in MARGINS]
    rates = docs.sparkSession.createDataFrame(pa.table(
        [*(cells[m].cast(pa.string()) for m in MARGINS), p], names=[*names, "probability"]),
        ", ".join(f"{n} string" for n in names) + ", probability double")
    marked = marked.drop("probability")
    same = [marked[m].cast("string").eqNullSafe(rates[n]) for m, n in zip(MARGINS, names)]
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    # by table, since ``docs`` may have columns of the same names
    return (marked.join(F.broadcast(rates), same).where(draw < rates["probability"])
            .drop(*(rates[n] for n in names)))

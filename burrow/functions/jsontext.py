"""Elements of a JSON array as the exact text they were written in.

Parsing and writing a value again changes it: keys move, ``1.50`` becomes ``1.5``, long numbers
lose digits.  Text that is set aside or archived must stay as the source wrote it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_BODY = -1


def element_texts(body: Column, positions: Column | None = None) -> Column:
    """The texts of the elements at ``positions``, in that order; of all elements without it.

    Position ``WHOLE_BODY`` gives the body itself.  A body that isn't one complete JSON array
    has no elements: null without positions, and null at each position that names one.
    """
    # defined here so that they are shipped by value to the Python workers
    def split(text: str) -> list[str] | None:
        import json
        import re

        def refuse(name):
            raise ValueError(name)

        decoder = json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=refuse)
        blank = re.compile(r"[ \t\n\r]*")
        skip = lambda at: blank.match(text, at).end()
        at, found = skip(0), []
        if text[at:at + 1] != "[":
            return None
        at = skip(at + 1)
        try:
            while text[at:at + 1] != "]" or found:
                _, end = decoder.raw_decode(text, at)
                found.append(text[at:end])
                at = skip(end)
                if text[at:at + 1] != ",":
                    break
                at = skip(at + 1)
        except (ValueError, RecursionError):
            return None
        return found if text[at:at + 1] == "]" and skip(at + 1) == len(text) else None

    def all_texts(bodies: pd.Series) -> pd.Series:
        return bodies.map(split, na_action="ignore")

    def some_texts(bodies: pd.Series, wanted: pd.Series) -> pd.Series:
        def pick(text, places):
            found = split(text) if any(p != WHOLE_BODY for p in places) else None
            return [text if p == WHOLE_BODY else found[p] if found else None for p in places]
        return pd.Series([pick(t, p) for t, p in zip(bodies, wanted)], dtype=object)

    if positions is None:
        return F.pandas_udf(all_texts, "array<string>")(body)
    return F.pandas_udf(some_texts, "array<string>")(body, positions)

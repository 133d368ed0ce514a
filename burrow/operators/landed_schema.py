"""Which fields landed records have, nested ones included, and how they change between landing days."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burrow.sources.landed import spread

_FIELDS = "array<struct<field string, types array<string>, records bigint>>"


def body_fields(body: Column) -> Column:
    """The fields of the objects in a JSON array: path, JSON types, and the objects that have it.

    A path joins the keys with ``/``; the elements of an array are ``[]``.  The null path stands
    for the objects themselves.  Null values count as absent, and a repeated key has its last
    value.  A text that isn't a complete JSON array has no fields.
    """
    # defined here so that they are shipped by value to the Python workers
    def fields(text: str) -> list[dict]:
        import json
        from collections import defaultdict

        kinds = {dict: "object", list: "array", str: "string", bool: "boolean", float: "number"}

        def refuse(name):
            raise ValueError(name)

        number = lambda digits: 0.0  # only the type counts, and digits may be too many for a number
        try:
            elements = json.loads(text, parse_int=number, parse_float=number, parse_constant=refuse)
        except (ValueError, RecursionError):
            return []
        types, records = defaultdict(set), defaultdict(int)
        for element in elements if isinstance(elements, list) else []:
            if not isinstance(element, dict):
                continue
            seen, waiting = set(), [(None, element)]
            while waiting:
                path, value = waiting.pop()
                if value is None:
                    continue
                seen.add(path)
                types[path].add(kinds[type(value)])
                inside = value.items() if isinstance(value, dict) else (
                    (("[]", v) for v in value) if isinstance(value, list) else ())
                waiting += [(k if path is None else f"{path}/{k}", v) for k, v in inside]
            for path in seen:
                records[path] += 1
        # half a surrogate pair, which JSON can escape, has no UTF-8 form
        clean = lambda path: path and path.encode(errors="replace").decode()
        return [{"field": clean(p), "types": sorted(types[p]), "records": n} for p, n in records.items()]

    def of_bodies(bodies: pd.Series) -> pd.Series:
        return pd.Series([[] if text is None else fields(text) for text in bodies], dtype=object)

    return F.pandas_udf(of_bodies, _FIELDS)(body)


def fields_by_day(landed: DataFrame) -> DataFrame:
    """Per landing day and field: its JSON types, sorted, and the number of records that have it."""
    found = spread(landed.select("file_path", "landed_at", "body")).select(
        F.to_date("landed_at").alias("landed_on"), F.inline(body_fields(F.col("body"))))
    return found.groupBy("landed_on", "field").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("types"),
        F.sum("records").alias("records"))


def schema_changes(daily: DataFrame) -> DataFrame:
    """Fields of :func:`fields_by_day` whose types differ from those of the landing day before.

    Days without records are passed over, and the first day has nothing to be compared with.
    """
    days = daily.where("field is null").agg(F.array_sort(F.collect_set("landed_on")).alias("days"))
    # one row per day with records
    steps = days.select(F.explode(F.arrays_zip(
        F.expr("slice(days, 1, greatest(size(days) - 1, 0))").alias("earlier"),
        F.expr("slice(days, 2, greatest(size(days) - 1, 0))").alias("later"))).alias("step")).select("step.*")
    fields = daily.where("field is not null")
    none = F.array().cast("array<string>")
    now = fields.join(steps, F.col("landed_on") == F.col("later")).select(
        "later", "field", none.alias("old_types"), F.col("types").alias("new_types"), "records")
    before = fields.join(steps, F.col("landed_on") == F.col("earlier")).select(
        "later", "field", F.col("types").alias("old_types"), none.alias("new_types"), F.lit(0).alias("records"))
    # an empty array is the smallest, so the greatest one is the one that was found
    both = now.unionByName(before).groupBy("later", "field").agg(
        F.max("old_types").alias("old_types"), F.max("new_types").alias("new_types"), F.sum("records").alias("records"))
    change = (F.when(F.size("old_types") == 0, "appeared").when(F.size("new_types") == 0, "vanished")
              .otherwise("retyped"))
    return both.where("old_types <> new_types").select(
        F.col("later").alias("landed_on"), "field", change.alias("change"), "old_types", "new_types", "records")

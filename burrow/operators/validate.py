"""Validation and cleaning of landed records into the thirteen typed silver fields.

All rules are native column expressions over the VARIANT element, evaluated in one narrow
projection per element:

* ``socrata_id`` must be present and a JSON string ('' passes).  The colon names ``:id``,
  ``:created_at``, ``:updated_at`` win over the plain names when both are present.
* ``created_at`` and ``updated_at`` must be present; JSON null passes, anything else must be
  a valid time.  ``inspection_date`` and ``approved_date`` may be absent or null.
* Text fields must be absent, null or strings; the zip-code number 0 is a placeholder.
* Coordinates never reject a record: unreadable values become null.
* A valid time is ISO date or date-time text (optional ``Z``/offset, real calendar date) or
  a JSON number of epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burrow.functions import jsonv
from burrow.functions.numbers import drop_near_zero, parse_decimal_text
from burrow.functions.text import clean_zip_text, strip_ws
from burrow.functions.times import from_epoch_seconds, parse_iso_text
from burrow.sources.landed import scan_elements

TEXT_FIELDS = ["inspection_type", "borough", "zip_code", "result", "nta", "community_board"]
DATE_FIELDS = ["inspection_date", "approved_date"]
COORD_FIELDS = ["latitude", "longitude"]
SYSTEM_FIELDS = {"socrata_id": ":id", "created_at": ":created_at", "updated_at": ":updated_at"}
CLEAN_COLUMNS = [
    "socrata_id", "inspection_type", "borough", "zip_code", "inspection_date", "result",
    "approved_date", "latitude", "longitude", "nta", "community_board", "created_at", "updated_at",
]


def _raw_fields(found: Column) -> dict[str, Column]:
    """Each silver field's raw variant; SQL NULL when absent, variant null when JSON null."""
    out = {name: F.coalesce(found[alias], found[name]) for name, alias in SYSTEM_FIELDS.items()}
    for name in TEXT_FIELDS + DATE_FIELDS + COORD_FIELDS:
        out[name] = found[name]
    return out


TIME_FIELDS = DATE_FIELDS + ["created_at", "updated_at"]
ALL_FIELDS = list(SYSTEM_FIELDS) + TEXT_FIELDS + DATE_FIELDS + COORD_FIELDS


def _v(n: str) -> Column:
    return F.col(f"__v_{n}")


def _k(n: str) -> Column:
    return F.col(f"__k_{n}")


def parse_time(v: Column, k: Column | None = None) -> Column:
    """A variant time value: ISO text or epoch-seconds number; null otherwise."""
    k = jsonv.kind(v) if k is None else k
    return (F.when(k == "string", parse_iso_text(F.try_variant_get(v, "$", "string")))
            .when(k == "number", from_epoch_seconds(F.try_variant_get(v, "$", "decimal(38,9)"))))


def _zip_zero(v: Column, k: Column) -> Column:
    return (k == "number") & jsonv.is_integral_kind(v) & (F.try_variant_get(v, "$", "long") == 0)


def read_coordinate(v: Column, k: Column) -> Column:
    """A JSON number, ``true`` as 1.0, or decimal text; null when unreadable."""
    return (F.when(k == "number", F.try_variant_get(v, "$", "double"))
            .when(k == "boolean", F.try_variant_get(v, "$", "boolean").cast("double"))
            .when(k == "string", parse_decimal_text(F.try_variant_get(v, "$", "string"))))


def annotate(elements: DataFrame) -> DataFrame:
    """Add ``error_fields`` (sorted; empty when accepted), ``accepted`` and per-field helpers.

    Evaluated in stages -- field extraction, JSON types and kinds, time parsing, verdict -- so each
    variant lookup and each parse runs once per element.
    """
    staged = elements.withColumn("__found", jsonv.fields(F.col("element"), [*SYSTEM_FIELDS.values(), *ALL_FIELDS]))
    staged = staged.withColumns({f"__v_{n}": c for n, c in _raw_fields(F.col("__found")).items()}).drop("__found")
    staged = staged.withColumns({f"__s_{n}": F.schema_of_variant(_v(n)) for n in ALL_FIELDS})
    staged = staged.withColumns({f"__k_{n}": jsonv.kind_of(_v(n), F.col(f"__s_{n}")) for n in ALL_FIELDS})
    staged = staged.withColumns({f"__t_{n}": parse_time(_v(n), _k(n)) for n in TIME_FIELDS}
                                | {f"__x_{n}": read_coordinate(_v(n), _k(n)) for n in COORD_FIELDS})
    checks = [("socrata_id", _k("socrata_id").isNull() | (_k("socrata_id") != "string"))]
    for n in ("created_at", "updated_at"):
        checks.append((n, _k(n).isNull() | ((_k(n) != "null") & F.col(f"__t_{n}").isNull())))
    for n in DATE_FIELDS:
        checks.append((n, _k(n).isNotNull() & (_k(n) != "null") & F.col(f"__t_{n}").isNull()))
    for n in TEXT_FIELDS:
        bad = _k(n).isNotNull() & (_k(n) != "null") & (_k(n) != "string")
        if n == "zip_code":
            bad = bad & ~_zip_zero(_v(n), _k(n))
        checks.append((n, bad))
    # joined as text, because Spark compiles no code for the functions that filter or sort an array
    failing = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in sorted(checks, key=lambda c: c[0])])
    staged = staged.withColumn("__failing", failing)
    errors = (F.when(F.col("element_type") != "object", F.array(F.lit("element")))
              .when(F.col("__failing") == "", F.array().cast("array<string>"))
              .otherwise(F.split("__failing", ",")))
    # The verdict is produced by a generator: a later filter on it cannot be pushed below
    # the generator, so it never re-evaluates the staged field lookups inline.
    verdict = F.inline(F.array(F.struct(errors.alias("error_fields"))))
    return staged.select("*", verdict).withColumn("accepted", F.size("error_fields") == 0)


def validate_records(landed: DataFrame) -> DataFrame:
    """Per landed element: accepted, and the sorted failing field names."""
    return (annotate(scan_elements(landed, keep_malformed=False))
            .select("file_path", "pos", "accepted", "error_fields"))


#: What a field's name among the failing ones means; other names are text fields.
REASONS = {
    "file": "not a complete JSON array",
    "element": "not a JSON object",
    "socrata_id": "missing or not text",
    "created_at": "missing or not a valid time",
    "updated_at": "missing or not a valid time",
    "inspection_date": "not a valid time",
    "approved_date": "not a valid time",
}


def reject_reason(error_fields: Column) -> Column:
    """A readable message for the failing fields of one record."""
    known = F.create_map(*[F.lit(x) for pair in REASONS.items() for x in pair])
    return F.array_join(F.transform(error_fields, lambda f: F.concat(
        f, F.lit(": "), F.coalesce(F.try_element_at(known, f), F.lit("not text")))), "; ")


def clean_expressions() -> dict[str, Column]:
    """The thirteen cleaned fields as expressions over :func:`annotate`'s helper columns."""
    text = lambda n: strip_ws(F.when(_k(n) == "string", F.try_variant_get(_v(n), "$", "string")))
    cols = {n: text(n) for n in ["socrata_id", "inspection_type", "borough", "result", "nta", "community_board"]}
    cols["zip_code"] = F.when(~_zip_zero(_v("zip_code"), _k("zip_code")),
                              clean_zip_text(F.when(_k("zip_code") == "string",
                                                    F.try_variant_get(_v("zip_code"), "$", "string"))))
    for n in TIME_FIELDS:
        cols[n] = F.col(f"__t_{n}")
    for n in COORD_FIELDS:
        cols[n] = drop_near_zero(F.col(f"__x_{n}"))
    return cols


#: Without these a record can't be placed among the versions of its inspection.
ESSENTIAL = ["file", "element", "socrata_id", "created_at", "updated_at"]


def repairable(error_fields: Column) -> Column:
    """Whether a rejected record is usable once its failing fields are cleared."""
    return (F.size(error_fields) > 0) & ~F.arrays_overlap(error_fields, F.array(*map(F.lit, ESSENTIAL)))


def repaired_expressions() -> dict[str, Column]:
    """:func:`clean_expressions` for rejected records too: a failing field is null.

    Only a zip code that came as a whole number is saved: it becomes five digits.
    """
    cols = clean_expressions()
    v = _v("zip_code")
    number = F.when(jsonv.is_integral_kind(v), F.try_variant_get(v, "$", "long"))
    cols["zip_code"] = F.when(number.between(1, 99999), F.lpad(number.cast("string"), 5, "0")).otherwise(cols["zip_code"])
    return cols


def clean(accepted: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The thirteen typed, cleaned fields of annotated, accepted elements (plus file_path,
    pos and ``keep``)."""
    cols = clean_expressions()
    return accepted.select(*keep, "file_path", "pos", *[cols[n].alias(n) for n in CLEAN_COLUMNS])


def clean_records(landed: DataFrame) -> DataFrame:
    """Accepted landed records as cleaned silver fields, keyed by ``(file_path, pos)``."""
    return clean(annotate(scan_elements(landed, keep_malformed=False)).where("accepted"))

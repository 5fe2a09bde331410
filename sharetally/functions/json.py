"""Access to JSON text through Spark's Variant type.

A body is parsed once with ``try_parse_json`` into a Variant; every field
is then read from the binary form by path.  ``try_parse_json`` accepts text
after the first value, so :func:`with_parsed` parses the body inside a marked
array to check that it holds exactly one JSON value with only white space
around it.
A repeated key keeps its last value, which needs the session setting
``spark.sql.variant.allowDuplicateKeys`` (see :mod:`sharetally.session`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _mark(text: Column) -> Column:
    """A string that ``text`` can't contain by chance: its own hash."""
    return F.hex(F.xxhash64(text))


def _wrapped(text: Column) -> Column:
    """``text`` parsed as the array ``[text, "<mark>"]``."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), _mark(text), F.lit('"]')))


def _only_value(wrapped: Column, text: Column) -> Column:
    """The first of exactly the two elements ``value, "<mark>"``, else NULL.
    The parse stops at the array's closing bracket, so there are two only if
    ``text`` is one value with nothing after it."""
    whole = (F.try_variant_get(wrapped, "$[1]", "string") == _mark(text)) & F.variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(wrapped, "$[0]", "variant"))


def computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` plus column ``name`` holding ``expr``, evaluated once per row.

    The value comes out of a one-element generator.  A later filter on it
    stays above the generator, so the optimizer neither pushes it down to
    the scan nor copies ``expr`` (and the JSON parse it reads) into it.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def with_parsed(df: DataFrame, text: str, out: str = "v") -> DataFrame:
    """``df`` plus column ``out``: the Variant of column ``text`` where it is
    exactly one JSON value (white space around it allowed), else SQL NULL.
    The literal ``null`` gives a Variant null, which is not SQL NULL.

    The parse is in a generator of its own, so it runs once per row however
    often its result is read."""
    wrapped = computed_once(df, "_wrapped", _wrapped(F.col(text)))
    return computed_once(wrapped, out, _only_value(F.col("_wrapped"), F.col(text))).drop("_wrapped")


def field(v: Column, path: str) -> Column:
    """Variant at ``path`` (for example ``$.entries[0].uri``); SQL NULL when
    the path is absent, a Variant null when the key holds ``null``."""
    return F.variant_get(v, path, "variant")


def has(v: Column, path: str) -> Column:
    """True when the key at ``path`` is present, even holding ``null``."""
    return field(v, path).isNotNull()


def json_type(x: Column) -> Column:
    """JSON type name of a Variant scalar as Spark reports it: ``BIGINT`` for
    integers in the long range, ``STRING``, ``VOID`` for null, ``DECIMAL(..)``
    or ``DOUBLE`` for other numbers, ``BOOLEAN``, or ``OBJECT<..>`` and
    ``ARRAY<..>`` for containers."""
    return F.schema_of_variant(x)


def is_string(x: Column) -> Column:
    return F.coalesce(json_type(x) == "STRING", F.lit(False))


def is_object(x: Column) -> Column:
    return F.try_variant_get(x, "$", "map<string,variant>").isNotNull()


def is_array(x: Column) -> Column:
    return F.try_variant_get(x, "$", "array<variant>").isNotNull()


def as_array(x: Column) -> Column:
    """Elements of a JSON array as ``array<variant>``; NULL when not an array."""
    return F.try_variant_get(x, "$", "array<variant>")


def as_text(x: Column) -> Column:
    """A JSON string as text; NULL for anything else."""
    return F.when(is_string(x), F.variant_get(x, "$", "string"))


def as_text_or_json(x: Column) -> Column:
    """A JSON string as its text, any other non-null value as its JSON text;
    NULL when absent or null."""
    return F.when(x.isNull() | F.is_variant_null(x), F.lit(None).cast("string")) \
        .when(is_string(x), F.variant_get(x, "$", "string")) \
        .otherwise(F.to_json(x))


def json_integer(x: Column) -> Column:
    """A JSON integer in the long range as a long; NULL for null, absent,
    text, fractions or anything else."""
    return F.when(json_type(x) == "BIGINT", F.variant_get(x, "$", "bigint"))


def integer_or_integer_text(x: Column) -> Column:
    """A JSON integer, or text of an optional sign and ASCII digits, as a
    long; NULL otherwise."""
    text = F.variant_get(x, "$", "string")
    return F.when(json_type(x) == "BIGINT", F.variant_get(x, "$", "bigint")) \
        .when(is_string(x) & text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def object_size(x: Column) -> Column:
    """Number of distinct keys of a JSON object; NULL for non-objects."""
    return F.size(F.try_variant_get(x, "$", "map<string,variant>"))

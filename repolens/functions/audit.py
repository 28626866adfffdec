"""Column expressions for audit records: id lists and loosely written counts.

Everything is a built-in expression (``from_json``, ``regexp_extract_all``,
``split``, higher-order ``transform``/``filter``); no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space at either end.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A count cell: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?\d+(\.\d*)?([eE][+-]?\d+)?$"
# A plain integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?\d+$"
# A bracketed list made only of quoted strings and None, as Python prints it.
# Possessive quantifiers keep Java's regex engine from recursing for each item.
_ITEM = r"""(?:'[^']*+'|"[^"]*+"|None)"""
_QUOTED_LIST = rf"""^\[\s*+(?:{_ITEM}\s*+(?:,\s*+{_ITEM}\s*+)*+,?\s*+)?\]$"""
_QUOTED_ITEM = r"""'[^']*'|"[^"]*\""""
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def utrim(c: Column) -> Column:
    """Trim any Unicode white space from both ends (Spark's trim removes only spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _clean(items: Column) -> Column:
    """Trim each element and drop nulls and blanks."""
    trimmed = F.transform(items, lambda x: utrim(x))
    return F.filter(trimmed, lambda x: x.isNotNull() & (x != F.lit("")))


def _strip_quotes(x: Column) -> Column:
    return F.regexp_replace(x, r"""^['"]+|['"]+$""", "")


def parse_id_list(text: Column) -> Column:
    """Normalise an id list written in any of the supported encodings to array<string>.

    Rules, first match wins: null, blank or 'nan' (any case) give []; a valid
    JSON list gives its non-null elements as text; a bracketed list of quoted
    strings and None gives the strings; anything else is split on commas
    after stripping brackets and spaces from the ends. Elements are trimmed,
    blanks dropped, order and repeats kept. Never null.
    """
    t = utrim(text)
    is_empty = text.isNull() | (t == F.lit("")) | (F.lower(t) == F.lit("nan"))
    as_json = F.when(
        t.startswith("[") & t.endswith("]"),
        F.from_json(t, "array<variant>", _STRICT_JSON),
    )
    json_items = _clean(F.transform(
        F.filter(as_json, lambda v: ~F.is_variant_null(v)),
        lambda v: F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))
        .otherwise(F.to_json(v)),
    ))
    quoted = F.regexp_extract_all(t, F.lit(_QUOTED_ITEM), 0)
    quoted_items = _clean(F.transform(quoted, lambda q: F.substring(q, F.lit(2), F.length(q) - 2)))
    bare = F.regexp_replace(t, r"^[\[\] ]+|[\[\] ]+$", "")
    bare_items = F.transform(_clean(F.split(bare, ",")), _strip_quotes)
    empty = F.array().cast("array<string>")
    return (
        F.when(is_empty, empty)
        .when(as_json.isNotNull(), json_items)
        .when(t.rlike(_QUOTED_LIST), quoted_items)
        .otherwise(F.coalesce(bare_items, empty))
    )


def parse_id_array(items: Column) -> Column:
    """An id list that is already an array: drop nulls, trim, drop blanks, then strip quotes."""
    return F.coalesce(F.transform(_clean(items), _strip_quotes), F.array().cast("array<string>"))


def coerce_count(text: Column) -> Column:
    """A count cell as a long: numeric text truncated toward zero; null, junk and 'inf' give 0."""
    t = utrim(text)
    value = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double").try_cast("long"))
    return F.coalesce(value, F.lit(0).cast("long"))


def count_or_null(text: Column) -> Column:
    """A count cell as a long, or null when it is not numeric text."""
    t = utrim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double").try_cast("long"))


def plain_integer(text: Column) -> Column:
    """True when the trimmed cell is an optionally signed run of digits."""
    return F.coalesce(utrim(text).rlike(INTEGER_PATTERN), F.lit(False))


def vuln_ratio(vulnerable: Column, dependencies: Column) -> Column:
    """vulnerable / dependencies when dependencies > 0, else null; not capped at 1."""
    return F.when(dependencies > 0, vulnerable / dependencies)


SEVERITY_RANK = {"low": 1, "moderate": 2, "high": 3, "critical": 4}


def severity_rank(severity: Column) -> Column:
    """low=1, moderate=2, high=3, critical=4, anything else null."""
    expr = F.lit(None).cast("int")
    for name, rank in SEVERITY_RANK.items():
        expr = F.when(severity == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def severity_name(rank: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, r in SEVERITY_RANK.items():
        expr = F.when(rank == F.lit(r), F.lit(name)).otherwise(expr)
    return expr


def normalise_spec(spec: Column) -> Column:
    """A version spec trimmed, with one leading '^', '~', '=' or 'v' removed."""
    return F.regexp_replace(utrim(spec), r"^[\^~=v]", "")

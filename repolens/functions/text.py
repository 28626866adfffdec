"""Column expressions over source text and paths.

All of these are built-in Spark expressions (Java regex), so they run inside
whole-stage code generation with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size limit for complexity analysis, inclusive.
COMPLEXITY_MAX_BYTES = 1_000_000
# Suffixes (case-sensitive) that line counting reads.
LOC_SUFFIXES = (".js",)
# Suffixes (case-sensitive) that complexity analysis reads.
COMPLEXITY_SUFFIXES = (".js", ".jsx", ".ts", ".tsx")

# One left-to-right pass over comments and string/template literals.
# Possessive quantifiers keep Java's regex engine from recursing per
# character, which would overflow the stack on long literals. A span that
# crosses lines captures its first line break (groups 1 to 4), and the
# replacement keeps that break so code on either side stays on its own line.
_MASK = (
    r"//[^\r\n]*+"
    r"|/\*(?:[^*\r\n]++|\*(?!/))*+(?:(\r\n|\r|\n)(?:[^*]++|\*(?!/))*+)?(?:\*/|\z)"
    r'|"(?:[^"\\\r\n]++|\\[^\r\n])*+(?:\\(\r\n|\r|\n)(?:[^"\\\r\n]++|\\(?:\r\n|[\s\S]))*+)?"'
    r"|'(?:[^'\\\r\n]++|\\[^\r\n])*+(?:\\(\r\n|\r|\n)(?:[^'\\\r\n]++|\\(?:\r\n|[\s\S]))*+)?'"
    r"|`(?:[^`\\\r\n]++|\\(?:[^\r\n]|\z))*+(?:\\?(\r\n|\r|\n)(?:[^`\\]++|\\(?:[\s\S]|\z))*+)?(?:`|\z)"
)
_MASK_REPLACEMENT = " $1$2$3$4"
# A code line: one character other than white space and ( ) , : ; [ ] { },
# then the rest of its line, so each line matches at most once.
_CODE_LINE = r"(?U)[^\s(),:;\[\]{}][^\r\n]*+"


def mask_comments_and_strings(content: Column) -> Column:
    """Text with every comment and string/template literal replaced by a space."""
    return F.regexp_replace(content, _MASK, _MASK_REPLACEMENT)


def code_lines(content: Column) -> Column:
    """Lines holding code: not blank, comment, string-only or punctuation-only."""
    return F.regexp_count(mask_comments_and_strings(content), F.lit(_CODE_LINE)).cast("long")


def physical_lines(content: Column) -> Column:
    """CRLF, CR and LF line ends, plus one for a final unterminated line."""
    def bytes_of(end: str) -> Column:
        return F.octet_length(content) - F.octet_length(F.replace(content, F.lit(end), F.lit("")))

    # A CRLF counts as a CR and as an LF.
    ends = (bytes_of("\r") + bytes_of("\n") - bytes_of("\r\n") / 2).cast("long")
    open_last = (F.length(content) > 0) & ~(content.endswith("\n") | content.endswith("\r"))
    return ends + F.when(open_last, F.lit(1)).otherwise(F.lit(0))


def has_suffix(path: Column, suffixes: tuple[str, ...]) -> Column:
    """True when the path ends with one of the suffixes (case-sensitive)."""
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | path.endswith(s)
    return cond


def is_loc_file(path: Column) -> Column:
    return has_suffix(path, LOC_SUFFIXES)


def is_complexity_file(path: Column, size_bytes: Column) -> Column:
    return has_suffix(path, COMPLEXITY_SUFFIXES) & (size_bytes <= F.lit(COMPLEXITY_MAX_BYTES))


def last_segment(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def is_manifest(path: Column) -> Column:
    """Files named exactly package.json at any depth."""
    return last_segment(path) == F.lit("package.json")


def utf8_length(content: Column) -> Column:
    """Length of the text in UTF-8 bytes."""
    return F.octet_length(content).cast("long")

"""Module names that JavaScript and TypeScript sources import.

One regular expression passes over a text from left to right. It takes comments, strings, template and regex
literals whole, so what looks like an import inside them is never seen. Code inside the ``${...}`` of a template is
code again: it is put together per file and goes through the same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Levels of braces and templates that may stand inside each other within one ``${...}``; a deeper one counts as text.
NESTING = 4

_COMMENT = r"//[^\r\n]*+|/\*(?:[^*]++|\*(?!/))*+(?:\*/|\z)"
_GAP = rf"(?:[\s\x{{FEFF}}\x{{A0}}]++|{_COMMENT})*+"
_STRING = r"""(?:"(?:[^"\\\r\n]++|\\(?:\r\n|[\s\S]))*+"|'(?:[^'\\\r\n]++|\\(?:\r\n|[\s\S]))*+')"""
_WORD = r"""[^\s'"`/\\(){}\[\];:,.=*<>+\-!?&|^~%@#]++"""
# A slash starts a regex literal only after one of these; elsewhere it divides or closes a tag.
_BEFORE_REGEX = (r"(?:[(,=:\[!&|?{};%~^*]|=>|(?<!\+)\+|(?<!-)-|\A"
                 r"|(?=[a-y])(?<![\w$.])(?:return|typeof|case|in|of|do|else|void|delete|throw|new|instanceof|yield|await)(?![\w$]))")
_SLASHED = r"/(?![*/>])(?:[^\\/\[\r\n]++|\\[^\r\n]|\[(?:[^\]\\\r\n]++|\\[^\r\n])*+\])++/"
_REGEX = rf"{_BEFORE_REGEX}{_GAP}{_SLASHED}"


def _template(levels: int) -> str:
    """A template literal whose substitutions hold up to ``levels`` levels of braces and templates."""
    inner = rf"|\$\{{{_code(levels)}\}}" if levels else ""
    return rf"`(?:[^`\\$]++|\\[\s\S]{inner}|\$)*+(?:`|\z)"


def _code(levels: int) -> str:
    """Code with as many closing as opening braces."""
    nested = rf"|\{{{_code(levels - 1)}\}}|{_template(levels - 1)}" if levels else ""
    return rf"""(?:{_GAP}{_SLASHED})?+(?:{_COMMENT}|{_STRING}|{_REGEX}|[^{{}}`]{nested})*+"""


_NAMES = rf"\{{(?:[^{{}}'\"`/]++|{_COMMENT}|{_STRING})*+\}}"
_DECLARATION = rf"(?:import|export)(?![\w$]){_GAP}(?:(?:(?:{_WORD}|\*|,|{_NAMES}){_GAP}){{0,8}}?from{_GAP})?"
_CALL = rf"(?:import|require){_GAP}\({_GAP}(?={_STRING}{_GAP}[,)])"
# Not the end of a longer name and not a member, though it may follow the dots of a spread.
_FREE = r"(?=[eir])(?<![\w$#])(?<!(?<!\.\.)\.)"
# Group 1 is the module of an import, group 2 a template literal.
_TOKEN = (rf"""{_FREE}(?:{_CALL}|{_DECLARATION})["']([^"'\\\r\n]*+)["']"""
          rf"|{_COMMENT}|{_STRING}|({_template(NESTING)})|{_REGEX}")
# Within a template literal: group 1 is the code of one substitution.
_SUBSTITUTION = rf"\\[\s\S]|\$\{{({_code(NESTING)})\}}"

# Every import has one of these words before its bracket or its module. Most files are soon done with this test.
_MAY_IMPORT = r"""(?:import|require|from)[\s\x{FEFF}\x{A0}]*+["'(/]"""


def _modules(code: Column) -> Column:
    return F.when(code.rlike(_MAY_IMPORT), F.regexp_extract_all(code, F.lit(_TOKEN), F.lit(1)))


def _code_in_templates(code: Column) -> Column:
    """The code of all substitutions as one text; null if it can import nothing."""
    templates = F.filter(F.regexp_extract_all(code, F.lit(_TOKEN), F.lit(2)), lambda t: t.rlike(_MAY_IMPORT))
    pieces = F.flatten(F.transform(templates, lambda t: F.regexp_extract_all(t, F.lit(_SUBSTITUTION), F.lit(1))))
    start = F.locate("${", code)
    return F.when((start > 0) & F.substr(code, start).rlike(_MAY_IMPORT), F.array_join(pieces, "\n;"))


def add_imported_modules(files: DataFrame, text: str, modules: str) -> DataFrame:
    """``files`` with the distinct modules that the source in the column ``text`` imports, in place of that column.

    These are the plain strings that name the module of an import or export-from declaration, or that are the whole
    first argument of ``import(...)`` or ``require(...)``. A null text imports nothing.
    """
    found = files.withColumn(modules, _modules(F.col(text)))
    for _ in range(NESTING):
        found = found.withColumn(text, _code_in_templates(F.col(text)))
        found = found.withColumn(modules, F.concat(F.coalesce(modules, F.array().cast("array<string>")),
                                                   F.coalesce(_modules(F.col(text)), F.array().cast("array<string>"))))
    return found.withColumn(modules, F.array_distinct(F.filter(modules, lambda m: m != ""))).drop(text)


def package_of(module: Column) -> Column:
    """The package that a module belongs to; null for paths, internal names (#...) and names with a scheme."""
    outside = (module != "") & ~module.rlike(r"^(?:[./#]|[A-Za-z][A-Za-z0-9+.-]*:)")
    scoped = F.when(module.startswith("@"), F.substring_index(module, "/", 2))
    return F.when(outside, F.coalesce(scoped, F.substring_index(module, "/", 1)))

"""Plain-Python restatements of the metric rules, written independently of the library.

Tests compare the Spark jobs with these on real and hand-made inputs.
"""

from __future__ import annotations

import re

_BREAK = re.compile(r"\r\n|\r|\n")
_PUNCT = set("(),:;[]{}")


def mask(text: str) -> str:
    """Replace comments and string/template literals by a space (plus their first line break)."""
    out = []
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        two = text[i:i + 2]
        if two == "//":
            j = i
            while j < n and text[j] not in "\r\n":
                j += 1
            out.append(" ")
            i = j
            continue
        if two == "/*":
            end = text.find("*/", i + 2)
            j = n if end < 0 else end + 2
            span = text[i:j]
            m = _BREAK.search(span)
            out.append(" " + (m.group(0) if m else ""))
            i = j
            continue
        if c in "'\"`":
            j = i + 1
            closed = False
            while j < n:
                if text[j] == "\\":
                    j += 2
                    continue
                if text[j] == c:
                    closed = True
                    j += 1
                    break
                if c != "`" and text[j] in "\r\n":
                    break
                j += 1
            if closed or c == "`":
                span = text[i:min(j, n)]
                m = _BREAK.search(span)
                out.append(" " + (m.group(0) if m else ""))
                i = min(j, n)
                continue
        out.append(c)
        i += 1
    return "".join(out)


def code_lines(text: str) -> int:
    count = 0
    for line in _BREAK.split(mask(text)):
        if any(not ch.isspace() and ch not in _PUNCT for ch in line):
            count += 1
    return count


def physical_lines(text: str) -> int:
    if text == "":
        return 0
    ends = len(_BREAK.findall(text))
    return ends + (0 if text.endswith(("\n", "\r")) else 1)


def _reject_constant(name):
    raise ValueError(name)


def parse_manifest(text):
    """(valid, parsed object or None) under strict JSON: one object, no BOM, no NaN."""
    import json

    if text is None:
        return False, None
    try:
        pairs_seen = []

        def hook(pairs):
            pairs_seen.append(pairs)
            return dict(pairs)

        obj = json.loads(text, object_pairs_hook=hook, parse_constant=_reject_constant)
    except ValueError:
        return False, None
    if not isinstance(obj, dict):
        return False, None
    return True, obj


def section_size(obj, section):
    v = obj.get(section)
    if isinstance(v, dict):
        return len(v)
    if isinstance(v, list):
        return len(v)
    return 0


def section_edges(obj, section):
    v = obj.get(section)
    if isinstance(v, dict):
        return [(k, s if isinstance(s, str) else None) for k, s in v.items()]
    if isinstance(v, list):
        return [(s, None) for s in v if isinstance(s, str)]
    return []

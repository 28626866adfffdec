"""Column expressions over semantic versions.

A version key is a text that sorts as versions do: numbers padded to one width, then ``-`` and the
pre-release identifiers, or ``~`` for a release, which comes after its pre-releases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = "(?:0|[1-9][0-9]{0,15})"
IDENTIFIER = r"(?:0|[1-9][0-9]*|[0-9]*[A-Za-z-][0-9A-Za-z-]*)"
PRERELEASE = rf"{IDENTIFIER}(?:\.{IDENTIFIER})*"
BUILD = r"\+[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*"
FULL_VERSION = rf"^({NUMBER})\.({NUMBER})\.({NUMBER})(?:-({PRERELEASE}))?(?:{BUILD})?$"
WIDTH = 17  # digits of a number in a key; one more than a version may have, as a bound can be one higher


def number_key(major: Column, minor: Column, patch: Column) -> Column:
    """The part of a key that a release and its pre-releases share."""
    return F.concat_ws(".", *(F.lpad(part.cast("string"), WIDTH, "0") for part in (major, minor, patch)))


def prerelease_key(prerelease: Column) -> Column:
    """The rest of a key: numeric identifiers by value come before others, and fewer before more; '' is a release."""
    parts = F.transform(F.split(prerelease, r"\."), lambda part: F.when(
        part.rlike("^[0-9]+$"), F.concat(F.lit("1"), F.lpad(F.length(part).cast("string"), 5, "0"), part)
    ).otherwise(F.concat(F.lit("2"), part)))
    return F.when(prerelease == "", "~").otherwise(F.concat(F.lit("-"), F.array_join(parts, "!")))


def version_numbers(version: Column) -> Column:
    """``number_key`` of a full semantic version; null for any other text."""
    parts = (F.regexp_extract(version, FULL_VERSION, k) for k in (1, 2, 3))
    return F.when(version.rlike(FULL_VERSION), number_key(*parts))


def is_prerelease(version: Column) -> Column:
    """Whether a full semantic version is a pre-release."""
    return F.regexp_extract(version, FULL_VERSION, 4) != ""


def version_key(version: Column) -> Column:
    """The key of a full semantic version; null for any other text."""
    return F.concat(version_numbers(version), prerelease_key(F.regexp_extract(version, FULL_VERSION, 4)))

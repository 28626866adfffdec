"""Declared version ranges as intervals of version keys, and the advisories whose versions they admit.

Each different spec is read once. Its alternatives (``||``) become one interval each, the common part of
all comparators. Advisories join by package, then by interval; only then do the matches go back to the
declared dependencies, so a package that very many manifests declare is compared once per spec.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.functions.semver import (
    BUILD,
    NUMBER,
    PRERELEASE,
    is_prerelease,
    number_key,
    prerelease_key,
    version_key,
    version_numbers,
)
from repolens.operators.dependencies import _manifest_rows, edges_of_manifests
from repolens.operators.snapshots import current_files

PART = rf"({NUMBER}|[xX*])"
COMPARATOR = rf"^(>=|<=|>|<|~>|~|\^|)[v=]*{PART}(?:\.{PART}(?:\.{PART}(?:-({PRERELEASE}))?(?:{BUILD})?)?)?$"
FIRST, LAST = "", ":"  # before and after every version key
AFTER = " "  # sorts a bound just behind a key


def _bounds(text: Column) -> Column:
    """(valid, low, high, numbers) of one comparator: keys from ``low`` on and before ``high`` meet it.

    ``numbers`` is set when the comparator names a pre-release, which lets in others of the same release.
    """
    def part(k: int) -> Column:
        return F.regexp_extract(text, COMPARATOR, k)

    operator, before = part(1), part(5)
    open_ = [~part(k).rlike("^[0-9]+$") for k in (2, 3, 4)]  # left out, or x
    open_[1] |= open_[0]
    open_[2] |= open_[1]
    major, minor, patch = (F.when(free, 0).otherwise(part(k).cast("long")) for free, k in zip(open_, (2, 3, 4), strict=True))
    numbers = number_key(major, minor, patch)
    key = F.when(open_[2], F.concat(numbers, F.lit("~"))).otherwise(F.concat(numbers, prerelease_key(before)))
    zero = F.lit(0)
    next_major, next_minor = number_key(major + 1, zero, zero), number_key(major, minor + 1, zero)
    above = F.when(open_[1], next_major).otherwise(next_minor)  # the first release behind a partial version or ~
    compatible = F.when((major > 0) | open_[1], next_major).when((minor > 0) | open_[2], next_minor).otherwise(
        number_key(major, minor, patch + 1))
    before_all = F.lit("-")  # behind the numbers of a release: before its pre-releases
    whole = F.concat(key, F.lit(AFTER))
    low = (F.when(operator.isin("<", "<="), FIRST)
           .when((operator == ">") & open_[2], F.concat(above, F.lit("~"))).when(operator == ">", whole).otherwise(key))
    high = (F.when(operator.isin(">", ">="), LAST).when(operator == "^", F.concat(compatible, before_all))
            .when(operator.isin("~", "~>"), F.concat(above, before_all))
            .when(operator == "<", F.when(open_[2], F.concat(numbers, before_all)).otherwise(key))
            .when(open_[2], F.concat(above, before_all)).otherwise(whole))
    nothing = operator.isin(">", "<")
    return F.struct(
        ((text == "") | text.rlike(COMPARATOR)).alias("valid"),
        F.when(text == "", FIRST).when(open_[0], F.when(nothing, LAST).otherwise(FIRST)).otherwise(low).alias("low"),
        F.when(text == "", LAST).when(open_[0], F.when(nothing, FIRST).otherwise(LAST)).otherwise(high).alias("high"),
        F.when((before != "") & ~open_[2], numbers).alias("numbers"))


def range_intervals(specs: DataFrame) -> DataFrame:
    """(spec, low, high, prereleases) for each alternative of every different spec that is a version range.

    A release is admitted if its key lies from ``low`` on and before ``high``, a pre-release only if
    its release is also in ``prereleases``. Null, tags, URLs and other specs have no row.
    """
    options = specs.where("spec is not null").select("spec").distinct().select("spec", F.posexplode(F.split("spec", r"\|\|")).alias("option", "text"))
    text = F.regexp_replace("text", r"^\s+|\s+$", "")
    text = F.regexp_replace(text, r"^([^\s<>=~^|]+)\s+-\s+([^\s<>=~^|]+)$", ">=$1 <=$2")
    text = F.regexp_replace(text, r"(?<=[<>=~^])\s+(?=[v=0-9xX*])", "")
    bounds = options.select("spec", "option", F.explode(F.split(text, r"\s+")).alias("text")).select(
        "spec", "option", _bounds(F.col("text")).alias("b"))
    found = bounds.groupBy("spec", "option").agg(
        F.bool_and("b.valid").alias("valid"), F.max("b.low").alias("low"), F.min("b.high").alias("high"),
        F.collect_set("b.numbers").alias("prereleases"))
    return (found.groupBy("spec").agg(F.bool_and("valid").alias("valid"),
                                      F.collect_list(F.struct("low", "high", "prereleases")).alias("intervals"))
            .where("valid").select("spec", F.inline("intervals")).where("low < high"))


def version_range_audit(manifests: DataFrame, advisories: DataFrame) -> DataFrame:
    """Each dependency that the latest manifests declare, with every advisory for a version that its spec admits.

    ``versions`` lists those versions, and is empty if only advisories for all versions apply.
    """
    edges = edges_of_manifests(current_files(manifests, _manifest_rows)).select("repo", "path", "section", "package", "spec")
    declared = edges.select("package", "spec").distinct()
    known = advisories.select("advisory_id", "package", "version").distinct()
    keyed = known.select("advisory_id", "package", "version", version_key(F.col("version")).alias("key"),
                         version_numbers(F.col("version")).alias("numbers"), is_prerelease(F.col("version")).alias("early"))
    admitted = (declared.join(keyed.where("key is not null"), "package").join(range_intervals(declared), "spec")
                .where((F.col("key") >= F.col("low")) & (F.col("key") < F.col("high"))
                       & (~F.col("early") | F.array_contains("prereleases", F.col("numbers"))))
                .select("package", "spec", "advisory_id", "version"))
    always = declared.join(known.where("version is null"), "package").select("package", "spec", "advisory_id", "version")
    found = admitted.unionByName(always).groupBy("package", "spec", "advisory_id").agg(
        F.array_sort(F.collect_set("version")).alias("versions"))
    return edges.join(found.withColumnsRenamed({"package": "its_package", "spec": "its_spec"}),
                      (F.col("package") == F.col("its_package")) & F.col("spec").eqNullSafe(F.col("its_spec"))).select(
                          "repo", "path", "section", "package", "spec", "advisory_id", "versions")

"""Cleaning steps for result tables that are already DataFrames (for example from ``spark.read``).

These mirror, column-wise, what ``repolens.sources.results`` does on the
long-form cell table: flatten nested records, trim header names, type
numeric text, find the audit columns by alias, and derive the vulnerability
tables from a catalog of named tables. Only schemas and one-row profiles are
read on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from repolens.functions.audit import INTEGER_PATTERN, NUMBER_PATTERN, parse_id_list, utrim
from repolens.operators.audit import top_vulnerable as top_rows, vuln_rows

REPO_ALIASES = ("repo", "repository", "full_name")
DEPS_ALIASES = ("dependencies", "deps", "num_dependencies")
VULN_ALIASES = ("vulnerable_deps", "vulnerable", "vuln", "vulnerabilities")


def _quoted(path: list[str]) -> str:
    return ".".join(f"`{p}`" for p in path)


def flatten_nested(df: DataFrame) -> DataFrame:
    """Nested struct fields become top-level columns named ``a.b.c`` at any depth; arrays stay whole."""
    cols = []

    def walk(schema: StructType, path: list[str]) -> None:
        for f in schema.fields:
            p = path + [f.name]
            if isinstance(f.dataType, StructType) and f.dataType.fields:
                walk(f.dataType, p)
            else:
                cols.append(F.col(_quoted(p)).alias(".".join(p)))

    walk(df.schema, [])
    return df.select(*cols)


def trim_headers(df: DataFrame) -> DataFrame:
    """Column names with surrounding white space removed; repeated names get a _2, _3, ... suffix."""
    seen: dict[str, int] = {}
    names = []
    for name in df.columns:
        base = name.strip()
        key = base.lower()  # Spark resolves names without regard to case
        seen[key] = seen.get(key, 0) + 1
        names.append(base if seen[key] == 1 else f"{base}_{seen[key]}")
    return df.toDF(*names)


def coerce_numeric_columns(df: DataFrame) -> DataFrame:
    """Type text columns holding numbers.

    A text column whose every non-null cell is numeric becomes ``long`` (all
    integers) or ``double``; one where only some cells are numeric keeps its
    text and gains ``<name>__num`` (double, null where not numeric); others
    stay as they are. NaN counts as null. One aggregate profiles all columns.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        return df

    def cell(c):
        v = utrim(F.col(f"`{c}`"))
        return F.when(F.lower(v) != F.lit("nan"), v)

    profile = df.agg(*[
        agg
        for i, c in enumerate(text_cols)
        for agg in (
            F.count(cell(c)).alias(f"n{i}"),
            F.count(F.when(cell(c).rlike(NUMBER_PATTERN), 1)).alias(f"d{i}"),
            F.count(F.when(cell(c).rlike(INTEGER_PATTERN), 1)).alias(f"i{i}"),
        )
    ]).first()
    out = []
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        if f.name not in text_cols:
            out.append(col)
            continue
        i = text_cols.index(f.name)
        n, d, k = profile[f"n{i}"], profile[f"d{i}"], profile[f"i{i}"]
        v = cell(f.name)
        if n > 0 and d == n and k == n:
            out.append(F.when(v.rlike(INTEGER_PATTERN), v.try_cast("long")).alias(f.name))
        elif n > 0 and d == n:
            out.append(F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double")).alias(f.name))
        elif d > 0:
            out.append(col)
            out.append(F.when(v.rlike(NUMBER_PATTERN), v.try_cast("double")).alias(f"{f.name}__num"))
        else:
            out.append(col)
    return df.select(*out)


def _first_alias(columns: list[str], aliases: tuple[str, ...]) -> str | None:
    lower = [c.lower() for c in columns]
    for alias in aliases:
        if alias in lower:
            return columns[lower.index(alias)]
    return None


def resolve_roles(df: DataFrame) -> dict[str, str | None]:
    """Which columns hold the repository, dependency count, vulnerable count and id list."""
    columns = [c for c in df.columns if not c.endswith("__num")]
    exact = [c for c in columns if c.lower() == "cves"]
    contains = [c for c in columns if "cve" in c.lower()]
    return {
        "repo": _first_alias(columns, REPO_ALIASES),
        "dependencies": _first_alias(columns, DEPS_ALIASES),
        "vulnerable": _first_alias(columns, VULN_ALIASES),
        "ids": (exact or contains or [None])[0],
    }


def vulnerability_tables(tables: dict[str, DataFrame], top_n: int = 50) -> dict[str, DataFrame]:
    """Derived tables from the audit-like tables (name containing 'cve') of a catalog.

    The last table (by name) with an id column gives ``cves_exploded``; the
    last with a repository column gives ``vuln_by_repo`` and ``top_vulnerable``.
    Input tables are not modified.
    """
    out: dict[str, DataFrame] = {}
    audit = sorted(n for n in tables if "cve" in n.lower())
    with_ids = [n for n in audit if resolve_roles(tables[n])["ids"]]
    with_repo = [n for n in audit if resolve_roles(tables[n])["repo"]]
    if with_ids:
        t = tables[with_ids[-1]]
        roles = resolve_roles(t)
        keep = [c for c in ("repo", "Repo", "repository", "path_usado") if c in t.columns]
        if not keep and roles["repo"]:
            keep = [roles["repo"]]
        ids = t.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{roles['ids']}`").cast("string").alias("_ids"))
        out["cves_exploded"] = ids.select(*[F.col(f"`{c}`") for c in keep],
                                          F.explode_outer(parse_id_list(F.col("_ids"))).alias("cve"))
    if with_repo:
        t = tables[with_repo[-1]]
        roles = resolve_roles(t)
        cols = {"repo": roles["repo"], "dependencies": roles["dependencies"], "vulnerable": roles["vulnerable"]}
        text = t.select(*[F.col(f"`{c}`").cast("string").alias(k) for k, c in cols.items() if c])
        out["vuln_by_repo"] = vuln_rows(
            text, repo="repo",
            dependencies="dependencies" if cols["dependencies"] else None,
            vulnerable="vulnerable" if cols["vulnerable"] else None,
        ).orderBy(F.col("vulnerable_deps").desc(), F.col("repo").asc_nulls_last(), F.col("dependencies").asc())
        out["top_vulnerable"] = top_rows(
            text, n=top_n, repo="repo",
            dependencies="dependencies" if cols["dependencies"] else None,
            vulnerable="vulnerable" if cols["vulnerable"] else None,
        )
    return out

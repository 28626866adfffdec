"""Repository descriptors from stored search responses.

Hits are unnested with ``posexplode`` and merged per repository with
``max_by`` over an explicit ordering key, a partial+final hash aggregate, so
a repository seen in many responses never gathers its hits in one task and
the result does not depend on the order responses arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ARCHIVE_URL_PREFIX = "https://codeload.github.com/"
HIT_COLUMNS = ["repo", "url", "stars", "forks", "size_kb", "updated_at", "download_url", "language", "fetched_at"]


def parse_repo_search(responses: DataFrame) -> DataFrame:
    """One row per hit: response_id, 1-based position and the repository descriptor."""
    hits = responses.select("response_id", "fetched_at", F.posexplode("items").alias("_pos", "i"))
    branch = F.coalesce(F.col("i.default_branch"), F.lit("main"))
    return hits.select(
        "response_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("i.full_name").alias("repo"),
        F.col("i.html_url").alias("url"),
        F.col("i.stargazers_count").cast("long").alias("stars"),
        F.col("i.forks_count").cast("long").alias("forks"),
        F.col("i.size").cast("long").alias("size_kb"),
        F.try_to_timestamp(F.col("i.updated_at")).alias("updated_at"),
        F.concat(F.lit(ARCHIVE_URL_PREFIX), F.col("i.full_name"), F.lit("/zip/refs/heads/"), branch).alias("download_url"),
        F.col("i.language").alias("language"),
        "fetched_at",
    )


def _newest_key() -> F.Column:
    """Orders hits: greatest fetched_at, then greater response_id, then smaller position."""
    return F.struct(F.col("fetched_at"), F.col("response_id"), (-F.col("position")).alias("neg_position"))


def _oldest_key() -> F.Column:
    """Orders hits: smallest fetched_at, then smaller response_id, then smaller position."""
    return F.struct(F.col("fetched_at"), F.col("response_id"), F.col("position"))


def merge_hits(hits: DataFrame) -> DataFrame:
    """Per repository: the newest hit's descriptor, sightings and first_seen."""
    desc = F.struct(*[F.col(c) for c in HIT_COLUMNS if c != "repo"])
    merged = hits.where(F.col("repo").isNotNull()).groupBy("repo").agg(
        F.max_by(desc, _newest_key()).alias("_d"),
        F.count(F.lit(1)).alias("sightings"),
        F.min("fetched_at").alias("first_seen"),
    )
    return merged.select("repo", *[F.col(f"_d.{c}").alias(c) for c in HIT_COLUMNS if c != "repo"],
                         "sightings", "first_seen")


def repo_partials(hits: DataFrame) -> DataFrame:
    """The hits of one batch reduced to a row per repository that ``merge_repos`` can combine with other batches."""
    desc = F.struct(*[F.col(c) for c in HIT_COLUMNS if c != "repo"])
    return hits.where(F.col("repo").isNotNull()).groupBy("repo").agg(
        F.max_by(desc, _newest_key()).alias("descriptor"),
        F.max(_newest_key()).alias("newest"),
        F.count(F.lit(1)).alias("sightings"),
        F.min("fetched_at").alias("first_seen"),
    )


def merge_repos(partials: DataFrame) -> DataFrame:
    """The repository table from the partial rows of any batches, in any order."""
    merged = partials.groupBy("repo").agg(
        F.max_by("descriptor", "newest").alias("_d"),
        F.sum("sightings").alias("sightings"),
        F.min("first_seen").alias("first_seen"),
    )
    return merged.select("repo", *[F.col(f"_d.{c}").alias(c) for c in HIT_COLUMNS if c != "repo"],
                         "sightings", "first_seen")


def latest_repos(responses: DataFrame) -> DataFrame:
    """The repository table: one row per repository with its most recent descriptor."""
    return merge_hits(parse_repo_search(responses))


def top_repos(repos: DataFrame, language: str = "javascript", n: int = 5) -> DataFrame:
    """The n most-starred repositories of a language (case-insensitive), ranked 1..n."""
    if n < 0:
        raise ValueError("n must be >= 0")
    picked = (
        repos.where(F.lower(F.col("language")) == F.lit(language.lower()))
        .orderBy(F.col("stars").desc_nulls_last(), F.col("repo").asc())
        .limit(n)
    )
    # At most n rows remain, so a global window over them is cheap.
    w = Window.orderBy(F.col("stars").desc_nulls_last(), F.col("repo").asc())
    return picked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "repo", "stars", "forks", "size_kb", "download_url", "language",
    )


def top_repos_per_language(repos: DataFrame, top: int = 10) -> DataFrame:
    """Per lower-cased language (null its own group): the ``top`` most-starred repositories.

    The rank filter lets Spark insert a partial per-group limit before the
    shuffle, so a language holding most repositories sends few rows.
    """
    w = Window.partitionBy("language_key").orderBy(F.col("stars").desc_nulls_last(), F.col("repo").asc())
    ranked = repos.select(F.lower("language").alias("language_key"), "repo", "stars").withColumn(
        "rank", F.row_number().over(w).cast("int"),
    )
    return ranked.where(F.col("rank") <= top).select("language_key", "rank", "repo", "stars")


def star_history_weekly(responses: DataFrame) -> DataFrame:
    """Per repository and UTC week (Monday start): star range, last stars and forks, hits."""
    hits = parse_repo_search(responses).where(F.col("repo").isNotNull())
    week = F.date_trunc("week", F.col("fetched_at")).alias("week_start")
    g = hits.groupBy("repo", week).agg(
        F.max("stars").alias("max_stars"),
        F.min("stars").alias("min_stars"),
        F.max_by(F.struct("stars", "forks"), _newest_key()).alias("_last"),
        F.count(F.lit(1)).alias("hits"),
    )
    return g.select("repo", "week_start", "max_stars", "min_stars",
                    F.col("_last.stars").alias("last_stars"), F.col("_last.forks").alias("last_forks"), "hits")


def star_growth(responses: DataFrame) -> DataFrame:
    """Per repository: stars at the first and last sighting, the gain and the gain per day."""
    hits = parse_repo_search(responses).where(F.col("repo").isNotNull())
    g = hits.groupBy("repo").agg(
        F.min_by(F.struct("fetched_at", "stars"), _oldest_key()).alias("_f"),
        F.max_by(F.struct("fetched_at", "stars"), _newest_key()).alias("_l"),
    )
    first_at, last_at = F.col("_f.fetched_at"), F.col("_l.fetched_at")
    seconds = F.unix_micros(last_at) - F.unix_micros(first_at)
    gained = (F.col("_l.stars") - F.col("_f.stars")).cast("long")
    return g.select(
        "repo",
        first_at.alias("first_at"),
        last_at.alias("last_at"),
        F.col("_f.stars").alias("first_stars"),
        F.col("_l.stars").alias("last_stars"),
        gained.alias("gained"),
        F.when(seconds != 0, gained / (seconds / F.lit(86_400_000_000.0))).alias("per_day"),
    )


# Reference SQL (DuckDB) for the search-derived tables, used by the tests.
PARSE_REPO_SEARCH_SQL = """
SELECT response_id, pos::INTEGER AS position, it.full_name AS repo, it.html_url AS url,
  it.stargazers_count AS stars, it.forks_count AS forks, it.size AS size_kb,
  TRY_CAST(it.updated_at AS TIMESTAMPTZ) AS updated_at,
  'https://codeload.github.com/' || it.full_name || '/zip/refs/heads/' || coalesce(it.default_branch, 'main')
    AS download_url,
  it.language AS language, fetched_at
FROM (SELECT response_id, fetched_at, unnest(items) AS it, unnest(range(1, len(items) + 1)) AS pos
      FROM search_responses)
"""
LATEST_REPOS_SQL = """
WITH hits AS (""" + PARSE_REPO_SEARCH_SQL + """),
ranked AS (SELECT *,
  row_number() OVER (PARTITION BY repo ORDER BY fetched_at DESC, response_id DESC, position ASC) AS rn,
  count(*) OVER (PARTITION BY repo) AS sightings,
  min(fetched_at) OVER (PARTITION BY repo) AS first_seen
  FROM hits WHERE repo IS NOT NULL)
SELECT repo, url, stars, forks, size_kb, updated_at, download_url, language, fetched_at,
  sightings::BIGINT AS sightings, first_seen
FROM ranked WHERE rn = 1
"""
TOP_REPOS_SQL = """
WITH repos AS (""" + LATEST_REPOS_SQL + """)
SELECT (row_number() OVER (ORDER BY stars DESC NULLS LAST, repo))::INTEGER AS rank,
  repo, stars, forks, size_kb, download_url, language
FROM repos WHERE lower(language) = 'javascript'
ORDER BY rank LIMIT 5
"""
TOP_REPOS_PER_LANGUAGE_SQL = """
WITH repos AS (""" + LATEST_REPOS_SQL + """),
ranked AS (SELECT lower(language) AS language_key, repo, stars,
  (row_number() OVER (PARTITION BY lower(language) ORDER BY stars DESC NULLS LAST, repo))::INTEGER AS rank FROM repos)
SELECT language_key, rank, repo, stars FROM ranked WHERE rank <= 10
"""
STAR_HISTORY_WEEKLY_SQL = """
WITH hits AS (""" + PARSE_REPO_SEARCH_SQL + """),
w AS (SELECT *, date_trunc('week', fetched_at AT TIME ZONE 'UTC') AS week_start FROM hits WHERE repo IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY repo, week_start
  ORDER BY fetched_at DESC, response_id DESC, position ASC) AS rn FROM w)
SELECT repo, week_start, max(stars) AS max_stars, min(stars) AS min_stars,
  max(stars) FILTER (WHERE rn = 1) AS last_stars, max(forks) FILTER (WHERE rn = 1) AS last_forks,
  count(*)::BIGINT AS hits
FROM ranked GROUP BY repo, week_start
"""
STAR_GROWTH_SQL = """
WITH hits AS (""" + PARSE_REPO_SEARCH_SQL + """),
ranked AS (SELECT *,
  row_number() OVER (PARTITION BY repo ORDER BY fetched_at ASC, response_id ASC, position ASC) AS first_rn,
  row_number() OVER (PARTITION BY repo ORDER BY fetched_at DESC, response_id DESC, position ASC) AS last_rn
  FROM hits WHERE repo IS NOT NULL),
g AS (SELECT repo,
  max(fetched_at) FILTER (WHERE first_rn = 1) AS first_at, max(fetched_at) FILTER (WHERE last_rn = 1) AS last_at,
  max(stars) FILTER (WHERE first_rn = 1) AS first_stars, max(stars) FILTER (WHERE last_rn = 1) AS last_stars
  FROM ranked GROUP BY repo)
SELECT repo, first_at, last_at, first_stars, last_stars, last_stars - first_stars AS gained,
  CASE WHEN last_at <> first_at THEN (last_stars - first_stars)
    / ((epoch_us(last_at) - epoch_us(first_at)) / 86400000000.0) END AS per_day
FROM g
"""

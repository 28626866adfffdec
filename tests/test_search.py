"""Search-response tables against DuckDB SQL."""

import pytest

from conftest import assert_same, duck
from repolens.operators import search
from repolens.sources import tables as t


@pytest.fixture(scope="module")
def responses(spark, medium):
    return t.search_responses(spark, medium)


@pytest.mark.parametrize("name, sql", [
    ("parse_repo_search", search.PARSE_REPO_SEARCH_SQL),
    ("latest_repos", search.LATEST_REPOS_SQL),
    ("star_history_weekly", search.STAR_HISTORY_WEEKLY_SQL),
    ("star_growth", search.STAR_GROWTH_SQL),
])
def test_against_sql(responses, medium, name, sql):
    assert_same(getattr(search, name)(responses).collect(), duck(medium, sql))


def test_top_repos(responses, medium):
    got = search.top_repos(search.latest_repos(responses)).collect()
    assert_same(got, duck(medium, search.TOP_REPOS_SQL))
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_top_repos_per_language(responses, medium):
    got = search.top_repos_per_language(search.latest_repos(responses)).collect()
    assert_same(got, duck(medium, search.TOP_REPOS_PER_LANGUAGE_SQL))


def test_top_repos_rejects_negative_n(responses):
    with pytest.raises(ValueError):
        search.top_repos(search.latest_repos(responses), n=-1)


def test_merge_does_not_depend_on_arrival_order(responses):
    a = search.latest_repos(responses).collect()
    b = search.latest_repos(responses.orderBy("fetched_at", ascending=False).repartition(3)).collect()
    assert sorted(a) == sorted(b)

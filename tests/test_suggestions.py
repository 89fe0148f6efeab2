"""Related terms, completions, spellings, terms behind clicks and matching files against DuckDB SQL and all pairs."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest

from tallyflow.plans import suggestions

from .oracle import assert_same_rows, duck

ORACLE_CASES = [
    (suggestions.related_searches, suggestions.RELATED_SEARCHES_SQL),
    (suggestions.search_completions, suggestions.SEARCH_COMPLETIONS_SQL),
    (suggestions.search_spelling_suggestions, suggestions.SEARCH_SPELLING_SUGGESTIONS_SQL),
    (suggestions.ad_click_search_terms, suggestions.AD_CLICK_SEARCH_TERMS_SQL),
    (suggestions.text_file_search, suggestions.TEXT_FILE_SEARCH_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), duck(tables, sql))


def test_a_visit_with_thousands_of_terms_is_paired_in_blocks(spark):
    # Made-up searches: one visit with 2,500 terms, and small ones that repeat some of them.
    rows = [("d", "busy", f"w{i:04d}") for i in range(2500)] * 2
    rows += [("d", f"u{i % 7}", f"w{i:04d}") for i in range(21)]
    searches = spark.createDataFrame(rows, "date string, user_name string, word string")
    visits: dict = {}
    for _, user, word in rows:
        visits.setdefault(user, set()).add(word)
    total = Counter(word for words in visits.values() for word in words)
    both = Counter(pair for user, words in visits.items() if user != "busy" for pair in permutations(words, 2))
    want = {}
    for word in (f"w{i:04d}" for i in range(2500)):
        found = [(-(both[word, x] + 1) / (total[word] + total[x] - both[word, x] - 1), -both[word, x] - 1, x) for x in total if x != word]
        want[word] = [x for _, _, x in sorted(found)[:5]]
    got: dict = {}
    for r in suggestions.related(searches).orderBy("word", "rank").collect():
        got.setdefault(r["word"], []).append(r["related_word"])
    assert got == want


def test_pairs_of_terms_are_shuffled_with_all_that_ranks_them(spark):
    # Made-up searches: repeats, missing terms, and missing days and people, which count for a term but form no visit.
    rows = [("d", "ann", "a"), ("d", "ann", "b"), ("d", "ann", "b"), ("d", "ann", None), ("d", "bo", "a"), ("d", "kim", "alone")]
    rows += [(None, "ann", "a"), (None, "ann", "b"), ("d", None, "a"), ("d", None, "c")]
    searches = spark.createDataFrame(rows, "date string, user_name string, word string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = suggestions.related(searches)
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = {tuple(r) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(other#" not in plan
    assert got == {("a", 1, "b", 1, 0.2), ("b", 1, "a", 1, 0.2)}
    assert suggestions.related(searches.limit(0)).collect() == []


def test_each_kind_of_edit_leads_to_the_popular_spelling(spark):
    # Made-up terms and numbers of people.
    terms = {"velmora": 100, "vlmora": 3, "velmoora": 10, "velnora": 11, "evlmora": 1, "vemlora": 2, "velrmoa": 1, "ab": 40, "ba": 2, "b": 1, "é": 30, "a": 3}
    table = spark.createDataFrame(list(terms.items()), "word string, searchers long")
    got = {r["word"]: r["suggestion"] for r in suggestions.spelling_suggestions(table).collect()}
    assert got == {"vlmora": "velmora", "velmoora": "velmora", "evlmora": "velmora", "vemlora": "velmora", "ba": "ab", "b": "ab", "a": "ab"}


def test_a_large_text_collection_is_searched_in_more_parts(spark):
    # Made-up texts: 12 files of a million characters, of which one holds the sought word twice.
    files = spark.range(12).selectExpr(
        "concat('/f', lpad(id, 2, '0')) AS file_path",
        "concat(repeat('padding ', 125000), if(id = 7, 'velmora velmora', 'velmora')) AS content",
    )
    terms = spark.createDataFrame([("velmora",), ("absent",)], "term string")
    found = suggestions.matching_files(terms, files, n=3)
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(file_path" in (plan := found._jdf.queryExecution().toString()) and ", 4), REPARTITION_BY_NUM" in plan
    assert [(r["term"], r["rank"], r["file_path"]) for r in found.orderBy("rank").collect()] == [
        ("velmora", 1, "/f07"), ("velmora", 2, "/f00"), ("velmora", 3, "/f01")]

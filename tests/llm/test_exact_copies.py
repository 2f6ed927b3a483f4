"""Exact duplicates within a load and across loads.  The texts are made up."""

import hashlib

import pytest

from gridlens.llm import exact_copies
from gridlens.llm.exact_copies import DigestIndex
from gridlens.llm.groups import join_groups
from tests.compare import assert_same_rows


def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 9) for r in rows], "doc_id long, text string, digest string, keep_id int")


def answers(df):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect())


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(exact_copies.document_copies(spark, data_dir), data_dir, exact_copies.DOCUMENT_COPIES_SQL)


def test_odd_texts(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, " "), (4, "a" * 2_000_000), (5, "a" * 2_000_000), (6, "A"), (None, "A"), (7, "a"),
            (8, "b"), (8, "b")]
    found = DigestIndex(spark, str(tmp_path / "index"), 4).add(docs(spark, rows))
    assert answers(found) == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True),
                              (6, 6, 1, True), (7, 7, 1, True), (8, 8, 2, True), (8, 8, 2, True)]
    assert found.where("doc_id = 2").first().text_sha256 == hashlib.sha256(b"").hexdigest()


def test_later_loads_meet_earlier_ones(spark, tmp_path):
    path = str(tmp_path / "it's an index")
    first = docs(spark, [(1, "a"), (2, "a"), (3, "b")])
    assert answers(DigestIndex(spark, path, 4).add(first)) == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    again = DigestIndex(spark, path, 4)  # as a later session opens it
    second = docs(spark, [(9, "a"), (8, "c"), (7, "c")])
    assert answers(again.add(second)) == [(7, 8, 2, False), (8, 8, 2, True), (9, 2, 1, False)]
    assert again.read().count() == 3
    assert answers(again.add(first)) == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True)]
    assert again.read().count() == 3
    assert answers(again.add(docs(spark, []))) == []


def test_stored_digests_are_not_shuffled(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), 4)
    index.add(docs(spark, [(i, str(i)) for i in range(50)]))
    new = spark.createDataFrame([(b"x",)], "digest binary")
    plan = new.join(index.read().hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_large_and_small_groups_both_find_their_values(spark):
    rows = spark.createDataFrame([(i, None if i < 900 else i % 700) for i in range(3000)], "id long, k long")
    groups = rows.groupBy("k").count().cache()
    joined = join_groups(rows, groups, "k", "count", 3000)
    sizes = {r.k: r["count"] for r in groups.collect()}
    assert sorted((r.id, r["count"]) for r in joined.collect()) == [
        (r.id, sizes[r.k]) for r in rows.orderBy("id").collect()]

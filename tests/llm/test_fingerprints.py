"""Tests for Merkle fingerprints: root hashes identify equal texts, and tree diffs locate edits."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from ringmeter.llm.fingerprints import (
    build_tree,
    compare_trees,
    merkle_tree,
    with_differences,
    with_fingerprints,
)
from tests.compare import records, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, make_documents

TEXTS = st.lists(
    st.sampled_from(["", " ", "a", "bb", "# title", "𝄞é", "a\r"]), max_size=12
).map("\n".join)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS, TEXTS)
def test_tree_diff_matches_paragraph_diff(before, after):
    diff = compare_trees(build_tree(before), build_tree(after))
    old = Counter(before.split("\n"))
    new = Counter(after.split("\n"))

    def count_paragraphs(text, spans):
        return Counter(
            line for start, end in spans for line in text[start:end].split("\n")
        )

    assert diff.equal == (before == after)
    assert (
        count_paragraphs(before, diff.removed),
        count_paragraphs(after, diff.added),
    ) == (old - new, new - old)
    common_chars = sum(len(line) + 1 for line in (old & new).elements())
    assert diff.likeness == pytest.approx(
        2 * common_chars / (len(before) + len(after) + 2)
    )


def test_insertion_changes_only_nearby_sections():
    lines = [f"line {i}" for i in range(800)]
    before, after = (
        build_tree("\n".join(version)).sections
        for version in (lines, [*lines[:5], "new", *lines[5:]])
    )
    assert (
        len(before) > 50 * 20
        and before[-len(before) + 60 :] == after[-len(before) + 60 :]
    )


def test_only_equal_texts_share_a_fingerprint(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\na",
        "a\nb\n",
        "A\nb",
        EDGE_CASE_TEXTS[-1] + ".",
    ]
    docs = make_documents(spark, texts + texts).withColumns(
        {"tree": lit(1), "fingerprint": lit(1)}
    )
    fingerprints = collect_by_doc_id(with_fingerprints(docs), "fingerprint")
    assert fingerprints[: len(texts)] == fingerprints[len(texts) :]
    assert (
        fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == len(texts) - 1
    )
    assert with_fingerprints(make_documents(spark, [])).isEmpty()


def test_stored_trees_locate_edits_without_source_text(spark, tmp_path):
    pairs_df = spark.createDataFrame(
        [("𝄞\nold\nend", "𝄞\nnew one\nend")], "before string, after string"
    )
    pairs_df.select(
        *(merkle_tree(col(name)).alias(name) for name in pairs_df.columns)
    ).write.parquet(str(tmp_path / "t"))
    trees_df = spark.read.parquet(str(tmp_path / "t"))
    (diff,) = records(with_differences(trees_df, "before", "after"))
    assert (diff["removed"], diff["added"]) == (
        [{"start": 2, "end": 5}],
        [{"start": 2, "end": 9}],
    )
    null_diff_df = with_differences(
        trees_df.withColumn("after", when(lit(False), col("after"))), "before", "after"
    )
    assert collect_tuples(null_diff_df, "equal", "likeness") == [(False, 0)]

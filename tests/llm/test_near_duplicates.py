"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ringmeter.llm import queries
from ringmeter.llm.dedup import groups
from ringmeter.llm.dedup.groups import drop_near_duplicates, near_duplicate_groups
from ringmeter.llm.dedup.sketches import (
    SimilaritySettings,
    shingle_sets,
    minhash_signatures,
)
from tests.compare import assert_same_rows, run_sql, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_prose,
)

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def cluster_brute_force(texts, threshold_percent):
    sets, labels = [*map(shingles, texts)], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(sets[i]) + len(sets[j]) - overlap
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (len(shingle_set), root, root == doc_id)
        for doc_id, (shingle_set, root) in enumerate(zip(sets, labels))
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(["this", "that"])
    return " ".join(words)


def numbered_words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


@pytest.fixture(scope="module")
def tangled():
    """Return repeatedly edited copies, a long chain, texts sharing only a passage, threshold pairs and edge cases."""
    rng = random.Random(0)
    variants = [generate_prose("original", 250)]
    for _ in range(150):
        variants.append(
            apply_random_edits(rng.choice(variants[:40]), rng.randint(0, 6), rng)
        )
    chain = [numbered_words(6 * i, 100) for i in range(40)]
    shared_passage = [
        generate_prose("passage", 100) + " " + generate_prose(i, 15) for i in range(40)
    ]
    threshold_pairs = [
        numbered_words(start, count + 4)
        for start, count in ((1000, 100), (1000, 85), (2000, 100), (2000, 84))
    ]
    short = [
        "a b",
        "A  B",
        "b a",
        "a b c d e",
        "a b c d e f",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    texts = [
        *variants,
        *chain,
        *shared_passage,
        *threshold_pairs,
        *short,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[variants[3]] * 120,
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("percent", "tile_side"), [(85, 512), (80, 7)])
def test_groups_match_brute_force(spark, tangled, percent, tile_side):
    groups_df = near_duplicate_groups(
        make_documents(spark, tangled), SimilaritySettings(percent), tile_side=tile_side
    )
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == cluster_brute_force(tangled, percent)


def test_deferred_candidate_pairs_are_verified(spark, tangled, monkeypatch):
    # With parity bitmaps too small to distinguish texts, the top-ranked candidates are rarely true matches.
    monkeypatch.setattr("ringmeter.llm.dedup.sketches._PARITY_BITS_PER_SHINGLE", 0)
    groups_df = near_duplicate_groups(
        make_documents(spark, tangled), SimilaritySettings(85)
    )
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == cluster_brute_force(tangled, 85)


def test_documents_sharing_only_a_passage_skip_tiled_comparison(spark, monkeypatch):
    original_fn = groups._spokes_of_outsiders
    max_outsider_counts = []

    def record_max_outsiders(df, *args):
        max_outsider_counts.append(df.agg(F.max("outsiders")).first()[0] or 0)
        return original_fn(df, *args)

    monkeypatch.setattr(groups, "_spokes_of_outsiders", record_max_outsiders)
    texts = [
        generate_prose("passage", 100) + " " + generate_prose(i, 25) for i in range(400)
    ]
    texts += [texts[0] + " again", texts[1] + " again"]
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), SimilaritySettings(85), tile_side=7
    )
    assert collect_by_doc_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == cluster_brute_force(texts, 85)
    assert max(max_outsider_counts) <= 7


def test_query_matches_reference_sql(spark, sample_dir):
    sql = f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'; {queries.NEAR_DUPLICATES_SQL}"
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), run_sql(sql, sample_dir)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_prose(1)
    rows = [
        (5, text),
        (-(2**63), text + " more"),
        (7, "b"),
        (7, "b"),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs = make_documents(spark, rows).withColumns(
        {name: lit("own") for name in ("kept", "listed", "id")}
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_tuples(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "own") for doc_id in (None, -(2**63), 7, 8, 9)
    ]


@pytest.mark.parametrize("size", [10, 60, 3_000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    texts = [
        numbered_words(10 * size * pair + shift, size)
        for pair in range(40)
        for shift in (0, size // 5)
    ]
    signatures = minhash_signatures(shingle_sets(pa.array(texts), 1), 256)
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(
        4 / 6, abs=0.02
    )
    assert not (signatures[:-2] == signatures[2:]).any()


def test_band_width_is_maximized_within_false_negative_bound():
    assert [
        SimilaritySettings(percent).band_width for percent in (50, 80, 85, 100)
    ] == [1, 6, 8, 16]
    with pytest.raises(ValueError):
        SimilaritySettings(percent=10)

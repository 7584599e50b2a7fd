"""Tests for quality rules, using a pure Python reference and synthetic low-quality text."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from ringmeter.llm import queries
from ringmeter.llm.quality import fit_language_profiles, with_quality
from tests.compare import collect_tuples
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_prose,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def compute_expected_metrics(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in text.split("\n") if split_words(line)]
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def generate_low_quality_texts(seed):
    words = generate_prose(seed, 200).split()
    rare_words = [word for word in words if word.lower() not in COMMON_WORDS["en"]]
    numbers = [str(i * 7919) for i in range(200)]
    return [
        " ".join(words).upper(),
        "$$$ ".join(words),
        " | ".join(rare_words),
        " ".join(rare_words),
        " ".join(numbers),
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    english_df = make_documents(
        spark,
        [
            *(generate_prose(seed, 200) for seed in range(30)),
            *generate_low_quality_texts(0),
            None,
        ],
    )
    german_df = make_documents(
        spark, [generate_prose(seed, 200, "de") for seed in range(30)], "de"
    )
    return fit_language_profiles(
        english_df.union(german_df).union(make_documents(spark, ["kurz"], "rare")),
        common_words=12,
    )


def test_metrics_match_python_reference(spark, profiles):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "ab ", "A\t", "\n", "\r\n", "#"], k=size))
        for size in range(90)
    ]
    unique_words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words[:75] + unique_words[:25],
        unique_words[:74] + unique_words[:25],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *map(" ".join, boundary_cases),
        generate_prose(1, 900) + " " + generate_prose(1, 300),
    ]
    assert collect_by_doc_id(
        with_quality(make_documents(spark, texts), profiles), *METRIC_COLUMNS
    ) == [compute_expected_metrics(text or "") for text in texts]


def test_profiles_contain_common_words_and_exclude_low_quality_text(profiles):
    assert {profile.language: profile.words for profile in profiles} == {
        language: sorted(words) for language, words in COMMON_WORDS.items()
    }
    assert all(
        profile.classes[-1] == 0 and sum(profile.shares) == pytest.approx(1)
        for profile in profiles
    )


def test_untagged_documents_are_profiled_only_as_a_fallback(spark):
    untagged_df = make_documents(
        spark, [generate_low_quality_texts(seed)[2] for seed in range(10)], None
    )
    tagged_df = make_documents(spark, [generate_prose(0, 1_500)])
    assert [
        profile.language
        for profile in fit_language_profiles(untagged_df.union(tagged_df))
    ] == ["en"]
    assert [profile.language for profile in fit_language_profiles(untagged_df)] == [
        None
    ]


def test_word_distance_matches_jensen_shannon_distance(spark, profiles):
    text = generate_prose("distance")
    english_profile = profiles[1]
    words = [word.lower() for word in split_words(text)]
    frequencies = [words.count(word) / len(words) for word in english_profile.words]
    pairs = list(zip([*frequencies, 1 - sum(frequencies)], english_profile.shares))
    divergence = sum(
        p * math.log2(2 * p / sum(pair)) / 2 for pair in pairs for p in pair if p
    )
    assert collect_by_doc_id(
        with_quality(make_documents(spark, [text]), profiles), "word_distance"
    ) == [pytest.approx(divergence**0.5)]


def test_rejects_low_quality_text_and_keeps_prose_regardless_of_language_tag(
    spark, profiles
):
    clean_texts = [
        generate_prose(f"new {i}", n_words, lang)
        for lang in ("en", "de")
        for n_words in (50, 900)
        for i in range(5)
    ]
    for tag in ("en", None):
        rows = collect_by_doc_id(
            with_quality(
                make_documents(spark, clean_texts + generate_low_quality_texts(1), tag),
                profiles,
            ),
            "kept",
            "nearest_language",
        )
        assert rows[:20] == [(True, "en")] * 10 + [(True, "de")] * 10
        assert not any(kept for kept, _ in rows[20:])


def test_only_base_rules_apply_without_a_profile(spark, profiles):
    docs = make_documents(
        spark,
        [(None, generate_low_quality_texts(1)[0]), (1, "short"), (1, "short")],
        "rare",
    ).withColumn("kept", lit("old"))
    for fitted_profiles in (profiles, fit_language_profiles(make_documents(spark, []))):
        assert collect_tuples(
            with_quality(docs, fitted_profiles), "doc_id", "kept"
        ) == [(None, True), (1, False), (1, False)]
    assert with_quality(make_documents(spark, []), profiles).isEmpty()


def test_query_matches_labels_and_uses_no_python_udfs(spark, sample_dir, capsys):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    verdicts_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    labelled_df = verdicts_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = collect_tuples(labelled_df, "n_words", "quality", "kept")
    label_matches = [
        quality == kept for n_words, quality, kept in rows if n_words >= 50
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)

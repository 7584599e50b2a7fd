"""Quality filtering: check whether a text's character and word distributions match prose in some language.

Each language profile is fitted from the corpus itself: median character class proportions and the frequencies
of the most common words. Texts are compared with profiles by Jensen-Shannon distance, from 0 (identical) to 1.
All-caps text, symbol noise, tables and keyword lists are outliers on character distance, word distance or both.

Only built-in Spark expressions are used, and document text is never shuffled.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    isnull,
    length,
    lit,
    log2,
    lower,
    map_from_arrays,
    regexp_replace,
    rint,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from ringmeter.llm.frames import text_or_empty, with_struct_fields
from ringmeter.operators.keyed import top_n_per_key

MAX_LANGUAGES = 1_000
_REPEAT_LOOKUP_THRESHOLD = 128

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOLS = r"#*$%&|<>"
# Character classes other than whitespace, ordinary letters and the catch-all class.
_RARE_CHAR_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r".,;:'\"()\p{Pd}\p{Pi}\p{Pf}、。，")
_ORDINARY_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_PROFILES_SCHEMA = "array<struct<language: string, classes: array<double>, words: array<string>, shares: array<double>>>"


class LanguageProfile(NamedTuple):
    """A language's distributions of character classes and common ``words``, with a final bin for all other words."""

    language: str | None
    classes: list[float]
    words: list[str]
    shares: list[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet. Distance limits are relaxed for short texts to allow for sampling noise."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.20
    max_word_distance: float = 0.25


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it in every array lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def _words(text: Column) -> Column:
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count_chars(text: Column, characters: str) -> Column:
    return length(regexp_replace(text, f"[^{characters}]+", ""))


def _to_proportions(counts: Column, total: Column) -> Column:
    """Convert ``counts`` to proportions of ``total``, appending a bin for the remainder."""

    def append_remainder(bin_counts: Column) -> Column:
        return array_append(
            bin_counts, total - aggregate(bin_counts, lit(0), lambda acc, n: acc + n)
        )

    return transform(
        _let(counts, append_remainder), lambda n: n / greatest(total, lit(1))
    )


def _character_stats(text: Column, words: Column) -> Column:
    """Return a struct of ``word_chars``, ``n_symbols`` and the character class proportions ``classes``."""
    # Most characters are ASCII letters, which a simple pattern strips faster than the full one.
    stripped_text = regexp_replace(text, "[ a-z]+", "")
    base_stats = struct(
        length(text).alias("length"),
        length(concat_ws("", words)).alias("word_chars"),
        regexp_replace(
            stripped_text, f"[{_WHITESPACE_CHARS}{_ORDINARY_LETTERS}]+", ""
        ).alias("rarer"),
    )

    def compute_class_stats(stats: Column) -> Column:
        counts = array(
            stats.length - stats.word_chars,
            stats.word_chars - length(stats.rarer),
            *(
                _count_chars(stats.rarer, char_class)
                for char_class in _RARE_CHAR_CLASSES
            ),
        )
        return struct(
            stats.word_chars.alias("word_chars"),
            _count_chars(stats.rarer, _SYMBOLS).alias("n_symbols"),
            _to_proportions(counts, stats.length).alias("classes"),
        )

    return _let(base_stats, compute_class_stats)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return _let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once. Sorting makes duplicate trigrams adjacent.

    Most texts have few duplicate trigrams, and looking those up is faster than sorting all (hash, position) pairs.
    """

    def hash_trigram(word: Column, i: Column) -> Column:
        # The last two trigrams are truncated, so they cannot match any other.
        return xxhash64(word, get(words, i + 1), get(words, i + 2))

    def count_from_sorted(trigrams: Column) -> Column:
        def get_duplicate_positions(trigram: Column, i: Column) -> Column:
            next_trigram = get(trigrams, i + 1)
            positions = [
                start + offset
                for start in (trigram["at"], next_trigram["at"])
                for offset in range(3)
            ]
            return when(trigram["hash"] == next_trigram["hash"], array(*positions))

        return size(
            array_distinct(
                flatten(array_compact(transform(trigrams, get_duplicate_positions)))
            )
        )

    def find_duplicates(sorted_hashes: Column) -> Column:
        return array_distinct(
            F.filter(sorted_hashes, lambda h, i: h == get(sorted_hashes, i + 1))
        )

    def count_covered_words(hashes: Column, duplicates: Column) -> Column:
        starts = transform(
            hashes, lambda h, i: when(array_contains(duplicates, h), i).otherwise(-1)
        )
        positions = flatten(
            transform(array_remove(starts, -1), lambda i: array(i, i + 1, i + 2))
        )
        trigrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("at"))
        )
        fast_path = when(size(duplicates) == 0, 0).when(
            size(duplicates) <= _REPEAT_LOOKUP_THRESHOLD,
            size(array_distinct(positions)),
        )
        return fast_path.otherwise(_let(sort_array(trigrams), count_from_sorted))

    return _let(
        transform(words, hash_trigram),
        lambda hashes: _let(
            _let(sort_array(hashes), find_duplicates),
            lambda duplicates: count_covered_words(hashes, duplicates),
        ),
    )


def _histogram(values: Column) -> Column:
    """Return a map from each distinct array value to its count."""

    def run_length_encode(sorted_values: Column) -> Column:
        boundaries = transform(
            sorted_values,
            lambda value, i: when(~value.eqNullSafe(get(sorted_values, i + 1)), i),
        )

        def build_count_map(run_ends: Column) -> Column:
            run_lengths = transform(
                run_ends, lambda end, i: end - coalesce(get(run_ends, i - 1), lit(-1))
            )
            return map_from_arrays(
                transform(run_ends, lambda end: sorted_values[end]), run_lengths
            )

        return _let(array_compact(boundaries), build_count_map)

    return _let(sort_array(values), run_length_encode)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence between two probability arrays."""

    def compute_term(p: Column, q: Column) -> Column:
        kl_terms = [
            when(prob > 0, prob * log2(2 * prob / (p + q))).otherwise(0.0)
            for prob in (p, q)
        ]
        return (kl_terms[0] + kl_terms[1]) / 2

    divergence = aggregate(
        zip_with(left, right, compute_term), lit(0.0), lambda acc, x: acc + x
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _distance_to_limit_ratio(
    distance: Column, limit: float, n_bins: Column, n_samples: Column
) -> Column:
    """Divide a distance by its limit, adjusted for the divergence expected by chance at this sample size."""
    return distance / sqrt(
        limit**2 + (n_bins - 1) / (8 * math.log(2) * greatest(n_samples, lit(1)))
    )


def _profile_distances(
    profiles: Sequence[LanguageProfile], words: Column, char_stats: Column
) -> Column:
    """Return a struct per profile: ``language``, the number of word ``bins``, and the text's two distances in ``to``."""
    profile_array = from_json(
        lit(json.dumps([profile._asdict() for profile in profiles])), _PROFILES_SCHEMA
    )
    vocabulary = sorted({word for profile in profiles for word in profile.words})
    case_variants = sorted(
        {
            variant
            for word in vocabulary
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    matched_words = transform(
        F.filter(words, lambda word: word.isin(case_variants)), lambda word: lower(word)
    )

    def compute_distances(counts: Column, profile: Column) -> Column:
        bin_counts = transform(
            profile.words, lambda word: coalesce(try_element_at(counts, word), lit(0))
        )
        distances = struct(
            jensen_shannon_distance(char_stats.classes, profile.classes).alias("chars"),
            jensen_shannon_distance(
                _to_proportions(bin_counts, size(words)), profile.shares
            ).alias("words"),
        )
        return struct(
            profile.language.alias("language"),
            size(profile.shares).alias("bins"),
            distances.alias("to"),
        )

    return _let(
        _histogram(matched_words),
        lambda counts: transform(
            profile_array, lambda profile: compute_distances(counts, profile)
        ),
    )


def _quality_metrics(
    text: Column,
    words: Column,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules,
) -> Column:
    """Return a struct of the text's metrics and ``nearest``, the profile with the lowest distance-to-limit ratio."""
    n_words = size(words)

    def build_metrics(char_stats: Column) -> Column:
        def score_profile(candidate: Column) -> Column:
            max_ratio = greatest(
                _distance_to_limit_ratio(
                    candidate.to.chars,
                    rules.max_char_distance,
                    size(char_stats.classes),
                    char_stats.word_chars,
                ),
                _distance_to_limit_ratio(
                    candidate.to.words, rules.max_word_distance, candidate.bins, n_words
                ),
            )
            return struct(
                max_ratio.alias("excess"),
                candidate.language.alias("language"),
                candidate.to.alias("to"),
            )

        nearest = array_min(
            transform(_profile_distances(profiles, words, char_stats), score_profile)
        )
        return struct(
            n_words.cast("long").alias("n_words"),
            char_stats.word_chars.cast("long").alias("word_chars"),
            char_stats.n_symbols.cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
            when(n_words >= rules.min_words, nearest).alias("nearest"),
        )

    return _let(_character_stats(text, words), build_metrics)


def fit_language_profiles(
    docs: DataFrame,
    common_words: int = 24,
    min_language_words: int = 1_000,
    text_column: str = "text",
    language_column: str = "lang",
) -> list[LanguageProfile]:
    """Fit a profile for each language with at least ``min_language_words`` words, using all its documents.

    Using medians and restricting common words to letters makes the profiles robust to noise in the corpus.
    Documents with a null language are often low quality, so they get a profile only if no language qualifies.
    """
    texts_df = docs.select(
        col(language_column).cast("string").alias("language"),
        text_or_empty(text_column).alias("text"),
    )

    def compute_doc_stats(words: Column) -> Column:
        return struct(
            size(words).alias("words"),
            _character_stats(col("text"), words).classes.alias("classes"),
        )

    # Round to thousandths to keep the exact median's aggregation buffer small.
    medians = [
        F.median(when(col("text.words") > 0, rint(1000 * col("text.classes")[i])))
        for i in range(len(_RARE_CHAR_CLASSES) + 3)
    ]
    language_stats = texts_df.withColumn(
        "text", _let(_words(col("text")), compute_doc_stats)
    ).groupBy("language")
    language_stats = language_stats.agg(
        F.sum("text.words").alias("words"), array(*medians).alias("classes")
    )
    language_rows = (
        language_stats.filter(col("words") >= max(1, min_language_words))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"column {language_column} names more than {MAX_LANGUAGES} languages"
        )

    languages = [row.language for row in language_rows if row.language is not None]
    language_rows = [
        row for row in language_rows if row.language is not None or not languages
    ]
    eligible_df = texts_df.filter(
        col("language").isin(languages) if languages else isnull("language")
    )
    grouped_words = eligible_df.select(
        "language", explode(_words(col("text"))).alias("word")
    ).groupBy("language", "word")
    word_counts_df = grouped_words.count().filter(
        col("word").rlike(rf"^[{_ORDINARY_LETTERS}]+\z")
    )
    top_words = top_n_per_key(
        word_counts_df, ["language"], [desc("count"), "word"], common_words
    ).collect()

    profiles = []
    for language, total_words, classes in language_rows:
        counts = dict(
            sorted(
                (row.word, row["count"])
                for row in top_words
                if row.language == language
            )
        )
        frequencies = [
            count / total_words
            for count in (*counts.values(), total_words - sum(counts.values()))
        ]
        profiles.append(
            LanguageProfile(
                language,
                [median / (sum(classes) or 1) for median in classes],
                [*counts],
                frequencies,
            )
        )
    return sorted(profiles, key=lambda profile: profile.language or "")


def with_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Add quality metrics computed over each row's full text, and the pass/fail flag ``kept``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.
    ``base_failed`` flags texts that are null, empty, too short or too repetitive. Other texts pass if they are
    within both distance limits of any profile, since language tags are often wrong. The closest profile is
    reported as ``nearest_language``, with ``char_distance`` and ``word_distance``; all three are null if the
    text is too short. Distance checks are skipped when a text's own language is too rare to have a profile.
    """
    text = text_or_empty(text_column)
    language = col(language_column).cast("string")
    profiled_languages = [
        profile.language for profile in profiles if profile.language is not None
    ]
    has_profile = when(language.isNull(), bool(profiles)).otherwise(
        language.isin(profiled_languages)
    )

    def apply_rules(metrics: Column) -> Column:
        count_fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        is_repetitive = (
            100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
        )
        base_failed = (metrics.n_words < rules.min_words) | is_repetitive
        return struct(
            *(metrics[name].alias(name) for name in count_fields),
            base_failed.alias("base_failed"),
            (~base_failed & (~has_profile | (metrics.nearest.excess <= 1))).alias(
                "kept"
            ),
            metrics.nearest.language.alias("nearest_language"),
            metrics.nearest.to.chars.alias("char_distance"),
            metrics.nearest.to.words.alias("word_distance"),
        )

    metrics_expr = _let(
        _words(text), lambda words: _quality_metrics(text, words, profiles, rules)
    )
    return with_struct_fields(docs, _let(metrics_expr, apply_rules))

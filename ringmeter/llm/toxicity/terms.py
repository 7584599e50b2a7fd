"""Select words and stems that are predictive of toxicity, and match them against text."""

from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, log

from ringmeter.llm.batches import slice_batches
from ringmeter.llm.words import tokenize_words

# A term is either a whole word or a stem: the prefix of a longer word, followed by this wildcard.
STEM_WILDCARD = "*"
_STEM_LENGTHS = (7, 6, 5, 4)
# A text counts toward a stem once per distinct word with that stem, up to this limit.
_MAX_WORD_FORMS = 3

# Thresholds for selecting a term: precision (fraction of its texts that are toxic), recall (fraction of
# toxic texts that contain it), and log-likelihood ratio against the base rate.
_MIN_PRECISION = 0.6
_MIN_RECALL = 0.002
_MIN_EVIDENCE = 7.0


def _terms_by_kind(words: pa.Array) -> list[pa.Array]:
    """Return the words plus one array of stems per stem length, null where the word is no longer than the stem."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, n), STEM_WILDCARD, ""
        )
        for n in _STEM_LENGTHS
    ]
    return [
        words,
        *(
            pc.if_else(pc.greater(lengths, n), stem, None)
            for n, stem in zip(_STEM_LENGTHS, stems)
        ),
    ]


def lookup_term_indices(words: pa.Array, terms: Sequence[str]) -> np.ndarray:
    """Return each word's index in ``terms`` per term kind (most specific first), or ``len(terms)`` if unmatched."""
    vocabulary = pa.array(terms, pa.string())
    return np.array(
        [
            pc.index_in(candidates, vocabulary).fill_null(len(terms))
            for candidates in _terms_by_kind(words)
        ]
    )


def _term_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch slice, yield partial sums of ``weight`` and ``toxic`` over the texts containing each term."""
    for batch in slice_batches(batches):
        words = tokenize_words(batch["text"])
        occurrences = pa.table({"text": words.owners(), "word": words.codes})
        deduped = occurrences.group_by(["text", "word"], use_threads=False).aggregate(
            []
        )
        for terms in map(pc.dictionary_encode, _terms_by_kind(words.distinct)):
            matches = pa.table(
                {"text": deduped["text"], "term": terms.indices.take(deduped["word"])}
            ).drop_null()
            matches = matches.group_by(["text", "term"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            n_forms = np.minimum(matches["count_all"], _MAX_WORD_FORMS)
            sums = {
                name: np.bincount(
                    matches["term"],
                    n_forms * batch[name].take(matches["text"]),
                    len(terms.dictionary),
                )
                for name in ("weight", "toxic")
            }
            if matches.num_rows:
                yield pa.record_batch({"term": terms.dictionary, **sums})


def select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select up to ``max_terms`` terms, strongest first, from texts with a ``weight`` and a ``label`` in [0, 1]."""
    weighted = examples.selectExpr(
        "text", "double(weight) AS weight", "double(weight * label) AS toxic"
    )
    total_weight, toxic_weight = weighted.agg(F.sum("weight"), F.sum("toxic")).first()
    if not toxic_weight or toxic_weight >= total_weight:
        return []

    term_stats = weighted.mapInArrow(
        _term_weights, "term string, weight double, toxic double"
    ).groupBy("term")
    term_stats = term_stats.agg(
        F.sum("weight").alias("weight"), F.sum("toxic").alias("toxic")
    )
    precision = F.round(col("toxic") / col("weight"), 9)
    prior = toxic_weight / total_weight
    kl_div = precision * log(precision / prior) + coalesce(
        (1 - precision) * log((1 - precision) / (1 - prior)), lit(0)
    )
    candidates = term_stats.withColumn(
        "evidence", F.round(col("weight") * kl_div, 6)
    ).filter(
        (precision >= max(_MIN_PRECISION, (1 + prior) / 2))
        & (col("toxic") >= _MIN_RECALL * toxic_weight)
        & (col("evidence") >= _MIN_EVIDENCE)
    )
    top_terms = candidates.orderBy(desc("evidence"), "term").limit(max_terms).collect()
    # Drop a stem that ties with the more specific term after it, as it would only add false positives elsewhere.
    return [
        row.term
        for row, next_row in zip_longest(top_terms, top_terms[1:])
        if not (
            next_row
            and next_row.evidence == row.evidence
            and fnmatchcase(next_row.term, row.term)
        )
    ]

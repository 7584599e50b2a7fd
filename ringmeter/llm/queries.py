"""Text operators configured for production. Each query takes a SparkSession and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic)
for a subset of the documents, ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

import logging
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, map_from_arrays, size, when

from ringmeter.llm import chat, packing, quality, token_counts
from ringmeter.llm.batches import limit_arrow_batch_size
from ringmeter.llm.dedup.groups import near_duplicate_groups
from ringmeter.llm.dedup.sketches import SimilaritySettings
from ringmeter.llm.encoding import get_tokenizer_path
from ringmeter.llm.mixing import rates
from ringmeter.llm.mixing.domains import DomainModel, fit_domains
from ringmeter.llm.pages.extraction import with_main_text
from ringmeter.llm.privacy.replacement import with_surrogates
from ringmeter.llm.toxicity.classifier import ToxicityModel, fit_toxicity, with_toxicity
from ringmeter.operators.spread import ensure_parallelism
from ringmeter.sources.scratch import materialize_parquet

log = logging.getLogger(__name__)

PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"
WORD_PIECE_MODEL = "piece_bpe_32k.model"

# Target mixture: high-quality text by language, with less English than a web crawl, and little low-quality text.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.46, "de": 0.20, "fr": 0.20, "es": 0.12, LOW_QUALITY: 0.02}

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.ringmeter.surrogateSecret"
_INSECURE_DEFAULT_KEY = "for trials only"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` and limit the session's Arrow batch size to handle large rows."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs``, excluding the held-out labels."""
    return fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def train_domain_model(docs: DataFrame, data_dir: str) -> DomainModel:
    """Train a classifier for the domains in ``DOMAIN_WEIGHTS`` on the labelled subset of ``docs``."""
    labels = read_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id", "quality"
    )
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    return fit_domains(
        docs,
        docs.select("doc_id", "lang")
        .join(labels, "doc_id")
        .withColumn("domain", domain),
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the pseudonymisation secret from the session config, or warn and use an insecure default."""
    if not (key := spark.conf.get(SURROGATE_KEY_SETTING, None)):
        log.warning(
            "%s is not set, so anyone can undo these surrogates", SURROGATE_KEY_SETTING
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for all documents: each piece's position and a checksum of its token IDs."""
    docs = ensure_parallelism(read_table(spark, data_dir, "documents"))
    pieces = packing.decompose(docs, get_tokenizer_path(PACKING_TOKENIZER))
    manifest = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_length_buckets(manifest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard similarity >= 85% on five-word shingles) and flag one to keep per group."""
    return near_duplicate_groups(
        ensure_parallelism(read_table(spark, data_dir, "documents")),
        SimilaritySettings(percent=85),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_toxicity(
        ensure_parallelism(docs), train_toxicity_model(docs, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    vocabulary = token_counts.read_vocabulary(get_tokenizer_path(WORD_PIECE_MODEL))
    counts = token_counts.with_token_counts(
        ensure_parallelism(read_table(spark, data_dir, "documents")), vocabulary
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for a corpus-sized mixture."""
    docs = read_table(spark, data_dir, "documents")
    model = train_domain_model(docs, data_dir)
    classified = rates.with_domain_posteriors(ensure_parallelism(docs), model)
    posteriors = materialize_parquet(
        classified.select("doc_id", "source", "tokens", "posteriors")
    )
    sampled = rates.with_copy_counts(
        posteriors, rates.fit_mixture(posteriors, model.domains, DOMAIN_WEIGHTS)
    )
    return sampled.withColumn(
        "posteriors",
        map_from_arrays(lit(model.domains).cast("array<string>"), "posteriors"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, distances from typical prose, and quality verdict."""
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    return quality.with_quality(docs, quality.fit_language_profiles(docs)).drop(
        "text", "lang"
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the entity spans."""
    docs = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return with_surrogates(docs, get_surrogate_key(spark)).withColumn(
        "n_entities", size("entities")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = ensure_parallelism(read_table(spark, data_dir, "pages"))
    return with_main_text(pages).select("page_id", "url", "text", "n_chars")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, as text and tokens with loss masks."""
    samples = chat.rotate_perspectives(read_table(spark, data_dir, "conversations"))
    return chat.with_token_masks(
        samples.drop("messages"), get_tokenizer_path(CHAT_TOKENIZER)
    )


# DuckDB reference query for ``near_duplicates``. It compares every pair of documents that share a shingle.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
numbered AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM numbered QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

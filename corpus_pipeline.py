"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input columns,
including any extras. Empty input produces empty output, and null text is treated as an empty string.

Usage: python corpus_pipeline.py DATA_FOLDER NEW_OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ringmeter.llm import packing, queries
from ringmeter.llm.dedup.groups import drop_near_duplicates
from ringmeter.llm.encoding import get_tokenizer_path
from ringmeter.llm.mixing import rates
from ringmeter.llm.privacy.replacement import pseudonymise
from ringmeter.llm.toxicity.classifier import drop_toxic
from ringmeter.session import build_session
from ringmeter.sources.scratch import new_folder, scratch_tables, materialize_parquet

# Documents are never upsampled, so the scarcest language limits the size of the mix.
MIX_TOKEN_RATIO = 0.6


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on this corpus. Duplicate rows get the same result."""
    return drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row (lowest id) per group.

    Rows with no words or no id are always kept.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    pseudonymised_df = docs.withColumn(
        "text", pseudonymise(col("text"), queries.get_surrogate_key(spark)).text
    )
    return pseudonymised_df.withColumn("n_chars", length("text").cast("long"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the domain weights. Duplicate rows get the same result."""
    model = queries.train_domain_model(docs, sf_dir)
    with scratch_tables(spark) as materialize:
        posteriors_df = materialize(
            rates.with_domain_posteriors(docs.select("text"), model).drop("text")
        )
        mixture = rates.fit_mixture(
            posteriors_df,
            model.domains,
            queries.DOMAIN_WEIGHTS,
            MIX_TOKEN_RATIO,
            max_rate=1,
        )
    return rates.resample_documents(docs, model, mixture)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into token id sequences of power-of-two lengths, shuffled within each length bucket."""
    return packing.assign_length_buckets(
        packing.decompose(docs, get_tokenizer_path(queries.PACKING_TOKENIZER))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    scratch_dir = new_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    packing.write_buckets(run(build_session(), sys.argv[1]), sys.argv[2])

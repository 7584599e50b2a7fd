"""Tests for sequence packing: concatenated chunks must reproduce the tokenizer's IDs exactly."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, normalizers

from ringmeter.llm import packing, queries
from ringmeter.llm.encoding import TextEncoder, get_tokenizer_path
from ringmeter.llm.words import WordCache, spaced_words, split_words
from tests.compare import records, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose


def encode_texts(texts, tokenizer_name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def pack_documents(docs, tokenizer_name=queries.PACKING_TOKENIZER, **options):
    return packing.assign_length_buckets(
        packing.decompose(docs, get_tokenizer_path(tokenizer_name), **options)
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, queries.CHAT_TOKENIZER])
def test_power_of_two_chunks_reconstruct_each_document(spark, name):
    texts = [*EDGE_CASE_TEXTS, "a" + " a" * 2046, "a" + " a" * 2047]
    chunks = sorted(
        records(pack_documents(make_documents(spark, texts), name)),
        key=lambda chunk: chunk["start"],
    )
    for doc_id, ids in enumerate(encode_texts(texts, name)):
        doc_chunks = [chunk for chunk in chunks if chunk["doc_id"] == doc_id]
        lengths = [2048] * (len(ids) // 2048) + [
            1 << bit for bit in range(10, -1, -1) if len(ids) >> bit & 1
        ]
        assert (
            [chunk["length"] for chunk in doc_chunks]
            == [len(chunk["ids"]) // 4 for chunk in doc_chunks]
            == lengths
        )
        assert [chunk["start"] for chunk in doc_chunks] == [
            sum(lengths[:n]) for n in range(len(doc_chunks))
        ]
        assert (
            np.frombuffer(
                b"".join(chunk["ids"] for chunk in doc_chunks), packing.TOKEN_ID_DTYPE
            ).tolist()
            == ids
        )
        assert {chunk["doc_tokens"] for chunk in doc_chunks} == {len(ids)}

    assert len({chunk["sequence_id"] for chunk in chunks}) == len(chunks)
    assert all(
        chunk["offset"] == 0 and 2 ** chunk["bucket"] == chunk["length"]
        for chunk in chunks
    )
    buckets = [
        chunk["bucket"]
        for chunk in sorted(chunks, key=lambda chunk: chunk["sequence_id"])
    ]
    assert buckets == sorted(buckets)


def test_packs_duplicate_and_null_id_rows_deterministically(spark):
    docs = make_documents(spark, [(1, "a b")] * 30 + [(None, "a")] * 2).withColumn(
        "length", lit("clash")
    )
    sequences = collect_tuples(pack_documents(docs), "sequence_id", "doc_id", "ids")
    assert len({row[0] for row in sequences}) == len(sequences) == 62
    assert (
        collect_tuples(
            pack_documents(docs.repartition(3)), "sequence_id", "doc_id", "ids"
        )
        == sequences
    )
    assert pack_documents(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        pack_documents(docs, max_length=1000)


def test_output_is_partitioned_by_bucket(spark, tmp_path):
    packing.write_buckets(
        pack_documents(make_documents(spark, ["a " * 10]), max_length=4),
        str(tmp_path / "out"),
    )
    assert sorted(path.name for path in Path(tmp_path, "out").glob("bucket=*")) == [
        "bucket=0",
        "bucket=1",
        "bucket=2",
    ]


def test_manifest_has_checksum_for_every_chunk(spark, sample_dir):
    texts = dict(
        collect_tuples(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    ids_by_doc = dict(zip(texts, encode_texts(texts.values())))
    packed_token_counts = defaultdict(int)
    for chunk in records(queries.packed_pieces(spark, sample_dir)):
        chunk_tokens = ids_by_doc[chunk["doc_id"]][
            chunk["start"] : chunk["start"] + chunk["length"]
        ]
        assert zlib.crc32(np.array(chunk_tokens, "<u4")) == chunk["ids_crc32"]
        packed_token_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_token_counts == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }


@pytest.mark.parametrize("max_bytes", [10, 10**6])
def test_word_cache_is_correct_with_and_without_overflow(max_bytes):
    cache = WordCache(
        lambda words: pa.array([word[::-1] for word in words], pa.string()), max_bytes
    )
    for seed in range(4):
        words = sorted(set(generate_prose(seed).split()))
        assert cache(pa.array(words)).to_pylist() == [word[::-1] for word in words]


@pytest.mark.parametrize(
    ("name", "normalizer", "split"),
    [
        (queries.PACKING_TOKENIZER, None, split_words),
        (queries.CHAT_TOKENIZER, None, spaced_words),
        (queries.CHAT_TOKENIZER, normalizers.Prepend("_"), None),
    ],
)
def test_uses_per_word_encoding_only_when_token_ids_are_unchanged(
    name, normalizer, split
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    if normalizer:
        tokenizer.normalizer = normalizer
    rng = random.Random(0)
    fragments = [*"  \n\t\r\x1c\x85\xa0aZ1'sé.\u0301\u2003𝄞", "<|endoftext|>"]
    texts = [None, *("".join(rng.choices(fragments, k=i % 40)) for i in range(2_000))]
    encoder = TextEncoder(tokenizer.to_str())
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder._split is split
    assert encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == expected

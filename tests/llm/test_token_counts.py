"""Tests for WordPiece token counts against a greedy reference and the ``tokenizers`` library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models, pre_tokenizers

from ringmeter.llm import queries
from ringmeter.llm.encoding import get_tokenizer_path
from ringmeter.llm.token_counts import (
    PieceAutomaton,
    Vocabulary,
    read_vocabulary,
    with_token_counts,
)
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_prose,
)

PIECES = st.lists(st.text("abc", min_size=1, max_size=5), max_size=12)


def count_tokens_greedy(word, vocabulary):
    count, pieces = 0, vocabulary.initial
    while word:
        if not (
            longest := max(
                (piece for piece in pieces if word.startswith(piece)),
                key=len,
                default="",
            )
        ):
            return 0
        count, word, pieces = count + 1, word[len(longest) :], vocabulary.continuing
    return count


def make_word_piece_tokenizer(vocabulary):
    pieces = dict.fromkeys(
        [
            "[UNK]",
            *vocabulary.initial,
            *(f"§§{piece}" for piece in vocabulary.continuing),
        ]
    )
    token_ids = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(
        models.WordPiece(token_ids, unk_token="[UNK]", continuing_subword_prefix="§§")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    PIECES,
    PIECES,
    st.sampled_from(["", "ab", "abc"]),
    st.lists(st.text("abc", min_size=1, max_size=14)),
)
def test_automaton_counts_match_greedy_reference(initial, continuing, letters, words):
    vocabulary = Vocabulary([*initial, *letters], [*continuing, *letters])
    automaton = PieceAutomaton(vocabulary)
    assert [*map(automaton.count, words)] == [
        count_tokens_greedy(word, vocabulary) for word in words
    ]


def test_automaton_handles_greedy_worst_case_in_linear_time():
    automaton = PieceAutomaton(Vocabulary(["a"], ["a", "a" * 5_000 + "b"]))
    assert automaton.count("a" * 500_000) == 500_000


def test_counts_match_word_piece_tokenizer(spark):
    vocabulary = read_vocabulary(get_tokenizer_path(queries.WORD_PIECE_MODEL))
    texts = [text for text in EDGE_CASE_TEXTS if text != "x" * 30_000] + [
        generate_prose(1, lang="de")
    ]
    encodings = make_word_piece_tokenizer(vocabulary).encode_batch(
        [text or "" for text in texts]
    )
    expected = [
        (len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for encoding in encodings
    ]
    assert (
        collect_by_doc_id(
            with_token_counts(make_documents(spark, texts), vocabulary),
            "n_words",
            "n_tokens",
            "n_unknown",
        )
        == expected
    )
    assert sum(n_unknown for _, _, n_unknown in expected) > 0


def test_counts_every_row_and_preserves_other_columns(spark):
    vocabulary = Vocabulary(["un", "x"], ["able", "x"])
    docs = make_documents(spark, [(None, "unable ?")] * 2 + [(1, "x" * 30_000)])
    counts_df = with_token_counts(
        docs.withColumns({"n_tokens": lit("old"), "fields": lit("own")}), vocabulary
    )
    assert collect_tuples(counts_df, "doc_id", "n_tokens", "fields") == [
        (None, 3, "own")
    ] * 2 + [(1, 30_000, "own")]
    assert with_token_counts(make_documents(spark, []), vocabulary).isEmpty()


def test_reads_vocabulary_from_text_and_tokenizer_files(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##able")
    assert read_vocabulary(str(tmp_path / "vocab.txt")) == (["un"], ["able"])
    make_word_piece_tokenizer(Vocabulary(["un"], ["able"])).save(
        str(tmp_path / "pieces.json")
    )
    assert read_vocabulary(str(tmp_path / "pieces.json")) == (["[UNK]", "un"], ["able"])
    with pytest.raises(ValueError):
        read_vocabulary(get_tokenizer_path(queries.PACKING_TOKENIZER))

"""Count greedy longest-match WordPiece tokens in linear time (Song et al., "Fast WordPiece", 2021).

The vocabulary is stored in a trie. When a node has no edge for the next character, greedy matching would emit
some pieces and backtrack. The emitted pieces and the remaining suffix depend only on the node, so each node
stores the piece count (failure pops) and a failure link to the node for that suffix. This avoids both
backtracking and materializing the pieces.
"""

import json
from collections import deque
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ringmeter.llm.batches import cache_per_worker, struct_array, make_text_udf
from ringmeter.llm.frames import text_or_empty, with_struct_fields
from ringmeter.llm.words import WordCache, split_words

# A word is either a single punctuation mark or a run of other non-whitespace characters.
_PUNCTUATION = r"\p{P}!-/:-@\[-`{-~"
_WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION}]|[^\p{{White_Space}}{_PUNCTUATION}]+")

_WORD_START, _INSIDE_WORD, _NO_LINK = 0, 1, -1


class Vocabulary(NamedTuple):
    """Word-initial and continuation pieces, with their prefix markers stripped."""

    initial: list[str]
    continuing: list[str]


def read_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece ``.model``, a WordPiece ``.json``, or a text file with one piece per line."""
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in reserved_checks)
        ]
        continuing = [piece for piece in pieces if "▁" not in piece]
        initial = [piece[1:] for piece in pieces if piece.rfind("▁") == 0]
        # SentencePiece allows any single-character piece to start a word.
        return Vocabulary(
            initial + [piece for piece in continuing if len(piece) == 1], continuing
        )

    content = Path(path).read_text("utf-8")
    pieces, prefix = content.split("\n"), "##"
    if path.endswith(".json"):
        model = json.loads(content)["model"]
        pieces, prefix = model["vocab"], model.get("continuing_subword_prefix")
        if not prefix:
            raise ValueError(f"{path} does not mark the pieces that continue a word")
    return Vocabulary(
        [piece for piece in pieces if not piece.startswith(prefix)],
        [piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)],
    )


class PieceAutomaton:
    """A trie with failure links and separate roots for word-initial and continuation pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._add(_WORD_START, piece) for piece in vocabulary.initial}
        terminal_nodes |= {
            self._add(_INSIDE_WORD, piece) for piece in vocabulary.continuing
        }

        self._links = [_NO_LINK] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                is_terminal = node in terminal_nodes
                failure = (
                    (_INSIDE_WORD, 1)
                    if is_terminal
                    else self._failure(parent, character)
                )
                self._links[node], self._popped[node] = failure
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word``, or 0 if it cannot be tokenized with this vocabulary."""
        edges = self._edges
        links = self._links
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                n_pieces = n_pieces + pop_counts[node]
                node = links[node]
                if node == _NO_LINK:
                    return 0
            node = edges[node][character]
        while node not in (_INSIDE_WORD, _NO_LINK):
            n_pieces = n_pieces + pop_counts[node]
            node = links[node]
        return n_pieces if node == _INSIDE_WORD else 0

    def _add(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _failure(self, parent: int, character: str) -> tuple[int, int]:
        """Compute a non-terminal node's failure link and pop count from those of shallower nodes."""
        node = self._links[parent]
        n_pieces = self._popped[parent]
        while node != _NO_LINK and character not in self._edges[node]:
            node, n_pieces = self._links[node], n_pieces + self._popped[node]
        return (
            (_NO_LINK, 0)
            if node == _NO_LINK
            else (self._edges[node][character], n_pieces)
        )


def _build_token_counter(pieces: tuple[list[str], list[str]]) -> WordCache:
    """Build a cached counter of words, tokens and unknown words for segments split on ASCII whitespace."""
    count = PieceAutomaton(Vocabulary(*pieces)).count

    def count_segment_tokens(segments: list[str]) -> pa.Array:
        counts = [
            [count(seg)] if seg.isalnum() else [*map(count, _WORD_PATTERN.findall(seg))]
            for seg in segments
        ]
        n_unknown = np.array(
            [piece_counts.count(0) for piece_counts in counts], np.int32
        )
        return struct_array(
            n_words=np.array([*map(len, counts)], np.int32),
            n_tokens=np.array([*map(sum, counts)], np.int32) + n_unknown,
            n_unknown=n_unknown,
        )

    return WordCache(count_segment_tokens)


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    Texts are split on whitespace and punctuation and are not normalised. A word that cannot be tokenized counts
    as one unknown token. There is no limit on word or text length; null and empty texts have counts of 0.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, _build_token_counter, tuple(vocabulary)
    )

    def count_tokens(texts: pa.Array) -> pa.Array:
        segments = split_words(texts)
        counts = get_counter()(segments.distinct)
        return struct_array(
            **{
                name: segments.totals(counts.field(name).to_numpy())
                for name in counts.type.names
            }
        )

    count_tokens_udf = make_text_udf(
        count_tokens, "n_words long, n_tokens long, n_unknown long"
    )
    return with_struct_fields(docs, count_tokens_udf(text_or_empty(text_column)))

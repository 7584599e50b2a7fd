"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ringmeter.llm.batches import list_array
from ringmeter.llm.words import WordCache, spaced_words, split_words

_WORDS_PER_CALL = 256
_SPACING_PROBE = " It's 12  o'clock,\tNew York .\n\nA \u0301b\r\n\x0b\x0c- - "


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return str(Path(folder) / filename)


class TextEncoder:
    """Encodes texts as token ids, without added special tokens, truncation or padding.

    Most tokenizers encode each word independently, either without whitespace or with its leading space. A probe
    string detects which applies, and only uncached words are then tokenized, which is many times faster. Other
    tokenizers fall back to encoding whole texts.

    Each of ``markers`` is encoded as a single token. They replace the tokenizer's own special tokens, which are
    then treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str, markers: Sequence[str] = ()) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.add_tokens(list(markers))
        self._tokenizer.encode_special_tokens = bool(markers)
        self._memo = WordCache(self._encode_words)
        for splitter in (split_words, spaced_words, None):
            self._split = splitter
            if self.encode(pa.array([_SPACING_PROBE])).to_pylist() == [
                self._encode_text(_SPACING_PROBE)
            ]:
                break

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._split is None:
            return pa.array(
                [self._encode_text(text) for text in texts.to_pylist()],
                pa.list_(pa.uint32()),
            )
        words = self._split(texts)
        return words.joined(self._memo(words.distinct))

    def _encode_text(self, text: str | None) -> list[int]:
        return self._tokenizer.encode(text or "", add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        token_ids = []
        lengths = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            token_ids += encoded.ids
            word_ids = np.array(encoded.word_ids, np.int64)
            lengths[start : start + len(batch)] = np.bincount(
                word_ids, minlength=len(batch)
            )
        return list_array(np.array(token_ids, np.uint32), lengths)

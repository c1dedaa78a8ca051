"""Encode text to token ids using a `tokenizers` file, caching per distinct word when the tokenizer allows it."""

from __future__ import annotations

import os
import string
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidewater.llm.arrays import to_binary_array, from_binary_array
from tidewater.llm.texts import WordTokenCache, split_at_byte_pairs

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_TEXTS_PER_CALL, _WORDS_PER_LINE = 64, 200
# Per-word and full-text encodings of this differ if the tokenizer uses context across split points or keeps whitespace.
_PROBE_TEXT = "It's  a test, e.g. of the U.S.,\n\n\tcafé\u00a0 \u00a0 ΟΔΟΣ. 1, 2.5 end... 's \u0301 x\r\n "


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"give the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, filename)


class TextEncoder:
    """Encodes full texts to the tokenizer's ids, without added special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so tokenizer threads would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self._memo = WordTokenCache(self._encode_words)
        self._cuts = np.zeros((256, 256), bool)
        self._cuts[:, list(string.whitespace.encode())] = True
        self._cuts[np.ix_(list(string.ascii_letters.encode()), list(b".,"))] = True
        self.word_by_word = (
            self._in_words(pa.array([_PROBE_TEXT]))[0].tobytes()
            == self._encode([_PROBE_TEXT])[0]
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the start offset of each text."""
        if self.word_by_word:
            return self._in_words(texts)
        return from_binary_array(
            pa.array(self._encode(texts.to_pylist()), pa.large_binary()), np.uint32
        )

    def _in_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._memo.ids_of(split_at_byte_pairs(texts, self._cuts))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, joining the alphabetic ones into lines, which is twice as fast.

        Falls back to encoding them individually unless each produces exactly one end-of-word token.
        """
        alpha_words = [
            word for word in words if word.lstrip(string.whitespace).isalpha()
        ]
        lines = [
            " ".join(alpha_words[i : i + _WORDS_PER_LINE])
            for i in range(0, len(alpha_words), _WORDS_PER_LINE)
        ]
        ids = np.frombuffer(b"".join(self._encode(lines)), np.uint32)
        alpha_ids = to_binary_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        ).to_numpy(zero_copy_only=False)
        ids_by_word = (
            dict(zip(alpha_words, alpha_ids))
            if len(alpha_ids) == len(alpha_words)
            else {}
        )
        remaining_words = [word for word in words if word not in ids_by_word]
        ids_by_word.update(zip(remaining_words, self._encode(remaining_words)))
        return [ids_by_word[word] for word in words]

    def _encode(self, texts: list[str]) -> list[bytes]:
        batches = (
            texts[i : i + _TEXTS_PER_CALL]
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [
            array("I", encoding.ids).tobytes()
            for encodings in encoded_batches
            for encoding in encodings
        ]

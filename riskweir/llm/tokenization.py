"""Tokenization with a ``tokenizers`` definition file, encoding distinct words once per block."""

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskweir.llm.batches import sizes_to_offsets, concat_ranges

_WORD_BATCH_SIZE = 128
# The second-to-last byte of each multi-byte UTF-8 whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """Encodes texts as token IDs without special tokens, truncation or padding.

    The tokenizer file is read on the driver and its contents are serialized with the tasks.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._is_wordwise = _encodes_words_independently(json.loads(self._definition))

    def __call__(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text. Texts must be valid UTF-8."""
        if not self._is_wordwise or not any(texts):
            yield from map(self._encode, texts)
            return
        words, word_offsets = _distinct_words(texts)
        token_ids, token_offsets = self._encode_words(words.dictionary)
        word_ids = words.indices.to_numpy()
        for start, end in pairwise(word_offsets):
            text_word_ids = word_ids[start:end]
            yield token_ids[
                concat_ranges(
                    token_offsets[text_word_ids], token_offsets[text_word_ids + 1]
                )
            ]

    def _encode(self, text: bytes) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoded.ids, np.uint32)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-word offsets, encoding words together where it is safe."""
        data = words.buffers()[2].to_pybytes()
        offsets = sizes_to_offsets(pc.binary_length(words))
        is_joined = np.isin(offsets, _word_starts(data), kind="table")
        is_joined[::_WORD_BATCH_SIZE] = is_joined[-1] = False
        token_ids = np.concatenate(
            [self._encode(data[a:b]) for a, b in pairwise(offsets[~is_joined])]
        )
        return token_ids, np.searchsorted(
            sizes_to_offsets(self._token_bytes[token_ids]), offsets
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes


def _encodes_words_independently(definition: dict) -> bool:
    """Check that tokens preserve the input bytes and whitespace after a word starts a new token."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(
            all("!" <= character <= "~" for character in token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def _word_starts(text: bytes) -> np.ndarray:
    """Return the offsets of spaces and line feeds that follow a known non-whitespace character."""
    data = np.frombuffer(text, np.uint8)
    positions = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    last = data[1:][positions]
    second_last = data[positions]
    is_boundary = np.where(
        last < 0x80, last > ord(" "), ~np.isin(second_last, _UNICODE_SPACE_BYTES)
    )
    return positions[is_boundary] + 2


def _distinct_words(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return dictionary-encoded words with leading whitespace, and each text's first word index."""
    data = b"".join(texts)
    offsets = sizes_to_offsets(list(map(len, texts)))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[_word_starts(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(boundaries, offsets)

"""Tokenization of full documents using a Hugging Face ``tokenizers`` file."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.models import BPE

from cartflow.llm.arrays import (
    TextBuffer,
    to_binary_array,
    counts_to_offsets,
    iter_chunk_slices,
    make_text_udf,
)

# Larger batches contain more repeated words, so deduplication saves more work.
_POOLED_BYTES = 40 << 20
_WORDS_PER_CALL = 64

# Lookup table of bytes that can start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


@dataclass(frozen=True)
class Encoder:
    """A tokenizer's JSON definition, serialized with each task, and its end-of-document id."""

    definition: str
    end_id: int
    id_type: np.dtype
    encodes_words_apart: bool

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Self:
        """Load a tokenizer definition. The file only needs to exist on the driver."""
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        id_type = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        return cls(
            definition,
            end_id,
            id_type,
            _supports_per_word_encoding(json.loads(definition)),
        )

    def ids(self, text: Column) -> Column:
        """Tokenize a text column into ids packed as ``id_type`` bytes.

        ``end_id`` is the only special token added. Null is treated as an empty string.
        """
        return make_text_udf(self.encode, "binary", _POOLED_BYTES)(
            make_valid_utf8(text)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Tokenize an Arrow array of texts. See :meth:`ids` for the output format."""
        chunks = [texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts)]
        by_word = self.encodes_words_apart
        encoded = (
            self._encode_by_word(chunks) if by_word else map(self._encode_whole, chunks)
        )
        return pa.concat_arrays(
            [self._with_ends(offsets, ids) for offsets, ids in encoded]
        )

    def _with_ends(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        return to_binary_array(
            offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], self.end_id)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """Build the tokenizer, single-threaded by default.

        Spark gives each task one core, and every extra thread would hold its own memory.
        """
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        if self.encodes_words_apart:
            # Disable the BPE cache: words are already deduplicated, and the library never frees
            # a finished task's cache.
            model = json.loads(self.definition)["model"]
            merges = list(map(tuple, model["merges"]))
            ignore_merges = model["ignore_merges"]
            tokenizer.model = BPE(
                model["vocab"], merges, cache_capacity=0, ignore_merges=ignore_merges
            )
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token in a byte-level vocabulary, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.fill_null("").to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return counts_to_offsets(list(map(len, encodings))), np.fromiter(
            ids, self.id_type
        )

    def _encode_by_word(
        self, chunks: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the same ids as :meth:`_encode_whole`, encoding each distinct word only once."""
        word_offsets, words = zip(*map(_split_before_words, chunks))
        dict_chunks = pa.chunked_array(words).dictionary_encode().chunks
        ids_by_word = self._encode_words(dict_chunks[-1].dictionary)
        for offsets, chunk in zip(word_offsets, dict_chunks, strict=True):
            ids = TextBuffer.of(ids_by_word.take(chunk.indices))
            yield ids.bounds[offsets] // self.id_type.itemsize, ids.data.view(
                self.id_type
            )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Space-prefixed words are safe to encode concatenated."""
        buffer = TextBuffer.of(words)
        prefixes = buffer.octets[buffer.bounds[:-1]]
        can_concat = (prefixes & 0xFF == ord(" ")) & ~_MAY_START_SPACE[
            (prefixes >> 8) & 0xFF
        ]
        can_concat &= np.diff(buffer.bounds) > 1
        is_batch_start = ~can_concat | (np.arange(len(words)) % _WORDS_PER_CALL == 0)
        batches = to_binary_array(
            buffer.bounds[np.append(is_batch_start, True)], buffer.data
        )
        ids = np.concatenate(
            [
                self._encode_whole(batches[chunk_slice].cast("string"))[1]
                for chunk_slice in iter_chunk_slices(batches, 1 << 16)
            ]
        )
        return to_binary_array(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), buffer.bounds),
            ids,
        )


def _split_before_words(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts into words that keep their leading space.

    Returns the per-text offsets and the flattened words, followed by an empty sentinel.
    """
    texts = TextBuffer.of(column)
    spaces = np.flatnonzero(texts.data[:-1] == ord(" "))
    is_split = np.zeros(len(texts.data) + 1, bool)
    is_split[texts.bounds] = True
    is_split[
        spaces[~_MAY_START_SPACE[texts.data[spaces + 1]] & ~is_split[spaces + 1]]
    ] = True
    splits = np.flatnonzero(is_split)
    return np.searchsorted(splits, texts.bounds), to_binary_array(
        np.append(splits, splits[-1]), texts.data
    )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check for plain byte-level BPE, where a space before a word always starts a token."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )

    def is_supported_token(token: dict) -> bool:
        is_one_word = token["content"].isascii() and " " not in token["content"]
        return is_one_word and not (token["lstrip"] or token["rstrip"])

    return (
        definition["normalizer"] is None
        and required_settings.items() <= pre_tokenizer.items()
        and model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(map(is_supported_token, definition["added_tokens"]))
    )

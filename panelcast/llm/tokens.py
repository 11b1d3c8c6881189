"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import json
import os
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from panelcast.llm.arrays import (
    Ragged,
    rebatch_by_text_size,
    lists_to_ragged,
    utf8_bytes,
)
from panelcast.sources.files import read_text

# Token id layout in binary columns: little-endian unsigned 32-bit integers.
ID_FORMAT = "<u4"

# Preprocessing steps of word-level BPE vocabularies, which drop whitespace and encode each word independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# A contiguous range of ASCII punctuation. With the steps above, each starts a new word when it follows a letter.
_PUNCTUATION_MARKS = "!\"#$%&'()*+,-./"

# Cached words are rehashed for every slice, so a slice should hold several times as many words as the cache.
_SLICE_BYTES = 16 * 1024 * 1024
_WORDS_PER_CALL = 256
_MAX_CACHED_WORDS = 600_000


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return f"{directory.rstrip('/')}/{filename}"


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether a word's token ids are context-independent and its last token has an end-of-word suffix."""
    model = definition["model"]
    separators = set(string.whitespace + _PUNCTUATION_MARKS)
    return (
        (definition.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition.get("pre_tokenizer") or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and model.get("end_of_word_suffix") == "</w>"
        and not model.get("dropout")
        and not any(
            token["single_word"]
            or token["content"].isalpha()
            or separators & set(token["content"])
            for token in definition["added_tokens"]
        )
    )


class _TextEncoder:
    """Encoder that runs the tokenizer on each full text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def encode(self, texts: pa.Array) -> Ragged:
        ids = [self._ids(text) for text in texts.to_pylist()]
        return Ragged.of_sizes(np.concatenate(ids), list(map(len, ids)))


class _WordEncoder(_TextEncoder):
    """Encoder that produces the same ids several times faster by caching words and tokenizing only cache misses."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self._tokenizer.get_vocab()
        suffix = self._tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _encoded_together(self, words: Sequence[str]) -> Iterable[tuple[str, bytes]]:
        """Encode words in one call and split the ids at end-of-word tokens. Return no pairs if a word has several."""
        ids = self._ids(" ".join(words))
        id_bytes = ids.tobytes()
        end_offsets = (np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize
        encodings = [
            id_bytes[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]
        return zip(words, encodings) if len(encodings) == len(words) else ()

    def _id_lists(self, words: list[str]) -> pa.Array:
        alphabetic_batches = batched(
            (word for word in words if word.lstrip(" ").isalpha()), _WORDS_PER_CALL
        )
        encoding_by_word = dict(
            chain.from_iterable(map(self._encoded_together, alphabetic_batches))
        )
        encodings = [
            encoding_by_word.get(word) or self._ids(word).tobytes() for word in words
        ]
        ids = np.frombuffer(b"".join(encodings), np.uint32)
        return Ragged.of_sizes(
            ids, np.fromiter(map(len, encodings), np.int64) // ids.itemsize
        ).as_lists()

    def _looked_up(self, words: pa.Array) -> Ragged:
        """Return each word's token ids. Dictionary indices follow first appearance, so cached words keep theirs."""
        n_cached = len(self._known_words)
        dict_encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        uncached_words = (
            dict_encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        ids = pa.concat_arrays([self._known_ids, self._id_lists(uncached_words)])
        # Words seen first tend to be the most frequent, so keep those in the cache.
        self._known_words, self._known_ids = (
            dict_encoded.dictionary[:_MAX_CACHED_WORDS],
            ids[:_MAX_CACHED_WORDS],
        )
        return lists_to_ragged(ids.take(dict_encoded.indices[n_cached:]))

    def encode(self, texts: pa.Array) -> Ragged:
        data, text_starts = utf8_bytes(texts)
        data = np.where((data - np.uint8(9)) < 5, np.uint8(ord(" ")), data)
        is_letter = ((data | np.uint8(32)) - np.uint8(ord("a"))) < 26
        is_start = np.append(data == ord(" "), True)
        is_start[1:-1] |= is_letter[:-1] & (
            (data[1:] - np.uint8(ord(_PUNCTUATION_MARKS[0]))) < len(_PUNCTUATION_MARKS)
        )
        is_start[text_starts] = True
        word_starts = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(data)
        )
        ids_by_word = self._looked_up(words)
        return Ragged(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(word_starts, text_starts)],
        )


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer, its end-of-document token id and the bit width of the largest id."""

    shared: Broadcast
    end_id: int
    id_bits: int

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield batch slices with the token ids of each ``text``, terminated by ``end_id``. Runs inside a task."""
        # Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = (_WordEncoder if state["by_word"] else _TextEncoder)(
                state["definition"]
            )
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            ids = state["encoder"].encode(batch["text"])
            yield batch, Ragged.of_sizes(
                np.insert(ids.values, ids.offsets[1:], self.end_id), ids.sizes + 1
            )


def load_vocabulary(spark: SparkSession, path: str, end_id: int) -> Vocabulary:
    """Read a tokenizer file once and broadcast it, so that executors do not need the file.

    ``path`` is a local path on the driver or a URI that Spark can read. The tokenizer adds no special tokens of its
    own, and neither pads nor truncates.
    """
    definition = read_text(
        spark, path if ":/" in path else f"file://{os.path.abspath(path)}"
    )
    max_id = max(1, end_id, *Tokenizer.from_str(definition).get_vocab().values())
    state = {
        "definition": definition,
        "by_word": _encodes_words_independently(json.loads(definition)),
    }
    return Vocabulary(spark.sparkContext.broadcast(state), end_id, max_id.bit_length())

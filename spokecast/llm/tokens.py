"""Tokenize documents and split them into pieces that fit in a training sequence."""

import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from spokecast.llm.batches import (
    to_binary_array,
    split_batches,
    sizes_to_offsets,
    chunk_by_size,
    to_list_array,
    concat_ranges,
    split_words,
)
from spokecast.llm.corpus import map_texts, select_doc_texts

WORD_CACHE_SIZE = 1_000_000
ENCODE_BATCH_BYTES = 128 * 2**10
WORDS_PER_LINE = 200

# Sentinel that rarely occurs in text. Marks word boundaries when words are encoded as one string.
SEPARATOR = "\x01"

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the result into pieces.

    Returns ``(doc_id, piece, start, length, ids)``, where ``ids`` holds little-endian uint32
    values. Only documents longer than ``max_length`` tokens are split, into full pieces and a
    remainder. Set ``by_word`` if the tokenizer drops whitespace and encodes each word
    independently; each distinct word is then encoded once per task.

    Null or empty text yields only ``eos_id``. Rows with a null id are dropped, and rows that share
    an id are treated as one document. The tokenizer file is read on the driver.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file).to_str()
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches):
            encoder = encoder or _CachingEncoder(tokenizer_json.value)
            texts = batch["text"].fill_null("")
            ids = encoder.by_word(texts) if by_word else encoder.whole(texts)
            yield _split_into_pieces(batch["doc_id"], ids, max_length, eos_id)

    return map_texts(select_doc_texts(docs), tokenize_batches, PIECE_COLUMNS)


class _CachingEncoder:
    """Tokenizer wrapper that caches the token ids of previously seen words."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def whole(self, texts: pa.Array) -> pa.Array:
        ids, sizes = [np.empty(0, np.uint32)], []
        for chunk in chunk_by_size(
            pc.binary_length(texts).to_numpy(), ENCODE_BATCH_BYTES
        ):
            strings = texts[chunk].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            sizes += map(len, encodings)
            flat_ids = itertools.chain.from_iterable(
                encoding.ids for encoding in encodings
            )
            ids.append(np.fromiter(flat_ids, np.uint32))
        return to_list_array(np.concatenate(ids), sizes_to_offsets(sizes))

    def by_word(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        self._words, self._ids = (
            self._words[:WORD_CACHE_SIZE],
            self._ids[:WORD_CACHE_SIZE],
        )
        codes = pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words.vocabulary), -1)
        cache_idx[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        cache_misses = words.vocabulary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(cache_misses))
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, *self._each_word(cache_misses)])
        ids = self._ids.take(cache_idx[words.codes])
        return to_list_array(ids.values, ids.offsets.to_numpy()[words.bounds])

    def _each_word(self, words: pa.Array) -> Iterator[pa.Array]:
        """Yield the same ids as ``whole(words)`` in chunks, encoding each chunk as one string.

        This is much faster because per-call overhead exceeds the cost of encoding a single word.
        """
        offsets = np.append(np.arange(0, len(words), WORDS_PER_LINE), len(words))
        encoded_lines = self.whole(
            pc.binary_join(to_list_array(words, offsets), f" {SEPARATOR} ")
        )
        separator_ids = self.whole(pa.array([SEPARATOR])).values.to_numpy()
        for line, (start, stop) in zip(encoded_lines, itertools.pairwise(offsets)):
            ids = line.values.to_numpy()
            ends = np.flatnonzero(np.append(np.isin(ids, separator_ids), True))
            if len(separator_ids) == 1 and len(ends) == stop - start:
                yield to_list_array(
                    np.delete(ids, ends[:-1]), np.append(0, ends - np.arange(len(ends)))
                )
            else:
                yield self.whole(words[start:stop])


def _split_into_pieces(
    doc_ids: pa.Array, ids: pa.Array, max_length: int, eos_id: int
) -> pa.RecordBatch:
    offsets = ids.offsets.to_numpy()
    flat_ids = np.insert(ids.values.to_numpy(), offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    sizes = np.diff(offsets) + 1
    n_pieces = -(-sizes // max_length)
    doc_idx = np.repeat(np.arange(len(sizes)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    length = np.minimum(max_length, sizes[doc_idx] - piece_idx * max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": length,
            "ids": to_binary_array(flat_ids, sizes_to_offsets(length)),
        }
    )

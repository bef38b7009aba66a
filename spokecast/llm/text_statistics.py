"""Language-independent word, line and character statistics."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokecast.llm.batches import (
    split_batches,
    sizes_to_offsets,
    byte_class,
    run_start_mask,
    count_per_segment,
    flatten_bytes,
    in_byte_class,
    mix64,
    offsets_to_parent_indices,
    split_words,
)
from spokecast.llm.corpus import map_texts

REPEAT_WINDOW = 3
CHARACTER_CLASSES = {
    "n_symbols": byte_class(b"#*$%&|<>"),
    "n_punctuation": byte_class(string.punctuation.encode()),
    "n_capitals": byte_class(string.ascii_uppercase.encode()),
    "n_digits": byte_class(string.digits.encode()),
}
STATISTICS = [
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *CHARACTER_CLASSES,
]


def text_statistics(docs: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Return each row's ``passthrough_cols`` and the ``STATISTICS`` of its full ``text``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_repeat_words`` counts words covered by a repeated word trigram. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` counts those that duplicate an earlier line. All counts are zero for
    null text.
    """
    fields = [
        docs.select(*passthrough_cols).schema.toDDL(),
        *(f"{name} long" for name in STATISTICS),
    ]
    return map_texts(
        docs.select(*passthrough_cols, col("text").cast("string")),
        _count,
        ",".join(fields),
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts = batch["text"].fill_null("")
        data, offsets = flatten_bytes(texts)
        char_counts = [
            count_per_segment(in_byte_class(data, char_class), offsets)
            for char_class in CHARACTER_CLASSES.values()
        ]
        passthrough = batch.drop_columns("text")
        yield pa.record_batch(
            [
                *passthrough.columns,
                *_word_counts(texts),
                *_line_counts(texts),
                *char_counts,
            ],
            [*passthrough.column_names, *STATISTICS],
        )


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    words = split_words(texts)
    char_offsets = sizes_to_offsets(
        pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    )

    doc_idx = offsets_to_parent_indices(words.bounds)
    codes = words.codes.astype(np.uint64)
    starts = np.flatnonzero(
        doc_idx[: 1 - REPEAT_WINDOW] == doc_idx[REPEAT_WINDOW - 1 :]
    )
    ngram_hashes = doc_idx[starts].astype(np.uint64) + 1
    for offset in range(REPEAT_WINDOW):
        ngram_hashes = mix64(ngram_hashes) + codes[starts + offset]
    order = np.argsort(ngram_hashes)
    is_run_start = run_start_mask(ngram_hashes[order])
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[
        starts[order[~(is_run_start & np.roll(is_run_start, -1))], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return (
        np.diff(words.bounds),
        np.diff(char_offsets[words.bounds]),
        count_per_segment(is_repeated, words.bounds),
    )


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, ...]:
    lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.values)).to_numpy() > 0
    )
    doc_idx = offsets_to_parent_indices(lines.offsets.to_numpy())
    line_keys = np.sort(
        (doc_idx << 32 | lines.values.dictionary_encode().indices.to_numpy())[
            is_nonblank
        ]
    )
    return (
        np.bincount(line_keys >> 32, minlength=len(texts)),
        np.bincount(line_keys[~run_start_mask(line_keys)] >> 32, minlength=len(texts)),
    )

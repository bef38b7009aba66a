"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: each *segment* covers a few megabytes of whole texts and has
one posting list per term. List sizes are independent of corpus size, even for frequent terms, and
building the index needs no shuffle. A search reads only the posting lists of the query terms, and
routes each phrase only to the segments that contain its rarest term.

A term is a run of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    explode,
    inline,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokecast.llm.batches import (
    BATCH_BYTES,
    to_binary_array,
    split_batches,
    sizes_to_offsets,
    byte_class,
    chunk_by_size,
    flatten_bytes,
    concat_ranges,
    split_words,
)
from spokecast.llm.corpus import lower_ascii, map_texts, select_doc_texts
from spokecast.operators.skew import hint_join_strategy
from spokecast.sources.tables import materialize

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TERM_BYTES = byte_class(
    [*(string.digits + string.ascii_lowercase).encode(), *range(128, 256)]
)

PHRASES_PER_BLOCK = 250_000
CANDIDATES_PER_BATCH = 500_000

# Each row holds a term's positions in a segment, delta-encoded as 32-bit gaps. Each segment also
# has one metadata row, with a null term, that lists its documents and their word counts.
SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "occurrences": pa.int64(),
        "gaps": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


def extract_terms(text: Column) -> Column:
    """Tokenize a text into an ordered array of terms, using the same rules as the index."""
    return regexp_extract_all(lower_ascii(text), lit(TERM_PATTERN), 0)


@dataclass(frozen=True)
class PositionalIndex:
    """The stored postings of a corpus. A null or empty text is a document without words."""

    rows: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = BATCH_BYTES
    ) -> "PositionalIndex":
        """Index every word of every document and write a new Parquet table at ``path``."""

        def index_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, segment_bytes):
                yield from _segment_rows(batch)

        map_texts(
            select_doc_texts(docs), index_batches, from_arrow_schema(SCHEMA)
        ).write.parquet(path)
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load the index that ``build`` wrote to ``path``."""
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return ``(doc_id, n_words)`` for every indexed document."""
        pairs = inline(arrays_zip("doc_ids", "lengths"))
        return (
            self.rows.where("occurrences IS NULL")
            .select(pairs)
            .toDF("doc_id", "n_words")
        )

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        fuse: bool = False,
        phrases_per_block: int = PHRASES_PER_BLOCK,
    ) -> DataFrame:
        """Search for phrases ``(query_id, terms)`` and return ``(query_id, doc_id, start, end)``.

        A match contains the terms in order with at most ``slop`` intervening words in total. The
        shortest match at each start position is returned, in word positions with an exclusive end.
        With ``fuse``, overlapping matches for a ``query_id`` may be merged into a single span. An
        empty phrase matches nothing. Each segment processes phrases in blocks of bounded size.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        phrases = (
            phrases.select("query_id", "terms").where("size(terms) > 0").distinct()
        )
        phrases = materialize(phrases, "phrases")
        num_blocks = max(1, math.ceil(phrases.count() / phrases_per_block))
        phrases = phrases.withColumn(
            "block", pmod(F.hash("query_id", "terms"), lit(num_blocks))
        )
        phrase_terms = phrases.withColumn("term", explode("terms"))

        query_terms = materialize(
            phrase_terms.select("term", "block").distinct(), "query-terms"
        )
        postings = self.rows.join(hint_join_strategy(query_terms), "term")
        term_counts = postings.groupBy("term", "block").agg(
            F.sum("occurrences").alias("total")
        )
        rarest_terms = (
            phrase_terms.join(term_counts, ["term", "block"], "left")
            .groupBy("query_id", "terms", "block")
            .agg(min_by("term", struct("total", "term")).alias("term"))
        )
        rarest_terms = hint_join_strategy(materialize(rarest_terms, "rarest-terms"))
        segment_queries = (
            self.rows.select("segment", "term")
            .toDF("home", "term")
            .join(rarest_terms, "term")
        )

        block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
        segment_metadata = self.rows.where("term IS NULL").withColumn(
            "block", block_ids
        )
        key_type = phrases.schema["query_id"].dataType.simpleString()
        return (
            postings.unionByName(segment_metadata)
            .groupBy("segment", "block")
            .cogroup(segment_queries.groupBy("home", "block"))
            .applyInArrow(
                lambda rows, queries: _search_segment(rows, queries, slop, fuse),
                f"query_id {key_type}, doc_id long, start long, end long",
            )
        )


def _segment_rows(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words = split_words(pc.ascii_lower(docs["text"]), TERM_BYTES)
    keys = np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(words.codes)))
    positions = keys.astype(np.uint32)
    counts = np.bincount(words.codes)
    offsets = sizes_to_offsets(counts)
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]

    ids = docs["doc_id"].to_numpy()
    nulls = pa.nulls(len(counts), pa.list_(pa.int64()))
    postings = [
        np.full(len(counts), ids[0]),
        words.vocabulary,
        counts,
        to_binary_array(gaps, offsets),
    ]
    yield pa.record_batch([*postings, nulls, nulls], SCHEMA)
    yield pa.record_batch(
        [ids[:1], [None], [None], [None], [ids], [np.diff(words.bounds)]], SCHEMA
    )


class _Postings:
    """A subset of a segment's posting lists, as one sorted array of (list id, position) keys."""

    def __init__(self, rows: pa.Table):
        self._terms = rows["term"].combine_chunks()
        counts = rows["occurrences"].to_numpy()
        self._bounds = sizes_to_offsets(counts)
        prefix_sums = sizes_to_offsets(flatten_bytes(rows["gaps"])[0].view(np.uint32))
        base_keys = (np.arange(len(counts)) << 32) - prefix_sums[self._bounds[:-1]]
        self._keys = np.append(prefix_sums[1:] + np.repeat(base_keys, counts), 1 << 62)
        self._counts = np.append(counts, 0)

    def number(self, terms: pa.Array) -> np.ndarray:
        """Return each term's posting list id. Terms not in the segment map to an empty list."""
        term_ids = pc.index_in(terms, self._terms).fill_null(len(self._terms))
        return term_ids.to_numpy().astype(np.int64)

    def _next(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, return a position past the end of the segment.
        """
        next_keys = self._keys[
            np.searchsorted(self._keys, (term_ids << 32) + positions)
        ]
        return np.minimum(next_keys - (term_ids << 32), 1 << 32)

    def matches(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(phrase_idx, start, end)`` matches for phrases of equal length.

        The shortest posting lists are intersected first.
        """
        offsets = np.argsort(self._counts[phrases], axis=1)
        term_ids = np.take_along_axis(phrases, offsets, axis=1)
        sizes = self._counts[term_ids[:, 0]]
        for chunk in chunk_by_size(sizes * (slop + 1), CANDIDATES_PER_BATCH):
            phrase_idx = np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk])
            positions = (
                self._keys[
                    concat_ranges(self._bounds[term_ids[chunk, 0]], sizes[chunk])
                ]
                & 0xFFFFFFFF
            )
            starts = (positions - offsets[phrase_idx, 0])[:, None] - np.arange(slop + 1)
            candidates = np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0])
            phrase_idx = candidates >> 32
            start = candidates & 0xFFFFFFFF
            for rank in range(1, phrases.shape[1]):
                expected_pos = start + offsets[phrase_idx, rank]
                within_slop = (
                    self._next(term_ids[phrase_idx, rank], expected_pos)
                    <= expected_pos + slop
                )
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
            end = start
            for term in phrases.T:
                end = self._next(term[phrase_idx], end) + 1
            is_match = self._next(phrases[phrase_idx, 0], start) == start
            is_match &= end - start <= phrases.shape[1] + slop
            yield phrase_idx[is_match], start[is_match], end[is_match]


def _merge_matches(
    query_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    starts = np.sort(query_idx << 32 | start)
    ends = np.sort(query_idx << 32 | end)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] >= ends[:-1]
    return (
        starts[is_new_span] >> 32,
        starts[is_new_span] & 0xFFFFFFFF,
        ends[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
    )


def _search_segment(
    rows: pa.Table, queries: pa.Table, slop: int, fuse: bool
) -> pa.Table:
    metadata = rows.filter(rows["term"].is_null())
    doc_ids = pc.list_flatten(metadata["doc_ids"]).to_numpy()
    doc_offsets = sizes_to_offsets(pc.list_flatten(metadata["lengths"]).to_numpy())
    postings = _Postings(rows.filter(rows["term"].is_valid()))

    query_ids = queries["query_id"].combine_chunks().dictionary_encode("encode")
    phrase_to_query = query_ids.indices.to_numpy().astype(np.int64)
    lengths = pc.list_value_length(queries["terms"]).to_numpy()
    term_ids = postings.number(pc.list_flatten(queries["terms"]))
    phrase_offsets = sizes_to_offsets(lengths)
    matches = [np.empty((3, 0), np.int64)]
    for length in np.unique(lengths):
        same_length_idx = np.flatnonzero(lengths == length)
        phrases = term_ids[phrase_offsets[same_length_idx, None] + np.arange(length)]
        for phrase_idx, start, end in postings.matches(phrases, slop):
            within_doc = (
                end <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
            )
            spans = (
                phrase_to_query[same_length_idx[phrase_idx[within_doc]]],
                start[within_doc],
                end[within_doc],
            )
            matches.append(np.stack(_merge_matches(*spans) if fuse else spans))
    query_idx, start, end = np.hstack(matches)
    doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
    return pa.table(
        {
            "query_id": query_ids.dictionary.take(query_idx),
            "doc_id": doc_ids[doc_idx],
            "start": start - doc_offsets[doc_idx],
            "end": end - doc_offsets[doc_idx],
        }
    )

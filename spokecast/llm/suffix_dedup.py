"""Exact substring deduplication of a corpus using sharded suffix arrays.

A *window* is a byte string of the minimum length. All duplicate windows are found in three steps:

1. Equal windows have equal anchors, so only *passages* around repeated anchors are candidates.
2. Passages are partitioned into shards of bounded size, co-locating similar ones. Each shard's
   suffix array and LCP array identify its local duplicates, which account for most duplicates.
3. A window that is unique in its shard may be duplicated in another. Its hash selects one shard to
   probe, avoiding pairwise shard merges, and a binary search of that suffix array verifies it.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    first,
    inline,
    lag,
    lead,
    lit,
    pmod,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spokecast.llm.anchors import anchor_runs, window_anchors, window_hashes
from spokecast.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    concat_ranges,
)
from spokecast.llm.corpus import map_texts, merge_spans, select_doc_texts, bind_once
from spokecast.llm.suffix_array import lcp_array, contains_substrings, suffix_array
from spokecast.operators.skew import hint_join_strategy, join_lookup_table
from spokecast.sources.tables import Materializer, materialize, working_tables

SPAN_COLUMNS = "doc_id long, start long, end long"

# `suffixes` is the suffix array, filtered to one offset per window that may occur in another shard.
SHARD_COLUMNS = (
    "shard long, text binary, bounds array<long>, doc_ids array<long>, starts array<long>,"
    f" suffixes binary, alone binary, repeats array<struct<{SPAN_COLUMNS}>>"
)


@dataclass(frozen=True)
class SuffixDedup:
    """Finds the UTF-8 byte ranges covered by duplicate substrings of at least ``min_bytes``.

    All occurrences count, including the first and overlapping ones, within or across documents, but
    a substring never crosses a document boundary. Null text is treated as empty. Rows with a null
    id are dropped, and rows that share an id are treated as one document. Other columns are
    ignored, and empty input produces empty output. ``shard_bytes`` bounds the suffix array size
    regardless of text length or frequency, and does not affect the result.
    """

    min_bytes: int = 200
    shard_bytes: int = 2**19

    def __post_init__(self):
        if self.min_bytes < 1 or self.shard_bytes < 16:
            raise ValueError("min_bytes must be positive and shard_bytes 16 at least")

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return maximal duplicate byte ranges as ``(doc_id, spans)`` for documents with any."""
        with working_tables(docs.sparkSession, "suffix-shards") as store:
            shards = self._sorted_shards(select_doc_texts(docs), store)
            local_spans = shards.select(inline("repeats"))
            return materialize(
                merge_spans(local_spans.union(self._across(shards))), "repeats"
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans and return ``(doc_id, n_bytes, spans, kept)``.

        ``kept`` is binary because a span boundary may split a multi-byte character.
        """
        docs = select_doc_texts(docs)
        with_spans = docs.join(
            hint_join_strategy(self.repeated_spans(docs)), "doc_id", "left"
        )
        data = coalesce("text", lit("")).cast("binary")
        spans = col("spans")
        return with_spans.select(
            "doc_id",
            F.length(data).cast("long").alias("n_bytes"),
            coalesce(spans, array()).alias("spans"),
            when(spans.isNull(), data)
            .otherwise(_remove_spans(data, spans))
            .alias("kept"),
        )

    def _sorted_shards(self, docs: DataFrame, store: Materializer) -> DataFrame:
        with working_tables(docs.sparkSession, "passages") as store_temp:
            passages = self._dealt(self._passages(docs, store_temp), store_temp)
            shard_anchors = passages.select("shard", explode("anchors").alias("anchor"))
            anchor_flags = shard_anchors.groupBy("anchor").agg(
                (F.min("shard") < F.max("shard")).alias("crosses")
            )
            shared_anchors = shard_anchors.join(
                store_temp(anchor_flags.filter("crosses")), "anchor", "left_semi"
            )

            ranges = collect_list(struct("shard", "start", "size")).alias("wanted")
            ranges = hint_join_strategy(
                store_temp(passages.groupBy("doc_id").agg(ranges))
            )
            texts = docs.join(ranges, "doc_id").select(
                "doc_id", inline(_extract_passages("text", "wanted"))
            )
            cogrouped = texts.groupBy("shard").cogroup(shared_anchors.groupBy("shard"))
            length = self.min_bytes
            return store(
                cogrouped.applyInArrow(
                    lambda rows, anchors: _sort_shard(rows, anchors, length),
                    SHARD_COLUMNS,
                )
            )

    def _passages(self, docs: DataFrame, store: Materializer) -> DataFrame:
        """Return ``(doc_id, start, size, anchors)`` for runs of windows with repeated anchors."""
        max_windows = self.shard_bytes // 16
        with working_tables(docs.sparkSession, "anchors") as store_temp:
            find_runs = functools.partial(
                anchor_runs, length=self.min_bytes, longest=max_windows
            )
            schema = "doc_id long, start int, windows int, anchor long, uses long"
            runs = store_temp(map_texts(docs, find_runs, schema))
            anchor_counts = runs.groupBy("anchor").agg(F.sum("uses").alias("uses"))
            repeated_anchors = store_temp(
                anchor_counts.filter("uses > 1").select("anchor")
            )

            doc_window = Window.partitionBy("doc_id").orderBy("start")
            start = col("start")
            is_continuation = lag(start + col("windows")).over(doc_window) == start
            is_continuation &= start % max_windows > 0
            return store(
                runs.join(repeated_anchors, "anchor", "left_semi")
                .withColumn("opening", when(is_continuation, None).otherwise(start))
                .withColumn("first", F.max("opening").over(doc_window))
                .groupBy("doc_id", col("first").alias("start"))
                .agg(
                    (F.sum("windows") + self.min_bytes - 1).cast("int").alias("size"),
                    collect_set("anchor").alias("anchors"),
                )
            )

    def _dealt(self, passages: DataFrame, store: Materializer) -> DataFrame:
        """Assign each passage a ``shard`` by hashing its minimum anchor, salting skewed keys."""
        passages = passages.withColumn("family", array_min("anchors"))
        n_shards = math.ceil(
            (passages.agg(F.sum("size")).first()[0] or 1) / self.shard_bytes
        )
        n_salts = ceil(F.sum("size") / (self.shard_bytes / 4)).alias("salts")
        skewed_keys = store(passages.groupBy("family").agg(n_salts).filter("salts > 1"))
        salt = pmod(xxhash64("doc_id", "start"), coalesce("salts", lit(1)))
        shard = pmod(xxhash64("family", salt), lit(n_shards))
        return join_lookup_table(passages, skewed_keys, ["family"]).withColumn(
            "shard", shard
        )

    def _across(self, shards: DataFrame) -> DataFrame:
        """Return the spans of windows that are unique in their shard but occur in another."""
        length = self.min_bytes
        windows = map_texts(
            shards.select("shard", "text", "suffixes", "alone"),
            functools.partial(_hash_shard_windows, length=length),
            "hash long, asker long, position int",
        )
        # Each shard with a given hash probes the next in a ring, avoiding skew on common windows.
        by_hash = Window.partitionBy("hash").orderBy("asker")
        target_shard = coalesce(
            lead("asker").over(by_hash), first("asker").over(by_hash)
        )
        lookups = windows.select("asker", "position", target_shard.alias("partner"))
        lookups = lookups.filter("position IS NOT NULL AND partner != asker")
        probes = (
            shards.select("shard", "text", "bounds", "doc_ids", "starts")
            .groupBy("shard")
            .cogroup(lookups.groupBy("asker"))
            .applyInArrow(
                lambda shard, shard_lookups: _build_probes(
                    shard, shard_lookups, length
                ),
                f"{SPAN_COLUMNS}, partner long, probe binary",
            )
        )
        return (
            shards.select("shard", "text", "suffixes")
            .groupBy("shard")
            .cogroup(probes.groupBy("partner"))
            .applyInArrow(
                lambda shard, shard_probes: _match_probes(shard, shard_probes, length),
                SPAN_COLUMNS,
            )
        )


def _extract_passages(text_col: str, ranges_col: str) -> Column:
    def extract(data: Column, span: Column) -> Column:
        passage = substring(data, span.start + 1, span.size)
        return struct(
            span.shard.alias("shard"), span.start.alias("start"), passage.alias("text")
        )

    data = col(text_col).cast("binary")
    return bind_once(
        data,
        lambda doc_bytes: transform(ranges_col, lambda span: extract(doc_bytes, span)),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def extract_gaps(doc_bytes: Column) -> Column:
        return zip_with(
            array_prepend(spans["end"], lit(0).cast("long")),
            array_append(spans["start"], F.length(doc_bytes).cast("long")),
            lambda start, end: substring(doc_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    return array_join(bind_once(data, extract_gaps), "").cast("binary")


def _consecutive_runs(
    positions: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive positions within a group."""
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (np.diff(positions) != 1) | (np.diff(group_ids) != 0)
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(positions))


@dataclass(frozen=True)
class _Passages:
    """Concatenated passages, with the source document and offset of each."""

    data: np.ndarray
    bounds: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, column: str) -> "_Passages":
        starts = rows["start"].to_numpy().astype(np.int64)
        return cls(*flatten_bytes(rows[column]), rows["doc_id"].to_numpy(), starts)

    def windows(self, length: int) -> np.ndarray:
        return concat_ranges(self.bounds[:-1], np.diff(self.bounds) - length + 1)

    def passage_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def origin(self, positions: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        passage_idx = self.passage_of(positions)
        start = self.starts[passage_idx] + positions - self.bounds[passage_idx]
        return {
            "doc_id": self.doc_ids[passage_idx],
            "start": start,
            "end": start + sizes,
        }

    def spans(self, windows: np.ndarray, length: int) -> pa.RecordBatch:
        run_starts, run_lengths = _consecutive_runs(windows, self.passage_of(windows))
        return pa.record_batch(
            self.origin(windows[run_starts], run_lengths + length - 1)
        )


def _sort_shard(rows: pa.Table, shared_anchors: pa.Table, length: int) -> pa.Table:
    passages = _Passages.of(rows, "text")
    order = suffix_array(passages.data, length)
    window_ids = np.cumsum(lcp_array(passages.data, order, length) < length)

    is_full_window = np.zeros(len(order), bool)
    is_full_window[passages.windows(length)] = True
    order, window_ids = order[is_full_window[order]], window_ids[is_full_window[order]]
    is_unique = np.bincount(window_ids)[window_ids] == 1
    repeats = passages.spans(np.sort(order[~is_unique]), length).to_struct_array()

    anchors = pa.array(window_anchors(passages.data, length)[0].view(np.int64))
    has_shared_anchor = pc.is_in(anchors, shared_anchors["anchor"]).to_numpy(
        zero_copy_only=False
    )
    is_candidate = has_shared_anchor[order] & (np.diff(window_ids, prepend=0) > 0)
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "text": [passages.data.tobytes()],
            "bounds": [passages.bounds],
            "doc_ids": [passages.doc_ids],
            "starts": [passages.starts],
            "suffixes": [order[is_candidate].astype(np.int32).tobytes()],
            "alone": [is_unique[is_candidate].tobytes()],
            "repeats": to_list_array(repeats, np.array([0, len(repeats)])),
        }
    )


def _hash_shard_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, text, suffixes, is_unique in zip(*batch.columns):
            positions = np.frombuffer(suffixes.as_py(), np.int32)
            hashes = window_hashes(np.frombuffer(text.as_py(), np.uint8), length)[
                positions
            ]
            yield pa.record_batch(
                {
                    "hash": hashes.view(np.int64),
                    "asker": np.full(len(positions), shard.as_py()),
                    "position": pa.array(
                        positions, mask=~np.frombuffer(is_unique.as_py(), bool)
                    ),
                }
            )


def _build_probes(shard: pa.Table, lookups: pa.Table, length: int) -> pa.Table:
    """Build the probes to send to each target shard, merging consecutive windows into one probe."""
    metadata = (
        pc.list_flatten(shard[name]).to_numpy()
        for name in ("bounds", "doc_ids", "starts")
    )
    passages = _Passages(flatten_bytes(shard["text"])[0], *metadata)
    packed = np.sort(
        lookups["partner"].to_numpy() << 32 | lookups["position"].to_numpy()
    )
    target_shards = packed >> 32
    positions = packed & 0xFFFFFFFF
    run_starts, run_lengths = _consecutive_runs(packed, passages.passage_of(positions))
    starts = positions[run_starts]
    sizes = run_lengths + length - 1
    probe = to_binary_array(
        passages.data[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
    )
    return pa.table(
        passages.origin(starts, sizes)
        | {"partner": target_shards[run_starts], "probe": probe}
    )


def _match_probes(shard: pa.Table, probes: pa.Table, length: int) -> pa.Table:
    probe_passages = _Passages.of(probes, "probe")
    data = flatten_bytes(shard["text"])[0]
    suffixes = flatten_bytes(shard["suffixes"])[0].view(np.int32)
    windows = probe_passages.windows(length)
    matched = windows[
        contains_substrings(data, suffixes, probe_passages.data, windows, length)
    ]
    return pa.table(probe_passages.spans(matched, length))

"""Incremental, reversible line-level deduplication across documents.

A line's key is the line with whitespace trimmed and A-Z lowercased. A key that meets the minimum
length and occurs in two or more documents is kept only in its *owner*, the smallest ``doc_id``.

Each ``LineIndex`` version writes three tables to the index folder, storing keys as 128-bit digests:

- ``references``: a change log of the keys added to (+1) or removed from (-1) each document;
- ``counts``: the exact document count and the owner of every key affected by the version;
- ``filters``: one cuckoo filter per shard, containing the keys found in two or more documents.

A version is committed under its number only once fully written, and is immutable afterwards.
Most lines are unique, so the filters prune them before the join with the exact counts.
"""

import functools
import hashlib
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from spokecast.llm.batches import (
    split_batches,
    flatten_bytes,
    offsets_to_parent_indices,
)
from spokecast.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    select_doc_texts,
    bind_once,
)
from spokecast.llm.cuckoo import CuckooFilter
from spokecast.operators.skew import HotKeys, hint_join_strategy, join_lookup_table
from spokecast.sources import storage
from spokecast.sources.tables import (
    Materializer,
    materialize,
    working_tables,
    write_table,
)

MIN_KEY_CHARS = 10
KEYS_PER_SHARD = 200_000
MIN_SHARDS = 64
FILTER_COLUMNS = "shard int, slots binary"


@dataclass(frozen=True)
class LineIndex:
    """A versioned snapshot of a corpus's line counts. Each update returns the next version.

    Null and empty texts count as one empty line. Rows with a null id are dropped, and rows with the
    same id count as one document. A line repeated only within a single document is kept. Among
    identical texts, the one with the smallest id keeps its lines. Texts are never truncated, other
    columns are ignored, and empty input produces empty output.
    """

    spark: SparkSession
    folder: str
    version: int
    shards: int
    min_chars: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        min_chars: int = MIN_KEY_CHARS,
        shards: int | None = None,
    ) -> "LineIndex":
        """Build an index in an unused folder. Set ``shards`` if it will far outgrow ``docs``."""
        spark = docs.sparkSession
        staging_path = _new_staging_path(folder)
        if storage.exists(spark, f"{folder}/0"):
            raise FileExistsError(f"{folder} already holds an index")
        references = write_table(
            _build_references(select_doc_texts(docs), min_chars),
            f"{staging_path}/references",
        )
        counts = write_table(_count_references(references), f"{staging_path}/counts")
        shards = shards or max(MIN_SHARDS, math.ceil(counts.count() / KEYS_PER_SHARD))
        index = cls(spark, folder, 0, shards, min_chars)
        write_table(index._new_filters(counts), f"{staging_path}/filters")
        settings = {"shards": shards, "min_chars": min_chars}
        storage.write_json_atomic(spark, f"{staging_path}/settings.json", settings)
        storage.commit_folder(spark, staging_path, f"{folder}/0")
        return index

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load the latest version of the index in ``folder``."""
        version = max(
            int(name) for name in storage.children(spark, folder) if name.isdigit()
        )
        return cls(
            spark,
            folder,
            version,
            **storage.read_json(spark, f"{folder}/0/settings.json"),
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert documents by ``doc_id``. Replaying the same batch is idempotent."""
        docs = select_doc_texts(docs)
        return self._updated(docs, _build_references(docs, self.min_chars))

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Delete documents by ``doc_id``. Line ownership moves to the smallest remaining id."""
        return self._updated(docs, self._log("references").filter(lit(False)))

    def counts(self, keys: DataFrame | None = None) -> DataFrame:
        """Return ``(key, n_docs, owner)`` for all keys, or those in the materialized ``keys``."""
        counts = self._log("counts")
        if keys is not None:
            counts = counts.join(
                hint_join_strategy(keys.select("key")), "key", "left_semi"
            )
        if self.version > 0:
            latest = max_by(struct("n_docs", "owner"), "version").alias("latest")
            counts = counts.groupBy("key").agg(latest).select("key", "latest.*")
        return counts.select("key", "n_docs", "owner").filter("n_docs > 0")

    def dropped_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, dropped)``: the 0-based line numbers to drop per indexed document."""
        with working_tables(self.spark, "line-probes") as store:
            lines = _extract_line_keys(select_doc_texts(docs), self.min_chars)
            lines = store(lines.withColumn("shard", self._shard()))
            hot_keys = HotKeys(lines, ["shard"])
            candidates = store(
                hot_keys.deal(lines)
                .groupBy("shard", "salt")
                .cogroup(hot_keys.replicate(self._filters()).groupBy("shard", "salt"))
                .applyInArrow(
                    _probe_filter, "doc_id long, key binary, lines array<int>"
                )
            )
            shared = self.counts(store(candidates.select("key").distinct())).filter(
                "n_docs > 1"
            )
            duplicates = join_lookup_table(
                candidates, store(shared.drop("n_docs")), ["key"]
            ).filter("doc_id != owner")
            dropped = sort_array(flatten(collect_list("lines"))).alias("dropped")
            return materialize(duplicates.groupBy("doc_id").agg(dropped), "lines")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Deduplicate lines in indexed documents, returning ``(doc_id, text, n_lines, removed)``.

        ``text`` holds the retained lines (nulls are preserved), ``n_lines`` is the original line
        count, and ``removed`` lists each dropped line as ``(line, text)``. Use ``restore_texts`` to
        recover the original texts.
        """
        docs = select_doc_texts(docs)
        joined = docs.join(
            hint_join_strategy(self.dropped_lines(docs)), "doc_id", "left"
        )
        lines = split(coalesce("text", lit("")), "\n")
        dropped = col("dropped")
        return joined.select(
            "doc_id",
            _remove_lines(col("text"), dropped).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            when(dropped.isNotNull(), _select_numbered_lines(lines, dropped))
            .otherwise(array())
            .alias("removed"),
        )

    def _shard(self) -> Column:
        return pmod(F.hash("key"), lit(self.shards))

    def _log(self, table: str) -> DataFrame:
        paths = [
            f"{self.folder}/{version}/{table}" for version in range(self.version + 1)
        ]
        return self.spark.read.parquet(*paths)

    def _filters(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{self.version}/filters")

    def _new_filters(self, counts: DataFrame) -> DataFrame:
        shared = counts.filter("n_docs > 1").select(self._shard().alias("shard"), "key")
        return shared.groupBy("shard").applyInArrow(_build_filter, FILTER_COLUMNS)

    def _updated(
        self, retracted_docs: DataFrame, new_references: DataFrame
    ) -> "LineIndex":
        next_index = replace(self, version=self.version + 1)
        staging_path = _new_staging_path(self.folder)
        if storage.exists(self.spark, f"{self.folder}/{next_index.version}"):
            raise FileExistsError(
                f"version {next_index.version} exists; update the latest version"
            )
        with working_tables(self.spark, "line-update") as store:
            doc_ids = hint_join_strategy(
                store(retracted_docs.select("doc_id").distinct())
            )
            old_references = self._log("references").join(
                doc_ids, "doc_id", "left_semi"
            )
            changes = _net_references(
                old_references.withColumn("sign", -col("sign")).unionByName(
                    new_references
                )
            )
            changes = write_table(changes, f"{staging_path}/references")
            counts = store(self._recounted(changes, store))
            updated_counts = counts.select(
                "key", "n_docs", "owner", lit(next_index.version).alias("version")
            )
            write_table(updated_counts, f"{staging_path}/counts")

            filter_updates = counts.filter("(n_docs > 1) != (n_before > 1)").select(
                self._shard().alias("shard"), "key", (col("n_docs") > 1).alias("enters")
            )
            filters = (
                self._filters()
                .groupBy("shard")
                .cogroup(filter_updates.groupBy("shard"))
            )
            filters = store(filters.applyInArrow(_update_filter, FILTER_COLUMNS))
            full_shards = filters.filter("slots IS NULL").select("shard")
            if not full_shards.isEmpty():
                unchanged_counts = self.counts().join(
                    updated_counts, "key", "left_anti"
                )
                all_counts = unchanged_counts.unionByName(
                    updated_counts.drop("version")
                )
                full_shard_counts = all_counts.join(
                    full_shards, self._shard() == full_shards["shard"], "left_semi"
                )
                filters = filters.dropna().unionByName(
                    self._new_filters(full_shard_counts)
                )
            write_table(filters, f"{staging_path}/filters")
        storage.commit_folder(
            self.spark, staging_path, f"{self.folder}/{next_index.version}"
        )
        return next_index

    def _recounted(self, changes: DataFrame, store: Materializer) -> DataFrame:
        """Recompute counts for keys with changed references; ``n_before`` is the previous count.

        Existing references are read only for keys that lose a reference, to find their owner.
        """
        deltas = changes.groupBy("key").agg(
            F.sum("sign").alias("step"),
            F.min("doc_id").alias("newcomer"),
            (F.min("sign") < 0).alias("shrinks"),
        )
        deltas = store(deltas)
        keys_with_deletes = hint_join_strategy(deltas.filter("shrinks").select("key"))
        references = (
            self._log("references")
            .unionByName(changes)
            .join(keys_with_deletes, "key", "left_semi")
        )
        new_owners = (
            _net_references(references)
            .groupBy("key")
            .agg(F.min("doc_id").alias("heir"))
        )
        return (
            deltas.join(self.counts(deltas), "key", "left")
            .join(new_owners, "key", "left")
            .selectExpr(
                "key",
                "coalesce(n_docs, 0) AS n_before",
                "coalesce(n_docs, 0) + step AS n_docs",
                "if(shrinks, heir, least(owner, newcomer)) AS owner",
            )
        )


def deduplicate_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Run ``LineIndex.deduplicate`` on a whole corpus using a temporary index."""
    with storage.working_folder(docs.sparkSession, "line-index") as folder:
        return LineIndex.build(docs, folder, min_chars).deduplicate(docs)


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Deduplicate ``text`` as in ``deduplicate_lines``, preserving all other columns."""
    docs = deduplicate_by_id(docs)
    with storage.working_folder(docs.sparkSession, "line-index") as folder:
        dropped_lines = hint_join_strategy(
            LineIndex.build(docs, folder, min_chars).dropped_lines(docs)
        )
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        dropped_lines, "doc_id", "left"
    )
    row = col("row").withField("text", _remove_lines(col("row.text"), col("dropped")))
    return joined.select(row.alias("row")).select("row.*")


def restore_texts(deduplicated: DataFrame) -> DataFrame:
    """Reconstruct the original ``(doc_id, text)`` from the output of ``deduplicate``."""
    retained_numbers = array_except(
        sequence(lit(0), col("n_lines").cast("int") - 1), "removed.line"
    )
    retained_lines = zip_with(
        retained_numbers,
        F.slice(split("text", "\n"), 1, size(retained_numbers)),
        lambda line, text: struct(line.alias("line"), text.alias("text")),
    )
    original_text = array_join(
        sort_array(concat(retained_lines, "removed"))["text"], "\n"
    )
    return deduplicated.select("doc_id", original_text.alias("text"))


def _new_staging_path(folder: str) -> str:
    return f"{folder}/draft-{uuid.uuid4().hex}"


def _select_numbered_lines(lines: Column, line_numbers: Column) -> Column:
    return bind_once(
        lines,
        lambda texts: transform(
            line_numbers, lambda i: struct(i.alias("line"), texts[i].alias("text"))
        ),
    )


def _remove_lines(text: Column, dropped: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_numbers = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return array_join(transform(retained_numbers, lambda i: lines[i]), "\n")

    return when(dropped.isNull(), text).otherwise(
        bind_once(split(text, "\n"), join_retained_lines)
    )


def _extract_line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    digest_lines = functools.partial(_digest_lines, min_chars=min_chars)
    return map_texts(docs, digest_lines, "doc_id long, key binary, lines array<int>")


def _digest_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"].fill_null("")), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        offsets = lines.offsets.to_numpy()
        eligible_idx = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        doc_idx = offsets_to_parent_indices(offsets)[eligible_idx]
        raw_keys = keys.take(eligible_idx).cast(pa.binary()).to_pylist()
        digests = [hashlib.blake2b(key, digest_size=16).digest() for key in raw_keys]
        rows = pa.table(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "key": pa.array(digests, pa.binary()),
                "line": pa.array(eligible_idx - offsets[doc_idx], pa.int32()),
            }
        )
        grouped = rows.group_by(["doc_id", "key"], use_threads=False).aggregate(
            [("line", "list")]
        )
        yield from grouped.rename_columns({"line_list": "lines"}).to_batches()


def _build_references(docs: DataFrame, min_chars: int) -> DataFrame:
    return _extract_line_keys(docs, min_chars).selectExpr("doc_id", "key", "1L AS sign")


def _net_references(references: DataFrame) -> DataFrame:
    return (
        references.groupBy("doc_id", "key")
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )


def _count_references(references: DataFrame) -> DataFrame:
    aggregations = count("*").alias("n_docs"), F.min("doc_id").alias("owner")
    return references.groupBy("key").agg(*aggregations).withColumn("version", lit(0))


def _keys(rows: pa.Table) -> np.ndarray:
    return flatten_bytes(rows["key"])[0].view(np.uint64).reshape(-1, 2)


def _load_filter(rows: pa.Table) -> CuckooFilter:
    if rows.num_rows == 0:
        return CuckooFilter.of(np.empty((0, 2), np.uint64))
    return CuckooFilter(rows["slots"][0].as_py())


def _filter_row(shard: tuple, slots: bytes | None) -> pa.Table:
    return pa.table({"shard": pa.array(shard), "slots": pa.array([slots], pa.binary())})


def _build_filter(shard: tuple, shared: pa.Table) -> pa.Table:
    return _filter_row(shard, CuckooFilter.of(_keys(shared)).to_bytes())


def _update_filter(shard: tuple, stored: pa.Table, flips: pa.Table) -> pa.Table:
    """Apply key deletes and inserts to a shard's filter; ``slots`` is null if it overflows."""
    cuckoo_filter = _load_filter(stored)
    keys = _keys(flips)
    is_insert = flips["enters"].to_numpy()
    cuckoo_filter.delete(keys[~is_insert])
    return _filter_row(
        shard,
        cuckoo_filter.to_bytes() if cuckoo_filter.insert(keys[is_insert]) else None,
    )


def _probe_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    is_candidate = _load_filter(stored).contains(_keys(lines))
    return lines.select(["doc_id", "key", "lines"]).filter(is_candidate)

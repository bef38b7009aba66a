"""An exact self-join of documents on the Jaccard similarity of their word shingles.

With threshold t, a document shares at least a fraction t of its shingles with any match, so none of
these steps introduces false negatives:

1. Deduplicate identical shingle sets, representing each equivalence class by its smallest id.
2. Prune documents in which more than 1 - t of the shingles are known to occur nowhere else.
   Counting a single range of shingle hashes is enough to prune most documents.
3. Apply prefix filtering: order each remaining document's shingles by frequency and assign it to
   the *block* of each shingle in its rarest 1 - t, so that matches share the block of their rarest
   common shingle. The block key is the smallest id in the shingle's posting list, which collapses
   near-duplicates into very few blocks.
4. Split blocks into tiles of bounded size and search each tile with DivideSkip.

Words are split on ASCII whitespace, with A-Z lowercased. Shingles are 64-bit hashes.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    min_by,
    struct,
)

from spokecast.llm.batches import (
    split_batches,
    sizes_to_offsets,
    run_start_mask,
    count_per_segment,
    to_list_array,
    mix64,
    split_words,
)
from spokecast.llm.components import connected_components
from spokecast.llm.corpus import (
    map_texts,
    deduplicate_by_id,
    select_doc_texts,
    exclude_docs,
)
from spokecast.llm.divide_skip import find_similar_sets
from spokecast.operators.skew import hint_join_strategy, join_lookup_table
from spokecast.sources.tables import Materializer, materialize, working_tables

# Oversampling factor for step 2, relative to the fraction of shingles it must prove unique.
PROOF_MARGIN = 1.5

# Fixed overhead that each document adds to a tile's weight, on top of its shingle count.
DOCUMENT_WEIGHT = 250


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    A text shorter than ``width`` words is a single shingle. Null or blank text has no shingles and
    never matches, even its own duplicates. Rows with a null id are dropped, and rows that share an
    id count as one document. Texts are not truncated, other columns are ignored, and empty input
    yields empty output. ``tile_weight`` bounds the work per task and does not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    tile_weight: int = 250_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError("width must be positive and threshold in (0, 1]")

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, component_id)``, labelling components by smallest id."""
        docs = select_doc_texts(docs)
        with working_tables(docs.sparkSession, "jaccard-join") as store:
            classes, shingle_sets = self._screened(docs, store)
            members = self._block_members(shingle_sets, store)
            links = store(
                self._search(_build_pivot_tiles(members), shingle_sets, store)
            )
            components = connected_components(links, store)

            # Links can only be missing from split blocks that still span multiple components.
            split_members = members.filter("parts > 1").join(
                components, "doc_id", "left"
            )
            split_members = store(
                split_members.withColumn("group", coalesce("component_id", "doc_id"))
            )
            if not split_members.isEmpty():
                tiles = self._tiles_of_part_pairs(
                    _mark_largest_group(split_members, store), store
                )
                extra_links = store(self._search(tiles, shingle_sets, store))
                if not extra_links.isEmpty():
                    components = connected_components(
                        components.toDF("a", "b").union(extra_links), store
                    )

            labelled = join_lookup_table(
                classes,
                components.withColumnRenamed("doc_id", "class_id"),
                ["class_id"],
            )
            label = coalesce("component_id", "class_id").alias("component_id")
            return materialize(
                labelled.select("doc_id", "n_shingles", label), "components"
            )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links ``(a, b, jaccard)`` between classes of identical shingle sets, with
        ``a < b``, and the class assignments ``(doc_id, n_shingles, class_id)``.
        """
        docs = select_doc_texts(docs)
        with working_tables(docs.sparkSession, "jaccard-join") as store:
            classes, shingle_sets = self._screened(docs, store)
            members = self._block_members(shingle_sets, store).withColumn(
                "settled", lit(False)
            )
            links = self._search(
                self._tiles_of_part_pairs(members, store),
                shingle_sets,
                store,
                every=True,
            )
            return materialize(links.distinct(), "links"), materialize(
                classes, "classes"
            )

    def keep_one_per_component(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, preserving all columns."""
        docs = deduplicate_by_id(docs)
        return exclude_docs(
            docs, self.components(docs).filter("doc_id != component_id")
        )

    def _shingled(self, docs: DataFrame, share: float) -> DataFrame:
        return map_texts(
            docs,
            functools.partial(_shingle_sets, width=self.width, share=share),
            "doc_id long, n_shingles long, digest binary, shingles array<long>",
        )

    def _suffices(self, overlap: Column) -> Column:
        return (
            overlap * self._ratio.denominator
            >= col("n_shingles") * self._ratio.numerator
        )

    def _screened(
        self, docs: DataFrame, store: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return each document's class and the full shingle sets of classes that may match."""
        with working_tables(docs.sparkSession, "jaccard-screen") as temp_store:
            sketches = temp_store(
                self._shingled(docs, PROOF_MARGIN * (1 - self.threshold))
            )
            non_empty = sketches.filter("n_shingles > 0")
            digest_counts = non_empty.groupBy("digest").agg(
                F.min("doc_id").alias("first"), count("*").alias("n")
            )
            classes = join_lookup_table(
                sketches,
                temp_store(digest_counts.filter("n > 1").drop("n")),
                ["digest"],
            )
            classes = store(
                classes.selectExpr(
                    "doc_id", "n_shingles", "nvl(first, doc_id) class_id"
                )
            )
            unique_shingle_counts = (
                non_empty.select("doc_id", explode("shingles").alias("shingle"))
                .groupBy("shingle")
                .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
                .filter("holders = 1")
                .groupBy("doc_id")
                .count()
            )
            candidates = (
                classes.filter("doc_id = class_id AND n_shingles > 0")
                .join(unique_shingle_counts, "doc_id", "left")
                .filter(self._suffices(col("n_shingles") - coalesce("count", lit(0))))
            )
            candidate_docs = docs.join(
                hint_join_strategy(temp_store(candidates.select("doc_id"))), "doc_id"
            )
            return classes, store(self._shingled(candidate_docs, 1).drop("digest"))

    def _block_members(self, shingle_sets: DataFrame, store: Materializer) -> DataFrame:
        """Return ``(block, doc_id, group, weight, rarity, parts)`` for multi-document blocks.

        ``rarity`` is the fraction of a document's shingles that are rarer than those of the block.
        """
        postings = shingle_sets.select(
            "doc_id", "n_shingles", explode("shingles").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("n"), F.min("doc_id").alias("block")
        )
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("n"), desc("block")
        )
        members = store(
            postings.join(store(shingle_stats.filter("n > 1")), "shingle")
            .groupBy("doc_id", "n_shingles", "n", "block")
            .count()
            .withColumn("reach", F.sum("count").over(frequency_window))
            .filter(self._suffices(col("reach")))
            .groupBy("block", "doc_id")
            .agg(
                F.max(col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"),
                F.min(1 - col("reach") / col("n_shingles")).alias("rarity"),
            )
        )
        blocks = members.groupBy("block").agg(
            self._parts().alias("parts"), count("*").alias("n")
        )
        members = join_lookup_table(
            members, store(blocks.filter("n > 1").drop("n")), ["block"], "inner"
        )
        return members.withColumn("group", col("doc_id"))

    def _parts(self, condition: Column | None = None) -> Column:
        weight = (
            col("weight")
            if condition is None
            else col("weight") * condition.cast("int")
        )
        return ceil(F.sum(least(weight, lit(self.tile_weight))) / self.tile_weight)

    def _tiles_of_part_pairs(
        self, members: DataFrame, store: Materializer
    ) -> DataFrame:
        """Build tiles that cover every pair of members in a block, unless both are ``settled``."""
        part_counts = members.groupBy("block").agg(
            self._parts(~col("settled")).alias("open"),
            self._parts(col("settled")).alias("shut"),
        )
        part_expr = "if(settled, open + pmod(xxhash64(doc_id), shut), pmod(xxhash64(doc_id), open))"
        return (
            join_lookup_table(
                members, store(part_counts.filter("open > 0")), ["block"], "inner"
            )
            .withColumn("own", expr(part_expr))
            .withColumn(
                "other", expr("explode(sequence(0L, open + if(settled, 0, shut) - 1))")
            )
            .filter("own != other OR open + shut = 1")
            .withColumn(
                "tile", expr("least(own, other) * (open + shut) + greatest(own, other)")
            )
        )

    def _search(
        self,
        tiles: DataFrame,
        shingle_sets: DataFrame,
        store: Materializer,
        every: bool = False,
    ) -> DataFrame:
        """Return links ``(a, b)`` spanning each tile's components, or all links if ``every``."""
        tiles = hint_join_strategy(
            store(tiles.select("block", "tile", "doc_id", "group", "rarity"))
        )
        grouped = shingle_sets.join(tiles, "doc_id").groupBy("block", "tile")
        ratio = self._ratio
        if every:
            schema = "a long, b long, jaccard double"
            return grouped.applyInArrow(
                lambda tile: _find_all_links(tile, ratio), schema
            )
        return grouped.applyInArrow(
            lambda tile: _find_spanning_links(tile, ratio), "a long, b long"
        )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition blocks into tiles, replicating the pivot (lowest ``rarity``) to each tile."""
    pivot_row = min_by(struct("*"), struct("rarity", "doc_id")).alias("row")
    pivots = members.filter("parts > 1").groupBy("block").agg(pivot_row).select("row.*")
    pivots = pivots.selectExpr("*", "explode(sequence(0L, parts - 1)) AS tile")
    return members.selectExpr("*", "pmod(xxhash64(doc_id), parts) AS tile").unionByName(
        pivots
    )


def _mark_largest_group(members: DataFrame, store: Materializer) -> DataFrame:
    groups = members.groupBy("block", "group").agg(F.sum("weight").alias("weight"))
    largest = groups.groupBy("block").agg(
        F.max(struct("weight", "group")).alias("largest")
    )
    joined = join_lookup_table(members, store(largest), ["block"])
    return joined.withColumn("settled", col("group") == col("largest.group"))


def _shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int, share: float
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and digest, and its shingles in the lowest ``share`` of hash space."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    for batch in split_batches(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        ngram_hashes = [hashes[:0], hashes]
        for shift in range(1, width):
            ngram_hashes.append(mix64(mix64(ngram_hashes[-1][:-1]) + hashes[shift:]))

        shingle_sets = []
        for start, end in itertools.pairwise(words.bounds.tolist()):
            length = min(width, end - start)
            shingles = np.sort(ngram_hashes[length][start : end - length + 1])
            shingle_sets.append(shingles[run_start_mask(shingles)])
        shingles = np.concatenate(shingle_sets)
        offsets = sizes_to_offsets([len(s) for s in shingle_sets])
        is_sampled = shingles <= max_hash
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [xxhash.xxh3_128_digest(s) for s in shingle_sets],
                "shingles": to_list_array(
                    shingles[is_sampled].view(np.int64),
                    sizes_to_offsets(count_per_segment(is_sampled, offsets)),
                ),
            }
        )


def _flatten_shingle_sets(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(tile["shingles"]).to_numpy(), sizes_to_offsets(
        tile["n_shingles"].to_numpy()
    )


def _find_spanning_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("rarity")
    old_groups = tile["group"].to_numpy()
    new_groups = old_groups.copy()
    for _ in find_similar_sets(*_flatten_shingle_sets(tile), threshold, new_groups):
        pass
    merged_groups, first_idx = np.unique(
        old_groups[old_groups != new_groups], return_index=True
    )
    return pa.table(
        {"a": new_groups[old_groups != new_groups][first_idx], "b": merged_groups}
    )


def _find_all_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    a, b, overlap = np.fromiter(
        find_similar_sets(*_flatten_shingle_sets(tile), threshold), (np.int64, 3)
    ).T
    return pa.table(
        {"a": ids[a], "b": ids[b], "jaccard": overlap / (sizes[a] + sizes[b] - overlap)}
    )

"""Detect and remove training documents that have n-gram overlap with a benchmark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
)

from spokecast.llm.corpus import merge_spans, deduplicate_by_id, exclude_docs
from spokecast.llm.positional_index import PositionalIndex, extract_terms
from spokecast.sources.storage import working_folder
from spokecast.sources.tables import materialize

WINDOW_WORDS = 10


def benchmark_windows(benchmark_df: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Build a phrase query for each ``width``-word n-gram of benchmark items ``(item_id, text)``.

    A shorter item produces a single query, and an item without words produces none.
    """
    words_df = benchmark_df.select(
        "item_id", extract_terms(col("text")).alias("words")
    ).filter("size(words) > 0")
    start_positions = sequence(lit(1), greatest(lit(1), size("words") - width + 1))
    return words_df.withColumn("first", explode(start_positions)).select(
        col("item_id").alias("query_id"),
        F.slice("words", col("first"), width).alias("terms"),
    )


def find_benchmark_matches(
    index: PositionalIndex,
    benchmark_df: DataFrame,
    width: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return ``(doc_id, n_words, spans, item_ids)`` for every indexed document.

    ``spans`` holds the merged word ranges that match benchmark n-grams, and ``item_ids`` the
    matching items; both are empty for an uncontaminated document. Duplicate items count once. An
    item with a null id contributes only to ``spans``.
    """
    matches_df = index.search(benchmark_windows(benchmark_df, width), slop, fuse=True)
    matches_df = materialize(matches_df, "quotations")
    item_ids_df = matches_df.groupBy("doc_id").agg(
        sort_array(collect_set("query_id")).alias("item_ids")
    )
    return (
        index.documents()
        .join(merge_spans(matches_df).join(item_ids_df, "doc_id"), "doc_id", "left")
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
    )


def detect_contamination(
    docs: DataFrame, benchmark_df: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Build a temporary index of the corpus and run ``find_benchmark_matches`` on it.

    Null and empty texts have no words and never match. Identical texts get the same result. Rows
    with a null id are dropped, and the rest are deduplicated by id. Texts are indexed in full, and
    other columns are ignored. An empty corpus returns no rows; an empty benchmark flags nothing.
    """
    with working_folder(docs.sparkSession, "postings") as temp_dir:
        index = PositionalIndex.build(docs, f"{temp_dir}/index")
        return materialize(
            find_benchmark_matches(index, benchmark_df, width, slop), "contamination"
        )


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, width: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the documents flagged by ``detect_contamination``, keeping all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_docs(
        docs,
        detect_contamination(docs, benchmark_df, width, slop).filter("size(spans) > 0"),
    )

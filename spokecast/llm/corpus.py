"""DataFrame transformations shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from spokecast.llm.batches import BATCH_BYTES
from spokecast.operators.skew import hint_join_strategy


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    The duplicate check reads only the ids, so full rows are not shuffled if ids are already unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.select("doc_id").groupBy("doc_id").count().filter("count > 1").count() == 0:
        return docs
    last_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    return docs.groupBy("doc_id").agg(last_row.alias("row")).select("row.*")


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` and apply ``deduplicate_by_id``."""
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def map_texts(df: DataFrame, map_fn: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size suited to rows that contain full texts.

    Spark's default batch size is 64 MB, and both the JVM and the worker keep off-heap copies. This
    sets the session-wide limit to just under ``BATCH_BYTES``, the chunk size for text processing.
    """
    df.sparkSession.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES * 15 // 16
    )
    return df.mapInArrow(map_fn, schema)


def exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the materialized ``excluded_df`` on id, keeping all columns."""
    excluded_ids = hint_join_strategy(excluded_df.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced in a lambda."""
    return transform(array(value), body)[0]


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``(doc_id, start, end)`` intervals.

    Returns ``(doc_id, spans)``, with each document's spans sorted by start position.
    """
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = when(
        coalesce(col("start") > prev_max_end, lit(True)), col("start")
    )
    return (
        spans.select("doc_id", "start", "end", new_span_start.alias("opening"))
        .select("doc_id", F.max("opening").over(window).alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of non-overlapping spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )

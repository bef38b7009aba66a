"""Audit reports that run each operator on its full input table from a folder of Parquet tables.

The reports contain counts and digests instead of texts, so that two runs are cheap to compare.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from spokecast.llm.corpus import total_span_length
from spokecast.llm.decontamination import detect_contamination
from spokecast.llm.html_extraction import ContentModel, label_by_markup
from spokecast.llm.jaccard_join import JaccardJoin
from spokecast.llm.language_id import LanguageModel
from spokecast.llm.line_dedup import deduplicate_lines
from spokecast.llm.packing import pack
from spokecast.llm.quality import QualityFilter
from spokecast.llm.secret_scan import PATTERNS, SecretScanner
from spokecast.llm.suffix_dedup import SuffixDedup
from spokecast.llm.tokens import token_pieces
from spokecast.llm.url_filter import RuleMiner, classify_urls, label_by_host
from spokecast.sources.tables import read_table, create_small_dataframe

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 0

# Crawl policy rules as (host, path prefix, verdict).
URL_POLICY = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram overlap with a benchmark item."""
    docs = read_table(spark, data_dir, "documents")
    items = read_table(spark, data_dir, "benchmark")
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return detect_contamination(docs, items).select(
        "doc_id",
        "n_words",
        total_span_length(col("spans")).alias("n_hit"),
        _count("item_ids").alias("n_items"),
        _digest(array_join(sorted_item_ids, ",")).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages whose markup identifies it."""
    pages = read_table(spark, data_dir, "pages")
    texts = ContentModel.fit(label_by_markup(pages)).extract(pages)
    return texts.withColumn("n_chars", length("text").cast("long"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to crawl each page using ``URL_POLICY``, falling back to mined rules.

    The crawled pages are unlabelled, so labels for rule mining are derived from hostname tokens.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    policy = create_small_dataframe(
        spark, URL_POLICY, "host string, path string, verdict string"
    )
    classified = classify_urls(pages, policy, RuleMiner().mine(label_by_host(pages)))
    return classified.drop("url").withColumn(
        "mined_rule", array_join("mined_rule", " ")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at 85% Jaccard similarity of 4-word shingles."""
    return JaccardJoin(width=4, threshold=0.85).components(
        read_table(spark, data_dir, "documents")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a third (``held_out``) from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per fixed pattern, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return (
        SecretScanner()
        .scan(read_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            *(_count(filter_spans(kind)).alias(f"n_{kind}") for kind in PATTERNS),
            _digest(format_spans(filter_spans(*PATTERNS))).alias("base_sha256"),
            format_spans(col("spans")).alias("spans"),
        )
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and split them into pieces of at most 2,048 tokens.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return token_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training sequence and offset assigned to every document piece."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize removed and retained bytes per document after deduplicating 200-byte substrings."""
    return (
        SuffixDedup(min_bytes=200)
        .deduplicate(read_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            "n_bytes",
            total_span_length(col("spans")).alias("n_removed"),
            _count("spans").alias("n_spans"),
            _digest("kept").alias("kept_sha256"),
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the fixed rules and outlier test."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = QualityFilter().judge(read_table(spark, data_dir, "documents"))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize removed and retained lines per document after line deduplication.

    Each shared line is kept only in the document with the smallest ``doc_id`` that contains it.
    """
    return deduplicate_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        _count("removed").alias("n_dropped"),
        _digest(coalesce("text", lit(""))).alias("kept_sha256"),
    )


def load_report_sql(report: str) -> str:
    """Load a report's DuckDB query from the ``sql`` folder."""
    return (resources.files(__package__) / "sql" / f"{report}.sql").read_text()


def _count(array: Column | str) -> Column:
    return size(array).cast("long")


def _digest(value: Column | str) -> Column:
    return sha2(value, 256)

"""Credential detection using regular expressions and randomness tests, in pure Spark SQL.

Fixed patterns match assignments, access keys and long hexadecimal strings. Every other long token
is scored with the tests in ``randomness``. A p-value threshold is then estimated per encoding and
length from the whole corpus to control the false discovery rate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    every,
    floor,
    greatest,
    inline,
    least,
    lit,
    log10,
    log2,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from spokecast.llm.corpus import merge_spans, select_doc_texts, bind_once
from spokecast.llm.randomness import add_randomness_scores
from spokecast.sources.tables import materialize

PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

# A token is a maximal run of one of these alphabets, so it always matches an encoding, and a key
# is also tested separately from any path or name attached to it by other punctuation.
ALPHABETS = ("A-Za-z0-9", "A-Za-z0-9+/", "A-Za-z0-9_-")

# Shorter tokens are stratified separately so that long words do not reduce recall on longer keys.
SHORT_CHARS = 20
WORD_OR_NUMBER = "^([A-Z]?[a-z]+|[0-9]+)$"

# P-values are binned into log-scale bands, ten per decade. Non-random tokens rarely fall in the
# first bands, so those bands are used to estimate the number of random tokens.
BANDS_PER_DECADE = 10
HIGH_CONFIDENCE_BANDS = 7


@dataclass(frozen=True)
class SecretScanner:
    """Scans full texts for secrets. Tokens under ``min_chars`` are too short to test reliably.

    A token with a p-value below ``min_p_value`` is never reported as random.
    """

    min_chars: int = 16
    false_discovery_rate: float = 0.05
    min_p_value: float = 1e-4

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, spans)``, with a ``(kind, start, end)`` span for each detected secret.

        Offsets are in code points, end exclusive. Spans are sorted by start, then in ``KINDS``
        order. Spans of the same kind never overlap, and a random token contained in another span is
        omitted. Null and empty texts have no spans. Rows with a null id are dropped, and rows that
        share an id are treated as one document. Other columns are ignored, and empty input produces
        empty output.
        """
        docs = select_doc_texts(docs)
        matches = materialize(self._matches(docs), "secret-candidates")
        is_token = col("rank") == KINDS.index(RANDOM)
        thresholds = broadcast(self._tolerated_bands(matches.filter(is_token)))
        tokens = matches.filter(is_token).join(thresholds, ["encoding", "octave"])
        merged = merge_spans(tokens.filter(col("band") <= col("last_band")))
        findings = merged.select(
            "doc_id", lit(KINDS.index(RANDOM)).alias("rank"), inline("spans")
        )
        findings = findings.union(matches.filter(~is_token).select(findings.columns))

        doc_window = Window.partitionBy("doc_id").orderBy("start", "rank")
        max_prev_end = F.max("end").over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        sorted_spans = sort_array(collect_list(struct("start", "rank", "end")))
        spans = (
            findings.withColumn("reached", coalesce(max_prev_end, lit(0)))
            .filter(~is_token | (col("end") > col("reached")))
            .groupBy("doc_id")
            .agg(transform(sorted_spans, _named_span).alias("spans"))
        )
        all_docs = docs.select("doc_id").join(spans, "doc_id", "left")
        return all_docs.withColumn("spans", coalesce("spans", array()))

    def _matches(self, docs: DataFrame) -> DataFrame:
        """Return pattern match offsets and token randomness scores, without the matched text."""
        token_patterns = (
            f"[{alphabet}]{{{self.min_chars},}}={{0,2}}" for alphabet in ALPHABETS
        )
        patterns = [*PATTERNS.values(), *token_patterns]
        match_arrays = (
            _locate_matches(col("text"), pattern, rank)
            for rank, pattern in enumerate(patterns)
        )
        match_window = Window.partitionBy("doc_id", "rank").orderBy("number")
        value_length = F.length(regexp_extract("match", PATTERNS["assign"], 2))
        token = when(col("rank") == KINDS.index(RANDOM), rtrim("match", lit("=")))
        matches = (
            docs.select("doc_id", inline(concat(*match_arrays)))
            .withColumn("end", F.sum(col("gap") + F.length("match")).over(match_window))
            .filter(
                (col("rank") != KINDS.index("assign"))
                | (value_length >= MIN_ASSIGNED_CHARS)
            )
            .withColumn("rank", least("rank", lit(KINDS.index(RANDOM))))
            .select("doc_id", "rank", "end", "match")
            .distinct()
            .withColumn("token", token)
        )
        p_value = col("p_value")
        length = F.length("token")
        band = floor(-BANDS_PER_DECADE * log10(least(p_value, lit(1))))
        return add_randomness_scores(matches).select(
            "doc_id",
            "rank",
            (col("end") - F.length("match")).alias("start"),
            "end",
            "encoding",
            (floor(log2(length)) - (length < SHORT_CHARS).cast("int")).alias("octave"),
            ((length < SHORT_CHARS) & col("token").rlike(WORD_OR_NUMBER)).alias(
                "is_plain"
            ),
            xxhash64("token").alias("token_hash"),
            when(p_value >= self.min_p_value, band).alias("band"),
        )

    def _tolerated_bands(self, tokens: DataFrame) -> DataFrame:
        """Return the threshold for each stratum as ``(encoding, octave, last_band)``.

        There are at most 8 encodings by 31 log2 length buckets. Random tokens have uniform
        p-values, so the high-confidence bands predict their count in later bands (Storey 2002). Any
        excess is treated as false positives. Duplicate tokens count once. A pseudocount of one key
        is added, unless a band contains only short tokens that look like words or numbers. Those
        are common in prose, so they are accepted only with evidence from other keys.
        """
        stratum = Window.partitionBy("encoding", "octave")
        band = col("band")

        def cumulative_prob(n_bands: Column) -> Column:
            return 1 - F.pow(10, -n_bands / BANDS_PER_DECADE)

        n_confident = F.sum(
            when(band < HIGH_CONFIDENCE_BANDS, col("n")).otherwise(0)
        ).over(stratum)
        pseudocount = when(col("all_plain"), 0).otherwise(1)
        n_expected = (
            (n_confident + pseudocount)
            / cumulative_prob(lit(HIGH_CONFIDENCE_BANDS))
            * cumulative_prob(band + 1)
        )
        n_reported = F.sum("n").over(stratum.orderBy("band"))
        return (
            tokens.filter(band.isNotNull())
            .groupBy("encoding", "octave", "band")
            .agg(
                count_distinct("token_hash").alias("n"),
                every("is_plain").alias("all_plain"),
            )
            .withColumn("false_share", 1 - n_expected / n_reported)
            .filter(col("false_share") <= self.false_discovery_rate)
            .groupBy("encoding", "octave")
            .agg(F.max("band").alias("last_band"))
        )


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace each range of ``text`` covered by the spans from ``scan`` with ``mask``."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap_text = substring(text, acc.at + 1, span.start - acc.at)
        masked = when(span.start >= acc.at, concat(acc.text, gap_text, lit(mask)))
        return struct(
            coalesce(masked, acc.text).alias("text"),
            greatest(acc.at, span.end).alias("at"),
        )

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("at"))
    return aggregate(
        spans,
        initial,
        mask_span,
        lambda acc: concat(acc.text, substr(text, acc.at + 1)),
    )


def _locate_matches(text: Column, pattern: str, rank: int) -> Column:
    """Return each match of ``pattern`` with its index and the length of the preceding gap."""

    def with_gaps(matches: Column, gaps: Column) -> Column:
        return transform(
            matches,
            lambda match, index: struct(
                lit(rank).alias("rank"),
                index.alias("number"),
                F.length(gaps[index]).alias("gap"),
                match.alias("match"),
            ),
        )

    def locate(matches: Column) -> Column:
        gaps = when(size(matches) > 0, split(text, pattern))
        return bind_once(gaps, lambda bound_gaps: with_gaps(matches, bound_gaps))

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate)


def _named_span(span: Column) -> Column:
    kind = array(*map(lit, KINDS))[span.rank]
    return struct(kind.alias("kind"), span.start.alias("start"), span.end.alias("end"))

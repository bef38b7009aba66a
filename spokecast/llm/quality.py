"""Filter out documents whose text statistics are outliers for their language and source.

Each document is represented by a feature vector of transformed statistics. The distinct vectors of
each language and source are hash-partitioned into blocks of bounded size. A minimum covariance
determinant estimate is computed per block, and the estimates are pooled (as in De Ketelaere et al.
2020). All documents are used, but vectors are deduplicated so that heavily duplicated documents
cannot dominate the estimate. A source with too few documents falls back to the estimate for its
language, and a rare language to the estimate for the whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from spokecast.llm.mcd import chi_square_quantile, robust_moments
from spokecast.llm.text_statistics import STATISTICS, text_statistics
from spokecast.operators.skew import join_lookup_table
from spokecast.sources.tables import materialize, working_tables

# Maps each feature to its minimum standard deviation; smaller differences are treated as noise.
# Square root and log transforms make the ratios and lengths of typical texts roughly normal.
FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_punctuation / word_chars)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_digits / word_chars)": 0.1,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}
SIZE = len(FEATURES)

# Grouping keys of the peer groups a document can be scored against, from most to least specific.
SCOPES = ["to_json(array(lang, source))", "to_json(array(lang))", "'[]'"]


@dataclass(frozen=True)
class QualityFilter:
    """Rejects short and repetitive texts by fixed rules, then runs a robust outlier test.

    ``support`` is the assumed fraction of inliers in a group, and ``level`` is the fraction of
    normally distributed vectors that would be kept. A null ``lang`` or ``source`` forms its own
    group. Null and empty texts fail the fixed rules. Every row is evaluated on its full text,
    including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces empty output.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    level: float = 0.99999
    min_peers: int = 100
    block_rows: int = 10_000

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the text statistics, ``base_failed``, ``distance`` and ``kept``.

        ``distance`` is the squared Mahalanobis distance. It is null if the document fails the fixed
        rules, or if the whole corpus has fewer than ``min_peers`` distinct documents. In those
        cases ``kept`` depends only on the fixed rules.
        """
        group_cols = [col(name).cast("string") for name in ("lang", "source")]
        stats = text_statistics(
            docs.select("doc_id", "text", *group_cols), ["doc_id", "lang", "source"]
        )
        rows = materialize(self._with_features(stats), "text-statistics")
        moments = self._norms(rows.filter("NOT base_failed"))

        for i, scope in enumerate(SCOPES):
            scope_moments = moments.toDF(f"scope_{i}", f"norm_{i}")
            rows = join_lookup_table(
                rows.withColumn(f"scope_{i}", expr(scope)),
                scope_moments,
                [f"scope_{i}"],
            )
        most_specific_moments = coalesce(*(f"norm_{i}" for i in range(len(SCOPES))))
        passthrough_cols = ["doc_id", *STATISTICS, "base_failed"]
        scored = rows.select(
            *passthrough_cols, "features", most_specific_moments.alias("norm")
        ).mapInArrow(
            _add_distances,
            f"{rows.select(*passthrough_cols).schema.toDDL()}, distance double",
        )
        is_outlier = coalesce("distance", lit(0)) > chi_square_quantile(
            self.level, SIZE
        )
        return scored.withColumn("kept", ~col("base_failed") & ~is_outlier)

    def _with_features(self, stats: DataFrame) -> DataFrame:
        num_words = col("n_words")
        is_repetitive = (
            100 * col("n_repeat_words") > self.max_repeat_percent * num_words
        )
        base_failed = (num_words < max(self.min_words, 1)) | is_repetitive
        features = when(~base_failed, array(*map(expr, FEATURES)))
        return stats.withColumns({"base_failed": base_failed, "features": features})

    def _norms(self, rows: DataFrame) -> DataFrame:
        """Return ``(scope, norm)`` for each scope with at least ``min_peers`` distinct vectors.

        ``norm`` holds the mean followed by the flattened raw second moments.
        """
        with working_tables(rows.sparkSession, "quality-vectors") as store:
            scope = explode(array(*map(expr, SCOPES))).alias("scope")
            vectors = store(rows.select(scope, "features").distinct())
            scope_sizes = store(
                vectors.groupBy("scope").count().filter(col("count") >= self.min_peers)
            )
            block = pmod(xxhash64("features"), ceil(col("count") / self.block_rows))
            support = self.support
            estimates = (
                join_lookup_table(vectors, scope_sizes, ["scope"], "inner")
                .select("scope", "features", block.alias("block"))
                .groupBy("scope", "block")
                .applyInArrow(
                    lambda block: _estimate_block_moments(block, support),
                    "scope string, n long, norm array<double>",
                )
            )
            pooled = (
                expr(f"sum(n * norm[{i}]) / sum(n)") for i in range(SIZE + SIZE**2)
            )
            moments = estimates.groupBy("scope").agg(array(*pooled).alias("norm"))
            return materialize(moments, "quality-norms")


def _to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(-1, width)


def _estimate_block_moments(block: pa.Table, support: float) -> pa.Table:
    points = np.unique(_to_matrix(block["features"], SIZE), axis=0)
    mean, scatter = robust_moments(
        points, support, np.diag(list(FEATURES.values())) ** 2
    )
    moments = np.append(mean, scatter + np.outer(mean, mean))
    return pa.table(
        {"scope": block["scope"][:1], "n": [len(points)], "norm": [moments]}
    )


def _add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_valid = pc.and_(batch["features"].is_valid(), batch["norm"].is_valid())
        is_valid = is_valid.to_numpy(zero_copy_only=False)
        distance = np.zeros(batch.num_rows)
        moments = _to_matrix(batch["norm"].filter(is_valid), SIZE + SIZE**2)
        mean = moments[:, :SIZE, None]
        scatter = moments[:, SIZE:].reshape(-1, SIZE, SIZE) - mean * mean.mT
        deviations = (
            _to_matrix(batch["features"].filter(is_valid), SIZE)[:, :, None] - mean
        )
        distance[is_valid] = (deviations * np.linalg.solve(scatter, deviations)).sum(
            axis=(1, 2)
        )
        passthrough = batch.drop_columns(["features", "norm"])
        yield passthrough.append_column("distance", pa.array(distance, mask=~is_valid))

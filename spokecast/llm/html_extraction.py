"""Extract the main text of web pages by maximum subsequence (Pasternack and Roth 2009).

Labelled pages are used to estimate the probability p that a token with a given name and zone is
part of the article. Each word then scores -log(1 - p), which is positive, and each tag log(p),
which is negative. A linear scan finds the contiguous region with the highest sum. An advert or form
inside that region is penalised as a single tag, so it does not split the article, and its text is
excluded from the output.

No container is selected up front: word scores do not depend on position. The penalty for a layout
break is capped at the score of ``BLURB_WORDS`` words, so the region extends across a break whenever
there is more text than that on the other side.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    length,
    size,
    split,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spokecast.llm.batches import split_batches
from spokecast.llm.corpus import map_texts
from spokecast.llm.html_tokens import BLURB_WORDS, Token, tokenize
from spokecast.sources.tables import to_arrow_batches

# Prior content probability per zone, and the weight of the prior as a token pseudo-count.
PRIOR = {"text": 0.99, "break": 0.01, "thread": 0.02, "furniture": 0.3}
PRIOR_TOKENS = 200

# Probability floor for scoring words and breaks, so that scores do not grow with corpus size.
MIN_COMPLEMENT_PROB = 0.01

# Cap the penalty: labelled articles may contain no boilerplate, but unseen articles do.
MAX_BOILERPLATE_COST = 3.0

TOKEN_COUNT_SCHEMA = pa.schema(
    {
        "zone": pa.string(),
        "name": pa.string(),
        "is_tag": pa.bool_(),
        "inside": pa.bool_(),
        "n": pa.int64(),
    }
)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Build training rows for ``fit`` from the pages that have exactly one ``<article>``."""

    def has_one_article(parts: Column) -> Column:
        is_closed = get(parts, 2).startswith("/") & (size(parts) == 3)
        return ~get(parts, 1).startswith("/") & (is_closed | (size(parts) == 2))

    def get_content_offsets(parts: Column) -> Column:
        start = length(parts[0])
        end = start + length(parts[1]) + 2
        return struct(start.alias("content_start"), end.alias("content_end"))

    # Use a generator to split each page once; a filter and a projection would each repeat it.
    html_col = col("html").cast("string")
    splits = array(split(html_col, r"<(?=/?(?i:article)[\s>])", 4))
    return pages.select(
        html_col,
        inline(transform(F.filter(splits, has_one_article), get_content_offsets)),
    )


def max_sum_region(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum contiguous slice, or an empty one if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for i, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = i, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_region = slice(start, i + 1)
            best_sum = current_sum
    return best_region


@dataclass(frozen=True)
class ContentModel:
    """Content probabilities keyed by ``(zone, name, is_tag)``; a few hundred entries at most."""

    chances: Mapping[tuple[str, str, bool], float] = field(default_factory=dict)

    @classmethod
    def fit(cls, labelled_pages: DataFrame) -> "ContentModel":
        """Fit the model on ``(html, content_start, content_end)``, skipping rows with a null.

        The offsets delimit the article, in code points. Empty input falls back to the prior.
        """
        training_df = labelled_pages.select("html", "content_start", "content_end")
        counts = (
            map_texts(training_df, _count_tokens, from_arrow_schema(TOKEN_COUNT_SCHEMA))
            .groupBy("zone", "name", "is_tag")
            .agg(F.sum(col("n") * col("inside").cast("int")), F.sum("n"))
        )
        return cls(
            {
                (zone, name, is_tag): (n_inside + PRIOR_TOKENS * PRIOR[zone])
                / (n + PRIOR_TOKENS)
                for zone, name, is_tag, n_inside, n in counts.collect()
            }
        )

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``(page_id, url, text)`` for every input row, including duplicates.

        Pages are not truncated. Null or empty ``html`` yields empty text, and null ids and URLs are
        passed through. Other columns are ignored, and empty input yields empty output.
        """

        def extract_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, column="html"):
                texts = [
                    self.main_text(page or "") for page in batch["html"].to_pylist()
                ]
                yield batch.drop_columns("html").append_column(
                    "text", pa.array(texts, pa.string())
                )

        schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string"
        html_df = pages.select("page_id", "url", col("html").cast("string"))
        return map_texts(html_df, extract_batches, schema)

    def main_text(self, page: str) -> str:
        """Return the decoded text of a page's highest-scoring region, with whitespace collapsed."""
        tokens = tokenize(page)
        region = tokens[max_sum_region(list(self._scores(tokens)))]
        parts = (
            token.text
            for token in region
            if token.zone != "furniture" or token.words is None
        )
        return " ".join("".join(parts).split())

    def _scores(self, tokens: Sequence[Token]) -> Iterator[float]:
        prev_zone = None
        max_break_cost = BLURB_WORDS * _word_score(
            self.chances.get(("text", "p", False), PRIOR["text"])
        )
        for _, zone, name, n_words, _ in tokens:
            prob = self.chances.get((zone, name, n_words is None), PRIOR[zone])
            if zone == "furniture":
                yield (
                    0.0
                    if prev_zone == zone
                    else max(math.log(prob), -MAX_BOILERPLATE_COST)
                )
            elif zone == "break":
                yield -max_break_cost * min(math.log(prob, MIN_COMPLEMENT_PROB), 1)
            else:
                yield math.log(prob) if n_words is None else n_words * _word_score(prob)
            prev_zone = prev_zone if n_words == 0 else zone


def _word_score(prob: float) -> float:
    return -math.log(max(1 - prob, MIN_COMPLEMENT_PROB))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in split_batches(batches, column="html"):
        for page, start, end in zip(*batch.drop_null().to_pydict().values()):
            was_inside = False
            for offset, zone, name, n_words, _ in tokenize(page):
                # A break is inside the article only if the text on both sides of it is.
                is_inside = start <= offset < end and (was_inside or zone != "break")
                counts[zone, name, n_words is None, is_inside] += (
                    n_words or n_words is None
                )
                if n_words and zone == "text":
                    was_inside = is_inside
    yield from to_arrow_batches(
        ((*key, n) for key, n in counts.items()), TOKEN_COUNT_SCHEMA
    )

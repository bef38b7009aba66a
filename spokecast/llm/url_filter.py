"""URL filtering with allow/block lists and association rules mined from labels, in pure Spark SQL.

Classification functions take ``(page_id, url)`` and return one row per input row, duplicates
included. A null URL, or one without ``://``, has an empty host and path and no tokens, and matches
no rule. URLs are never truncated, other columns are ignored, and empty input gives empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_remove,
    arrays_overlap,
    avg,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    length,
    lit,
    lower,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    xxhash64,
)

from spokecast.llm.corpus import lower_ascii
from spokecast.operators.skew import join_lookup_table
from spokecast.sources.tables import Materializer, materialize, working_tables

URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Keywords common in the hostnames of gambling, adult, drug, piracy and advertising sites.
SEED_WORDS = tuple(
    "ads adserver adult bets betting casino escort gambling jackpot payday pills poker porn slots"
    " spam viagra warez xxx".split()
)


def extract_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct tokens, each prefixed with its component, e.g. ``host:casino``."""

    def tokenize(part: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}[\p{L}\p{N}]*"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(tokenize("host", 1), tokenize("path", 2), tokenize("query", 3))
    )


def label_by_host(
    pages: DataFrame, seed_words: Sequence[str] = SEED_WORDS
) -> DataFrame:
    """Generate weak labels ``(url, unwanted)`` for ``RuleMiner.mine`` from an unlabelled crawl.

    A URL is labelled unwanted if its host contains one of ``seed_words`` as a whole word. Mining
    then finds other tokens that such sites use, which catch sites with innocuous hostnames.
    """
    url = col("url").cast("string")
    seed_tokens = lit([f"host:{word.lower()}" for word in seed_words]).cast(
        "array<string>"
    )
    return pages.select(
        url, arrays_overlap(url_tokens(url), seed_tokens).alias("unwanted")
    )


@dataclass(frozen=True)
class RuleMiner:
    """Mines token sets that predict unwanted URLs, using FP-growth.

    A rule must match at least ``min_count`` distinct unwanted URLs, regardless of crawl size, and
    have a confidence of at least ``min_confidence``. Every token of every URL is mined.

    Two optimizations shrink the search space without losing rules: tokens that are rules on their
    own are excluded from larger itemsets, and tokens that occur in exactly the same URLs are merged
    into one item. The cost still doubles with each remaining token that enough unwanted URLs share.
    """

    min_count: int = 10
    min_confidence: float = 0.8

    def mine(self, labelled_df: DataFrame) -> DataFrame:
        """Mine rules ``(token, tokens, confidence, support)`` from ``(url, unwanted)`` rows.

        The result is an inverted index keyed by each rule's rarest ``token``. A rule is dropped if
        a subset of its tokens is already a rule. Unlabelled rows are skipped. URLs are
        deduplicated, and count as unwanted if a majority of their labels say so.
        """
        with working_tables(labelled_df.sparkSession, "url-baskets") as store:
            votes = (
                labelled_df.select("url", col("unwanted").cast("int"))
                .dropna()
                .groupBy("url")
            )
            urls = votes.agg((avg("unwanted") > 0.5).alias("unwanted"))
            urls = store(urls.withColumn("tokens", url_tokens(col("url"))))
            num_urls = max(urls.count(), 1)

            occurrences = urls.select(
                "url", "unwanted", explode("tokens").alias("token")
            )
            digest = struct(
                *(bit_xor(xxhash64(lit(salt), "url")).alias(salt) for salt in "ab")
            )
            token_counts = occurrences.groupBy("token").agg(
                count("*").alias("n"),
                count_if("unwanted").alias("bad"),
                digest.alias("urls"),
            )
            token_counts = token_counts.withColumn("confidence", col("bad") / col("n"))
            frequent = store(token_counts.filter(col("bad") >= self.min_count))
            is_rule = col("confidence") >= self.min_confidence
            single_rules = frequent.filter(is_rule).withColumn("tokens", array("token"))
            token_groups = frequent.filter(~is_rule).groupBy("n", "urls")
            token_groups = store(
                token_groups.agg(
                    F.min("token").alias("token"),
                    collect_list("token").alias("members"),
                )
            )

            multi_rules = _expand_rules(
                self._combinations(occurrences, token_groups, store), token_groups
            )
            rules = _index_by_rarest_token(
                multi_rules.union(single_rules.select(multi_rules.columns)), frequent
            )
            support = (col("bad") / num_urls).alias("support")
            return materialize(
                rules.select("tokens", "confidence", support, "token"), "url-rules"
            )

    def _combinations(
        self, occurrences: DataFrame, items: DataFrame, store: Materializer
    ) -> DataFrame:
        """Mine the minimal multi-token rules ``(tokens, bad, confidence)`` over ``items``."""
        baskets = join_lookup_table(
            occurrences, items.select("token"), ["token"], "inner"
        ).groupBy("url", "unwanted")
        basket_tokens = sort_array(collect_list("token")).alias("held")
        baskets = store(baskets.agg(basket_tokens).drop("url"))

        # Only unwanted URLs count towards support, so skip itemsets frequent only in other URLs.
        unwanted = baskets.filter("unwanted")
        # Spark rounds minSupport up to a count; subtract 0.5 to guard against rounding errors.
        min_support = min(max(self.min_count - 0.5, 0) / max(unwanted.count(), 1), 1.0)
        itemsets = (
            FPGrowth(itemsCol="held", minSupport=min_support).fit(unwanted).freqItemsets
        )
        itemsets = itemsets.filter("size(items) > 1").selectExpr(
            "sort_array(items) tokens", "freq bad"
        )
        itemsets = store(_index_by_rarest_token(itemsets, items))

        wanted = baskets.filter("NOT unwanted").groupBy("held").count()
        false_positives = (
            _join_matching_rules(wanted, itemsets)
            .groupBy("tokens")
            .agg(F.sum("count").alias("good"))
        )
        rules = itemsets.join(false_positives, "tokens", "left").withColumn(
            "confidence", expr("bad / (bad + coalesce(good, 0))")
        )
        rules = store(rules.filter(col("confidence") >= self.min_confidence))

        # Most implied rules extend another rule by one token, so an equi-join can find them.
        leave_one_out = transform("tokens", lambda token: array_remove("tokens", token))
        subsets = rules.select(
            col("tokens").alias("held"), explode(leave_one_out).alias("tokens")
        )
        rules = store(
            _drop_implied_rules(rules, subsets.join(rules, "tokens", "left_semi"))
        )
        implied = _join_matching_rules(rules.select(col("tokens").alias("held")), rules)
        rules = _drop_implied_rules(rules, implied.filter("tokens != held"))
        return rules.select("tokens", "bad", "confidence")


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Return ``(page_id, url, host, path, rule, verdict, mined_rule, confidence)`` for each page.

    ``listed_rules`` holds ``(host, path, verdict)`` rows. Each matches its host and all subdomains
    by path prefix. The longest match takes precedence, and ``block`` wins ties. An unmatched URL is
    blocked if it contains all tokens of a rule in ``mined_rules``, and is allowed otherwise.
    """
    url = col("url").cast("string")
    pages = pages.select(
        "page_id", url, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    # Including the id avoids skew on hot URLs, and the struct makes the join key null-safe.
    pages = pages.withColumn("page", struct("page_id", "url"))

    page_tokens = pages.select("page", url_tokens(col("url")).alias("held"))
    best_rule = F.max(struct("confidence", col("tokens").alias("mined_rule"))).alias(
        "mined"
    )
    joined = pages.join(
        _match_longest_listed_rule(pages, listed_rules), "page", "left"
    ).join(
        _join_matching_rules(page_tokens, mined_rules).groupBy("page").agg(best_rule),
        "page",
        "left",
    )
    return joined.selectExpr(
        "page_id",
        "url",
        "host",
        "path",
        "listed.rule",
        "coalesce(listed.verdict, if(mined IS NULL, 'allow', 'block')) AS verdict",
        "mined.mined_rule",
        "mined.confidence",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PATTERN, group)


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are a subset of the row's ``held`` tokens."""
    candidates = join_lookup_table(
        df.withColumn("token", explode("held")), rules, ["token"], "inner"
    )
    return candidates.filter(size(array_except("tokens", "held")) == 0)


def _drop_implied_rules(rules: DataFrame, implied: DataFrame) -> DataFrame:
    return rules.join(
        implied.select(col("held").alias("tokens")), "tokens", "left_anti"
    )


def _index_by_rarest_token(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Add each rule's rarest ``token``, according to the ``(token, n)`` counts."""
    exploded = rules.withColumn("token", explode("tokens"))
    exploded = join_lookup_table(exploded, token_counts.select("token", "n"), ["token"])
    rarest_token = min_by("token", struct("n", "token")).alias("token")
    return exploded.groupBy(*rules.columns).agg(rarest_token)


def _expand_rules(rules: DataFrame, token_groups: DataFrame) -> DataFrame:
    """Expand each rule into the Cartesian product of the ``members`` its tokens represent."""

    def extend_prefixes(prefixes: Column, members: Column) -> Column:
        def append_each_member(prefix: Column) -> Column:
            return transform(members, lambda member: array_append(prefix, member))

        return flatten(transform(prefixes, append_each_member))

    exploded = rules.withColumn("token", explode("tokens"))
    exploded = join_lookup_table(
        exploded, token_groups.select("token", "members"), ["token"]
    )
    choices = exploded.groupBy(*rules.columns).agg(
        collect_list("members").alias("choices")
    )
    combinations = aggregate(
        "choices", array(array()).cast("array<array<string>>"), extend_prefixes
    )
    expanded = choices.withColumn("chosen", explode(combinations))
    return expanded.withColumn("tokens", sort_array("chosen")).select(rules.columns)


def _match_longest_listed_rule(pages: DataFrame, listed_rules: DataFrame) -> DataFrame:
    rules = listed_rules.select(
        lower_ascii(col("host")).alias("domain"), col("path").alias("prefix"), "verdict"
    ).dropna()
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = (
        substring_index("host", ".", -depth) for depth in range(1, max_depth + 1)
    )
    page_domains = pages.select(
        "page", "path", explode(array(*domains)).alias("domain")
    )
    rule = concat("domain", "prefix")
    return (
        join_lookup_table(page_domains, rules, ["domain"], "inner")
        .filter(startswith("path", "prefix"))
        .groupBy("page")
        .agg(F.max(struct(length(rule), "verdict", rule.alias("rule"))).alias("listed"))
    )

from collections import Counter

import numpy as np

from spokecast.llm.mcd import robust_moments
from spokecast.llm.quality import QualityFilter
from spokecast.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    collect_by_key,
    prose,
)


def brute_force_statistics(text):
    words = split_on_whitespace(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_robust_moments_tolerate_one_third_outliers():
    rng = np.random.default_rng(0)
    true_cov = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 2]])
    points = rng.multivariate_normal([1, 2, 3], true_cov, 6000)
    points[:2000] = rng.normal([4, -2, 3], 0.5, (2000, 3))
    estimated_mean, estimated_cov = robust_moments(points, 0.6, 1e-9 * np.eye(3))
    assert np.allclose(estimated_mean, [1, 2, 3], atol=0.1) and np.allclose(
        estimated_cov, true_cov, atol=0.25
    )


def test_statistics_match_brute_force_and_small_corpus_has_no_outliers(corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c a b c A b",
        "x x x x",
        "l\n \nl\n \nl \n#<>",
        prose(1, 40_000),
    ]
    texts += [
        f"{prose(2, 15)} {prose(3, 30)} {prose(2, 15)}",
        prose(4, 49),
        prose(4, 50),
    ]
    docs_df = corpus(dict(enumerate(texts)))
    rows = QualityFilter().judge(docs_df).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        expected = brute_force_statistics(
            texts[-1 if row.doc_id is None else row.doc_id]
        )
        assert expected.items() <= row.asDict().items()
        assert row.kept == (not row.base_failed) and row.distance is None


def test_detects_outliers_per_source(corpus):
    def make_table_text(seed):
        return prose(seed, 100).replace(" ", " | ")

    texts = {doc_id: prose(doc_id, 100) for doc_id in range(400)} | {
        doc_id: make_table_text(doc_id) for doc_id in range(400, 550)
    }
    sources = dict.fromkeys(range(400), "news") | dict.fromkeys(
        range(400, 550), "tables"
    )
    outliers = {
        1000: make_table_text(0),
        1001: prose(1, 100).upper(),
        1002: prose(2, 100).replace(" ", "!! "),
    }
    outliers |= dict.fromkeys(range(2000, 2500), prose(3, 100).replace(" ", "### "))
    sources |= dict.fromkeys(outliers, "news") | {3000: "rare", 3001: "rare"}
    texts |= outliers | {3000: prose(7, 100), 3001: prose(8, 100).upper()}

    actual = collect_by_key(
        QualityFilter(block_rows=200).judge(corpus(texts, untidy=False, source=sources))
    )
    assert {doc_id for doc_id, row in actual.items() if not row["kept"]} == {
        *outliers,
        3001,
    }


def test_empty_input_returns_no_rows(corpus):
    assert QualityFilter().judge(corpus({})).count() == 0


def test_report_agrees_with_unseen_labels(spark, plain):
    results_pdf = quality_verdicts(spark, plain.path).toPandas().merge(plain["labels"])
    results_pdf = results_pdf[~results_pdf.base_failed]
    assert (results_pdf.kept == (results_pdf.quality == 1)).mean() > 0.9

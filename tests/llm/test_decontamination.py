import random
import re

import pytest

from spokecast.llm.decontamination import detect_contamination, drop_contaminated
from spokecast.llm.positional_index import PositionalIndex
from spokecast.llm.queries import benchmark_contamination
from spokecast.sources.tables import create_small_dataframe
from tests.llm.corpora import LOWER_ASCII, EDGE_CASE_TEXTS, collect_by_key, prose
from tests.support import assert_same_rows, values

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
    )


def brute_force_matches(words, terms, slop):
    for start in (pos for pos, word in enumerate(words) if word == terms[0]):
        window = iter(enumerate(words[start : start + len(terms) + slop], start + 1))
        ends = [
            next((end for end, word in window if word == term), None) for term in terms
        ]
        if None not in ends:
            yield start, ends[-1]


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, corpus, tmp_path, slop):
    rng = random.Random(slop)
    texts = [
        " ".join(rng.choices("abcdé", [9, 5, 3, 1, 1], k=rng.randrange(60)))
        for _ in range(40)
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *texts]))
    phrases = [(f"q{i}", rng.choices("aabbcdéz", k=i % 6)) for i in range(60)]
    PositionalIndex.build(corpus(texts), str(tmp_path / "index"), segment_bytes=300)
    index = PositionalIndex.load(spark, str(tmp_path / "index"))

    queries_df = create_small_dataframe(
        spark, phrases, "query_id string, terms array<string>"
    )
    expected = [
        (query_id, doc_id, *span)
        for query_id, terms in phrases
        for doc_id, text in texts.items()
        if terms
        for span in brute_force_matches(tokenize_words(text), terms, slop)
    ]
    assert sorted(
        values(index.search(queries_df, slop, phrases_per_block=20))
    ) == sorted(expected)


def test_detects_exact_ngram_overlap_with_benchmark(spark, corpus):
    benchmark_text = prose(1, 30)
    words = benchmark_text.split()
    items = [
        (10, benchmark_text),
        (9, benchmark_text),
        (9, benchmark_text),
        (2, "Rare-Pair"),
        (3, None),
        (4, "?!"),
    ]
    items += [(None, "nameless item"), (5, "la " * 12)]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(2, 40)} {' -- '.join(words[3:15]).upper()} x {' '.join(words[18:28])}",
        " ".join(words[:9]),
        " ".join(words[9:18]),
        "a nameless item; rare pair",
        "la " * 5000 + prose(3, 60_000) + " rare, pair",
    ]
    actual = collect_by_key(
        detect_contamination(
            corpus(dict(enumerate(texts))),
            create_small_dataframe(spark, items, ITEM_SCHEMA),
        )
    )

    assert set(actual) == set(range(len(texts)))
    for doc_id, text in enumerate(texts):
        matched_positions = set()
        matched_item_ids = set()
        doc_words = tokenize_words(text)
        for item_id, terms in (
            (item_id, tokenize_words(text))
            for item_id, text in items
            if tokenize_words(text)
        ):
            for start in range(max(1, len(terms) - 9)):
                for span in brute_force_matches(
                    doc_words, terms[start : start + 10], 0
                ):
                    matched_positions.update(range(*span))
                    matched_item_ids.add(item_id)
        spans = [range(span["start"], span["end"]) for span in actual[doc_id]["spans"]]
        assert [pos for span in spans for pos in span] == sorted(matched_positions)
        assert actual[doc_id]["item_ids"] == sorted(matched_item_ids - {None})
        assert actual[doc_id]["n_words"] == len(doc_words)


def test_empty_benchmark_drops_no_documents(spark, corpus):
    docs_df = corpus({1: "some words", 2: None})
    decontaminated_df = drop_contaminated(
        docs_df, create_small_dataframe(spark, [], ITEM_SCHEMA)
    )
    assert decontaminated_df.columns == docs_df.columns and set(
        collect_by_key(decontaminated_df)
    ) == {1, 2}


def test_report_matches_reference_sql(spark, plain, in_sql):
    assert_same_rows(
        benchmark_contamination(spark, plain.path), in_sql(benchmark_contamination)
    )

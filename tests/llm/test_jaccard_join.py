import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.llm.components import connected_components
from spokecast.llm.divide_skip import InvertedList, divide_skip
from spokecast.llm.jaccard_join import JaccardJoin
from spokecast.llm.queries import near_duplicate_components
from spokecast.sources.tables import create_small_dataframe, working_tables
from tests.llm.corpora import (
    LOWER_ASCII,
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    collect_by_key,
    make_near_duplicate,
    prose,
)
from tests.support import assert_same_rows, values

members = st.sets(st.integers(0, 15), min_size=1)


def shingles(text, width):
    words = split_on_whitespace((text or "").translate(LOWER_ASCII))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(sets, threshold):
    pairs = (
        (a, b)
        for a, b in itertools.combinations(sorted(sets), 2)
        if sets[a] and sets[b]
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(jaccard)
        for pair, jaccard in similarities.items()
        if jaccard >= Fraction(str(threshold))
    }


def brute_force_components(doc_ids, edges):
    labels = {doc_id: doc_id for doc_id in doc_ids}
    for a, b in edges:
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in labels.items()
        }
    return labels


@pytest.fixture(scope="module")
def texts():
    """Exact duplicates, many near-duplicates, a similarity chain, a shared template and pairs at a threshold."""
    chain = itertools.accumulate(
        range(12), lambda text, i: make_near_duplicate(text, i, 1), initial=prose(1, 80)
    )
    unique_words = [f"n{i}" for i in range(23)]
    documents = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *["Two Words", "two\twords", "two words more"],
        *[prose(2, 30)] * 20,
        *(make_near_duplicate(prose(3, 100), i, i % 5) for i in range(60)),
        *(f"{prose(4, 90)} {prose(100 + i, 8 + i)}" for i in range(12)),
        *(" ".join(unique_words[:count]) for count in (23, 20, 16)),
        *(prose(200 + i, 50) for i in range(20)),
        *(prose(5, 30_000), make_near_duplicate(prose(5, 30_000), 0, 100)),
    ]
    random.Random(0).shuffle(documents)
    return dict(enumerate(documents, -5))


@settings(deadline=None)
@given(
    st.lists(st.tuples(members, st.integers(1, 4)), max_size=10),
    st.integers(1, 15),
    members,
)
def test_divide_skip_matches_brute_force(postings, min_overlap, candidates):
    counts = Counter(
        doc_id for doc_ids, weight in postings for doc_id in [*doc_ids] * weight
    )
    postings = sorted(
        (InvertedList(sorted(ids), weight) for ids, weight in postings),
        key=lambda x: -len(x.sets),
    )
    expected = [
        (doc_id, counts[doc_id])
        for doc_id in sorted(candidates)
        if counts[doc_id] >= min_overlap
    ]
    assert list(divide_skip(postings, min_overlap, sorted(candidates))) == expected


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(4, 0.85, tile_weight=1_000)]
)
def test_components_match_brute_force(corpus, texts, join):
    shingle_sets = {
        doc_id: shingles(text, join.width) for doc_id, text in texts.items()
    }
    labels = brute_force_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, join.threshold)
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    ]
    assert sorted(values(join.components(corpus(texts)))) == expected


def test_finds_all_edges_between_equivalence_classes(corpus, texts):
    edges_df, classes_df = JaccardJoin(4, 0.85, tile_weight=3_000).links(corpus(texts))
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in texts.items()}
    class_ids = {
        a: min(
            b
            for b in shingle_sets
            if b == a or shingle_sets[b] == shingle_sets[a] != set()
        )
        for a in shingle_sets
    }
    assert {
        doc_id: row["class_id"] for doc_id, row in collect_by_key(classes_df).items()
    } == class_ids
    expected = brute_force_similar_pairs(
        {doc_id: shingle_sets[doc_id] for doc_id in class_ids.values()}, 0.85
    )
    assert sorted(values(edges_df)) == sorted(
        (*pair, jaccard) for pair, jaccard in expected.items()
    )
    assert 0.85 in expected.values()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    with working_tables(spark, "test") as store:
        actual = dict(
            values(
                connected_components(
                    create_small_dataframe(spark, edges, "a long, b long"), store
                )
            )
        )
    assert actual == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_report_matches_reference_sql(spark, plain, in_sql):
    assert_same_rows(
        near_duplicate_components(spark, plain.path), in_sql(near_duplicate_components)
    )

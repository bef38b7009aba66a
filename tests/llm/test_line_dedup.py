import random

import numpy as np
import pytest

from spokecast.llm.cuckoo import CuckooFilter
from spokecast.llm.line_dedup import LineIndex, deduplicate_lines, restore_texts
from spokecast.llm.queries import shared_lines
from tests.llm.corpora import LOWER_ASCII, EDGE_CASE_TEXTS, collect_by_key
from tests.support import assert_same_rows, values


def brute_force_dedup(texts):
    first_doc_by_key = {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        retained_lines = []
        removed_lines = []
        for line_number, line in enumerate(lines):
            key = line.strip(" \t\n\v\f\r").translate(LOWER_ASCII)
            if len(key) >= 10 and first_doc_by_key.setdefault(key, doc_id) != doc_id:
                removed_lines.append({"line": line_number, "text": line})
            else:
                retained_lines.append(line)
        text = None if texts[doc_id] is None else "\n".join(retained_lines)
        yield doc_id, {
            "doc_id": doc_id,
            "text": text,
            "n_lines": len(lines),
            "removed": removed_lines,
        }


def random_texts(seed, doc_ids, pool_size):
    rng = random.Random(seed)
    return {
        doc_id: "\n".join(f"line number {rng.randrange(pool_size)}" for _ in range(8))
        for doc_id in doc_ids
    }


def test_cuckoo_filter_has_no_false_negatives_and_supports_deletion():
    keys = np.random.default_rng(0).integers(2**64, size=(250_000, 2), dtype=np.uint64)
    deleted_keys = keys[:25_000]
    retained_keys = keys[25_000:50_000]
    absent_keys = keys[50_000:]
    cuckoo_filter = CuckooFilter(CuckooFilter.of(keys[:50_000]).to_bytes())
    assert (
        cuckoo_filter.contains(keys[:50_000]).all()
        and cuckoo_filter.contains(absent_keys).mean() < 3e-4
    )
    cuckoo_filter.delete(deleted_keys)
    assert (
        cuckoo_filter.contains(retained_keys).all()
        and cuckoo_filter.contains(deleted_keys).mean() < 3e-4
    )
    cuckoo_filter.delete(retained_keys)
    assert not any(cuckoo_filter.to_bytes())
    assert not CuckooFilter.of(keys[:3]).insert(keys[3:100])


def test_deduplication_matches_brute_force_and_is_reversible(corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        "Shared Header\nonly here, twice\nonly here, twice\nshared header\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé",
        " \tSHARED HEADER\r\n\néééééééééé\nééééééééé\nshared header\u00a0\n",
        *["shared header"] * 30,
        *[
            "\n".join(f"long line {i}" for i in range(0, 30_000, step))
            for step in (2, 3)
        ],
    ]
    texts = dict(enumerate(texts))
    deduplicated_df = deduplicate_lines(corpus(texts))
    assert collect_by_key(deduplicated_df) == dict(brute_force_dedup(texts))
    assert dict(values(restore_texts(deduplicated_df))) == texts


def test_incremental_updates_match_full_recompute(spark, corpus, tmp_path):
    initial = random_texts(0, range(20, 30), 40)
    upserts = random_texts(1, [*range(15), 25, 26], 150)
    initial_index = LineIndex.build(corpus(initial), str(tmp_path), shards=2)
    updated_index = initial_index.insert(corpus(upserts))
    assert collect_by_key(updated_index.deduplicate(corpus(initial | upserts))) == dict(
        brute_force_dedup(initial | upserts)
    )

    updated_index.delete(corpus(dict.fromkeys([0, 1, 2, 20, 25, 999])))
    remaining = {
        doc_id: text
        for doc_id, text in (initial | upserts).items()
        if doc_id not in (0, 1, 2, 20, 25)
    }
    latest_index = LineIndex.load(spark, str(tmp_path))
    assert collect_by_key(latest_index.deduplicate(corpus(remaining))) == dict(
        brute_force_dedup(remaining)
    )
    expected_count = sum(len(set(text.split("\n"))) for text in remaining.values())
    assert latest_index.counts().groupBy().sum("n_docs").first()[0] == expected_count

    assert collect_by_key(initial_index.deduplicate(corpus(initial))) == dict(
        brute_force_dedup(initial)
    )
    with pytest.raises(FileExistsError):
        initial_index.insert(corpus(upserts))


def test_report_matches_reference_sql(spark, plain, in_sql):
    assert_same_rows(shared_lines(spark, plain.path), in_sql(shared_lines))

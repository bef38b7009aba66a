import math
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spokecast.llm.packing import best_fit, pack, assemble_sequences
from spokecast.llm.queries import TOKENIZER_FILE, packed_pieces
from spokecast.llm.tokens import token_pieces
from spokecast.sources.tables import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, prose
from tests.support import values

PIECE_SCHEMA = "doc_id long, piece int, length long"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_pieces(texts, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def count_valid_sequences(packed_df, capacity):
    pieces_pdf = (
        packed_df.select("sequence_id", "offset", "length")
        .toPandas()
        .sort_values("offset")
    )
    end_offsets = pieces_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets - pieces_pdf["length"] == pieces_pdf["offset"]
    ).all() and end_offsets.max() <= capacity
    return pieces_pdf.sequence_id.nunique()


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets = best_fit([6, 8, 2, 3, 5, 1], 10)
    assert bins.tolist() == [0, 1, 1, 0, 2, 0] and offsets.tolist() == [
        0,
        0,
        8,
        6,
        0,
        9,
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_preserve_document_tokens(corpus, name, by_word):
    edge_case_text = (
        "ΟΔΟΣ it's \u0301e e\u0301 <|endoftext|> a<|endoftext|>b\u2003c\x1cd 1,234"
    )
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                edge_case_text,
                "a \x01 b",
                "a " * 63,
                "a " * 64,
                prose(1, 5000, "de"),
            ]
        )
    )
    packed_df = pack(
        token_pieces(corpus(texts), tokenizer_file(name), 64, 0, by_word), 64
    )
    expected = list(brute_force_pieces(texts, name, 64))
    assert (
        sorted(values(packed_df.select("doc_id", "piece", "start", "length", "ids")))
        == expected
    )

    sequences = dict(values(assemble_sequences(packed_df).select("sequence_id", "ids")))
    assert len(sequences) == count_valid_sequences(packed_df, 64)
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == row.ids
        )


def test_multilevel_packing_merges_partial_bins_across_groups(spark):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(1, 12)) for doc_id in range(600)]
    pieces_df = create_small_dataframe(spark, rows, PIECE_SCHEMA).selectExpr(
        "*", "'old' AS offset"
    )
    packed_df = pack(pieces_df, 500, items_per_group=10)
    assert packed_df.count() == len(rows)
    assert (
        count_valid_sequences(packed_df, 500)
        <= math.ceil(sum(row[2] for row in rows) / 500) + 2
    )
    assert sorted(values(pack(pieces_df.repartition(5), 500, 10))) == sorted(
        values(packed_df)
    )


def test_packing_terminates_when_no_items_can_share_a_bin(spark):
    pieces_df = create_small_dataframe(
        spark, [(doc_id, 0, 60) for doc_id in range(100)], PIECE_SCHEMA
    )
    assert count_valid_sequences(pack(pieces_df, 100, items_per_group=10), 100) == 100
    with pytest.raises(Exception, match="length from 1 to 50"):
        pack(pieces_df, 50)


def test_report_matches_brute_force_with_near_optimal_packing(spark, plain):
    texts = dict(plain["documents"][["doc_id", "text"]].values)
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in brute_force_pieces(texts, TOKENIZER_FILE, 2048)
    ]
    packed_df = packed_pieces(spark, plain.path)
    assert sorted(values(packed_df.drop("sequence_id", "offset"))) == sorted(expected)
    assert (
        count_valid_sequences(packed_df, 2048)
        <= sum(row[3] for row in expected) / 2048 + 2
    )

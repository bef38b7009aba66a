import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.llm.language_id import LanguageModel, count_phrases, suffix_automaton
from spokecast.llm.queries import predicted_languages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_key,
    prose,
    write_parquet_parts,
)


@pytest.fixture(scope="module")
def model(corpus):
    """A model fitted on a class-imbalanced corpus with many duplicates and some unlabelled rows."""
    langs = dict(enumerate(["en"] * 90 + ["de"] * 20 + ["fr"] * 3 + [None] * 5))
    texts = {
        doc_id: prose(max(doc_id, 40), 200, lang or "de")
        for doc_id, lang in langs.items()
    }
    return LanguageModel.fit(
        corpus(texts, lang=langs), sample_rows=30, sample_bytes=20_000
    )


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=40), st.text("abcd", max_size=40))
def test_phrase_count_matches_greedy_parse(sample, text):
    n_phrases, pos = 0, 0
    while pos < len(text):
        pos += max(
            [
                1,
                *(
                    n
                    for n in range(len(text) - pos + 1)
                    if text[pos : pos + n] in sample
                ),
            ]
        )
        n_phrases += 1
    byte_column = np.frombuffer(text.encode() + b"\0\0", np.uint8)[:, None]
    assert count_phrases(suffix_automaton(sample.encode()), byte_column).tolist() == [
        n_phrases
    ]


def test_predicts_language_of_unseen_texts(corpus, model):
    langs = dict(enumerate([*SYLLABLES] * 30, 1000))
    texts = {
        doc_id: prose(doc_id, 5 + doc_id % 40, lang).upper()
        for doc_id, lang in langs.items()
    }
    texts[0], langs[0] = f"{prose(0, 2_000, 'en')} {prose(0, 50_000, 'fr')}", "fr"
    predictions = collect_by_key(model.predict(corpus(texts, untidy=False)))
    assert {doc_id: row["lang_pred"] for doc_id, row in predictions.items()} == langs
    assert all(0.9 < row["score"] <= 1 for row in predictions.values())


def test_texts_without_letters_are_undetermined_and_dropped(corpus, model):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, "日本語の文章", prose(1, 50)]))
    docs_df = corpus(texts)
    rows = model.predict(docs_df).collect()
    assert len(rows) == docs_df.count()
    non_alpha_ids = {
        doc_id
        for doc_id, text in texts.items()
        if not any(map(str.isalpha, text or ""))
    }
    assert {
        row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)
    } == non_alpha_ids

    identified_docs = collect_by_key(model.drop_unidentified(docs_df, min_score=0.99))
    assert (
        set(identified_docs) == {len(texts) - 1}
        and list(identified_docs[len(texts) - 1]) == docs_df.columns
    )


def test_untrained_model_predicts_undetermined_and_keeps_alphabetic_text(corpus):
    docs_df = corpus({1: "words", 2: "..."})
    untrained_model = LanguageModel.fit(docs_df)
    assert {row.lang_pred for row in untrained_model.predict(docs_df).collect()} == {
        "und"
    }
    assert set(collect_by_key(untrained_model.drop_unidentified(docs_df))) == {1}


def test_report_is_accurate_on_held_out_set_without_label_leakage(
    spark, plain, tmp_path
):
    docs_pdf = plain["documents"]
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in docs_pdf.doc_id]
    )
    masked_pdf = docs_pdf.assign(lang=docs_pdf.lang.where(~is_held_out, "leaked"))
    write_parquet_parts(pa.table(masked_pdf), tmp_path / "documents.parquet")
    predictions_pdf = docs_pdf.merge(
        predicted_languages(spark, str(tmp_path)).toPandas()
    )
    assert (predictions_pdf.held_out == is_held_out).all() and "leaked" not in set(
        predictions_pdf.lang_pred
    )
    assert (predictions_pdf.lang_pred == predictions_pdf.lang)[
        is_held_out
    ].mean() > 0.95

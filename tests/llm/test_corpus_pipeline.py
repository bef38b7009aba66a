import random
import string

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    collect_by_key,
    make_near_duplicate,
    prose,
    write_parquet_parts,
)

BENCHMARK_TEXT = prose(99, 20)


@pytest.fixture
def tables(tmp_path):
    write_parquet_parts(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def test_each_stage_removes_expected_content(spark, corpus, tables):
    langs = dict(enumerate(["en", "de", "fr"] * 8))
    clean_texts = {doc_id: prose(doc_id, 200, lang) for doc_id, lang in langs.items()}
    clean_texts[0] += "\nThe only header there"
    texts = clean_texts | {
        100: None,
        101: "12 34 !!",
        102: f"the only header there\n{prose(102, 80)}",
        103: make_near_duplicate(clean_texts[4], 0, 2),
        104: f"{prose(104, 80)} {BENCHMARK_TEXT}",
        105: prose(105, 5000),
    }
    docs_df = corpus(texts, lang=langs).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{tables}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tables), f"{tables}/out")

    expected_ids = set(texts)
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, set(), {103}, {104}]
    ):
        stage_df = spark.read.parquet(f"{tables}/out/{stage_name}")
        expected_ids -= dropped_ids
        assert (
            stage_df.dtypes == docs_df.dtypes
            and set(collect_by_key(stage_df)) == expected_ids
        )
    deduplicated_row = collect_by_key(stage_df)[102]
    assert (deduplicated_row["text"], deduplicated_row["n_chars"]) == (
        prose(102, 80),
        len(prose(102, 80)),
    )
    assert all(
        row["text"] == clean_texts.get(doc_id, row["text"])
        for doc_id, row in collect_by_key(stage_df).items()
    )
    assert {row.doc_id for row in packed_df.collect()} == expected_ids

    output_files = set(packed_df.inputFiles())
    assert (
        set(corpus_pipeline.run(spark, str(tables), f"{tables}/out").inputFiles())
        == output_files
    )


def test_drops_gibberish_and_unknown_languages(spark, corpus, tables):
    langs = dict(enumerate(["en", "de"] * 20))
    clean_texts = {doc_id: prose(doc_id, 200, lang) for doc_id, lang in langs.items()}
    clean_texts |= {
        100 + n_words: prose(100 + n_words, n_words) for n_words in (1, 2, 5, 20, 2000)
    }
    # Synthetic gibberish: random letters and spaces.
    gibberish = "".join(
        random.Random(0).choices(string.ascii_lowercase + " " * 4, k=2000)
    )
    docs_df = corpus(
        clean_texts | {90: gibberish, 91: prose(91, 200, "fr")}, lang=langs
    )
    assert set(
        collect_by_key(corpus_pipeline.identify_language(spark, docs_df, str(tables)))
    ) == set(clean_texts)


def test_pipeline_handles_empty_input(spark, corpus, tables):
    corpus({}).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tables)).count() == 0

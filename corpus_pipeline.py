"""Pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables.
All stages except the last return the retained rows with all input columns, regardless of their
names. Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id``, and returns an
empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from spokecast.llm.decontamination import drop_contaminated
from spokecast.llm.jaccard_join import JaccardJoin
from spokecast.llm.language_id import LanguageModel
from spokecast.llm.line_dedup import drop_shared_lines
from spokecast.llm.packing import pack
from spokecast.llm.queries import SEQUENCE_TOKENS, training_pieces
from spokecast.session import create_cluster_session
from spokecast.sources.storage import exists, commit_folder, new_scratch_path
from spokecast.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not clearly in one labelled language."""
    return LanguageModel.fit(docs).drop_unidentified(docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in its first document. Emptied documents are retained."""
    deduped_df = drop_shared_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Blank texts are retained.

    Two documents are linked if their 5-word shingles have a Jaccard similarity of at least 0.8.
    """
    return JaccardJoin(width=5, threshold=0.8).keep_one_per_component(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-gram of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    pieces = training_pieces(docs).withColumn("ids_crc32", crc32("ids"))
    return pack(pieces, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    If ``output_dir`` is given, stage outputs are persisted there, and a rerun resumes after the
    last completed stage.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not exists(spark, f"{output_dir}/{name}"):
            staging_dir = f"{output_dir}/draft-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_dir)
            commit_folder(spark, staging_dir, f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(create_cluster_session(), tables, output)

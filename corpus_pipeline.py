"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the folder containing the corpus
tables. The four filter stages only drop rows, leaving the schema and remaining rows unchanged.
They read only ``doc_id`` and ``text``, treat null text as empty, never truncate long texts, and
return empty output for empty input. Classifiers are trained on the folder's labelled documents,
so a document's classification doesn't depend on which other documents reach the stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airtime.llm.corpus import read_table
from airtime.llm.decontamination import drop_contaminated
from airtime.llm.near_duplicates import drop_near_duplicates
from airtime.llm.packing import split_into_pieces, pack_pieces
from airtime.llm.quality import drop_low_quality, fit_quality_rules
from airtime.llm.queries import SEQUENCE_CAPACITY, WORD_END_ID, WORD_VOCABULARY
from airtime.llm.tokenizing import tokenizer_path
from airtime.llm.toxicity import drop_toxic, learn_lexicon
from airtime.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Rows are evaluated independently, regardless of id."""
    return drop_toxic(docs, learn_lexicon(*_read_documents_and_labels(spark, sf_dir)))


def without_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents. Rows are evaluated independently, regardless of id."""
    return drop_low_quality(
        docs, fit_quality_rules(*_read_documents_and_labels(spark, sf_dir))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of five-word shingles, keeping each group's lowest id.

    A duplicated id is kept at most once. Texts without words and rows with a null id are all kept.
    """
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Rows are evaluated independently, regardless of id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, split the token ids into chunks, and pack the chunks into sequences."""
    vocabulary_path = tokenizer_path(WORD_VOCABULARY)
    chunks = split_into_pieces(
        docs, vocabulary_path, WORD_END_ID, SEQUENCE_CAPACITY.longest_piece()
    )
    return pack_pieces(chunks, SEQUENCE_CAPACITY)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_low_quality),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _read_documents_and_labels(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")

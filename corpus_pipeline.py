"""Preprocess raw documents into packed training sequences.

    python corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

The corpus directory contains `documents.parquet`, `labels.parquet` and `benchmark.parquet`. Each stage reads the full
output of the previous one and materializes its result, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from tenorbook import build_session
from tenorbook.llm.corpus import read_table, store
from tenorbook.llm.decontamination import drop_contaminated
from tenorbook.llm.near_duplicates import drop_near_duplicates
from tenorbook.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from tenorbook.llm.personal_data import mask_personal_data
from tenorbook.llm.queries import toxicity_model
from tenorbook.llm.toxicity import drop_toxic


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the 64 MB default Arrow batch size, since the JVM and Python each buffer several batches off-heap."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in `sf_dir` and drop the documents it flags."""
    _configure_arrow_batch_size(spark)
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholder tags and recompute `n_chars` if the column exists."""
    _configure_arrow_batch_size(spark)
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids, their checksum and its position in a 4,096-token sequence."""
    _configure_arrow_batch_size(spark)
    return pack_pieces(tokenize_pieces(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", anonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return one row per packed chunk.

    Null and empty texts pass every filter and are packed as a single EOS token. Rows with null or duplicate ids are
    filtered on their text, and rows with the same id and text are deduplicated. Extra columns pass through to the last
    stage unchanged, regardless of name. Empty input produces empty output.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line and write one row per sequence."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, anonymise and pack a corpus."
    )
    parser.add_argument(
        "corpus_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output_dir", help="where to write the sequences; it must not exist yet"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()

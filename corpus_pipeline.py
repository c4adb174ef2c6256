"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
stages but the last preserve the input columns, including extra ones with any name. Every stage
processes full texts of any length and returns an empty result for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plylake.llm import decontamination, jaccard, line_dedup, packing, quality_rules
from plylake.llm.queries import CONTEXT_LENGTH, read_corpus_table
from plylake.runtime import build_session
from plylake.scratch import ScratchDir, discarding_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null lang or source forms its own group, and values exactly
    on a threshold pass. Duplicate rows and rows without a doc_id are evaluated like any other row.
    """
    return quality_rules.drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each line in the first document that has it.

    Documents reduced to under 20 words or under 20% of their text are dropped. Such fragments are
    left over from near-duplicates, and the next stage would no longer match them to anything.

    Null and empty texts, and rows without a doc_id, pass through unchanged. Rows that share a
    doc_id count as one document, so they are not deduplicated against each other.
    """
    return line_dedup.drop_repeated_lines(
        docs, min_words=quality_rules.MIN_WORDS, min_percent=20
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 80% over five-word shingles.

    Each group keeps its smallest doc_id, with ties broken by text order. Null and empty texts, and
    rows without a doc_id, never match and are kept.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Each row is evaluated on its text alone, including duplicate rows
    and rows without a doc_id.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position.

    A null or empty text yields only the end-of-document token. All rows are packed, including
    duplicates and rows without a doc_id. Chunks of equal length are placed in doc_id order. Other
    columns are dropped.
    """
    return packing.pack(docs, CONTEXT_LENGTH).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each stage's output is materialized as Parquet in the shared
    directory and deleted once the next stage has written its own. A stage's intermediate tables are
    deleted when it finishes, so only the final output remains."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in STAGES:
        scratch = ScratchDir(spark, name)
        with discarding_scratch():
            docs = scratch.keep(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    packing.assemble_sequences(
        run(spark, options.tables), CONTEXT_LENGTH
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()

"""Queries that run each corpus operator on a full table, with the signature (spark, data_dir).

`data_dir` contains the documents, pages, labels and benchmark tables as `<name>.parquet`. Large
outputs, such as texts and token ids, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plylake.llm import (
    bpe,
    capture_index,
    decontamination,
    filter_audit,
    jaccard,
    licenses,
    line_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    warc,
)
from plylake.llm.pii_labelers import BASE_PII_PATTERNS
from plylake.scratch import new_temp_path
from plylake.sources.tables import exported_path

# Pages have no fetch timestamp, so they are archived as a single crawl at this fixed time.
CRAWL_TIME = "2025-01-15T02:00:00Z"
CONTEXT_LENGTH = 1024
NUM_SHARDS = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(exported_path(data_dir, name))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard.similarity_classes(docs, shingle_words=4, percent=85)


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and quality result under its language and source thresholds."""
    return quality_rules.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents")
    )


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and merge their captures into one sorted index."""
    pages = read_corpus_table(spark, data_dir, "pages")
    fetched_at = F.lit(CRAWL_TIME).cast("timestamp")
    archives = warc.write_archives(pages, new_temp_path(spark, "warc"), fetched_at)
    captures = capture_index.build_capture_histories(
        warc.read_archives(archives, with_payloads=False)
    )
    return captures.select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "timestamp", "position", "capture_number"),
    )


def cutting_stock_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's sequence and offset."""
    return packing.pack(
        read_corpus_table(spark, data_dir, "documents"), CONTEXT_LENGTH
    ).selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching benchmark items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.with_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "row.doc_id AS doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "array_min(leaks.edits) AS min_edits",
        """array_join(transform(leaks, leak -> concat_ws(':', leak.item_id, leak.start, leak.end)),
                      ',') AS leaks""",
    )


def factorisation_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained with a quarter of the labels held out.

    Rows with a null doc_id are scored normally and are never held out.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 4 <=> 2")
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    targets = train_labels.selectExpr("doc_id", "quality AS label")
    model = quality_classifier.fit(docs, targets, metadata=["n_chars"])
    score = quality_classifier.quality_score(docs, model)
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span.kind.isin(*kinds))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the base kinds."""
    return pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_PATTERNS
        ),
        F.sha2(_format_spans(_filter_spans_by_kind(*BASE_PII_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") > 0).alias("has_pii"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, their category and the matching sentences."""
    licenses_df = licenses.scan_licenses(
        read_corpus_table(spark, data_dir, "documents")
    )
    return licenses_df.withColumns(
        {name: F.array_join(name, ",") for name in ("licenses", "sentences")}
    )


def jump_hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard after adding a ninth."""
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    new_shard = sharding.shard_for_key(spark, "row.doc_id", NUM_SHARDS + 1)
    return sharding.assign_shards(docs, NUM_SHARDS).select(
        "row.*",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        new_shard.alias("grown_shard"),
    )


def bloom_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a digest of the remaining text."""
    deduped_df = line_dedup.deduplicate_lines(
        read_corpus_table(spark, data_dir, "documents"), min_chars=10
    )
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and the decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.read_vocabulary()).selectExpr(
        "doc_id",
        f"octet_length(ids) div {bpe.ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def filter_interaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes per source, at each step of every filter ordering."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return filter_audit.audit_filters(docs, labels)

"""Pack documents into training sequences with little padding and no unnecessary splits.

Each document is split into full-length chunks and one remainder. A cutting-stock plan over the
histogram of chunk lengths determines which lengths share a sequence. Chunks are then ranked by
length and assigned to a sequence by rank alone, so no task has to collect all chunks of one length.
A remainder is split again only if keeping it whole would leave too much padding.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plylake.llm.arrays import to_binary_array, expand_group_indices
from plylake.llm.cutting_stock import BinLayout, choose_num_size_classes
from plylake.llm.frames import materialize_decisions
from plylake.llm.texts import iter_slices
from plylake.llm.tokens import TOKEN_DTYPE, read_tokenizer, word_encoder
from plylake.operators.numbering import with_row_number
from plylake.runtime import Batches, map_batches, ship_package
from plylake.scratch import ScratchDir


def tokenize_into_chunks(
    docs: DataFrame,
    context: int = 1024,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document and split it into chunks of at most `context` tokens.

    Returns (doc_id, start, length, doc_tokens, ids), where ids holds little-endian unsigned 32-bit
    integers. `end_id` is appended to every document, so a null or empty text yields only that
    token. Every row is treated as a separate document, even if it is a duplicate or has no doc_id.
    """
    tokenizer_config = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for part in iter_slices(batch["text"]):
                ids, token_counts = word_encoder(tokenizer_config.value).encode(
                    batch["text"][part]
                )
                ids = np.insert(ids, np.cumsum(token_counts), end_id)
                token_counts = token_counts + 1
                doc_idx, chunk_idx = expand_group_indices(-(-token_counts // context))
                lengths = np.minimum(
                    token_counts[doc_idx] - chunk_idx * context, context
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][part].take(doc_idx),
                        "start": chunk_idx * context,
                        "length": lengths,
                        "doc_tokens": token_counts[doc_idx],
                        "ids": to_binary_array(ids, lengths),
                    }
                )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_batches(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"), tokenize_batches, schema
    )


def _compute_chunk_positions(
    lengths_df: DataFrame, layout: BinLayout, scratch: ScratchDir
) -> DataFrame:
    """Return (serial, position), each chunk's start offset in the concatenation of all sequences."""

    def lookup_base_positions(ranks: pa.Array) -> pa.Array:
        return pa.array(layout.positions(ranks.to_numpy()))

    ship_package(lengths_df.sparkSession)
    cumulative_length = F.sum("length").over(
        Window.partitionBy("base").orderBy(F.desc("row_number"))
    )
    return (
        with_row_number(lengths_df, ["length", "doc_id", "start", "serial"], scratch)
        .withColumn("base", F.arrow_udf(lookup_base_positions, "bigint")("row_number"))
        .select(
            "serial", (cumulative_length + F.expr("base - length")).alias("position")
        )
    )


def _split_at_sequence_boundaries(positioned_df: DataFrame, context: int) -> DataFrame:
    """Map each chunk's `position` to a sequence and offset, splitting chunks that cross a boundary."""
    remaining_sql = f"{context} - position % {context}"
    parts_df = positioned_df.selectExpr(
        "*",
        f"explode(if(piece.length > {remaining_sql}, array(0L, {remaining_sql}), array(0L))) AS skipped",
    ).selectExpr("piece", "skipped", "position + skipped AS position")
    skipped = F.col("skipped")
    length = F.expr(f"least(piece.length - skipped, {remaining_sql})")
    ids = F.substring(
        "piece.ids", skipped * TOKEN_DTYPE.itemsize + 1, length * TOKEN_DTYPE.itemsize
    )
    part = (
        F.col("piece")
        .withField("start", F.col("piece.start") + skipped)
        .withField("length", length)
        .withField("ids", ids)
    )
    return parts_df.withColumn("piece", part).selectExpr(
        "piece.*",
        f"position div {context} AS sequence_id",
        f"position % {context} AS offset",
    )


def pack_chunks(
    chunks_df: DataFrame,
    context: int = 1024,
    padding_percent: float = 1,
    length_classes: int = 256,
) -> DataFrame:
    """Add a zero-based sequence_id and an `offset` within it to the `tokenize_into_chunks` output.

    The plan buckets lengths in steps of `context` / `length_classes`, which keeps its linear
    program small for any context length and costs half a step of padding per chunk. Short chunks
    use finer steps. Ties are broken by doc_id and start, so partitioning does not affect the result.

    Padding is at most `padding_percent` of all sequences, or less than one sequence. If the plan
    leaves more, the chunks of its least-filled sequences are concatenated and split at sequence
    boundaries. At 100 percent no chunk is split again.
    """
    spark = chunks_df.sparkSession
    materialized_df = ScratchDir(spark, "pieces").keep(
        chunks_df.select(
            F.struct("*").alias("piece"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    lengths_df = materialized_df.select(
        "serial", "piece.length", "piece.doc_id", "piece.start"
    )
    histogram = np.zeros(context, np.int64)
    for length, count in lengths_df.groupBy("length").count().collect():
        histogram[length - 1] = count

    num_classes = choose_num_size_classes(histogram, length_classes, padding_percent)
    layout = BinLayout(histogram, num_classes, padding_percent)
    with ScratchDir(spark, "ranks") as scratch:
        positions_df, _ = materialize_decisions(
            _compute_chunk_positions(lengths_df, layout, scratch), row_bytes=16
        )
    return _split_at_sequence_boundaries(
        materialized_df.join(positions_df, "serial"), context
    )


def pack(
    docs: DataFrame,
    context: int = 1024,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    padding_percent: float = 1,
) -> DataFrame:
    """Chunk documents with `tokenize_into_chunks` and assign them to sequences with `pack_chunks`."""
    chunks_df = tokenize_into_chunks(docs, context, end_id, tokenizer_path)
    return pack_chunks(chunks_df, context, padding_percent)


def assemble_sequences(
    packed_df: DataFrame, context: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into (sequence_id, lengths, ids), with chunk lengths in order.

    ids is padded to `context`, unless the unpadded token count is a power of two.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.expr(
        "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more))"
    )
    padded_size = F.expr(
        f"int(if(bit_count(tokens) = 1, tokens, {context}) * {TOKEN_DTYPE.itemsize})"
    )
    pad_token = F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            F.col("parts.length").alias("lengths"),
            F.rpad(concatenated_ids, padded_size, pad_token).alias("ids"),
        )
    )

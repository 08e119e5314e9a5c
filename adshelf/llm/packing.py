"""Pack tokenised documents into fixed-length training sequences, with little padding and few splits.

Documents are tokenised once and split into pieces: full windows plus a remainder. The packing plan is computed from the
histogram of piece lengths (see ``pack_plan``). Each piece is then ranked within its length and joined to the plan to
get its position, so each task needs only its own pieces.
"""

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adshelf.functions.draws import Draws
from adshelf.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    lengths_to_parent_indices,
    concat_ranges,
    lengths_to_starts,
    rebatch_by_text_size,
    texts_of,
)
from adshelf.llm.columns import create_literal_df
from adshelf.llm.pack_plan import Slot, plan_slots
from adshelf.llm.tokens import Encoder, load_encoder
from adshelf.session import get_shuffle_partitions
from adshelf.sources.files import materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
MAX_PADDING_RATIO = 1 / 64
GROUPS_PER_TASK = 32
MAX_GROUPS = 250_000
ENCODE_BATCH_BYTES = 32 * 2**20
SPLIT_BATCH_BYTES = 2**19


def _tokenize_and_split(
    documents: DataFrame, encoder: Encoder, window: int, end_id: int
) -> DataFrame:
    token_dtype = "<u2" if max(encoder.highest_id, end_id) < 2**16 else "<u4"

    def split_into_pieces(
        doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        doc_tokens = np.diff(offsets) + 1
        counts = -(-doc_tokens // window)
        doc_indices = lengths_to_parent_indices(counts)
        starts = concat_ranges(np.zeros_like(counts), counts) * window
        lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
        piece_tokens = to_binary_array(
            np.insert(token_ids.astype(token_dtype), offsets[1:], end_id),
            lengths_to_offsets(lengths),
        )
        columns = [
            doc_ids.take(doc_indices),
            starts,
            lengths,
            doc_tokens[doc_indices],
            piece_tokens,
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, ENCODE_BATCH_BYTES):
            sub_batches = list(rebatch_by_text_size([batch], SPLIT_BATCH_BYTES))
            for sub_batch, encoded in zip(
                sub_batches, encoder.encode(list(map(texts_of, sub_batches)))
            ):
                yield split_into_pieces(sub_batch["doc_id"], *encoded)

    texts_df = documents.select(F.col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Add each piece's zero-based ``rank`` within its length, ordered by a deterministic random value.

    Frequent lengths are range-partitioned on that value. Each group is ranked separately and offset by the row count of
    the preceding groups. The group count is bounded so the offsets can be broadcast, and it does not affect the ranks.
    """
    spark = pieces.sparkSession
    group_size = max(
        1,
        sum(histogram.values())
        // min(GROUPS_PER_TASK * get_shuffle_partitions(spark), MAX_GROUPS),
    )
    group_counts_df = create_literal_df(
        spark,
        "length long, parts long",
        ((k, 1 + n // group_size) for k, n in histogram.items()),
    )
    grouped_df = (
        pieces.join(F.broadcast(group_counts_df), "length")
        .withColumn("draw", Draws.keyed(0, "doc_id", "start").uniform())
        .withColumn("part", F.floor(F.col("draw") * F.col("parts")))
    )
    groups = grouped_df.groupBy("length", "part").count().toArrow()
    groups = groups.sort_by([("length", "ascending"), ("part", "ascending")])
    lengths = groups["length"].to_numpy()
    starts = lengths_to_starts(groups["count"].to_numpy())
    offsets_df = spark.createDataFrame(
        groups.append_column(
            "before", [starts - starts[np.searchsorted(lengths, lengths)]]
        )
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("draw", "doc_id", "start", "ids")
    )
    ranked_df = grouped_df.join(F.broadcast(offsets_df), ["length", "part"]).withColumn(
        "rank", F.col("before") + local_rank - 1
    )
    return ranked_df.select(*pieces.columns, "rank")


def _split_at_sequence_boundaries(positioned_df: DataFrame, window: int) -> DataFrame:
    """Convert each piece's ``position`` to a sequence id and offset, splitting pieces that cross a sequence boundary."""
    length = F.col("length")
    free_space = window - F.col("position") % window
    segments = F.array(
        F.struct(
            F.lit(0).cast("long").alias("skip"),
            F.least(length, free_space).alias("size"),
        ),
        F.struct(free_space.alias("skip"), (length - free_space).alias("size")),
    )
    skip = F.col("skip")
    size = F.col("size")
    id_bytes = F.expr("octet_length(ids) div length")
    return (
        positioned_df.select("*", F.inline(segments))
        .where(size > 0)
        .select(
            "doc_id",
            (F.col("start") + skip).alias("start"),
            size.alias("length"),
            F.substring(
                "ids", (skip * id_bytes + 1).cast("int"), (size * id_bytes).cast("int")
            ).alias("ids"),
            "doc_tokens",
            F.expr(f"(position + skip) div {window}").alias("sequence_id"),
            ((F.col("position") + skip) % window).alias("offset"),
        )
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    window: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    max_padding_share: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Pack documents and return one row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields only that token.
    ``start`` is the piece's token offset in its document. ``ids`` holds little-endian unsigned integers of two bytes, or
    four if the vocabulary needs them. Sequences are numbered from 0 and filled from ``offset`` 0 without gaps. Every row
    is packed, including duplicates and rows with a null ``doc_id``, and the result does not depend on partitioning.

    The tokenizer file is read on the driver and sent to the tasks; the default is ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. A document that fits a window is split only if its padding would exceed ``max_padding_share``.
    """
    if window < 1:
        raise ValueError(f"a window holds at least one id, not {window}")
    encoder = load_encoder(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    pieces = materialize(
        _tokenize_and_split(documents, encoder, window, end_id), "pieces"
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = plan_slots(histogram, window, int(max_padding_share * window))
    slots_df = create_literal_df(
        documents.sparkSession, ", ".join(f"{name} long" for name in Slot._fields), plan
    )
    positioned_df = (
        _rank_within_length(pieces, histogram)
        .join(F.broadcast(slots_df), "length")
        .where(
            (F.col("first_rank") <= F.col("rank")) & (F.col("rank") < F.col("end_rank"))
        )
        .withColumn("turn", F.col("rank") - F.col("first_rank"))
        .withColumn(
            "position",
            F.expr("origin + turn div per_run * stride + turn % per_run * length"),
        )
    )
    return _split_at_sequence_boundaries(positioned_df, window)


def assemble_sequences(
    pieces: DataFrame, window: int = SEQUENCE_LENGTH, pad_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Assemble ``pack_documents`` output into training sequences: ``sequence_id, ids, n_tokens, doc_ids, offsets``.

    ``ids`` holds the sequence's ``n_tokens`` token ids at the same byte width as its pieces, right-padded to ``window``
    with ``pad_id``, which must belong to the same vocabulary. A sequence whose length is a power of two is not padded.
    ``doc_ids`` and ``offsets`` give each piece's document and start, for attention masks. Empty input gives no rows.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
        F.sum("length").alias("n_tokens"),
        F.max(F.expr("octet_length(ids) div length")).cast("int").alias("id_bytes"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padding = F.substring(F.lit(pad_id.to_bytes(4, "little")), 1, F.col("id_bytes"))
    return sequences_df.select(
        "sequence_id",
        F.rpad(concatenated_ids, padded_length * F.col("id_bytes"), padding).alias(
            "ids"
        ),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def ids_checksum() -> Column:
    """Return the CRC-32 of a piece's token ids as little-endian 32-bit integers, regardless of their stored width."""

    def compute_checksums(ids: pa.Array, lengths: pa.Array) -> pa.Array:
        data, _ = to_byte_buffer(ids)
        offsets = lengths_to_offsets(lengths.to_numpy()).tolist()
        ids_uint32 = data.view(f"<u{len(data) // offsets[-1]}").astype("<u4")
        return pa.array(
            [
                zlib.crc32(ids_uint32[start:end])
                for start, end in zip(offsets, offsets[1:])
            ],
            pa.int64(),
        )

    return F.arrow_udf(compute_checksums, "long")("ids", "length")

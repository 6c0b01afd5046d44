"""Packing documents into sequences by powers of two.

A document of n tokens is cut into pieces whose lengths are the powers of two in
n's binary form, longest first; what exceeds the sequence length is cut into full
sequences. Each piece is a sequence of its own, and sequences of one length form a
bucket, from which a trainer draws batches of equal shape. So no sequence crosses
documents and none needs padding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.llm.tokens import ID_BYTES, token_ids


def binary_pieces(n: Column, longest: int) -> Column:
    """Array of (start, length): full sequences first, then the powers of two that make up n."""
    full = F.transform(F.sequence(F.lit(0), F.floor(n / longest)), lambda i: F.struct(
        (i * longest).cast("long").alias("start"), F.lit(longest).cast("long").alias("length")))
    powers = F.array(*[F.lit(1 << k).cast("long")
                       for k in reversed(range(longest.bit_length() - 1))])
    # A power's piece starts after the higher bits of n.
    rest = F.transform(F.filter(powers, lambda p: n.bitwiseAND(p) > 0), lambda p: F.struct(
        (n - n % (p * 2)).alias("start"), p.alias("length")))
    return F.concat(F.slice(full, F.lit(1), F.floor(n / longest).cast("int")), rest)


def pack_documents(docs: DataFrame, longest: int = 4096, end_id: int = 2,
                   tokenizer_file: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per piece: its place in its document, its ids and its sequence.

    ``longest`` is a power of two. ``length`` is also the bucket. Null texts count as empty; an
    empty text is a piece with the end id alone. Rows that repeat an id are separate documents.
    No rows give no rows. Columns other than the two named are ignored.
    """
    if longest < 2 or longest & (longest - 1):
        raise ValueError("the sequence length must be a power of two")
    ids = docs.select(F.col(id_column).alias("doc_id"), token_ids(
        docs.sparkSession, F.col(text_column), tokenizer_file, end_id).alias("ids"))
    n = F.floor(F.octet_length("ids") / ID_BYTES)
    pieces = F.transform(binary_pieces(F.col("doc_tokens"), longest), lambda p: F.struct(
        p["start"], p["length"], F.col("ids").substr(
            (p["start"] * ID_BYTES + 1).cast("int"), (p["length"] * ID_BYTES).cast("int"))
        .alias("ids")))
    return (ids.withColumn("doc_tokens", n)
            .select("doc_id", "doc_tokens", F.explode(pieces).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens",
                    F.monotonically_increasing_id().alias("sequence_id"),
                    F.lit(0).cast("long").alias("offset")))


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")

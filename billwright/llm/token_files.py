"""Token files: a corpus's ids in document order, entropy-coded for parallel reading.

A file set is a folder of Parquet files whose rows are segments. A segment holds
neighbouring documents, one frequency table for all its blocks, and the blocks.
Each block can be decoded on its own: it carries the coder's states, its place in
the order of tokens, the lengths of its documents and a checksum of its ids. A
document never crosses blocks, so one that is longer than a block gets a larger one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billwright.llm import rans
from billwright.llm.tokens import ID_BYTES, encoder, pack_ids, tokenizer_definition

BLOCK_IDS = 1 << 19
SEGMENT_IDS = 1 << 21

_BLOCK = pa.struct([("ids_before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                    ("lengths", pa.list_(pa.int64())), ("states", pa.binary()),
                    ("words", pa.binary()), ("crc32", pa.int64())])
_SEGMENT = pa.schema([("part", pa.int32()), ("n_ids", pa.int64()), ("symbols", pa.binary()),
                      ("shares", pa.binary()), ("blocks", pa.list_(_BLOCK))])
_SEGMENT_DDL = ("part int, n_ids long, symbols binary, shares binary, blocks array<struct<"
                "ids_before: long, doc_ids: array<long>, lengths: array<long>, states: binary,"
                " words: binary, crc32: long>>")


def _grouped(items: Iterator[tuple[int | None, np.ndarray]], most: int) -> Iterator[list]:
    """Neighbouring documents with ``most`` ids in all, or a single longer one."""
    group, n = [], 0
    for item in items:
        if group and n + len(item[1]) > most:
            yield group
            group, n = [], 0
        group.append(item)
        n += len(item[1])
    if group:
        yield group


def _segment(docs: list, before: int, part: int) -> pa.RecordBatch:
    table = rans.FrequencyTable.of(np.concatenate([ids for _, ids in docs]))
    blocks, at = [], before
    for group in _grouped(iter(docs), BLOCK_IDS):
        ids = np.concatenate([x for _, x in group])
        states, words = rans.encode(ids, table)
        blocks.append({"ids_before": at, "doc_ids": [d for d, _ in group],
                       "lengths": [len(x) for _, x in group], "states": states.tobytes(),
                       "words": words.tobytes(), "crc32": zlib.crc32(ids.tobytes())})
        at += len(ids)
    row = {"part": part, "n_ids": at - before, "symbols": table.symbols.tobytes(),
           "shares": table.shares.tobytes(), "blocks": blocks}
    return pa.RecordBatch.from_pylist([row], _SEGMENT)


def _encode_with(definition: Broadcast, end_id: int) -> Callable:
    """Tokenizing and coding in one step, so that a task needs a single Python worker."""
    end = pack_ids([end_id])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, known = TaskContext.get().partitionId(), 0, encoder(definition.value)
        docs = ((doc_id.as_py(), np.frombuffer(known.encode(text.as_py() or "") + end, "<u4"))
                for batch in batches for doc_id, text in zip(*batch.columns, strict=True))
        try:
            for group in _grouped(docs, SEGMENT_IDS):
                yield _segment(group, before, part)
                before += sum(len(ids) for _, ids in group)
        finally:
            known.forget()

    return encode


def write_token_files(docs: DataFrame, path: str, end_id: int = 2,
                      tokenizer_file: str | None = None, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every text, in ascending order of its id, into a new file set at ``path``.

    ``end_id`` ends each document. Null texts count as empty. Null ids come first; rows that
    repeat an id are ordered by a hash of their text. No rows make an empty set.
    """
    ordered = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                          F.col(text_column).alias("text")).withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_file))
    (ordered.select("doc_id", "text").mapInArrow(_encode_with(definition, end_id), _SEGMENT_DDL)
     .write.parquet(path))


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            decoder = rans.Decoder(rans.FrequencyTable(
                np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["shares"], "<u4")))
            for block in row["blocks"]:
                lengths = np.array(block["lengths"], np.int64)
                ids = decoder.decode(np.frombuffer(block["states"], "<u8"),
                                     np.frombuffer(block["words"], "<u4"), int(lengths.sum()))
                data = ids.astype("<u4").tobytes()
                if zlib.crc32(data) != block["crc32"]:
                    raise ValueError(f"damaged block at id {block['ids_before']} "
                                     f"of part {row['part']}")
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(lengths), pa.int32()),
                    pa.array(block["doc_ids"], pa.int64()),
                    pa.array(block["ids_before"] + ends - lengths, pa.int64()),
                    pa.array([data[ID_BYTES * (e - n):ID_BYTES * e]
                              for e, n in zip(ends, lengths, strict=True)], pa.binary())],
                    names=["part", "doc_id", "ids_before", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    A block whose ids don't match its checksum raises an error.
    """
    files = spark.read.schema(_SEGMENT_DDL).parquet(path)
    # One row per written file, so these offsets stay small.
    parts = files.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("part_start"))
    docs = files.mapInArrow(_decode, "part int, doc_id long, ids_before long, ids binary")
    return docs.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("part_start") + F.col("ids_before")).alias("start"), "ids")


def document_digests(tokens: DataFrame) -> DataFrame:
    """Each document's place in the files, its number of ids and their checksum."""
    return tokens.select("doc_id", "start", F.floor(F.octet_length("ids") / ID_BYTES)
                         .alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

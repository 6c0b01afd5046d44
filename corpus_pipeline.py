"""From raw documents to training sequences, stage by stage.

Each stage takes the documents its predecessor kept and returns documents with the
same columns; the last returns token sequences. Stages are written and read back,
so a failure repeats only the stage it hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwright.llm.exact_dedup import drop_copies
from billwright.llm.language import keep_identified
from billwright.llm.mixing import mixed_documents
from billwright.llm.near_copies import drop_near_copies
from billwright.llm.packing import pack_documents
from billwright.sources.scratch import written
from billwright.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no recognisable language."""
    return keep_identified(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of texts that are nearly the same."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut documents into token sequences whose lengths are powers of two."""
    return pack_documents(docs)


STAGES = [
    ("identify languages", identify_languages),
    ("remove copies", remove_copies),
    ("remove near copies", remove_near_copies),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)

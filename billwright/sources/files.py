"""Sources for file drops: CSV feeds, landed API pages and e-mail message files.

CSV files are grouped by header layout and each group is read in one distributed
scan with every cell as text, tagged with their file; files that hold no rows or
lack required columns are reported, not silently merged. API pages are JSON
documents with a ``data`` array and a ``meta.count``; their records are
exploded and each endpoint's record count is checked against the count the
pages state. Message files are parsed on the executors with Python's
standard ``email`` package, one file per row.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Sequence
from email import policy
from email.parser import BytesParser
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


CSV_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "recursiveFileLookup": True}


def _header_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """The first line of each file that has one."""
    lines = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
             .text(folder))
    # Row numbers ascend within the part of a file that a task reads.
    return (lines.where("_metadata.file_block_start = 0")
            .select(F.col("_metadata.file_path").alias("source_file"), "value",
                    F.monotonically_increasing_id().alias("row"))
            .groupBy("source_file").agg(F.min_by("value", "row").alias("header")))


def _column_names(header: str) -> list[str]:
    """Trimmed names of a header line."""
    return [name.strip() for name in next(csv.reader([header.removeprefix("\ufeff")]), [])]


def _read_layout(spark: SparkSession, paths: list[str], names: list[str],
                 required: Sequence[str]) -> DataFrame:
    """Rows of files with one header. Of names that differ in case only, a required one counts."""
    schema = StructType([StructField(f"c{k}", StringType()) for k in range(len(names))])
    # Metadata spell paths as in a URL, and readers take some characters for wildcards.
    paths = [re.sub(r"([\\\[\]{}*?])", r"\\\1", unquote(path)) for path in paths]
    chosen: dict[str, int] = {}
    for k in sorted(range(len(names)), key=lambda k: names[k] not in required):
        if names[k]:
            chosen.setdefault(names[k].lower(), k)
    rows = spark.read.options(**CSV_OPTIONS).schema(schema).csv(paths)
    return rows.select(F.col("_metadata.file_path").alias("source_file"),
                       *[F.col(f"c{k}").alias(names[k]) for k in sorted(chosen.values())])


def read_csv_feed(spark: SparkSession, folder: str, required: Sequence[str] = (),
                  pattern: str = "*.csv") -> tuple[DataFrame, DataFrame]:
    """Rows of a folder of CSV files, and the files rejected with a reason.

    Files may order their columns differently and have further ones. They are grouped by their
    header, and each group is read in one distributed scan with every cell as text. Headers are
    trimmed; case counts. A file without data rows is rejected as EMPTY, one that lacks a required
    column as MISSING_COLUMNS; neither affects the others.
    """
    layouts: dict[str, list[str]] = {}
    for row in _header_lines(spark, folder, pattern).collect():
        layouts.setdefault(row["header"], []).append(row["source_file"])
    rows = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in (
        "source_file", *required)]))
    missing = []
    for header, paths in sorted(layouts.items()):
        names = _column_names(header)
        absent = ",".join(c for c in required if c not in names)
        if absent:
            missing += [(path, absent) for path in paths]
        else:
            rows = rows.unionByName(_read_layout(spark, paths, names, required),
                                    allowMissingColumns=True)
    # The listing has empty files too, which no scan reads. It may spell the start of a path its way.
    listed = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True)
              .text(folder).inputFiles())
    scanned = {re.sub(":/+", ":/", path, count=1) for paths in layouts.values() for path in paths}
    bare = [path for path in listed if re.sub(":/+", ":/", path, count=1) not in scanned]
    files = spark.createDataFrame(
        [(path,) for path in [*bare, *(p for paths in layouts.values() for p in paths)]],
        "source_file string")
    lacking = spark.createDataFrame(missing, "source_file string, missing_columns string")
    rejects = (files.join(rows.select("source_file").distinct(), "source_file", "left_anti")
               .join(lacking, "source_file", "left")
               .select("source_file", F.when(F.col("missing_columns").isNull(), F.lit("EMPTY"))
                       .otherwise(F.lit("MISSING_COLUMNS")).alias("reject_reason"),
                       "missing_columns"))
    return rows, rejects


def read_api_pages(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Records of landed API pages, and per endpoint the records found against ``meta.count``.

    Each page file is one JSON document ``{"endpoint": ..., "data": [...],
    "meta": {"count": n}}``; the stated count is the endpoint's total.
    """
    pages = spark.read.option("multiLine", True).json(folder).withColumn(
        "source_file", F.col("_metadata.file_path"))
    records = pages.select("endpoint", "source_file", F.explode("data").alias("record"))
    check = pages.groupBy("endpoint").agg(
        F.sum(F.size("data")).alias("records"), F.max("meta.count").alias("stated_count"))
    check = check.withColumn("complete", F.col("records") == F.col("stated_count"))
    return records, check


MESSAGE_SCHEMA = StructType([
    StructField("source_file", StringType()), StructField("message_id", StringType()),
    StructField("subject", StringType()), StructField("sender", StringType()),
    StructField("to_addresses", StringType()), StructField("date", StringType()),
    StructField("body_html", StringType()), StructField("body_text", StringType()),
    StructField("encoding", StringType())])

# Body decodings tried in order.
BODY_ENCODINGS = ["utf-8", "utf-16", "latin-1"]


def _decode(payload: bytes) -> tuple[str | None, str | None]:
    for enc in BODY_ENCODINGS:
        try:
            return payload.decode(enc), enc
        except UnicodeDecodeError:
            continue
    return None, None


def _parse_messages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parser = BytesParser(policy=policy.default)
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            msg = parser.parsebytes(bytes(content))
            html = text = used = None
            for part in msg.walk():
                if part.is_multipart():
                    continue
                kind = part.get_content_type()
                if kind not in ("text/html", "text/plain"):
                    continue
                decoded, enc = _decode(part.get_payload(decode=True) or b"")
                if kind == "text/html" and html is None:
                    html, used = decoded, enc
                elif kind == "text/plain" and text is None:
                    text, used = decoded, used or enc
            out.append({"source_file": path, "message_id": msg.get("Message-ID"),
                        "subject": msg.get("Subject"), "sender": msg.get("From"),
                        "to_addresses": msg.get("To"), "date": msg.get("Date"),
                        "body_html": html, "body_text": text, "encoding": used})
        yield pd.DataFrame(out, columns=[f.name for f in MESSAGE_SCHEMA.fields])


def read_emails(spark: SparkSession, folder: str, pattern: str = "*.eml") -> DataFrame:
    """Headers and the HTML or text body of each message file in ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
             .select("path", "content"))
    return files.mapInPandas(_parse_messages, MESSAGE_SCHEMA)

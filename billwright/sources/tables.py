"""Reading the landed tables.

A landing folder holds one Parquet dataset per table (``<name>.parquet``).
Sheet tables keep every cell as text, exactly as the sheet showed it, plus
``batch_seq``, ``source_file`` and ``source_row`` so that every "first" or
"last" rule has a stable order. Reads are lazy: Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

SHEET_TABLES = ["invoice_feed", "edi_extract", "bci_lines", "aus_lines", "site_lookup",
                "coverage_sheet", "remit_rows"]
LANDED_TABLES = SHEET_TABLES + ["mail_messages", "work_entities", "staff_snapshots",
                                "shift_records", "workflow_steps"]


def _sheet_schema(text_columns: list[str], typed: dict | None = None) -> StructType:
    typed = typed or {}
    fields = [StructField(c, typed.get(c, StringType())) for c in text_columns]
    return StructType(fields + [StructField("batch_seq", LongType()),
                                StructField("source_file", StringType()),
                                StructField("source_row", LongType())])


# Declared layouts of the two vendor line sheets: every cell is text.
BCI_LINE_SCHEMA = _sheet_schema(
    ["invoice_no", "business_unit", "customer", "customer_number", "customer_number_ext",
     "address1", "location", "location_number", "position", "position_number", "emp_no",
     "employee_last_name", "employee_first_name", "employee_mi", "shift_in", "shift_out",
     "billing_code", "work_date", "weekending_date"]
    + [f"billed_{b}_{m}" for b in ("regular", "ot", "holiday") for m in ("hours", "rate", "wages")]
    + ["billed_total_hours", "billed_total_wages"])
AUS_LINE_SCHEMA = _sheet_schema(
    ["invoice_no", "customer_number", "po", "job_number", "job_description", "post_description",
     "employee_number", "employee_name", "in_time", "out_time", "pay_hours_description",
     "bill_hours_description", "bill_cat_number", "work_date", "week_ending", "hours", "lunch",
     "bill_hours_qty", "pay_rate", "bill_rate", "bill_amount"],
    {"bill_cat_number": IntegerType()})
DECLARED_SCHEMAS = {"bci_lines": BCI_LINE_SCHEMA, "aus_lines": AUS_LINE_SCHEMA}


def read_sheet(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a line sheet table with its declared schema, so no type is ever inferred."""
    return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(table_path(base, name))


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under landing folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(base, name))


def readable_files(spark: SparkSession, path: str) -> tuple[DataFrame, list[tuple[str, str]]]:
    """A table without those of its files that can't be read, and these with the reason.

    All files are read at once; only where that fails is each read alone to find the culprits.
    """
    def failure(rows: DataFrame) -> str | None:
        try:
            rows.write.format("noop").mode("overwrite").save()
        except (PySparkException, Py4JJavaError) as error:
            return str(error).partition("\n")[0]
        return None

    layout = spark.read.option("ignoreCorruptFiles", True).parquet(path)
    reader = spark.read.schema(layout.schema)
    table = reader.parquet(path)
    if failure(table) is None:
        return table, []
    reasons = {file: failure(reader.parquet(file)) for file in table.inputFiles()}
    usable = [file for file, reason in reasons.items() if reason is None]
    return (reader.parquet(*usable) if usable else table.limit(0),
            [(file, reason) for file, reason in reasons.items() if reason is not None])


class Tables:
    """Lazy accessor for the tables of one landing folder: ``Tables(spark, path).bci_lines``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base, name)
        return self._frames[name]

"""Vendor sheets whose headers vary, brought to the columns of the line table.

A sheet arrives as lines of cells, its header first. Where each known header stands is found
once for each sheet; its rows then pick their cells by these places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.text import strip_all

HEADER_ROW = 0
# Vendor headers of subcontracted line sheets and the line table's columns.
LINE_HEADERS = {
    "Invoice Number": "invoice_no",
    "Customer Number": "customer_number",
    "Job Number": "location_code",
    "Job Description": "location_name",
    "Week Ending": "week_ending",
    "Post Description": "customer_ext_description",
    "Employee Number": "employee_id",
    "In Time": "shift_in",
    "Out Time": "shift_out",
    "Pay Hours Description": "position_code",
    "Hours": "hours_regular",
    "Bill Hours Description": "position_description",
    "Bill Hours Qty": "hours_total",
    "Bill Cat Number": "bill_category",
    "Bill Rate": "rate_regular",
    "Bill Amount": "amount_total",
}


def conform_columns(sheets: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """The rows of all sheets under the mapping's column names, with their cells unchanged.

    ``sheets`` holds ``source_file, source_row, cells``; the row numbered HEADER_ROW is the header.
    Headers are trimmed and compared with their case; of equal ones the first counts. Unknown
    headers are ignored, and a missing header or cell gives null, as does a sheet without a header.
    """
    mapping = mapping or LINE_HEADERS
    is_header = F.col("source_row") == HEADER_ROW
    names = F.transform("cells", strip_all)
    places = sheets.where(is_header).groupBy("source_file").agg(F.first(F.struct(*[
        F.coalesce(F.array_position(names, F.lit(header)), F.lit(0)).cast("int").alias(column)
        for header, column in mapping.items()])).alias("place"))
    return sheets.where(~is_header).join(places, "source_file", "left").select(
        "source_file", "source_row",
        *[F.get("cells", F.col(f"place.{column}") - 1).alias(column)
          for column in mapping.values()])

"""Reading remittance advice tables out of e-mail bodies.

Remittance e-mails carry ``<table class="main">`` blocks: label and value rows
for the payment header (Payment ID, Payment Date, Payment Amount, Vendor,
Vendor ID), then an invoice table whose heading row holds ``Invoice ID`` and
whose detail rows have five or more cells. ``html.parser`` from the standard
library walks each body on the executors through ``mapInPandas``; only the
message id and body columns cross into Python, and all parsing of the cell
texts into ids, dates and amounts happens afterwards in Spark expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

HEADER_LABELS = {"payment id": "payment_id", "payment date": "payment_date",
                 "payment amount": "payment_amount", "vendor": "vendor", "vendor id": "vendor_id"}

RAW_SCHEMA = ("message_id string, detail_no int, payment_id string, payment_date string, "
              "payment_amount string, vendor string, vendor_id string, detail_date string, "
              "invoice_id string, gross_amount string, discount string, net_amount string, "
              "message string")


def remittance_functions():
    """Build the parser and the batch exploder.

    They are defined inside this function so that Spark ships them to the
    Python workers by value, with no need for this package on the workers.
    """
    header_labels = dict(HEADER_LABELS)
    columns = [c.split()[0] for c in RAW_SCHEMA.split(", ")]

    class _Tables(HTMLParser):
        """Collects every table row as (table is class main, [cell texts])."""

        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.rows: list[tuple[bool, list[str]]] = []
            self._tables: list[bool] = []
            self._row: list[str] | None = None
            self._cell: list[str] | None = None

        def handle_starttag(self, tag, attrs):
            if tag == "table":
                classes = (dict(attrs).get("class") or "").split()
                self._tables.append("main" in classes)
            elif tag == "tr":
                self._row = []
            elif tag in ("td", "th") and self._row is not None:
                self._cell = []

        def handle_endtag(self, tag):
            if tag in ("td", "th") and self._cell is not None and self._row is not None:
                self._row.append("".join(self._cell).strip())
                self._cell = None
            elif tag == "tr" and self._row is not None:
                main = self._tables[-1] if self._tables else False
                self.rows.append((main, self._row))
                self._row = None
            elif tag == "table" and self._tables:
                self._tables.pop()

        def handle_data(self, data):
            if self._cell is not None:
                self._cell.append(data)

    def parse_remittance(body: str | None) -> tuple[dict, list[list[str]]]:
        """Header fields and detail rows (lists of cell texts) of one remittance body."""
        if not body:
            return {}, []
        parser = _Tables()
        parser.feed(body)
        parser.close()
        header: dict[str, str] = {}
        details: list[list[str]] = []
        after_heading = False
        for main, cells in parser.rows:
            lowered = [c.lower() for c in cells]
            if not after_heading and "invoice id" in lowered:
                after_heading = True
                continue
            if after_heading:
                if len(cells) >= 5:
                    details.append(cells)
            elif main and len(cells) == 2:
                key = header_labels.get(lowered[0])
                if key and key not in header:
                    header[key] = cells[1]
        return header, details

    def _explode(batches):
        for pdf in batches:
            out = []
            for mid, body in zip(pdf["message_id"], pdf["body_html"]):
                header, details = parse_remittance(body)
                base = [header.get(k) for k in
                        ("payment_id", "payment_date", "payment_amount", "vendor", "vendor_id")]
                for i, cells in enumerate(details, start=1):
                    msg = cells[5] if len(cells) > 5 and cells[5] != "" else None
                    out.append([mid, i, *base, *cells[:5], msg])
                if not details:
                    out.append([mid, None, *base, None, None, None, None, None, None])
            frame = pd.DataFrame(out, columns=columns)
            frame["detail_no"] = frame["detail_no"].astype("Int32")
            yield frame

    return parse_remittance, _explode


def parse_remittance(body: str | None) -> tuple[dict, list[list[str]]]:
    """Header fields and detail rows (lists of cell texts) of one remittance body."""
    return remittance_functions()[0](body)


def remittance_cells(messages: DataFrame) -> DataFrame:
    """Raw header and detail cell texts, one row per detail row (``detail_no`` from 1).

    A message with no detail rows yields one row with a null ``detail_no`` so
    its header can still be checked.
    """
    explode = remittance_functions()[1]
    return messages.select("message_id", "body_html").mapInPandas(explode, RAW_SCHEMA)

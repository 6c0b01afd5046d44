"""Landed mailbox messages: invoice submissions and remittance advices.

Invoice e-mails attach ``<invoice>_<yyyymmdd>.pdf``; remittance advices hold
HTML tables of paid invoices. Selection, tagging and attachment handling are
array and regex expressions; only the remittance tables are read in Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.amounts import payment_money
from billwright.functions.dates import parse_date_text
from billwright.functions.ids import (loose_invoice_from_attachment, normalize_payment_id,
                                      strict_invoice_from_attachment)
from billwright.functions.text import blank_to_null
from billwright.sources.remittance_html import remittance_cells

DEFAULT_PAYEE = "Bright Guard Services"
REMITTANCE_MARKERS = ["payment id", "vendor id", None, "invoice id", "gross amount", "net amount",
                      "payment date"]
MIN_MARKERS = 5
MIN_TABLES = 3
INVOICE_KEYWORDS = r"(?i)\b(invoice|inv|billing)\b"


def _pdf_names(attachments) -> F.Column:
    names = F.transform(F.coalesce(attachments, F.array()), lambda a: a["name"])
    return F.filter(names, lambda n: n.isNotNull() & F.lower(n).endswith(".pdf"))


def detect_remittances(messages: DataFrame, payee: str = DEFAULT_PAYEE) -> DataFrame:
    """Whether each message body is a remittance advice, by marker phrases and table count."""
    body = F.lower(F.coalesce(F.col("body_html"), F.lit("")))
    markers = [m if m is not None else payee.lower() for m in REMITTANCE_MARKERS]
    count = sum((F.when(F.instr(body, m) > 0, 1).otherwise(0) for m in markers[1:]),
                F.when(F.instr(body, markers[0]) > 0, 1).otherwise(0))
    tables = F.regexp_count(body, F.lit(r"<table\b"))
    return messages.select("message_id", count.cast("int").alias("marker_count"),
                           tables.cast("int").alias("table_count")).withColumn(
        "is_remittance", (F.col("marker_count") >= MIN_MARKERS) &
        (F.col("table_count") >= MIN_TABLES))


def remittance_rows(messages: DataFrame, payee: str = DEFAULT_PAYEE) -> DataFrame:
    """Parsed remittance header and detail rows of every remittance message, with a reject reason."""
    flagged = detect_remittances(messages, payee).where("is_remittance").select("message_id")
    bodies = messages.join(flagged, "message_id", "left_semi").select(
        "message_id", "body_html", "received_at")
    cells = remittance_cells(bodies)
    parsed = cells.select(
        "message_id", "detail_no",
        normalize_payment_id("payment_id").alias("payment_id"),
        parse_date_text("payment_date").alias("payment_date"),
        payment_money("payment_amount").alias("payment_amount"),
        blank_to_null("vendor_id").alias("vendor_id"),
        parse_date_text("detail_date").alias("detail_date"),
        blank_to_null("invoice_id").alias("invoice_id"),
        payment_money("gross_amount").alias("gross_amount"),
        payment_money("discount").alias("discount"),
        payment_money("net_amount").alias("net_amount"),
        blank_to_null("message").alias("message"))
    reason = (F.when(F.col("payment_id").isNull(), F.lit("NO_PAYMENT_ID"))
              .when(F.col("payment_date").isNull(), F.lit("NO_PAYMENT_DATE")))
    times = messages.select("message_id", "received_at")
    return parsed.withColumn("reject_reason", reason).join(times, "message_id", "left")


def extract_remittances(messages: DataFrame, payee: str = DEFAULT_PAYEE) -> DataFrame:
    """Payment header and invoice detail rows of the accepted remittance e-mails."""
    rows = remittance_rows(messages, payee)
    return rows.where(F.col("reject_reason").isNull() & F.col("detail_no").isNotNull()).select(
        "message_id", F.col("detail_no").cast("int").alias("detail_no"), "payment_id",
        "payment_date", "payment_amount", "vendor_id", "detail_date", "invoice_id",
        "gross_amount", "discount", "net_amount", "message")


def remittance_payments(messages: DataFrame, payee: str = DEFAULT_PAYEE) -> DataFrame:
    """One row per accepted remittance message: its payment id, amount and arrival."""
    rows = remittance_rows(messages, payee).where(F.col("reject_reason").isNull()
                                                  & F.col("detail_no").isNotNull())
    return rows.groupBy("message_id").agg(
        F.first("payment_id").alias("payment_id"), F.first("payment_amount").alias("payment_amount"),
        F.first("payment_date").alias("payment_date"), F.first("received_at").alias("received_at"))


def tag_invoice_emails(messages: DataFrame) -> DataFrame:
    """Messages mentioning an invoice keyword in subject or preview, with reasons and size."""
    subj = F.coalesce(F.col("subject"), F.lit("")).rlike(INVOICE_KEYWORDS)
    prev = F.coalesce(F.col("body_preview"), F.lit("")).rlike(INVOICE_KEYWORDS)
    reasons = F.concat_ws(",", F.when(subj, F.lit("SUBJECT")), F.when(prev, F.lit("PREVIEW")))
    return messages.where(subj | prev).select(
        "message_id", reasons.alias("reasons"),
        F.coalesce(F.length("body_html"), F.lit(0)).cast("int").alias("body_size"),
        F.size(_pdf_names(F.col("attachments"))).cast("int").alias("pdf_count"))


def filter_emails(messages: DataFrame, date_from=None, date_to=None, folder: str | None = "Inbox",
                  subject_text: str | None = None, sender: str | None = None,
                  recipient: str | None = None, needs_pdf: bool | None = True) -> DataFrame:
    """Messages meeting every given condition; absent conditions do not filter."""
    cond = F.lit(True)
    day = F.to_date("received_at")
    if date_from is not None:
        cond = cond & (day >= F.lit(date_from).cast("date"))
    if date_to is not None:
        cond = cond & (day <= F.lit(date_to).cast("date"))
    if folder is not None:
        cond = cond & (F.lower("folder") == folder.lower())
    if subject_text is not None:
        cond = cond & (F.instr(F.lower("subject"), subject_text.lower()) > 0)
    if sender is not None:
        cond = cond & (F.instr(F.lower("sender_address"), sender.lower()) > 0)
    if recipient is not None:
        everyone = F.concat(F.coalesce("to_addresses", F.array()),
                            F.coalesce("cc_addresses", F.array()))
        cond = cond & F.exists(everyone, lambda a: F.lower(a) == recipient.lower())
    if needs_pdf:
        cond = cond & (F.size(_pdf_names(F.col("attachments"))) > 0)
    return messages.where(F.coalesce(cond, F.lit(False))).select(
        "message_id", "received_at", "folder", "subject", "sender_address")


def explode_invoice_attachments(messages: DataFrame) -> DataFrame:
    """One row per PDF attachment with the invoice number its name carries."""
    exploded = messages.select("message_id", "received_at",
                               F.posexplode(F.coalesce("attachments", F.array())).alias("p", "a"))
    name = F.col("a.name")
    pdfs = exploded.where(name.isNotNull() & F.lower(name).endswith(".pdf"))
    return pdfs.select("message_id", (F.col("p") + 1).cast("int").alias("position"),
                       name.alias("attachment_name"),
                       strict_invoice_from_attachment(name).alias("strict_invoice_no"),
                       loose_invoice_from_attachment(name).alias("loose_invoice_no"),
                       "received_at")


def emailed_invoice_sends(messages: DataFrame) -> DataFrame:
    """(invoice_no, message) pairs of invoice e-mails with a strictly named PDF."""
    cand = messages.where(F.lower(F.coalesce("subject", F.lit(""))).contains("invoice") |
                          F.lower(F.coalesce("body_preview", F.lit(""))).contains("invoice"))
    att = explode_invoice_attachments(cand).where(F.col("strict_invoice_no").isNotNull())
    return att.select(F.col("strict_invoice_no").alias("invoice_no"), "message_id",
                      "received_at").distinct()


def track_emailed_invoices(messages: DataFrame) -> DataFrame:
    """Each e-mailed invoice with its latest, prior and earliest sending dates."""
    sends = emailed_invoice_sends(messages).withColumn("sent", F.to_date("received_at"))
    per = sends.groupBy("invoice_no").agg(
        F.max("sent").alias("latest_sent"), F.min("sent").alias("earliest_sent"),
        F.count_distinct("message_id").alias("send_count"),
        F.min(F.struct((-F.unix_micros("received_at")).alias("t"), "message_id")).alias("_last"))
    earlier = sends.join(per.select("invoice_no", "latest_sent"), "invoice_no") \
        .where(F.col("sent") < F.col("latest_sent")) \
        .groupBy("invoice_no").agg(F.max("sent").alias("prior_sent"))
    return per.join(earlier, "invoice_no", "left").select(
        "invoice_no", "latest_sent", "prior_sent", "earliest_sent", "send_count",
        F.col("_last.message_id").alias("last_message_id"))


def submission_summary(emailed: DataFrame, as_of=None, recent_days: int = 30) -> DataFrame:
    """Counts of e-mailed and resubmitted invoices, recent sends, and the date range."""
    if as_of is None:
        e = emailed
        ref = emailed.agg(F.max("latest_sent")).scalar()
    else:
        e = emailed
        ref = F.lit(as_of).cast("date")
    recent = (F.col("latest_sent") >= F.date_sub(ref, recent_days)) & (F.col("latest_sent") <= ref)
    return e.agg(F.count(F.lit(1)).alias("invoices"),
                 F.count_if(F.col("prior_sent").isNotNull()).alias("resubmitted"),
                 F.count_if(recent).alias("recent"),
                 F.min("earliest_sent").alias("first_sent"),
                 F.max("latest_sent").alias("last_sent"))


# Reference SQL (DuckDB dialect) stating what explode_invoice_attachments
# returns over a ``mail_messages`` table; tests compare the job with it.
INVOICE_ATTACHMENTS_SQL = """
WITH a AS (
  SELECT message_id, received_at, generate_subscripts(attachments, 1) AS position,
         unnest(attachments) AS att
  FROM mail_messages
)
SELECT message_id, CAST(position AS INTEGER) AS position, att.name AS attachment_name,
       CASE WHEN regexp_matches(att.name, '^[0-9]+_[0-9]{8}\\.[pP][dD][fF]$')
            THEN regexp_extract(att.name, '^([0-9]+)_', 1) END AS strict_invoice_no,
       CASE WHEN strpos(regexp_replace(att.name, '\\.[pP][dD][fF]$', ''), '_') > 0
            THEN split_part(att.name, '_', 1)
            ELSE regexp_replace(att.name, '\\.[pP][dD][fF]$', '') END AS loose_invoice_no,
       received_at
FROM a
WHERE att.name IS NOT NULL AND lower(att.name) LIKE '%.pdf'
"""

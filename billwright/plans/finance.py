"""Payment, mailbox and capital-project jobs bound to a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwright.operators import capital, invoices, mail, payment_sources, payments, search
from billwright.sources.tables import Tables


def load_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows of the balanced remittance payments with their headers."""
    return payments.load_payments(Tables(spark, tables_dir).remit_rows)


def reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated amount against net sum per payment, with warnings."""
    return payments.reconcile_payments(Tables(spark, tables_dir).remit_rows)


def payment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded payment with its detail count, net sum and invoice ids."""
    return payments.payment_summary(load_payments(spark, tables_dir))


def detect_remittances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each message is a remittance advice."""
    return mail.detect_remittances(Tables(spark, tables_dir).mail_messages)


def extract_remittances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment headers and detail rows parsed from remittance e-mails."""
    return mail.extract_remittances(Tables(spark, tables_dir).mail_messages)


def tag_invoice_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages mentioning invoices, with reasons and size."""
    return mail.tag_invoice_emails(Tables(spark, tables_dir).mail_messages)


def filter_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox messages with PDF attachments (the default selection)."""
    return mail.filter_emails(Tables(spark, tables_dir).mail_messages)


def explode_invoice_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per PDF attachment with its invoice number."""
    return mail.explode_invoice_attachments(Tables(spark, tables_dir).mail_messages)


def track_emailed_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each e-mailed invoice with its sending dates."""
    return mail.track_emailed_invoices(Tables(spark, tables_dir).mail_messages)


def submission_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of e-mailed, resubmitted and recently sent invoices."""
    return mail.submission_summary(track_emailed_invoices(spark, tables_dir))


def track_workflow_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and two previous approval steps per capital invoice."""
    return capital.track_workflow_steps(Tables(spark, tables_dir).workflow_steps)


def _capital_parts(t: Tables):
    cap = invoices.find_capital_invoices(t.invoice_feed)
    master = invoices.merge_invoice_master(t.invoice_feed)
    steps = capital.track_workflow_steps(t.workflow_steps)
    return cap, master, steps


def capital_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital invoices with workflow step and e-mail status."""
    t = Tables(spark, tables_dir)
    cap, master, steps = _capital_parts(t)
    return capital.capital_status(cap, master, steps, mail.track_emailed_invoices(t.mail_messages))


def capital_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital invoices summarized per current workflow step."""
    t = Tables(spark, tables_dir)
    return capital.capital_summary(invoices.find_capital_invoices(t.invoice_feed),
                                   capital.track_workflow_steps(t.workflow_steps))


def pending_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Released capital invoices still waiting for a release notification."""
    t = Tables(spark, tables_dir)
    cap, master, steps = _capital_parts(t)
    return capital.pending_notifications(cap, master, steps)


def rekey_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder payment ids replaced by ids parsed from matching remittance e-mails."""
    t = Tables(spark, tables_dir)
    loaded = payments.load_payments(t.remit_rows)
    headers = loaded.select("payment_id", "payment_date", "payment_amount").distinct()
    placeholders = headers.where(F.upper("payment_id").startswith("EMAIL_")) \
        .withColumnRenamed("payment_id", "placeholder_id")
    known = headers.select("payment_id")
    cands = mail.remittance_payments(t.mail_messages).join(known, "payment_id", "left_anti") \
        .select(F.col("payment_id").alias("new_payment_id"), "payment_amount", "received_at",
                "message_id")
    return payments.rekey_placeholder_payments(placeholders, cands)


def search_capital_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capital-project invoices released from March to October 2025."""
    t = Tables(spark, tables_dir)
    return search.search_capital_projects(*_capital_parts(t), t.edi_extract)


def invoice_payment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance, days to payment and payment status of every invoice."""
    t = Tables(spark, tables_dir)
    return search.invoice_payment_status(invoices.merge_invoice_master(t.invoice_feed),
                                         payments.load_payments(t.remit_rows))


def payment_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remittance files by load outcome with the success rate."""
    return payments.payment_batch_summary(Tables(spark, tables_dir).remit_rows)


def load_payment_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Details of all payments from remittance sheets and e-mails, each payment once."""
    t = Tables(spark, tables_dir)
    return payment_sources.load_payment_sources(t.remit_rows, t.mail_messages)


def repair_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to repair in the stored payments: ids, dates, details and repeats."""
    t = Tables(spark, tables_dir)
    return payments.repair_payments(*payments.stored_tables(t.stored_payments), t.remit_rows)

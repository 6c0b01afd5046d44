"""Payments from remittance sheets and remittance e-mails as one set, each payment once.

Sheets come first. A remittance e-mail adds its payment if its details balance, no sheet payment
with that id was loaded, and it is the earliest of its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.operators.mail import remittance_rows
from billwright.operators.payments import PAYMENT_TOLERANCE, load_payments

SHEET, MAIL = "SHEET", "MAIL"
DETAILS = ["origin", "source", "source_no", "payment_id", "payment_date", "payment_amount",
           "invoice_id", "gross_amount", "discount", "net_amount"]


def mail_outcomes(remittances: DataFrame, sheet_ids: DataFrame) -> DataFrame:
    """What becomes of the payment of each remittance e-mail: LOADED, or why it isn't."""
    payments = remittances.groupBy("message_id").agg(
        F.first("payment_id").alias("payment_id"), F.first("received_at").alias("received_at"),
        F.first("payment_amount").alias("payment_amount"), F.sum("net_amount").alias("net_sum"))
    balanced = F.abs(F.col("payment_amount") - F.col("net_sum")) <= F.lit(PAYMENT_TOLERANCE)
    firsts = payments.where(balanced).groupBy("payment_id").agg(
        F.min(F.struct("received_at", "message_id"))["message_id"].alias("first_message"))
    known = sheet_ids.select("payment_id", F.lit(True).alias("in_sheets")).distinct()
    outcome = (F.when(~balanced, F.lit("UNBALANCED"))
               .when(F.col("in_sheets"), F.lit("IN_SHEETS"))
               .when(F.col("message_id") != F.col("first_message"), F.lit("REPEATED"))
               .otherwise(F.lit("LOADED")))
    return (payments.join(firsts, "payment_id", "left").join(known, "payment_id", "left")
            .select("message_id", "payment_id", "payment_amount", "net_sum",
                    outcome.alias("outcome")))


def accepted_remittances(messages: DataFrame) -> DataFrame:
    """Detail rows of the remittance e-mails that state a payment id and date."""
    return remittance_rows(messages).where("reject_reason is null and detail_no is not null")


def load_payment_sources(remit: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per detail of every loaded payment, with where it comes from."""
    sheets = load_payments(remit).select(
        F.lit(SHEET).alias("origin"), F.col("source_file").alias("source"),
        F.col("source_row").alias("source_no"), *DETAILS[3:])
    remittances = accepted_remittances(messages)
    loaded = mail_outcomes(remittances, sheets).where("outcome = 'LOADED'").select("message_id")
    return sheets.union(remittances.join(loaded, "message_id", "left_semi").select(
        F.lit(MAIL).alias("origin"), F.col("message_id").alias("source"),
        F.col("detail_no").cast("bigint").alias("source_no"), *DETAILS[3:]))


def payment_headers_of(details: DataFrame) -> DataFrame:
    """One row per loaded payment."""
    return details.groupBy("payment_id", "origin").agg(
        F.first("payment_date").alias("payment_date"),
        F.first("payment_amount").alias("payment_amount"), F.count(F.lit(1)).alias("details"))

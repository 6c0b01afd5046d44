"""Remittance sheets: payment headers and details, validation, summaries and re-keying.

A payment is the set of sheet rows sharing a normalized payment id. Its
header amount is the stated amount when the rows agree on one, else the sum
of net amounts; a payment whose header and net sum differ by more than a
cent is rejected. All per-payment values are aggregates joined back to the
detail rows, so a payment with very many rows is combined map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billwright.functions.amounts import MONEY, payment_money
from billwright.functions.dates import parse_date_text
from billwright.functions.ids import normalize_payment_id
from billwright.functions.text import blank_to_null

PAYMENT_TOLERANCE = 0.01

DETAIL_COLUMNS = ["payment_id", "payment_date", "payment_amount", "detail_count", "invoice_id",
                  "gross_amount", "discount", "net_amount", "source_file", "source_row"]


def typed_remit_rows(remit: DataFrame) -> DataFrame:
    """Remittance rows with normalized id, parsed date and amounts (bad amounts as 0)."""
    return remit.select(
        normalize_payment_id("payment_id").alias("payment_id"),
        parse_date_text("payment_date").alias("row_date"),
        blank_to_null("invoice_id").alias("invoice_id"),
        payment_money("payment_amount").alias("stated_amount"),
        payment_money("gross_amount").alias("gross_amount"),
        payment_money("discount").alias("discount"),
        payment_money("net_amount").alias("net_amount"),
        blank_to_null("vendor_id").alias("vendor_id"),
        "batch_seq", "source_file", "source_row")


def payment_headers(rows: DataFrame) -> DataFrame:
    """One header per payment id: date of its first row, header amount, net sum, counts."""
    agg = rows.groupBy("payment_id").agg(
        F.min(F.struct("source_file", "source_row", "row_date")).alias("_first"),
        F.min("stated_amount").alias("_smin"), F.max("stated_amount").alias("_smax"),
        F.sum("net_amount").alias("net_sum"),
        F.count(F.lit(1)).alias("detail_count"),
        F.count_if(F.col("net_amount") == 0).alias("zero_nets"),
        F.min("batch_seq").alias("first_batch"))
    one_stated = F.col("_smin") == F.col("_smax")
    header = F.when(one_stated, F.col("_smin")).otherwise(F.col("net_sum")).cast(MONEY)
    return agg.select("payment_id", F.col("_first.row_date").alias("payment_date"),
                      header.alias("payment_amount"), F.col("net_sum").cast("decimal(22,2)")
                      .alias("net_sum"), "detail_count", "zero_nets", "first_batch")


def _usable(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("payment_id").isNotNull() & F.col("row_date").isNotNull())


def payment_outcomes(remit: DataFrame) -> DataFrame:
    """Every payment header with ``valid`` and its ``reject_reason`` (null when kept)."""
    headers = payment_headers(_usable(typed_remit_rows(remit)))
    diff = F.col("payment_amount") - F.col("net_sum")
    valid = F.abs(diff) <= F.lit(PAYMENT_TOLERANCE)
    return headers.withColumn("valid", valid).withColumn(
        "reject_reason", F.when(~valid, F.lit("UNBALANCED")))


def load_payments(remit: DataFrame, extra: tuple = ()) -> DataFrame:
    """Detail rows of kept payments with their payment header."""
    rows = _usable(typed_remit_rows(remit))
    kept = payment_outcomes(remit).where(F.col("valid")).select(
        "payment_id", "payment_date", "payment_amount", "detail_count")
    return rows.join(kept, "payment_id").select(*DETAIL_COLUMNS, *extra)


def rejected_payment_rows(remit: DataFrame) -> DataFrame:
    """Rows set aside: no id, no date, or a payment that does not balance."""
    rows = typed_remit_rows(remit)
    bad_row = (F.when(F.col("payment_id").isNull(), F.lit("NO_PAYMENT_ID"))
               .when(F.col("row_date").isNull(), F.lit("NO_PAYMENT_DATE")))
    row_rejects = rows.where(bad_row.isNotNull()).withColumn("reject_reason", bad_row)
    unbalanced = payment_outcomes(remit).where(~F.col("valid")).select("payment_id",
                                                                      "reject_reason")
    pay_rejects = _usable(rows).join(unbalanced, "payment_id")
    return row_rejects.unionByName(pay_rejects.select(*row_rejects.columns))


def reconcile_payments(remit: DataFrame, tolerance: float = PAYMENT_TOLERANCE) -> DataFrame:
    """Each payment's stated amount against its net sum, with repeat and zero-net warnings.

    Rows without an id or a date belong to no payment and form the row with a null id.
    """
    rows = typed_remit_rows(remit).withColumn(
        "payment_id", F.when(F.col("row_date").isNotNull(), F.col("payment_id")))
    headers = payment_headers(rows)
    repeats = (rows.where(F.col("invoice_id").isNotNull())
               .groupBy("payment_id", "invoice_id").agg(F.count(F.lit(1)).alias("_n"))
               .groupBy("payment_id").agg(F.count_if(F.col("_n") > 1).alias("repeated_invoices")))
    out = headers.join(repeats, headers["payment_id"].eqNullSafe(repeats["payment_id"]), "left") \
        .drop(repeats["payment_id"])
    diff = (F.col("payment_amount") - F.col("net_sum")).cast("decimal(22,2)")
    return out.select(
        "payment_id", F.col("payment_amount").alias("stated_amount"), "net_sum",
        diff.alias("difference"), (F.abs(diff) <= F.lit(tolerance)).alias("valid"),
        F.coalesce(F.col("repeated_invoices"), F.lit(0)).cast("bigint").alias("repeated_invoices"),
        F.col("zero_nets").cast("bigint").alias("zero_nets"), "detail_count")


def payment_summary(details: DataFrame) -> DataFrame:
    """Each loaded payment with its detail count, net sum and sorted invoice ids."""
    return details.groupBy("payment_id").agg(
        F.first("payment_date").alias("payment_date"),
        F.first("payment_amount").alias("payment_amount"),
        F.first("detail_count").alias("detail_count"),
        F.sum("net_amount").cast("decimal(22,2)").alias("net_sum"),
        F.array_join(F.array_sort(F.collect_list("invoice_id")), ",").alias("invoice_ids"))


def first_batch_rows(remit: DataFrame) -> DataFrame:
    """Raw remittance rows of each payment id's first batch only.

    A payment id already loaded by an earlier batch is skipped in full when
    sheets are processed as they arrive; this is the same selection made at once.
    """
    keyed = remit.withColumn("_pid", normalize_payment_id("payment_id"))
    first = keyed.groupBy("_pid").agg(F.min("batch_seq").alias("_first_batch"))
    return (keyed.join(first, keyed["_pid"].eqNullSafe(first["_pid"]) &
                       (keyed["batch_seq"] == first["_first_batch"]), "left_semi")
            .drop("_pid"))


def stream_payment_result(remit: DataFrame) -> DataFrame:
    """Loaded detail rows with the batch that loaded them, as the payment-folder stream ends."""
    loaded = load_payments(first_batch_rows(remit), extra=("batch_seq",))
    return loaded.select("payment_id", "batch_seq", "payment_date", "payment_amount",
                         "invoice_id", "net_amount", "source_file", "source_row")


def rekey_placeholder_payments(placeholders: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair ``EMAIL_`` placeholder payments with parsed remittance e-mails of the same amount.

    Placeholders in (payment_date, id) order each take the earliest unused
    candidate (received_at, message_id) whose amount differs by less than a
    cent. Amounts have two decimals, so "less than a cent" is equality, and the
    greedy pass equals pairing the k-th placeholder with the k-th candidate of
    each amount.
    """
    p = placeholders.withColumn("_k", F.row_number().over(
        Window.partitionBy("payment_amount").orderBy("payment_date", "placeholder_id")))
    c = candidates.withColumn("_k", F.row_number().over(
        Window.partitionBy("payment_amount").orderBy("received_at", "message_id"))) \
        .withColumnRenamed("payment_amount", "_amount")
    out = p.join(c, (p["payment_amount"] == c["_amount"]) & (p["_k"] == c["_k"]), "left")
    return out.select("placeholder_id", "payment_date", "payment_amount",
                      F.col("new_payment_id"), F.col("message_id"))


def stored_tables(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers and details of payments that are stored with their details inside."""
    headers = stored.select("payment_id", "payment_date", F.col("payment_amount").cast(MONEY)
                            .alias("payment_amount"), F.to_date("loaded_at").alias("loaded_on"))
    details = stored.select("payment_id", F.inline("details"))
    return headers, details.withColumn("net_amount", F.col("net_amount").cast(MONEY))


def repair_payments(stored_headers: DataFrame, stored_details: DataFrame, remit: DataFrame,
                    date_cutoff: str | None = None,
                    tolerance: float = PAYMENT_TOLERANCE) -> DataFrame:
    """Repair stored payments against their source sheets; one row per stored payment.

    ``stored_headers`` has payment_id, payment_date, payment_amount and
    loaded_on (the day the load ran); ``stored_details`` has payment_id and
    net_amount. Ids are normalized (short numeric ids padded to ten digits). Of
    payments stored under several forms of one id the best stays (with balanced
    details, then by its padded id) and the others are to be dropped. A stored
    date equal to the load day, or on or after ``date_cutoff``, is replaced by
    the date of the payment's first source row. A payment with no stored
    details, or whose details do not balance its amount, gets its details
    reloaded from the source, where that has them.
    """
    sums = stored_details.groupBy(F.col("payment_id").alias("stored_id")).agg(
        F.count(F.lit(1)).alias("details_before"), F.sum("net_amount").alias("_stored_net"))
    source = payment_headers(_usable(typed_remit_rows(remit))).select(
        "payment_id", F.col("payment_date").alias("source_date"),
        F.col("detail_count").alias("_source_count"))
    unbalanced = F.abs(F.col("payment_amount") - F.coalesce(F.col("_stored_net"), F.lit(0))) > \
        F.lit(tolerance)
    headers = stored_headers.select(
        F.col("payment_id").alias("stored_id"), normalize_payment_id("payment_id")
        .alias("payment_id"), F.col("payment_date").alias("stored_date"), "payment_amount",
        "loaded_on").join(sums, "stored_id", "left").withColumn(
        "details_before", F.coalesce("details_before", F.lit(0))).withColumn(
        "_defect", F.when(F.col("details_before") == 0, F.lit("RELOAD_MISSING"))
        .when(unbalanced, F.lit("RELOAD_UNBALANCED")))
    best = headers.groupBy("payment_id").agg(F.min(F.struct(
        F.col("_defect").isNotNull(), F.col("stored_id") != F.col("payment_id"), "stored_id"))
        ["stored_id"].alias("_best"))
    out = headers.join(best, "payment_id").join(source, "payment_id", "left")
    suspect = F.col("stored_date") == F.col("loaded_on")
    if date_cutoff is not None:
        suspect = suspect | (F.col("stored_date") >= F.lit(date_cutoff).cast("date"))
    fix_date = suspect & F.col("source_date").isNotNull()
    action = (F.when(F.col("stored_id") != F.col("_best"), F.lit("DROP_REPEATED"))
              .when(F.col("_defect").isNull(), F.lit("KEEP"))
              .when(F.col("_source_count").isNull(), F.lit("NO_SOURCE")).otherwise(F.col("_defect")))
    return out.select(
        "payment_id", "stored_id", (F.col("stored_id") != F.col("payment_id")).alias("id_repaired"),
        F.when(fix_date, F.col("source_date")).otherwise(F.col("stored_date")).alias("payment_date"),
        "stored_date", fix_date.alias("date_repaired"), "payment_amount", "details_before",
        F.when(action.startswith("RELOAD"), F.col("_source_count"))
        .when(action == "DROP_REPEATED", F.lit(0)).otherwise(F.col("details_before"))
        .alias("details_after"), action.alias("detail_action"))


def reloaded_details(repairs: DataFrame, remit: DataFrame) -> DataFrame:
    """Source detail rows of the payments whose details are reloaded."""
    ids = repairs.where(F.col("detail_action").startswith("RELOAD")).select("payment_id")
    return _usable(typed_remit_rows(remit)).join(ids, "payment_id", "left_semi").select(
        "payment_id", "invoice_id", "gross_amount", "discount", "net_amount", "source_file",
        "source_row")


def payment_batch_summary(remit: DataFrame) -> DataFrame:
    """Remittance files by outcome, as a folder load would record them.

    A file's payments are loaded, rejected (no id or date, or unbalanced) or
    skipped (the id was already loaded from an earlier batch). Per file the
    outcome is loaded if any payment loaded, else rejected if any was
    rejected, else skipped. The success rate is loaded files over loaded
    plus rejected files; skipped files are left out.
    """
    keyed = remit.withColumn("_pid", normalize_payment_id("payment_id"))
    first = keyed.groupBy("_pid").agg(F.min("batch_seq").alias("_first"))
    k = keyed.join(first, keyed["_pid"].eqNullSafe(first["_pid"])).drop(first["_pid"])
    skipped = k.where(F.col("batch_seq") > F.col("_first")).select("source_file", "source_row")
    fresh = first_batch_rows(remit)
    loaded = load_payments(fresh).select("source_file", "source_row", F.lit("loaded").alias("o"))
    rejected = rejected_payment_rows(fresh).select("source_file", "source_row",
                                                   F.lit("rejected").alias("o"))
    rows = loaded.unionByName(rejected).unionByName(skipped.withColumn("o", F.lit("skipped")))
    per_file = rows.groupBy("source_file").agg(
        F.count_if(F.col("o") == "loaded").alias("loaded_rows"),
        F.count_if(F.col("o") == "rejected").alias("rejected_rows"),
        F.count_if(F.col("o") == "skipped").alias("skipped_rows"))
    outcome = (F.when(F.col("loaded_rows") > 0, F.lit("loaded"))
               .when(F.col("rejected_rows") > 0, F.lit("rejected")).otherwise(F.lit("skipped")))
    files = per_file.withColumn("outcome", outcome)
    totals = files.agg(F.try_divide(F.count_if(F.col("outcome") == "loaded").cast("double"),
                                    F.count_if(F.col("outcome") != "skipped").cast("double")))
    return files.select("source_file", F.lit("payment").alias("kind"), "outcome", "loaded_rows",
                        "rejected_rows", "skipped_rows",
                        totals.scalar().alias("success_rate"))

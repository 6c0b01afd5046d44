"""Invoice feeds: master replay, revisions, capital invoices and reconciliation.

EDI, Release and Add-On sheets each carry one row per invoice and week. The
master keeps one row per invoice: the last value of every column, the
current and original of each of the three feed dates, and whether the EDI
submission is still untransmitted. Replaying every feed row at once is a
single aggregation per invoice over ordered structs. Rows are dealt by invoice
first, so sorting and both groupings share one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.functions.amounts import parse_money
from billwright.functions.dates import parse_date_text
from billwright.functions.ids import base_invoice_no, is_revision
from billwright.functions.text import blank_to_null
from billwright.operators.ordering import number_rows, top_k
from billwright.operators.spreading import spread

# Within one feed week, sheets apply in this order.
FEED_KIND_ORDER = {"Release": 0, "Add-On": 1, "EDI": 2}

FEED_DATES = [("edi_date", "original_edi_date"), ("release_date", "original_release_date"),
              ("add_on_date", "original_add_on_date")]
FEED_TEXTS = ["emid", "service_area", "post_name", "chartfield"]

MASTER_COLUMNS = ["invoice_no", "emid", "service_area", "post_name", "chartfield",
                  "invoice_total", "invoice_date", "edi_date", "original_edi_date",
                  "release_date", "original_release_date", "add_on_date",
                  "original_add_on_date", "not_transmitted", "first_feed_date",
                  "last_feed_date"]

MATCH_TOLERANCE = 0.01


def kind_rank(kind: Column) -> Column:
    expr = F.when(kind == "Release", F.lit(FEED_KIND_ORDER["Release"]))
    expr = expr.when(kind == "Add-On", F.lit(FEED_KIND_ORDER["Add-On"]))
    return expr.when(kind == "EDI", F.lit(FEED_KIND_ORDER["EDI"])).otherwise(F.lit(3))


def typed_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with trimmed texts, parsed dates and totals, and their apply order."""
    cols = [blank_to_null("invoice_no").alias("invoice_no"), F.col("feed_kind"),
            F.col("feed_date"), F.col("batch_seq"), F.col("source_file"), F.col("source_row"),
            kind_rank(F.col("feed_kind")).alias("kind_rank"),
            parse_money("invoice_total").alias("invoice_total"),
            parse_date_text("invoice_date").alias("invoice_date"),
            blank_to_null("invoice_no_history").alias("invoice_no_history")]
    cols += [blank_to_null(c).alias(c) for c in FEED_TEXTS]
    for cur, orig in FEED_DATES:
        cols += [parse_date_text(cur).alias(cur), parse_date_text(orig).alias(orig)]
    return feed.select(*cols)


def first_row_per_file(typed: DataFrame) -> DataFrame:
    """Keep only the first row (lowest ``source_row``) of each invoice within one file."""
    rest = [c for c in typed.columns if c not in ("invoice_no", "source_file", "source_row")]
    first = F.min(F.struct("source_row", *rest)).alias("r")
    return (typed.where(F.col("invoice_no").isNotNull())
            .groupBy("invoice_no", "source_file").agg(first)
            .select("invoice_no", "source_file", "r.source_row", *[f"r.{c}" for c in rest]))


def repeated_rows_per_file(feed: DataFrame) -> DataFrame:
    """Feed rows rejected because an earlier row of the same file names the same invoice."""
    typed = typed_feed(feed).where(F.col("invoice_no").isNotNull())
    kept = first_row_per_file(typed).select("invoice_no", "source_file", "source_row")
    return (typed.join(kept, ["invoice_no", "source_file", "source_row"], "left_anti")
            .withColumn("reject_reason", F.lit("REPEATED_IN_FILE")))


def _order(*extra: Column) -> list[Column]:
    return [F.col("feed_date").alias("o1"), F.col("kind_rank").alias("o2"),
            F.col("source_file").alias("o3"), *extra]


def _last(c: str) -> Column:
    return F.max(F.when(F.col(c).isNotNull(), F.struct(*_order(), F.col(c).alias("v"))))


def _first(c: str) -> Column:
    return F.min(F.when(F.col(c).isNotNull(), F.struct(*_order(), F.col(c).alias("v"))))


LAST_VALUES = FEED_TEXTS + ["invoice_total", "invoice_date"]


def feed_state(rows: DataFrame) -> DataFrame:
    """Per invoice, the replay state of counted feed rows (one per invoice and file).

    Each field is an aggregate that merges associatively: the last and first
    applied values as ordered structs, the first stated original, and the
    least and greatest applied date (two differ exactly when two or more
    distinct dates were applied). States of separate batches therefore merge
    into the state of all their rows, in any order.
    """
    aggs = [_last(c).alias(f"{c}__last") for c in LAST_VALUES]
    for cur, orig in FEED_DATES:
        aggs += [_last(cur).alias(f"{cur}__last"), _first(orig).alias(f"{orig}__stated"),
                 _first(cur).alias(f"{cur}__first"), F.min(cur).alias(f"{cur}__lo"),
                 F.max(cur).alias(f"{cur}__hi")]
    aggs += [F.min("feed_date").alias("first_feed_date"),
             F.max("feed_date").alias("last_feed_date")]
    return rows.groupBy("invoice_no").agg(*aggs)


def merge_feed_states(*states: DataFrame) -> DataFrame:
    """Merge replay states: the state of all rows behind them."""
    both = states[0]
    for st in states[1:]:
        both = both.unionByName(st)
    aggs = [F.max(f"{c}__last").alias(f"{c}__last") for c in LAST_VALUES]
    for cur, orig in FEED_DATES:
        aggs += [F.max(f"{cur}__last").alias(f"{cur}__last"),
                 F.min(f"{orig}__stated").alias(f"{orig}__stated"),
                 F.min(f"{cur}__first").alias(f"{cur}__first"),
                 F.min(f"{cur}__lo").alias(f"{cur}__lo"), F.max(f"{cur}__hi").alias(f"{cur}__hi")]
    aggs += [F.min("first_feed_date").alias("first_feed_date"),
             F.max("last_feed_date").alias("last_feed_date")]
    return both.groupBy("invoice_no").agg(*aggs)


def master_from_state(state: DataFrame) -> DataFrame:
    """Master rows from replay state.

    Current date is the last applied non-null value; original is the first
    stated ``original_*`` value, else the first applied value when two or more
    distinct values were applied. ``not_transmitted`` is true after exactly one
    distinct EDI date, false after several, null with none.
    """
    out = [F.col("invoice_no")] + [F.col(f"{c}__last")["v"].alias(c) for c in LAST_VALUES]
    for cur, orig in FEED_DATES:
        several = F.col(f"{cur}__lo") != F.col(f"{cur}__hi")
        original = F.coalesce(F.col(f"{orig}__stated")["v"],
                              F.when(several, F.col(f"{cur}__first")["v"]))
        out += [F.col(f"{cur}__last")["v"].alias(cur), original.alias(orig)]
    flag = (F.when(F.col("edi_date__lo").isNull(), F.lit(None).cast("boolean"))
            .otherwise(F.col("edi_date__lo") == F.col("edi_date__hi")))
    out += [flag.alias("not_transmitted"), F.col("first_feed_date"), F.col("last_feed_date")]
    return state.select(*out).select(*MASTER_COLUMNS)


def replay_feeds(rows: DataFrame) -> DataFrame:
    """Fold counted feed rows (one per invoice and file) into one master row per invoice."""
    return master_from_state(feed_state(rows))


def merge_invoice_master(feed: DataFrame) -> DataFrame:
    """Replay every EDI, Release and Add-On row into one master row per invoice.

    Joins with the master name the merge join: by the size of the feed's files Spark may take
    the master for small, and each task would then hold all of it.
    """
    return replay_feeds(first_row_per_file(spread(typed_feed(feed), "invoice_no", feed)))


def flag_revisions(feed: DataFrame) -> DataFrame:
    """Invoice numbers carrying revision letters, their base number and whether the base exists."""
    numbers = (feed.select(blank_to_null("invoice_no").alias("invoice_no"))
               .where(F.col("invoice_no").isNotNull()).distinct())
    flagged = numbers.select("invoice_no", is_revision("invoice_no").alias("is_revision"),
                             base_invoice_no("invoice_no").alias("base_invoice_no"))
    bases = numbers.select(F.col("invoice_no").alias("base_invoice_no"),
                           F.lit(True).alias("base_exists"))
    return (flagged.join(bases, "base_invoice_no", "left")
            .select("invoice_no", "is_revision", "base_invoice_no",
                    F.coalesce(F.col("base_exists"), F.lit(False)).alias("base_exists")))


def link_revisions(feed: DataFrame) -> DataFrame:
    """Distinct (original, revision) pairs where both invoices exist in the feed.

    A pair comes from a revision letter (``40001234A`` revises ``40001234``) or
    from a row whose history column names another invoice.
    """
    typed = typed_feed(feed).where(F.col("invoice_no").isNotNull())
    numbers = typed.select("invoice_no").distinct()
    by_letter = typed.where(is_revision("invoice_no")).select(
        base_invoice_no("invoice_no").alias("original_invoice_no"),
        F.col("invoice_no").alias("revision_invoice_no"), "feed_date")
    by_history = typed.where(F.col("invoice_no_history").isNotNull()).select(
        F.col("invoice_no_history").alias("original_invoice_no"),
        F.col("invoice_no").alias("revision_invoice_no"), "feed_date")
    pairs = (by_letter.unionByName(by_history)
             .where(F.col("original_invoice_no") != F.col("revision_invoice_no"))
             .select("original_invoice_no", "revision_invoice_no").distinct())
    pairs = (pairs.join(numbers.withColumnRenamed("invoice_no", "original_invoice_no"),
                        "original_invoice_no", "left_semi")
             .join(numbers.withColumnRenamed("invoice_no", "revision_invoice_no"),
                   "revision_invoice_no", "left_semi"))
    first_seen = typed.groupBy(F.col("invoice_no").alias("revision_invoice_no")).agg(
        F.min("feed_date").alias("first_seen"))
    return pairs.join(first_seen, "revision_invoice_no", "left").select(
        "original_invoice_no", "revision_invoice_no", "first_seen")


def find_capital_invoices(feed: DataFrame) -> DataFrame:
    """Invoices whose chartfield marks capital-project work, with the project number."""
    typed = typed_feed(feed).where(F.col("invoice_no").isNotNull() &
                                   F.upper(F.col("chartfield")).contains("CAP"))
    first = F.min(F.struct("feed_date", "source_file", "source_row", "chartfield",
                           "invoice_total")).alias("f")
    return typed.groupBy("invoice_no").agg(first).select(
        "invoice_no", F.col("f.chartfield").alias("project_number"),
        F.col("f.invoice_total").alias("invoice_total"))


def line_totals_by_invoice(lines: DataFrame) -> DataFrame:
    """Per invoice: line count, sum of non-null amounts, sorted distinct sources."""
    return lines.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("amount_total").cast("decimal(14,2)").alias("line_total"),
        F.array_join(F.array_sort(F.collect_set("source")), ",").alias("sources"))


def reconcile_invoice_totals(master: DataFrame, lines: DataFrame,
                             tolerance: float = MATCH_TOLERANCE) -> DataFrame:
    """Label each invoice header MATCH, MISMATCH or MISSING_DETAILS against its lines.

    Lines are aggregated per invoice before the join, so the join sees one row
    per invoice on each side.
    """
    totals = line_totals_by_invoice(lines)
    joined = (master.select("invoice_no", "invoice_total").hint("merge")
              .join(totals, "invoice_no", "left"))
    count = F.coalesce(F.col("line_count"), F.lit(0).cast("bigint"))
    diff = (F.col("invoice_total") - F.col("line_total")).cast("decimal(14,2)")
    status = (F.when(count == 0, F.lit("MISSING_DETAILS"))
              .when(F.col("invoice_total").isNotNull() & F.col("line_total").isNotNull() &
                    (F.abs(diff) < F.lit(tolerance)), F.lit("MATCH"))
              .otherwise(F.lit("MISMATCH")))
    pct = (F.when(diff.isNull(), F.lit(None).cast("double"))
           .when(F.col("invoice_total") == 0, F.lit(0.0))
           .otherwise(diff.cast("double") / F.col("invoice_total").cast("double") * 100))
    return joined.select(
        "invoice_no", "invoice_total", "line_total", count.alias("line_count"),
        diff.alias("difference"), pct.alias("difference_pct"), status.alias("status"),
        F.coalesce(F.col("sources"), F.lit("")).alias("sources"))


def invoice_line_summary(master: DataFrame, lines: DataFrame) -> DataFrame:
    """Per invoice and source with lines: employees, lines, hours, amount, header minus lines."""
    agg = lines.groupBy("invoice_no", "source").agg(
        F.count_distinct("employee_id").alias("employees"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("hours").cast("decimal(20,2)").alias("hours"),
        F.sum("amount_total").cast("decimal(22,2)").alias("amount"))
    headers = master.select("invoice_no", F.col("invoice_total").alias("header_total"))
    out = agg.join(headers.hint("merge"), "invoice_no", "left")
    return out.select("invoice_no", "source", "employees", "lines", "hours", "amount",
                      "header_total",
                      (F.col("header_total") - F.col("amount")).cast("decimal(22,2)")
                      .alias("header_minus_lines"))


def service_area_summary(master: DataFrame) -> DataFrame:
    """Count, sum and mean of non-null invoice totals per service area."""
    return master.groupBy("service_area").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count("invoice_total").alias("totals"),
        F.sum("invoice_total").cast("decimal(22,2)").alias("total_amount"),
        F.avg(F.col("invoice_total").cast("double")).alias("mean_amount"))


def top_discrepancies(reconciled: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` mismatched invoices with the largest absolute difference."""
    cand = reconciled.where((F.col("status") == "MISMATCH") & F.col("difference").isNotNull())
    ranked = top_k(cand, [F.abs("difference").desc(), F.col("invoice_no").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "invoice_no", "invoice_total",
                         "line_total", "difference")


def invoice_worklists(master: DataFrame, newest: int = 10) -> DataFrame:
    """The newest invoices by invoice date, and every unreleased invoice by EDI date."""
    cols = ["invoice_no", "invoice_date", "edi_date"]
    new = top_k(master.select(*cols), [F.col("invoice_date").desc_nulls_last(),
                                       F.col("invoice_no").asc()], newest, "position")
    unrel = master.where(F.col("edi_date").isNotNull() & F.col("release_date").isNull())
    unrel = number_rows(unrel.select(*cols), [F.col("edi_date").asc(), F.col("invoice_no").asc()])
    out = [F.col("position").cast("bigint").alias("position"), *cols]
    return (new.select(F.lit("NEWEST").alias("list_name"), *out)
            .unionByName(unrel.select(F.lit("UNRELEASED").alias("list_name"), *out)))

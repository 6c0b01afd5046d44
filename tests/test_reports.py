"""Properties of the overview, activity, invoice-dimension and payment-file reports."""

from pyspark.sql import functions as F

from billwright.operators import summaries
from billwright.plans import finance, invoicing, lookups, quality


def test_invoice_dimension_keeps_every_extract_row(spark, small):
    edi = spark.read.parquet(f"{small}/edi_extract.parquet")
    dim = lookups.build_invoice_dim(spark, small)
    assert dim.count() == edi.count()
    assert dim.where(F.col("gl_id").isNull()).count() == 0


def test_overview_is_the_newest_hundred(spark, small):
    rows = invoicing.invoice_overview(spark, small).collect()
    master = invoicing.merge_invoice_master(spark, small)
    assert len(rows) == min(100, master.count())
    dates = [r["edi_date"] for r in rows if r["edi_date"] is not None]
    assert dates == sorted(dates, reverse=True)


def test_activity_counts_every_loaded_line(spark, small):
    total = quality.load_activity(spark, small).agg(F.sum("lines")).first()[0]
    assert total == invoicing.load_invoice_lines(spark, small).count()


def test_payment_files_have_one_outcome_and_a_rate(spark, small):
    files = finance.payment_batch_summary(spark, small)
    remit_files = spark.read.parquet(f"{small}/remit_rows.parquet").select(
        "source_file").distinct().count()
    assert files.count() == remit_files
    rates = {r[0] for r in files.select("success_rate").distinct().collect()}
    assert len(rates) == 1 and 0 <= rates.pop() <= 1


def test_region_summary_total_row_adds_up(spark, small):
    from billwright.plans import workforce
    rows = workforce.region_load_summary(spark, small).collect()
    total = [r for r in rows if r["is_total"]]
    parts = [r for r in rows if not r["is_total"]]
    assert len(total) == 1
    for m in ("shifts_read", "shifts_loaded", "employees_inserted", "employees_changed"):
        assert total[0][m] == sum(r[m] for r in parts)
    assert total[0]["shifts_loaded"] == workforce.load_shift_facts(spark, small).count()


def test_top_lists_attribute_each_line_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def emid(k):
        read.add(1)
        return f"E{k % 3}" if k % 7 else None

    attributed = spark.range(60).select(
        F.when(F.col("id") % 2 == 0, "AUS").otherwise("BCI").alias("source"),
        (F.col("id") % 10).cast("string").alias("invoice_no"), F.col("id").alias("batch_seq"),
        emid.asNondeterministic()("id").alias("emid"))
    rows = summaries.top_emids(attributed).collect()
    assert read.value == 60
    lists = {(r["list_name"], r["rank"]): tuple(r)[2:] for r in rows}
    assert lists["EMID_BY_INVOICES", 1] == ("E0", 10, None, None)
    assert lists["EMID_BY_LINES", 1] == ("E0", 17, None, None)
    assert lists["AUS_INVOICE_BY_LINES", 1] == ("0", 6, 0, 50)
    assert len(rows) == 3 + 3 + 5

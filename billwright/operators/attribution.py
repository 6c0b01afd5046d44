"""Attribution of invoice lines to buildings, EMIDs, service areas and business units.

The building of a line is found, in order, from the customer's EDI extract
(by invoice, then by the invoice without revision letters), from the line's
own location code, from its job number, and from the EDI row's EMID. Each
lookup is reduced to one row per key before it meets the lines, so the
lines pass through each join once and no join adds rows. The EDI lookups
are keyed by invoice (many keys, no hot one); the site lookups hold one row
per building or job and are small, so adaptive execution broadcasts them
and a building carrying a large share of the lines is never a shuffle key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwright.functions.text import blank_to_null, strip_trailing_t

METHODS = ["EDI", "LOCATION", "JOB", "EMID", "AMBIGUOUS", "NOT_FOUND"]
KEY_COLUMNS = ["invoice_no", "location_code", "job_number"]
LINE_EXTRAS = ("job_number",)  # what attribution needs of a line beyond the line table's columns


def edi_first_rows(edi: DataFrame) -> DataFrame:
    """The first EDI extract row (by ``source_row``) of each trimmed invoice number."""
    rows = edi.select(blank_to_null("invoice_no").alias("invoice_no"), "source_row",
                      F.upper(blank_to_null("edi_bldg")).alias("edi_bldg"),
                      blank_to_null("emid").alias("emid"),
                      blank_to_null("mc_service_area").alias("mc_service_area"),
                      blank_to_null("gl_bu").alias("gl_bu"))
    first = rows.where(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.min(F.struct("source_row", "edi_bldg", "emid", "mc_service_area", "gl_bu")).alias("e"))
    return first


def site_rows(site_lookup: DataFrame) -> DataFrame:
    """Lookup rows in key form."""
    return site_lookup.select(
        F.upper(blank_to_null("building_code")).alias("building_code"),
        strip_trailing_t(blank_to_null("location_job_no")).alias("job_key"),
        blank_to_null("emid").alias("emid"),
        blank_to_null("mc_service_area").alias("mc_service_area"),
        blank_to_null("gl_bu").alias("gl_bu"), "source_row")


def _unique_building(rows: DataFrame, key: str, name: str) -> DataFrame:
    grouped = rows.where(F.col(key).isNotNull() & F.col("building_code").isNotNull()) \
        .groupBy(key).agg(F.array_sort(F.collect_set("building_code")).alias("_b"))
    return grouped.select(F.col(key).alias(f"{name}_key"),
                          F.when(F.size("_b") == 1, F.col("_b")[0]).alias(f"{name}_building"),
                          (F.size("_b") > 1).alias(f"{name}_ambiguous"))


def resolve_keys(keys: DataFrame, edi: DataFrame, site_lookup: DataFrame,
                 carry: tuple = ()) -> DataFrame:
    """Attribute rows by their (invoice_no, location_code, job_number).

    Returns the key columns and ``carry`` with building_code, method, emid,
    service_area and business_unit. Every lookup is first reduced to one row
    per key, so no join adds rows.
    """
    edi_first = edi_first_rows(edi)
    exact = edi_first.select(F.col("invoice_no").alias("_inv1"), F.col("e").alias("_e1"))
    base = edi_first.select(F.col("invoice_no").alias("_inv2"), F.col("e").alias("_e2"))
    sites = site_rows(site_lookup)
    codes = sites.where(F.col("building_code").isNotNull()).select(
        F.col("building_code").alias("_code")).distinct()
    by_job = _unique_building(sites, "job_key", "job")
    by_emid = _unique_building(sites, "emid", "emid")
    first_site = sites.where(F.col("building_code").isNotNull()).groupBy("building_code").agg(
        F.min(F.struct("source_row", "emid", "mc_service_area", "gl_bu")).alias("s")) \
        .withColumnRenamed("building_code", "_site_code")

    k = (keys.withColumn("_base", F.regexp_replace("invoice_no", r"[A-Z]+$", ""))
         .withColumn("_loc", F.upper("location_code"))
         .withColumn("_job", strip_trailing_t(F.col("job_number"))))
    k = (k.join(exact, k["invoice_no"] == exact["_inv1"], "left")
         .join(base, k["_base"] == base["_inv2"], "left")
         .withColumn("edi", F.coalesce("_e1", "_e2"))
         .join(codes, F.col("_loc") == F.col("_code"), "left")
         .join(by_job, F.col("_job") == F.col("job_key"), "left")
         .join(by_emid, F.col("edi.emid") == F.col("emid_key"), "left"))
    method = (F.when(F.col("edi.edi_bldg").isNotNull(), F.lit("EDI"))
              .when(F.col("_code").isNotNull(), F.lit("LOCATION"))
              .when(F.col("job_building").isNotNull(), F.lit("JOB"))
              .when(F.col("emid_building").isNotNull(), F.lit("EMID"))
              .when(F.coalesce(F.col("job_ambiguous"), F.lit(False)) |
                    F.coalesce(F.col("emid_ambiguous"), F.lit(False)), F.lit("AMBIGUOUS"))
              .otherwise(F.lit("NOT_FOUND")))
    building = (F.when(method == "EDI", F.col("edi.edi_bldg"))
                .when(method == "LOCATION", F.col("_code"))
                .when(method == "JOB", F.col("job_building"))
                .when(method == "EMID", F.col("emid_building")))
    resolved = k.select(*carry, "invoice_no", "location_code", "job_number", "edi",
                        building.alias("building_code"), method.alias("method"))
    out = resolved.join(first_site, resolved["building_code"] == first_site["_site_code"], "left")
    return out.select(
        *carry, "invoice_no", "location_code", "job_number", "building_code", "method",
        F.coalesce(F.col("s.emid"), F.col("edi.emid")).alias("emid"),
        F.coalesce(F.col("s.mc_service_area"), F.col("edi.mc_service_area")).alias("service_area"),
        F.coalesce(F.col("s.gl_bu"), F.col("edi.gl_bu")).alias("business_unit"))


def attribute_invoice_lines(lines_wide: DataFrame, edi: DataFrame, site_lookup: DataFrame,
                            extra: tuple = ()) -> DataFrame:
    """Each unified line with its building, how it was found, and its EMID, area and unit.

    ``extra`` names line columns to carry along (measures for summaries).
    """
    carry = ["source", "source_file", "source_row", *[c for c in extra
                                                      if c not in KEY_COLUMNS]]
    resolved = resolve_keys(lines_wide.select(*carry, *KEY_COLUMNS), edi, site_lookup,
                            tuple(carry))
    return resolved.select("source", "source_file", "source_row", "invoice_no",
                           "building_code", "method", "emid", "service_area", "business_unit",
                           *extra)


def method_counts(attributed: DataFrame) -> DataFrame:
    """Lines per attribution method and source."""
    return attributed.groupBy("source", "method").agg(F.count(F.lit(1)).alias("lines"))


def lookup_coverage(attributed: DataFrame) -> DataFrame:
    """Per source and method: lines, fill rates of attributed fields, distinct invoices."""
    n = F.count(F.lit(1))
    fill = lambda c: (F.count(c) / n).alias
    return attributed.groupBy("source", "method").agg(
        n.alias("lines"), fill("building_code")("building_fill"), fill("emid")("emid_fill"),
        fill("service_area")("area_fill"), fill("business_unit")("unit_fill"),
        F.count_distinct("invoice_no").alias("distinct_invoices"))


def emid_coverage_pivot(attributed: DataFrame) -> DataFrame:
    """Attributed lines per EMID and source, zero-filled, with a row total."""
    piv = attributed.groupBy("emid").pivot("source", ["BCI", "AUS"]).agg(F.count(F.lit(1)))
    bci = F.coalesce(F.col("BCI"), F.lit(0)).cast("bigint")
    aus = F.coalesce(F.col("AUS"), F.lit(0)).cast("bigint")
    return piv.select("emid", bci.alias("bci_lines"), aus.alias("aus_lines"),
                      (bci + aus).alias("total"))

"""Attribution, matching and dimension jobs bound to a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billwright.operators import attribution, dimensions, matching
from billwright.plans.invoicing import invoice_lines_wide
from billwright.sources.tables import Tables


def attributed_lines(t: Tables) -> DataFrame:
    return attribution.attribute_invoice_lines(invoice_lines_wide(t, attribution.LINE_EXTRAS),
                                               t.edi_extract, t.site_lookup)


def attribute_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unified line with its building, EMID, service area and business unit."""
    return attributed_lines(Tables(spark, tables_dir)).drop("source")


def lookup_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per attribution method and fill rates of the attributed fields."""
    return attribution.lookup_coverage(attributed_lines(Tables(spark, tables_dir)))


def emid_coverage_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed lines per EMID and source."""
    return attribution.emid_coverage_pivot(attributed_lines(Tables(spark, tables_dir)))


def match_job_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subcontractor job numbers matched to lookup jobs."""
    t = Tables(spark, tables_dir)
    return matching.match_job_number(t.aus_lines, t.site_lookup)


def match_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Self-performed locations matched to buildings."""
    t = Tables(spark, tables_dir)
    return matching.match_location(t.bci_lines, t.site_lookup)


def build_service_area_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service-area dimension from the EDI extract."""
    return dimensions.build_service_area_dim(Tables(spark, tables_dir).edi_extract)


def build_building_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Building dimension from the EDI extract and the master lookup."""
    t = Tables(spark, tables_dir)
    return dimensions.build_building_dim(t.edi_extract, t.site_lookup)


def build_gl_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """General-ledger combination dimension."""
    return dimensions.build_gl_dim(Tables(spark, tables_dir).edi_extract)


def consolidate_buildings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master lookup consolidated to one row per building code."""
    return dimensions.consolidate_buildings(Tables(spark, tables_dir).site_lookup)


def resolve_duplicate_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EMID chosen for job codes mapped to several EMIDs."""
    t = Tables(spark, tables_dir)
    return dimensions.resolve_duplicate_jobs(t.site_lookup, t.edi_extract)


def map_jobs_to_edi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup jobs mapped to their building's EDI EMID."""
    t = Tables(spark, tables_dir)
    return dimensions.map_jobs_to_edi(t.site_lookup, t.edi_extract)


def check_job_emid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EMID per subcontractor invoice and job, with EDI disagreement warnings."""
    t = Tables(spark, tables_dir)
    return dimensions.check_job_emid(t.aus_lines, t.edi_extract, t.site_lookup)


def build_job_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job dimension from the lookup and subcontractor lines."""
    t = Tables(spark, tables_dir)
    return dimensions.build_job_dim(t.site_lookup, t.aus_lines)


def compare_key_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line building codes against lookup building codes."""
    t = Tables(spark, tables_dir)
    return dimensions.compare_key_sets(t.bci_lines, t.site_lookup)


def diagnose_key_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job-number overlap under three normalizations."""
    t = Tables(spark, tables_dir)
    return dimensions.diagnose_key_matches(t.aus_lines, t.site_lookup)


def compare_job_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old against new job-to-EMID mappings, and subcontractor job coverage."""
    t = Tables(spark, tables_dir)
    return dimensions.compare_job_mappings(t.site_lookup, t.edi_extract, t.aus_lines)


def build_invoice_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The invoice dimension: EDI extract rows with their GL combination id."""
    return dimensions.build_invoice_dim(Tables(spark, tables_dir).edi_extract)

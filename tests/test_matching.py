"""Jobs and locations matched to the building lookup, on rows written by hand."""

from helpers import rows_like

from billwright.operators import matching


def lookup(spark, small, *rows):
    names = ("location_job_no", "building_code", "loc_ref", "location_job_name")
    return rows_like(spark, small, "site_lookup", [
        dict(zip(names, row, strict=True), source_row=k) for k, row in enumerate(rows, 1)])


def test_job_numbers(spark, small):
    sites = lookup(spark, small, ("207168", "B1", None, None), ("207169T", "B2", None, None),
                   (" ab55 ", "B3", None, None), ("AB55", "B4", None, None),
                   ("X300200", "B5", None, None), ("W300200", "B6", None, None),
                   ("", "B7", None, None), ("88T", None, None, None))
    lines = rows_like(spark, small, "aus_lines", [{"job_number": j} for j in (
        "207168", " 207168 ", "207168T", "207169", "207169t", "ab55", "300200", "X207168Y", "88",
        "none", "", None)])
    found = {tuple(r) for r in matching.match_job_number(lines, sites).select(
        "job_number", "matched_job_no", "method", "building_code").collect()}
    assert found == {
        ("207168", "207168", "EXACT", "B1"), ("207168T", "207168", "STRIP_T", "B1"),
        ("207169", "207169T", "STRIP_T", "B2"), ("207169T", "207169T", "EXACT", "B2"),
        ("AB55", "AB55", "EXACT", "B3"), ("300200", "W300200", "CONTAINS", "B6"),
        ("X207168Y", "207168", "CONTAINS", "B1"), ("88", "88T", "STRIP_T", None),
        ("NONE", None, "NONE", None)}


def test_locations(spark, small):
    sites = lookup(spark, small, (None, "A10", 12, "North Tower"), (None, "A11", 12, "South Tower"),
                   (None, "A12", 0, "Tower"), (None, "77", 5, "Harbour Clinic"),
                   (None, "A13", None, "Harbour Clinic"))
    pairs = [("a10 ", "x"), ("12", "x"), ("0012", "x"), ("0", "x"), ("77", "Tower"),
             ("zz", "the harbour clinic, gate 2"), (None, "North Tower"), (None, "clinic"),
             ("zz", None)]
    lines = rows_like(spark, small, "bci_lines", [
        {"location_number": n, "location": name} for n, name in pairs + pairs[:1]])
    found = {tuple(r) for r in matching.match_location(lines, sites).select(
        "location_number", "location", "method", "building_code").collect()}
    assert found == {
        ("a10", "x", "CODE", "A10"), ("12", "x", "LOC_REF", "A10"), ("0012", "x", "LOC_REF", "A10"),
        ("0", "x", "NONE", None), ("77", "Tower", "CODE", "77"),
        ("zz", "the harbour clinic, gate 2", "NAME", "77"),
        (None, "North Tower", "AMBIGUOUS", None), (None, "clinic", "NAME", "77"),
        ("zz", None, "NONE", None)}

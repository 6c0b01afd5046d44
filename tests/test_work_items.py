"""Records, schedule templates, position codes and reviews on rows made up for the tests."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from billwright.operators import records, review, work_items
from helpers import rows_like

OLD, NEW = datetime(2025, 1, 1), datetime(2025, 2, 1)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


@pytest.mark.parametrize(("payload", "fields"), [
    ('{"region": {"id": 5, "at": {"x": null}}}', {"region_id": "5", "region_at_x": None}),
    ('{"a": 34.50, "b": 501, "c": -0.0, "d": 1e3, "e": 100, "f": 0.000001}',
     {"a": "34.5", "b": "501", "c": "-0", "d": "1000", "e": "100", "f": "0.000001"}),
    ('{"on": true, "off": false, "text": " As Is "}', {"on": "true", "off": "false",
                                                     "text": " As Is "}),
    ('{"a": [{"b": 1}, 2], "c": [1, "x", null, false], "d": []}',
     {"a_count": "2", "c": "1, x, null, false", "d": ""}),
    ('{"a": [[1, 2], {"b": 3}]}', {"a": '[1, 2], {"b": 3}'}),
    ('{"a_b": 1, "a": {"b": 2}}', {"a_b": "2"}),
    ('{"a": {"b": 2}, "a_b": 1}', {"a_b": "1"}),
    ('{"a": 1, "a": 2, "A": 3}', {"a": "2", "A": "3"}),
    ('{"a": {}, "": {"": 1}}', {"_": "1"}),
    ("{}", {}), ("[1]", {}), ("5", {}), ("not json", {}), ('{"a": NaN}', {}), (None, {}),
    ('{"n": 1e999999}', {"n": "1e999999"}),
    ("[" * 100_000, {}),
])
def test_payloads_flatten_whatever_their_structure(payload, fields):
    assert records.flatten_payload(payload) == fields


def test_flattened_records_keep_their_row(spark):
    deep = '{"a": ' * 60 + "1" + "}" * 60
    table = spark.createDataFrame(
        [("region", 1, '{"id": 1, "name": "\\ud83d"}'), ("client", 1, deep), ("client", 2, "{}")],
        "entity_type string, entity_id long, payload_json string")
    assert rows(records.flatten_records(table)) == [
        ("client", 1, "_".join("a" * 60), "1"), ("region", 1, "id", "1"), ("region", 1, "name", "?")]


def items(spark, *entries):
    return spark.createDataFrame(
        [(kind, k, loaded, json.dumps(payload)) for kind, k, loaded, payload in entries],
        "entity_type string, entity_id long, loaded_at timestamp, payload_json string")


@pytest.fixture(scope="module")
def entities(spark):
    known = [("region", 1, "R1", {"id": 1, "name": "North"}),
             ("client", 20, "C20", {"name": "Tower", "region": {"id": 1}}),
             ("position", 30, "P30", {"name": "Desk", "account": 20})]
    return spark.createDataFrame([(t, i, c, json.dumps(p)) for t, i, c, p in known],
                                 "entity_type string, entity_id long, custom_id string,"
                                 " payload_json string")


def test_schedule_templates(spark, small, entities):
    staff = rows_like(spark, small, "staff_snapshots", [
        {"batch_seq": 1, "synced_at": OLD, "employee_id": 7, "first_name": "Ann",
         "last_name": "Old"},
        {"batch_seq": 2, "synced_at": NEW, "employee_id": 7, "first_name": "Ann",
         "last_name": "New"}])
    night = {"position": 30, "employee": 7, "startDayIndex": 0, "endDayIndex": 1,
             "startDayLabel": "Monday", "endDayLabel": "Saturday", "startTime": "22:00",
             "endTime": "06:00"}
    table = items(spark, ("shift_template", 1, OLD, night | {"startTime": "21:00"}),
                  ("shift_template", 1, NEW, night),
                  ("shift_template", 2, OLD, {"position": 99, "employee": None, "startTime": "x",
                                              "endTime": "06:00", "startDayIndex": None}),
                  ("position_code", 3, OLD, {}))
    stored = work_items.schedule_templates(table, entities, staff)
    assert rows(stored) == [
        (1, "Tower", "P30", "Desk", "Monday", "22:00", "06:00", -16.0, "Saturday", "Ann", "New", 0,
         1),
        (2, None, None, None, None, "x", "06:00", None, None, None, None, None, None)]
    planned = work_items.master_schedule(table, entities, staff)
    assert rows(planned, "template_id", "market", "start_day", "end_day", "duration_hours") == [
        (1, "North", "Friday", "Saturday", 8.0), (2, None, None, None, None)]


def test_position_codes_and_ids(spark, small):
    sheet = rows_like(spark, small, "coverage_sheet", [
        {"building_code": " B1 ", "post_id": "1", "post_assignment": "front desk", "post": "Armed",
         "service_area": "South Bay", "region": "R", "total_hours": "40", "source_row": 2,
         "remarks": "Special EVENT, temp"},
        {"building_code": "B1", "post_id": "1", "post_assignment": "Dock", "post": "Rover",
         "total_hours": "8", "source_row": 3},
        {"building_code": "B2", "post_assignment": "Dock", "total_hours": "n/a", "source_row": 4,
         "remarks": "one-time"}])
    codes = items(
        spark, ("position_code", 1, NEW, {"jobCode": "J1", "postAssignment": "Front Desk",
                                          "postAssignmentCode": "FD", "post": "ARMED",
                                          "postCode": "AR"}),
        ("position_code", 2, OLD, {"jobCode": "J0", "postAssignment": "Front Desk",
                                   "postAssignmentCode": "XX", "post": "armed", "postCode": None}),
        ("position_code", 3, NEW, {"jobCode": None, "postAssignment": "front desk",
                                   "postAssignmentCode": None, "post": "Armed",
                                   "postCode": "AM"}))
    coded = work_items.assign_position_codes(sheet, codes)
    assert rows(coded) == [
        ("B1_1", "B1", "front desk", "Armed", "FD", "AM", "B1_FD-AM", Decimal("40.00"), "R",
         "South Bay"),
        ("B2_0", "B2", "Dock", "Unknown", None, None, None, None, None, None)]
    assert rows(work_items.names_without_code(coded)) == [("assignment", "Dock", 1),
                                                          ("post", "Unknown", 1)]
    assert rows(work_items.build_position_ids(sheet, codes)) == [
        ("B1_1", "South Bay", "J1", "002", "South Bay_J1_002_B1_FD-AM"),
        ("B2_0", "UNKNOWN", "XX00", "001", "UNKNOWN_XX00_001_B2_XX-XX")]


def test_billing_items_show_their_latest_state(spark, entities):
    item = {"account": 20, "serviceDate": "2025-03-01", "quantity": -1, "price": 9.5,
            "billItem": "Radio", "description": None, "status": "PENDING"}
    table = items(spark, ("billing_adhoc_item", 5, OLD, item),
                  ("billing_adhoc_item", 5, NEW, item | {"status": "BILLED"}),
                  ("billing_adhoc_item", 6, OLD, {"account": 21, "serviceDate": " "}))
    assert rows(work_items.adhoc_billing_items(table, entities)) == [
        (5, 20, "C20", "Tower", date(2025, 3, 1), -1.0, 9.5, "Radio", None, "BILLED"),
        (6, 21, None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def reviewed(spark, small):
    """Lines of an approved, a declined and an undecided invoice, with what is stored of them."""
    def line(row, invoice, day="2025-05-01", hours="8", employee="E1"):
        return {"source_file": "a", "source_row": row, "invoice_no": invoice, "work_date": day,
                "employee_number": employee, "hours": hours, "bill_amount": "10",
                "pay_hours_description": "Regular"}
    aus = rows_like(spark, small, "aus_lines", [
        line(2, "1"), line(3, "1", hours="6"), line(4, "1", hours="6"), line(5, "1", day=None),
        line(6, "2"), line(7, "3"), line(8, None), line(9, "1", hours="8.00", employee="E2")])
    kept = (date(2025, 5, 1), 8.0, 10.0, OLD)
    reviews = rows_like(spark, small, "invoice_reviews", [
        {"invoice_no": "1", "decisions": ["false", None, " True ", "later"],
         "stored_lines": [("E1", *kept), (None, *kept)]},
        {"invoice_no": "2", "decisions": ["TRUE", "False"], "stored_lines": [("E1", *kept)]},
        {"invoice_no": "3", "decisions": [], "stored_lines": []}])
    lines = review.cascade_review_decisions(review.lines_for_review(aus),
                                            review.review_decisions(reviews))
    return aus, lines, review.stored_lines(reviews)


def test_reviewed_lines_load_once_and_only_if_approved(reviewed):
    _, lines, stored = reviewed
    assert rows(review.apply_review_decisions(lines, stored), "source_row", "outcome") == [
        (2, "ALREADY_STORED"), (3, "LOADED"), (4, "REPEATED"), (5, "NO_WORK_DATE"), (6, "DECLINED"),
        (7, "PENDING"), (8, "PENDING"), (9, "LOADED")]

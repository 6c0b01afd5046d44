"""Nested JSON records as plain fields, whatever their structure.

Spark's own JSON readers need a schema or sort an object's members, but here the order of the text
decides which of two equal names counts. So each payload is walked once in an Arrow batch; all
else is up to Spark.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Numbers with longer plain forms stay as they are written.
MOST_DIGITS = 400


class _Members(list):
    """An object's members in the order of its text, repeated names included."""


def _number(text: str) -> str:
    value = Decimal(text)
    if not value.is_finite() or abs(value.adjusted()) > MOST_DIGITS:
        return text
    plain = f"{value:f}"
    return (plain.rstrip("0").rstrip(".") or "0") if "." in plain else plain


def _not_json(text: str) -> None:
    raise ValueError(f"{text} is not a JSON value")


def _as_text(value) -> str | None:
    """A single value's text; a list or object inside a list is written as JSON."""
    if isinstance(value, _Members):
        return "{" + ", ".join(f"{json.dumps(k, ensure_ascii=False)}: {_as_text(v)}"
                               for k, v in value) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(map(str, map(_as_text, value))) + "]"
    if isinstance(value, bool):
        return str(value).lower()
    return value


def flatten_payload(payload: str | None) -> dict[str, str | None]:
    """The fields of one JSON object by name.

    Any other text has none, nor has one that is nested too deeply for Python's parser.
    """
    try:
        record = json.loads(payload or "", object_pairs_hook=_Members, parse_int=_number,
                            parse_float=_number, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return {}
    fields: dict[str, str | None] = {}
    left = [("", record)] if isinstance(record, _Members) else []
    while left:
        name, value = left.pop()
        if isinstance(value, _Members):
            prefix = f"{name}_" if name or value is not record else ""
            left += [(prefix + k, v) for k, v in reversed(value)]
        elif isinstance(value, list) and value and isinstance(value[0], _Members):
            fields[f"{name}_count"] = str(len(value))
        elif isinstance(value, list):
            fields[name] = ", ".join("null" if v is None else _as_text(v) for v in value)
        else:
            fields[name] = _as_text(value)
    return fields


@F.arrow_udf(ArrayType(StructType([StructField("field", StringType()),
                                  StructField("value", StringType())])))
def _fields(payloads: pa.Array) -> pa.Array:
    def written(text: str | None) -> str | None:
        # Half of a surrogate pair has no UTF-8 form.
        return text and text.encode("utf-8", "replace").decode()

    def rows() -> Iterator[list[dict]]:
        for payload in payloads:
            yield [{"field": written(k), "value": written(v)}
                   for k, v in flatten_payload(payload.as_py()).items()]

    return pa.array(rows(), pa.list_(pa.struct([("field", pa.string()), ("value", pa.string())])))


def flatten_records(records: DataFrame) -> DataFrame:
    """One row per record and field of its ``payload_json``.

    Members of nested objects are named by their path, joined by underscores. A list of objects
    becomes its length, named ``..._count``; other lists are joined by commas. Of two paths with one
    name the later in the text counts. Empty objects and payloads that aren't objects give no row.
    """
    return records.select("entity_type", "entity_id", F.inline(_fields("payload_json")))

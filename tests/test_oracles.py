"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pandas as pd
import pytest

from billwright.operators import mail, shifts
from billwright.plans import finance, workforce


def duck(tables_dir, tables, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def normalized(df, key):
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].astype("datetime64[us]")
    return df.sort_values(key).reset_index(drop=True)


def assert_same(spark_df, duck_df, key):
    got = normalized(spark_df.toPandas(), key)
    want = normalized(duck_df, key)
    assert list(got.columns) == list(want.columns)
    pd.testing.assert_frame_equal(got, want, check_dtype=False, check_exact=False, rtol=1e-9,
                                  atol=1e-9)


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_shift_metrics(spark, request, scale):
    d = request.getfixturevalue(scale)
    assert_same(workforce.shift_metrics(spark, d),
                duck(d, ["shift_records"], shifts.SHIFT_METRICS_SQL), ["shift_id"])


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_billing_calendar(spark, request, scale):
    d = request.getfixturevalue(scale)
    got = workforce.build_billing_calendar(spark, d).toPandas()
    want = duck(d, ["shift_records"], shifts.BILLING_CALENDAR_SQL)
    got["start_date"] = pd.to_datetime(got["start_date"])
    got["end_date"] = pd.to_datetime(got["end_date"])
    assert_same_frames = normalized(got, ["period_id"]), normalized(want, ["period_id"])
    pd.testing.assert_frame_equal(*assert_same_frames, check_dtype=False)


@pytest.mark.parametrize("scale", ["small", "medium"])
def test_invoice_attachments(spark, request, scale):
    d = request.getfixturevalue(scale)
    assert_same(finance.explode_invoice_attachments(spark, d),
                duck(d, ["mail_messages"], mail.INVOICE_ATTACHMENTS_SQL),
                ["message_id", "position"])

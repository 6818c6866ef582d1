"""CSV loaders on small files the tests write, with awkward quoting and line ends."""

from __future__ import annotations

import os
import tempfile

import pytest

from commerce_marts.plans.loads import DECLARED_SCHEMAS, raw_bulk_load, raw_table_name
from commerce_marts.sources.csv import (RequiredValueMissing, csv_export, csv_load_declared,
                                        csv_load_inferred, csv_load_multiline)
from commerce_marts.sources.rates_json import rates_json_flatten


def _write(folder: str, name: str, data: bytes) -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_declared_load_with_bom_crlf_and_quoted_newlines(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    # Made-up customer rows for the test.
    text = ("id,name,mail,phone,addr,city,state\r\n"
            "c1,\"Ana \"\"A\"\" Lima\",ana@example.com,1,\"Rua A, 1\r\nBloco 2\",recife,PE\r\n"
            "c2,,b@example.com,2,\"\",natal,RN\r\n")
    path = _write(folder, "pii.csv", b"\xef\xbb\xbf" + text.encode("utf-8"))
    rows = csv_load_declared(spark, path, DECLARED_SCHEMAS["customer_pii"], ["customer_id"]).collect()
    assert [r.customer_id for r in rows] == ["c1", "c2"]
    assert rows[0].real_name == 'Ana "A" Lima'
    assert rows[0].home_address.replace("\r\n", "\n") == "Rua A, 1\nBloco 2"
    assert rows[1].real_name is None and rows[1].home_address in ("", None)


def test_declared_load_refuses_null_required_value(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    path = _write(folder, "pii.csv", b"a,b,c,d,e,f,g\n,x,y,z,w,v,u\nc2,x,y,z,w,v,u\n")
    with pytest.raises(RequiredValueMissing):
        csv_load_declared(spark, path, DECLARED_SCHEMAS["customer_pii"], ["customer_id"])


def test_inferred_load_widens_integers(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    path = _write(folder, "sellers.csv", b"seller_id,zip,price,at\ns1,1037,1.5,2018-01-02 03:04:05\n")
    df = csv_load_inferred(spark, path)
    types = dict(df.dtypes)
    assert types == {"seller_id": "string", "zip": "bigint", "price": "double", "at": "timestamp"}
    row = df.first()
    assert row.zip == 1037 and str(row.at) == "2018-01-02 03:04:05"


def test_multiline_load_keeps_one_row_per_record(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    text = ('"id","msg"\n"r1","a\nb"\n"r2","c\r\nd"\n"r3","say ""hi"""\n').encode("utf-8")
    rows = csv_load_multiline(spark, _write(folder, "rv.csv", text)).collect()
    assert [r.id for r in rows] == ["r1", "r2", "r3"]
    assert rows[2].msg == 'say "hi"'


def test_export_round_trip(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    df = spark.createDataFrame([(1, " padded ", 'q"uote'), (2, None, "a,b")], "k int, s string, t string")
    out = csv_export(df, os.path.join(folder, "out"), single_file=True)
    back = csv_load_inferred(spark, out).orderBy("k").collect()
    assert [(r.k, r.s, r.t) for r in back] == [(1, " padded ", 'q"uote'), (2, None, "a,b")]


def test_bulk_load_replaces_tables(spark, scratch):
    folder = tempfile.mkdtemp(dir=scratch)
    a = _write(folder, "category_translation.csv", b"x,y\nbeleza,beauty\ncasa,home\n")
    b = _write(folder, "sales.v2.csv", b"id,n\n1,2\n")
    first = {r.table_name: r.rows_loaded for r in raw_bulk_load(spark, [a, b], prefix="loadtest").collect()}
    again = {r.table_name: r.rows_loaded for r in raw_bulk_load(spark, [a, b], prefix="loadtest").collect()}
    assert first == again == {"category_translation": 2, "sales_v2": 1}
    assert raw_table_name("/x/y/order_items.csv") == "order_items"
    assert spark.table("loadtest_raw.category_translation").columns == [
        "product_category_name", "product_category_name_english"]
    pii = _write(folder, "customer_pii.csv", b"a,b,c,d,e,f,g\nc1,x,y,z,w,v,u\n")
    loaded = {r.table_name: r.rows_loaded for r in raw_bulk_load(spark, [pii], prefix="loadtest").collect()}
    assert loaded == {"customer_pii": 1}
    from commerce_marts.sources.catalog import table_tags
    assert table_tags(spark, "loadtest_raw_restricted.customer_pii") == ["raw", "pii", "sensitive"]
    assert not spark.catalog.tableExists("loadtest_raw.customer_pii")


def test_rate_answers_flatten_skips_bad_bodies(spark):
    rows = [(1, 200, '{"rates": {"2020-01-02": {"USD": 0.25}, "2020-01-03": {"EUR": 0.2}}}'),
            (2, 404, '{"error": "not found"}'), (3, 200, "{}"), (4, 200, '{"rates": {"2020-01-0'),
            (5, 200, '{"amount": 1.0, "rates": {}}'), (7, 200, '{"rates": {"2020-01-02": {"USD": 1}}} rest'),
            (6, 200, '{"rates": {"2020-01-02": {"USD": "n/a"}, "2020-01-03": "none", "2020-01-06": {"USD": 1}}}'),
            (8, 200, None), (9, 200, '{"rates": [1]}')]
    df = spark.createDataFrame(
        [(i, None, "BRL", "USD", s, b) for i, s, b in rows],
        "request_id bigint, run_date date, source_currency string, target_currency string, "
        "status int, body string")
    got = sorted(((r.request_id, str(r.date), r.exchange_rate) for r in rates_json_flatten(df).collect()),
                 key=lambda r: r[:2])
    assert got == [(1, "2020-01-02", 0.25), (1, "2020-01-03", None),
                   (6, "2020-01-02", None), (6, "2020-01-03", None), (6, "2020-01-06", 1.0)]


def test_command_line_runs_a_job(spark, small, scratch):
    from commerce_marts.__main__ import main
    from commerce_marts.jobs import JOBS
    out = os.path.join(tempfile.mkdtemp(dir=scratch), "funnel")
    assert main(["run", "order_status_funnel", small, out]) == 0
    assert spark.read.parquet(out).count() == JOBS["order_status_funnel"](spark, small).count()

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orderscope.schema import ORDER_COLUMNS, ORDER_TYPES
from orderscope.session import scratch_dir
from orderscope.sources import csv_io, feed
from orderscope.sources.tables import order_feed_lines, order_records
from tests.feed_rules import check_line


def _compare_with_rules(spark, tables_dir):
    lines = order_feed_lines(spark, tables_dir)
    raw = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    parsed = {(r.file_name, r.line_no): r for r in feed.parse_feed_lines(lines).collect()}
    assert set(raw) == set(parsed)
    for key, line in raw.items():
        reason, column, values = check_line(line)
        row = parsed[key]
        assert (row.reason, row.column_name) == (reason, column), (key, line[:200])
        if reason is None:
            assert [row[c] for c in ORDER_COLUMNS] == values, line


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_plain_python_rules(spark, data_root, folder):
    _compare_with_rules(spark, f"{data_root}/{folder}")


def test_parser_edge_lines(spark):
    good = "1,2,Ana,3,Mop,Home,card,4,5.5,2021-03-14T02:30:00.001Z,Canada,Vancouver,a.example,1,Y,N/A"
    # Lines made up for the test: quoting, BOM, CR, bad values and a header.
    lines = [
        good,
        "﻿" + good + "\r",
        good.replace("Mop", '"Notebook, A5 ""dot grid"""'),
        good.replace("Canada", "null").replace("Ana", '"null"'),
        good.replace(",4,", ",seven,"),
        good.replace(",4,", ",,"),
        good.replace("5.5", "null"),
        good.replace("2021-03-14", "2021-02-30"),
        good.replace("T02:30:00.001Z", "T24:00:00.001Z"),
        good.replace(",1,Y", ",99999999999999999999,Y"),
        good + ",extra",
        good.replace("Mop", '"Mop'),
        ",".join(ORDER_COLUMNS),
        "",
        "\r",
        " ",
    ]
    df = spark.createDataFrame(
        [("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string"
    ).withColumn("received_at", F.lit("2022-12-01 00:00:00").cast("timestamp_ntz"))
    got = {r.line_no: r for r in feed.parse_feed_lines(df).collect()}
    for i, line in enumerate(lines):
        reason, column, values = check_line(line)
        r = got[i + 1]
        assert (r.reason, r.column_name) == (reason, column), line
        if reason is None:
            assert [r[c] for c in ORDER_COLUMNS] == values
    assert got[3].product_name == 'Notebook, A5 "dot grid"'
    assert got[4].customer_name == "null" and got[4].country is None
    assert str(got[1].datetime) == "2021-03-14 02:30:00.001000"


def test_landed_files_round_trip(spark, tmp_path):
    import os

    from orderscope.sources.landing import read_landed_files

    good = "1,2,Ana,3,Mop,Home,card,4,5.5,2021-03-14T02:30:00.001Z,Canada,Vancouver,a.example,1,Y,N/A"
    # Two landed files made up for the test: a BOM and CRLF endings in one,
    # a header, a blank line and no final newline in the other.
    (tmp_path / "a.csv").write_bytes(("﻿" + good + "\r\n" + good.replace(",4,", ",5,") + "\r\n").encode("utf-8"))
    (tmp_path / "b.csv").write_bytes((",".join(ORDER_COLUMNS) + "\n\n" + good.replace("1,2,", "7,2,")).encode("utf-8"))
    (tmp_path / "notes.txt").write_text("not an order file\n")
    os.utime(tmp_path / "a.csv", (1669881600, 1669881600))
    lines = read_landed_files(spark, str(tmp_path))
    got = sorted((os.path.basename(r.file_name), r.line_no) for r in lines.collect())
    assert got == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("b.csv", 2), ("b.csv", 3)]
    received = {os.path.basename(r.file_name): r.received_at for r in lines.collect()}
    assert str(received["a.csv"]) == "2022-12-01 08:00:00"
    parsed = {(os.path.basename(r.file_name), r.line_no): r for r in feed.parse_feed_lines(lines).collect()}
    assert parsed[("a.csv", 1)].reason is None and parsed[("a.csv", 2)].qty == 5
    assert parsed[("b.csv", 1)].reason == "header" and parsed[("b.csv", 2)].reason == "empty"
    assert parsed[("b.csv", 3)].order_id == 7


def test_csv_files_have_bounded_length(spark, monkeypatch):
    monkeypatch.setattr(csv_io, "RECORDS_PER_FILE", 100, raising=False)
    orders = spark.range(0, 1000, 1, 1).select(*[F.lit(None).cast(t).alias(c) for c, t in ORDER_TYPES.items()])
    path = scratch_dir(spark, "csv-files")
    csv_io.write_order_csv(orders, path)
    assert spark.read.text(path).groupBy(F.input_file_name()).count().where("count <= 100").count() == 10


def test_order_csv_code_is_short_enough_to_compile(spark, tables_dir, capsys):
    # The JVM interprets methods over 8000 bytes, which takes several times as long.
    orders = order_records(spark, tables_dir)
    for df in (csv_io.order_csv_lines(orders), feed.load_order_feed(order_feed_lines(spark, tables_dir))):
        df.explain("codegen")
        sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) <= 8000


def test_field_texts_with_and_without_quotes(spark):
    # Made-up lines: the same order with and without quotes around its fields.
    plain = "7,1,null,2,Pen,Office,card,3,1.5,2020-02-29T23:59:59.007Z,,Oslo,a.example,7,Y,N/A"
    quoted = ",".join(f if f == "null" else f'"{f}"' for f in plain.split(","))
    lines = spark.createDataFrame(
        [("f", i, line, None) for i, line in enumerate([plain, quoted, plain + ",", plain.replace("null", '"null"'), None])],
        "file_name string, line_no long, line string, received_at timestamp_ntz",
    )
    rows = {r.line_no: r for r in feed.parse_feed_lines(lines).collect()}
    order = (7, 1, None, 2, "Pen", "Office", "card", 3, 1.5, datetime(2020, 2, 29, 23, 59, 59, 7000), "", "Oslo", "a.example", 7, "Y", "N/A")
    assert rows[0][:16] == rows[1][:16] == order and rows[0].reason is rows[1].reason is None
    assert rows[2].reason == "field_count"
    assert rows[3].customer_name == "null" and rows[3].reason is None
    assert (rows[4].reason, rows[4].column_name) == ("bad_value", "order_id")

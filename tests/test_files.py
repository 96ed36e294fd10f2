"""Tests that read and write real files. The corrupt files are synthetic test data."""

from __future__ import annotations

import gzip
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tests import awkward_shop, plain_parsing
from tests.support import (
    ORDER_HEADER,
    assert_rows_equal,
    at,
    make_customer,
    create_customers_df,
    run_duckdb_query,
    month,
    make_order,
    create_orders_df,
    make_payment,
    create_payments_df,
)
from tillroll import filesystem
from tillroll.plans.quality import audits
from tillroll.plans.quality.queries import audit_parquet_output
from tillroll.session import session_options
from tillroll.sources import files, sinks
from tillroll.sources.layouts import CUSTOMERS, EMPLOYEES, ORDERS, PAYMENTS

VALID_ORDER_LINE = "o1;KETTLE;10.0;1;2025-03-10T12:00:00;AA;1"
DIALECTS = [files.CsvDialect(), files.CsvDialect(multiline=True)]


def write_gzip(path, *lines: str) -> str:
    path.write_bytes(gzip.compress("".join(f"{line}\n" for line in lines).encode()))
    return str(path)


@pytest.mark.parametrize("dialect", DIALECTS)
def test_directory_read_combines_files_and_skips_headers_and_blank_lines(
    spark, tmp_path, dialect
):
    write_gzip(
        tmp_path / "a.csv.gz", ORDER_HEADER, VALID_ORDER_LINE, "", "   ", ";;;;;;"
    )
    write_gzip(tmp_path / "b.csv.gz", ORDER_HEADER.lower(), VALID_ORDER_LINE)
    write_gzip(tmp_path / "c.csv.gz", ORDER_HEADER)
    (tmp_path / "d.csv.gz").touch()
    orders = files.read_csv(spark, str(tmp_path), ORDERS, dialect, strict=True)
    assert orders.schema == ORDERS.schema
    assert_rows_equal(orders, [make_order()[:7], make_order()[:7], (None,) * 7])


@pytest.mark.parametrize("dialect", DIALECTS)
def test_permissive_read_keeps_every_record(spark, tmp_path, dialect):
    header, *lines = awkward_shop.ORDER_FILES["2026-05-faulty.csv"]
    orders = files.read_csv(
        spark, write_gzip(tmp_path / "a.gz", header, *lines), ORDERS, dialect
    )
    assert_rows_equal(
        orders, [plain_parsing.csv_record(line, ORDERS)[:-1] for line in lines]
    )


@pytest.mark.parametrize("dialect", DIALECTS)
@pytest.mark.parametrize(
    "line, fault",
    [
        (VALID_ORDER_LINE.replace("10.0", "10,0"), "unit_price"),
        (VALID_ORDER_LINE.replace("03-10", "02-30"), "created_at"),
        (VALID_ORDER_LINE + ";surplus", "field_count"),
        (VALID_ORDER_LINE + ";", "field_count"),
        ("o1", "field_count"),
    ],
)
def test_strict_read_fails_despite_column_pruning_and_filters(
    spark, tmp_path, dialect, line, fault
):
    path = write_gzip(tmp_path / "march.csv.gz", ORDER_HEADER, VALID_ORDER_LINE, line)
    orders = files.read_csv(spark, path, ORDERS, dialect, strict=True)
    for df in (orders, orders.filter("state = 'BB' AND quantity > 5")):
        with pytest.raises(
            Exception, match=f"malformed record in .*/march.csv.gz: {fault}"
        ):
            df.count()


def test_strict_read_rejects_swapped_columns(spark, tmp_path):
    path = write_gzip(
        tmp_path / "a.gz", *awkward_shop.ORDER_FILES["swapped.csv"], VALID_ORDER_LINE
    )
    with pytest.raises(Exception, match="header does not conform"):
        files.read_csv(spark, path, ORDERS, strict=True).count()
    assert files.read_csv(spark, path, ORDERS).count() == 1


def test_strict_json_read_reports_invalid_column(spark, tmp_path):
    path = write_gzip(
        tmp_path / "a.json.gz", '{"status": true}', "", '{"status": "yes"}'
    )
    assert files.read_json(spark, path, PAYMENTS).count() == 2
    with pytest.raises(Exception, match="malformed record in .*/a.json.gz: approved"):
        files.read_json(spark, path, PAYMENTS, strict=True).count()


def test_separator_and_header_are_configurable(spark, tmp_path):
    path = write_gzip(tmp_path / "a.gz", VALID_ORDER_LINE.replace(";", "|"))
    dialect = files.CsvDialect(separator="|", header=False)
    assert_rows_equal(
        files.read_csv(spark, path, ORDERS, dialect, strict=True), [make_order()[:7]]
    )
    assert files.infer_csv(spark, path, ORDERS, dialect).columns == ORDERS.names


def test_missing_path_fails_fast(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        files.read_csv(spark, str(tmp_path / "absent"), ORDERS)


@pytest.mark.parametrize("dialect", DIALECTS)
@pytest.mark.parametrize(
    "damage", ["cut short", "cut in the checksum", "wrong checksum"]
)
def test_corrupt_file_raises(spark, tmp_path, dialect, damage):
    path = tmp_path / "a.csv.gz"
    write_gzip(path, ORDER_HEADER, *(f"{n}{VALID_ORDER_LINE}" for n in range(500)))
    content = path.read_bytes()
    corrupt_variants = {
        "cut short": content[: len(content) // 2],
        "cut in the checksum": content[:-5],
        "wrong checksum": content[:-8] + bytes(4) + content[-4:],
    }
    path.write_bytes(corrupt_variants[damage])
    with session_options(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            files.read_csv(spark, str(path), ORDERS, dialect).collect()


def test_csv_inference_drops_leading_zeros_but_preserves_timestamps(spark, tmp_path):
    employees_path = write_gzip(
        tmp_path / "staff.gz", "id,nome,cargo,salario,cod_bonus", "1,A,B,5.0,0101"
    )
    assert files.infer_csv(spark, employees_path, EMPLOYEES).first().bonus_code == 101
    assert files.read_csv(spark, employees_path, EMPLOYEES).first().bonus_code == "0101"
    dst_gap_time = "2025-03-09T02:30:00"
    path = write_gzip(tmp_path / "a.gz", ORDER_HEADER, f"o1;A;1;1;{dst_gap_time};AA;1")
    assert files.infer_csv(spark, path, ORDERS).first().created_at == at(dst_gap_time)


def test_json_inference_prefers_declared_key_casing(spark, tmp_path, caplog):
    path = write_gzip(
        tmp_path / "a.gz", '{"id": 1, "email": "a@b.c"}', '{"id": 2, "Email": "x"}'
    )
    assert_rows_equal(
        files.infer_json(spark, path, CUSTOMERS), [("a@b.c", 1), (None, 2)]
    )
    assert "'Email' is ignored" in caplog.text


def test_inference_works_without_layout_after_core_config_change(spark, tmp_path):
    SparkSession.builder.config("spark.executor.memory", "2g").getOrCreate()
    json_df = files.infer_json(
        spark, write_gzip(tmp_path / "a.gz", '{"n": 1, "x": 2.5}')
    )
    csv_df = files.infer_csv(spark, write_gzip(tmp_path / "b.gz", "n,x", "1,2.5"))
    assert json_df.dtypes == csv_df.dtypes == [("n", "bigint"), ("x", "double")]


def test_read_csv_with_custom_schema(spark, tmp_path):
    schema = StructType.fromDDL(
        "line int, `a.b` float, at timestamp, fault decimal(10,3)"
    )
    lines = [
        "line,a.b,at,fault",
        "7,1.5,2025-03-09T02:30:00,1.125",
        "2147483648,x,noon,1.1255",
    ]
    df = files.read_csv(spark, write_gzip(tmp_path / "a.gz", *lines), schema)
    assert df.schema == schema
    assert_rows_equal(
        df.selectExpr("line", "`a.b`", "unix_seconds(at)", "fault"),
        [(7, 1.5, 1741487400, Decimal("1.125")), (None,) * 4],
    )


def test_read_json_with_custom_schema(spark, tmp_path):
    schema = "n smallint, x float, box struct<at timestamp>, items array<struct<q decimal(3,0)>>"
    valid_line = '{"n": 7, "x": 2, "box": {"at": "1970-01-01T00:01:00"}, "items": [{"q": 5}, null]}'
    invalid_line = '{"n": 70000, "x": "2", "box": {"at": 60}, "items": [5]}'
    df = files.read_json(
        spark, write_gzip(tmp_path / "a.gz", valid_line, invalid_line), schema
    )
    assert df.schema == StructType.fromDDL(schema)
    assert_rows_equal(
        df.selectExpr("n", "x", "unix_seconds(box.at)", "items.q"),
        [(7, 2.0, 60, [Decimal(5), None]), (None,) * 4],
    )


@pytest.mark.parametrize("stop", ["while writing", "while swapping"])
def test_failed_publish_preserves_previous_report(spark, tmp_path, monkeypatch, stop):
    path = str(tmp_path / "report")
    original_move = filesystem.move
    sinks.publish_report(spark.range(3), path)

    def failing_move(spark, source, target):
        if "draft" in source:
            raise OSError("stopped on purpose")
        original_move(spark, source, target)

    failing_df = spark.range(9).filter(
        "assert_true(id < 8, 'stopped on purpose') IS NULL"
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(filesystem, "move", failing_move)
        sinks.publish_report(
            failing_df if stop == "while writing" else spark.range(9), path
        )
    assert files.read_parquet(spark, path).count() == 3
    assert sinks.publish_report(spark.range(5), path).count() == 5


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = ["" if n % 7 == 0 else f"line {n}" for n in range(1, 2001)]
    (tmp_path / "large.txt").write_text("\n".join(lines))
    write_gzip(tmp_path / "small.gz", "first", "second")
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = files.read_lines(spark, str(tmp_path)).collect()
    expected = [("large.txt", n, line) for n, line in enumerate(lines, start=1)]
    assert_rows_equal(
        [(row.file_name.rpartition("/")[2], row.line_no, row.line) for row in rows],
        [*expected, ("small.gz", 1, "first"), ("small.gz", 2, "second")],
    )


def test_nested_values_round_trip_through_json_export(spark):
    customers = [
        make_customer(
            1, ' "Jo"\n', "1900-01-01", "007", "", ["a", None], {"x": "0.10", "X": None}
        ),
        make_customer(2, interests=[], portfolio={}),
        make_customer(None, None),
    ]
    path = sinks.export_to_scratch(create_customers_df(spark, customers), CUSTOMERS)
    assert_rows_equal(files.read_json(spark, path, CUSTOMERS, strict=True), customers)

    fraud_checks = [None, (None, None), (True, 1e-7), (False, 0.1 + 0.2)]
    time = "2025-03-09T02:30:00.000010"
    payments = [
        make_payment(n * "o", time=time, check=check)
        for n, check in enumerate(fraud_checks)
    ]
    path = sinks.export_to_scratch(create_payments_df(spark, payments), PAYMENTS)
    assert_rows_equal(
        files.read_json(spark, path, PAYMENTS, strict=True),
        [row[:6] for row in payments],
    )


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    path = str(tmp_path / "orders")
    march_orders = [make_order(), make_order()]
    with session_options(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        sinks.overwrite_parquet(
            create_orders_df(spark, [make_order(arrived="2025-04")]),
            path,
            ["file_month"],
        )
        written = sinks.overwrite_parquet(
            create_orders_df(spark, march_orders), path, ["file_month"]
        )
    assert_rows_equal(files.read_parquet(spark, path), march_orders)
    sizes = [file.stat().st_size for file in tmp_path.rglob("part-*.parquet")]
    expected = [(month("2025-03"), 2, len(sizes), sum(sizes))]
    assert_rows_equal(audits.parquet_partition_stats(written, "file_month"), expected)


def test_parquet_audit_counts_match_source_payments(spark, data_dir):
    audit_rows = audit_parquet_output(spark, data_dir).collect()
    monthly_counts = run_duckdb_query(
        data_dir, "SELECT file_month, count(*) FROM shop_payments GROUP BY 1"
    )
    assert_rows_equal([row[:2] for row in audit_rows], monthly_counts)
    assert all(row.file_count > 0 and row.total_bytes > 0 for row in audit_rows)

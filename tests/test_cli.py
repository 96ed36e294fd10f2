"""End-to-end CLI tests, from input files to output files."""

from __future__ import annotations

import gzip
import json

import pytest

from tests import awkward_shop
from tests.support import (
    ORDER_HEADER,
    assert_rows_equal,
    at,
    month,
    make_order,
    create_orders_df,
)
from tillroll.cli import main
from tillroll.plans.sales.refresh import RunningTotals
from tillroll.streaming.orders import DailyStateSales


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands '@' to ``tmp_path`` and optionally reads an output table."""

    def run_and_read(command: str, output_table: str | None = None):
        assert main(command.replace("@", str(tmp_path)).split()) == 0
        return output_table and spark.read.parquet(str(tmp_path / output_table))

    return run_and_read


@pytest.fixture
def delivered(tmp_path):
    declined_payment = {
        "id_pedido": "o1",
        "status": False,
        "avaliacao_fraude": {"fraude": False},
    }
    lines_by_file = {
        "orders/2025-01.csv.gz": [ORDER_HEADER, "o1;A;2.5;2;2025-01-05T00:00:00;AA;1"],
        "customers/all.json.gz": [json.dumps({"id": 1, "nome": "Ana"})],
        "payments/2025-01.json.gz": [json.dumps(declined_payment)],
        "staff/all.csv.gz": [
            "id,nome,cargo,salario,cod_bonus",
            "1,A,B,100,07",
            "2,C,D,100,7",
        ],
        "dirty/2026-05.csv.gz": awkward_shop.ORDER_FILES["2026-05-faulty.csv"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(gzip.compress("\n".join(lines).encode()))
    path_keys = [
        "orders",
        "customers",
        "payments",
        "top_customers",
        "declined_legitimate",
    ]
    settings = {"paths": {name: str(tmp_path / name) for name in path_keys}}
    (tmp_path / "settings.json").write_text(json.dumps(settings))


@pytest.mark.usefixtures("delivered")
def test_report_commands(run):
    for flag in ("", "--infer"):
        report_df = run(
            f"top-customers --settings @/settings.json {flag}", "top_customers"
        )
        assert report_df.collect() == [(1, "Ana", None, 5)]
    report_df = run(
        "declined-legitimate --settings @/settings.json", "declined_legitimate"
    )
    assert report_df.collect() == [("AA", None, 5, at("2025-01-05"))]
    for flag, expected_amounts in [("", [0, 25]), ("--numeric", [25, 25])]:
        report_df = run(
            f"bonus @/staff --code 7 --rate 0.25 --output @/bonus {flag}", "bonus"
        )
        assert (
            sorted(row.bonus_amount for row in report_df.collect()) == expected_amounts
        )


@pytest.mark.usefixtures("delivered")
def test_inspects_and_loads_files_without_predefined_schema(run, capsys):
    run("inspect @/staff --format csv --records 1")
    run("inspect @/payments --format json")
    captured = capsys.readouterr()
    assert "|07 " in captured.out and '{"fraude":false}' in captured.out
    assert "inferred column 5: bigint" in captured.err
    loaded_df = run(
        "load-as csv @/staff @/own --schema struct<n:int> --no-header", "own"
    )
    assert_rows_equal(loaded_df, [(None,), (1,), (2,)])


def test_month_option_is_required_when_file_name_has_no_month(tmp_path, run):
    (tmp_path / "in.csv").write_text(f"{ORDER_HEADER}\no1;A;2,5;2;;AA;C-1")
    assert (
        main(["load", "orders", str(tmp_path / "in.csv"), str(tmp_path / "table")]) == 1
    )
    repaired_row = run("repair @/in.csv @/table @/bad --month 2026-02", "table").first()
    assert (repaired_row.unit_price, repaired_row.file_month) == (2.5, month("2026-02"))


def test_incremental_jobs(spark, tmp_path, run):
    for file_month in ("2025-03", "2025-04"):
        create_orders_df(spark, [make_order(arrived=file_month)]).write.parquet(
            f"{tmp_path}/orders", "append"
        )
        run("refresh-totals @/orders @/totals")
        run("stream daily-sales @/sales --orders @/orders")
    assert RunningTotals(spark, f"{tmp_path}/totals").totals().collect() == [(1, 20)]
    assert (
        DailyStateSales(spark, f"{tmp_path}/sales").result().first().total_amount == 20
    )


def test_named_queries(run, data_dir, capsys):
    run("list")
    assert "top_customers_by_state_month" in capsys.readouterr().out
    assert run(f"query top_customers {data_dir} --output @/top", "top").count() == 10


@pytest.mark.usefixtures("spark")
def test_failure_is_logged_and_returns_exit_code_one(tmp_path):
    log_path = tmp_path / "job.log"
    assert main(["bonus", str(tmp_path / "absent"), "--log-file", str(log_path)]) == 1
    assert (
        "bonus failed" in log_path.read_text()
        and "PATH_NOT_FOUND" in log_path.read_text()
    )
    assert main(["top-customers", "--settings", str(tmp_path / "absent.toml")]) == 1


@pytest.mark.usefixtures("spark", "delivered")
def test_load_refuses_to_overwrite_its_input(tmp_path):
    assert main(["load", "orders", str(tmp_path / "orders"), str(tmp_path)]) == 1
    assert (tmp_path / "orders/2025-01.csv.gz").exists()

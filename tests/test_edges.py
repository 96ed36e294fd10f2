"""Boundary tests for the named queries, checked against hand-calculated values."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support import (
    ORDER_HEADER,
    create_arrow_table,
    assert_rows_equal,
    at,
    make_line_rows,
    make_order,
    make_payment,
)
from tillroll.plans.catalog import all_queries
from tillroll.sources import tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given rows and selects the given columns."""

    def run_query(name: str, columns: str, **rows_by_table):
        for table, schema in tables.SCHEMAS.items():
            pq.write_table(
                create_arrow_table(rows_by_table.get(table, []), schema),
                tmp_path / f"{table}.parquet",
            )
        return all_queries()[name](spark, str(tmp_path)).select(*columns.split())

    return run_query


def test_totals_are_sorted_with_ties_by_id_and_nulls_last(run):
    totals = [(4, None), (3, 5), (None, 5), (2, 5), (1, -1), (9, 7)]
    orders = [
        make_order(customer=customer_id, price=price) for customer_id, price in totals
    ]
    result = run("sort_totals_desc", "customer_id total_amount", shop_orders=orders)
    assert result.collect() == [(9, 7), (2, 5), (3, 5), (None, 5), (1, -1), (4, None)]


def test_velocity_windows_exclude_orders_exactly_one_hour_or_day_earlier(run):
    times = ["01T12:00:00", "01T12:00:01", "02T11:00:00", "02T11:00:01", "02T12:00:00"]
    orders = [
        make_order(f"o{n}", price=10**n, time=f"2025-03-{time}")
        for n, time in enumerate(times)
    ]
    assert_rows_equal(
        run(
            "order_velocity",
            "order_id orders_1h orders_24h amount_24h",
            shop_orders=orders,
        ),
        [("o0", 1, 1, 1), ("o1", 2, 2, 11), ("o2", 1, 3, 111), ("o3", 2, 4, 1111)]
        + [("o4", 2, 4, 11_110)],
    )


def test_abc_class_boundaries_are_inclusive_at_80_and_95_percent(run):
    orders = [
        make_order(customer=n, price=price)
        for n, price in enumerate([50, 30, 15, 5, 0, -9])
    ]
    assert_rows_equal(
        run(
            "customer_abc_classes",
            "customer_id cumulative_share abc_class",
            shop_orders=orders,
        ),
        [(0, 0.5, "A"), (1, 0.8, "A"), (2, 0.95, "B"), (3, 1.0, "C")],
    )


def test_tied_values_get_equal_rfm_scores(run):
    purchases = [(1, 1, 10), (2, 1, 10), (3, 2, 10), (4, 3, 20), (5, 3, 15), (5, 1, 15)]
    orders = [
        make_order(customer=n, time=f"2025-03-0{day}", price=price)
        for n, day, price in purchases
    ]
    columns = "customer_id recency_days recency_score frequency_score monetary_score"
    assert_rows_equal(
        run("customer_rfm_scores", columns, shop_orders=orders),
        [
            (1, 2, 1, 1, 1),
            (2, 2, 1, 1, 1),
            (3, 1, 3, 1, 1),
            (4, 0, 4, 1, 4),
            (5, 0, 4, 5, 5),
        ],
    )


def test_discounts_round_half_up_and_use_latest_order_total(run):
    orders = [
        make_order(price=999),
        make_order(price=100, quantity=2, arrived="2025-04"),
    ]
    method_amounts = [
        (" pix", 189),
        ("PIX", 190),
        ("PIX", 190),
        ("PIX", "188.99"),
        (None, 210),
    ]
    payments = [
        make_payment(method=method, amount=amount) for method, amount in method_amounts
    ]
    assert_rows_equal(
        run(
            "payment_method_discounts", "*", shop_orders=orders, shop_payments=payments
        ),
        [
            ("PIX", 95, 2, 400.0, 379.0, 21.0),
            ("PIX", 94, 1, 200.0, 188.99, 11.01),
            (None, 105, 1, 200.0, 210.0, -10.0),
        ],
    )


def test_baskets_ignore_incomplete_and_duplicate_rows(run):
    purchases = [
        (1, "tea"),
        (1, "TEA"),
        (1, ""),
        (1, None),
        (2, "Tea"),
        (2, ""),
        (2, "tea "),
    ]
    purchases += [(3, "tea"), (4, None), (None, "tea"), (None, "")]
    orders = [
        make_order(customer=customer_id, product=product)
        for customer_id, product in purchases
    ] * 2
    orders += [
        make_order(customer=5, product=product, time=None) for product in ("tea", "")
    ]
    result = run("products_bought_together", "*", shop_orders=orders)
    assert_rows_equal(result, [("", "TEA", 2, 2, 3, 1.0)])


@pytest.mark.parametrize(
    "orders", [[], [make_order(customer=1), make_order(customer=2)]]
)
def test_returns_no_pairs_without_multi_product_baskets(run, orders):
    assert_rows_equal(run("products_bought_together", "*", shop_orders=orders), [])


def test_declines_match_from_one_day_before_to_thirty_days_after_order(run):
    in_window = ["2025-03-09T12:00", "2025-04-09T12:00"]
    out_of_window = ["2025-03-09T11:59:59.999999", "2025-04-09T12:00:00.000001"]
    payments = [
        make_payment(approved=False, time=time, arrived=file_month)
        for time, file_month in zip(
            in_window + out_of_window, ["2025-01", "2025-09"] * 2
        )
    ]
    inputs = {"shop_orders": [make_order()], "shop_payments": payments}
    assert_rows_equal(
        run("stream_declined_legitimate", "processed_at", **inputs),
        zip(map(at, in_window)),
    )


def test_alert_requires_five_attempts_and_more_than_half_declined(run):
    attempts = {"FEW": (4, 4), "HALF": (6, 3), "DOWN": (5, 3)}
    payments = [
        make_payment(method=method, approved=n >= declined, time="2025-03-10T18:00")
        for method, (count, declined) in attempts.items()
        for n in range(count)
    ]
    assert_rows_equal(
        run(
            "stream_decline_rates",
            "window_start payment_method alert",
            shop_payments=payments,
        ),
        [
            (at(f"2025-03-10T{hour:02}:00"), method, method == "DOWN")
            for method in attempts
            for hour in (0, 6, 12, 18)
        ],
    )


def test_csv_header_validation(run):
    headers = {
        "lower": [ORDER_HEADER.lower()],
        "reversed": [";".join(reversed(ORDER_HEADER.split(";")))],
        "padded": [ORDER_HEADER.replace("UF", " UF") + ";"],
        "blank": [" ", ORDER_HEADER],
    }
    columns = "file_name verdict missing_columns extra_columns"
    assert_rows_equal(
        run("check_csv_headers", columns, order_csv_lines=make_line_rows(headers)),
        [("lower", "ok", 0, 0), ("reversed", "reordered", 0, 0)]
        + [("padded", "different", 1, 2), ("blank", "no_header", 7, 0)],
    )


def test_single_incompatible_value_widens_inferred_csv_type(run):
    lines_by_file = {
        "a": ["n,t,e", "007,2025-01-01T00:00:00,"],
        "b": [
            "n,t",
            "1,2025-01-01T00:00:00",
            "9223372036854775808,2025-02-30T00:00:00",
        ],
    }
    columns = "file_name column_name file_type folder_type"
    assert_rows_equal(
        run(
            "infer_csv_types", columns, employee_csv_lines=make_line_rows(lines_by_file)
        ),
        [("a", "n", "bigint", "double"), ("a", "t", "timestamp", "string")]
        + [("a", "e", "string", "string"), ("b", "n", "double", "double")]
        + [("b", "t", "string", "string")],
    )


def test_mixed_json_types_widen_to_double_or_string(run):
    lines = [
        '{"n": 1, "m": 1, "o": {"k": null}}',
        '{"n": 1.5, "m": true, "N": []}',
        '{"n": "cut',
    ]
    columns = "parent_key json_key inferred_type value_count"
    assert_rows_equal(
        run(
            "infer_json_schema",
            columns,
            payment_json_lines=make_line_rows({"a": lines}),
        ),
        [(None, "n", "double", 2), (None, "m", "string", 2), (None, "o", "struct", 1)]
        + [("o", "k", "string", 0), (None, "N", "array", 1)],
    )


def test_detects_schema_drift_in_order_files(run):
    lines = [
        ORDER_HEADER,
        'o;p;"1,5";2;01/02/2026 10:00;AA;',
        "o;p;x",
        "o;p;1.5; 2;;AA;7;surplus",
    ]
    columns = "column_name value_count unfit_count first_unfit_line first_unfit_value"
    assert_rows_equal(
        run(
            "audit_schema_drift", columns, order_csv_lines=make_line_rows({"a": lines})
        ),
        [("unit_price", 3, 2, 2, "1,5"), ("quantity", 2, 1, 4, " 2")]
        + [
            ("created_at", 1, 1, 2, "01/02/2026 10:00"),
            ("customer_id", 1, 0, None, None),
        ],
    )


def test_detects_schema_drift_in_payment_files(run):
    lines = ['{"status": "yes", "avaliacao_fraude": {"score": "x"}}']
    lines.append('{"status": true, "Status": 1}')
    columns = "json_key declared value_count null_count unfit_count"
    drift = run(
        "audit_payment_schema_drift",
        columns,
        payment_json_lines=make_line_rows({"a": lines}),
    )
    assert drift.count() == 7
    assert_rows_equal(
        drift.filter("value_count > 0"),
        [("status", True, 2, 0, 1), ("avaliacao_fraude", True, 1, 1, 1)]
        + [("Status", False, 1, 1, None)],
    )


def test_trailing_text_after_json_object_cannot_spoof_end_sentinel(run):
    lines = ['{"id":11},"end of the parsed line"]', '{"id":12},0]', '{"id":13}']
    customers = run(
        "load_customers",
        "customer_id",
        customer_json_lines=make_line_rows({"a": lines}),
    )
    assert_rows_equal(customers, [(None,), (None,), (13,)])


def test_repair_maps_columns_by_name_and_only_fixes_known_formats(run):
    swapped_header = ORDER_HEADER.replace(
        "VALOR_UNITARIO;QUANTIDADE", "quantidade;VALOR_UNITARIO"
    )
    valid_line = "o;p;1.5;2;2026-04-03T10:20:00;AA;7"
    lines_by_file = {
        "drifted": [
            ORDER_HEADER,
            valid_line,
            "o;p;1,5;2;03/04/2026 10:20;AA;C-7",
            "o;p;1;2;;AA;C-",
        ]
        + [
            "o;p;1;2;;AA;C-C-7",
            "o;p;1;2;31/04/2026 10:20;AA;7",
            "o;p;1.000,5;2;;AA;7",
            "o;p",
        ],
        "moved": [
            f"NOTE;{swapped_header}",
            'x;o;"p";2;1.5;2026-04-03T10:20:00;AA;7',
            valid_line,
        ],
        "twice": [f"{ORDER_HEADER};uf", f"{valid_line};AA"],
        "headless": [None, valid_line],
    }
    values = ("o", "p", 1.5, 2, at("2026-04-03T10:20"), "AA", 7)
    nulls = (None,) * 7
    assert_rows_equal(
        run(
            "repair_quarantined_orders",
            "*",
            order_csv_lines=make_line_rows(lines_by_file),
        ),
        [("drifted", 3, "repaired", *values), ("moved", 2, "repaired", *values)]
        + [("drifted", line_no, "unfit", *nulls) for line_no in (4, 5, 6, 7)]
        + [("drifted", 8, "field_count", *nulls), ("moved", 3, "field_count", *nulls)]
        + [(name, 2, "wrong_header", *nulls) for name in ("twice", "headless")],
    )


def test_control_totals_with_custom_schema(run):
    payments = [
        '{"valor_pagamento": 9999.125, "parcelas": 3, "data_processamento": "2025-03-09T02:30:00"}',
        '{"valor_pagamento": 10000, "parcelas": 2147483648}',
        "plain text",
    ]
    columns = "column_name column_type row_count null_count value_sum latest_at"
    totals = run(
        "load_with_caller_schema",
        columns,
        payment_json_lines=make_line_rows({"a": payments}),
    )
    assert_rows_equal(
        totals.filter("row_count > 0"),
        [
            ("valor_pagamento", "decimal(7,3)", 3, 2, 9999.125, None),
            ("data_processamento", "timestamp", 3, 2, None, at("2025-03-09T02:30")),
            ("parcelas", "int", 3, 2, 3.0, None),
        ],
    )


def test_preview_shows_five_records_but_infers_types_from_all(run):
    json_lines = ['{"é": "\\u00e9", "b": [1], "B": null}', "{}", "[1"]
    inputs = {
        "employee_csv_lines": make_line_rows(
            {"c": ["n", "", '1," a,b"', "2", "3", "4", '""', "6.5"]}
        ),
        "payment_json_lines": make_line_rows({"j": json_lines}),
    }
    columns = "line_no field_no field_name inferred_type text_value json_value"
    assert_rows_equal(
        run("preview_delivered_files", columns, **inputs),
        [
            (n, 1, "n", "double", text, None)
            for n, text in enumerate([*"1234", None], start=3)
        ]
        + [(3, 2, None, "string", " a,b", None), (1, 1, "B", "string", None, None)]
        + [(1, 2, "b", "array", None, "[1]"), (1, 3, "é", "string", "é", None)]
        + [(2, 0, None, None, "{}", None), (3, 0, None, None, "[1", None)],
    )

"""Tests for streaming jobs, covering micro-batch boundaries, late data and interruptions."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tests.support import (
    assert_rows_equal,
    at,
    make_customer,
    create_customers_df,
    make_order,
    create_orders_df,
    make_payment,
    create_payments_df,
    count_scanned_rows,
)
from tillroll.operators.frames import union_all
from tillroll.sources import tables
from tillroll.streaming import queries
from tillroll.streaming.matching import DeclinedOrders, UnpaidOrders
from tillroll.streaming.orders import (
    DailyStateSales,
    OrderLoader,
    OrderSessions,
    TopCustomers,
)
from tillroll.streaming.payments import DeclineRates, PaymentStatus, UniquePayments
from tillroll.streaming.replay import by_month

JOBS = {
    queries.stream_load_orders: (OrderLoader, [tables.order_lines]),
    queries.stream_top_customers: (TopCustomers, [tables.orders]),
    queries.stream_daily_state_sales: (DailyStateSales, [tables.orders]),
    queries.stream_order_sessions: (OrderSessions, [tables.orders]),
    queries.stream_dedupe_payments: (UniquePayments, [tables.payments]),
    queries.stream_payment_status: (PaymentStatus, [tables.payments]),
    queries.stream_decline_rates: (DeclineRates, [tables.payments]),
    queries.stream_declined_legitimate: (
        DeclinedOrders,
        [tables.orders, tables.payments],
    ),
    queries.stream_unpaid_orders: (UnpaidOrders, [tables.orders, tables.payments]),
}


def run_monthly_batches(job, *input_dfs) -> list[list]:
    """Replay the inputs month by month and return the job's result after each batch."""
    replays = [by_month(df) for df in input_dfs]
    results = []
    for batch in sorted({name for replay in replays for name in replay.pending()}):
        for replay in replays:
            replay.release([batch])
        job.catch_up(*(replay.stream for replay in replays))
        results.append(job.result().collect())
    return results


@pytest.mark.parametrize(
    "job_class", [PaymentStatus, OrderSessions, DeclinedOrders, TopCustomers]
)
def test_single_row_batch_avoids_full_state_scan(spark, tmp_path, job_class):
    stored_count = 100_000
    key_col = F.col("id") % stored_count
    overrides = {
        "order_id": key_col.cast("string"),
        "customer_id": key_col,
        "file_month": F.add_months(
            "file_month", (F.col("id") / stored_count).cast("int")
        ),
    }
    orders, payments = (
        by_month(
            spark.range(stored_count + 1)
            .join(template_df)
            .withColumns(overrides)
            .select(*template_df.columns)
        )
        for template_df in (
            create_orders_df(spark, [make_order()]),
            create_payments_df(spark, [make_payment(approved=False)]),
        )
    )
    replays, expected_count = {
        PaymentStatus: ([payments], stored_count),
        OrderSessions: ([orders], stored_count),
        # One order ID appears twice on each side of the join, producing 2 x 2 rows.
        DeclinedOrders: ([orders, payments], stored_count + 3),
        TopCustomers: ([orders], 1),
    }[job_class]
    lookup_dfs = (
        [create_customers_df(spark, [make_customer(0)])]
        if job_class is TopCustomers
        else []
    )
    job = job_class(spark, str(tmp_path), *lookup_dfs)

    def run_next_month() -> int:
        for replay in replays:
            replay.release(replay.pending()[:1])
        return count_scanned_rows(
            spark, lambda: job.catch_up(*(replay.stream for replay in replays))
        )

    assert run_next_month() >= stored_count
    assert 0 < run_next_month() < stored_count / 8
    assert job.result().count() == expected_count


def numbered(template_df, start: int, end: int, step: int = 1):
    """Replicate the template rows for each order ID in ``range(start, end, step)``."""
    ids_df = template_df.sparkSession.range(start, end, step)
    return (
        ids_df.join(template_df)
        .withColumn("order_id", F.col("id").cast("string"))
        .drop("id")
    )


def count_scanned_rows_by_month(job, *input_dfs) -> list[int]:
    """Return the number of rows the job scans for each monthly batch."""
    replays = [by_month(df) for df in input_dfs]
    scanned_counts = []
    streams = [replay.stream for replay in replays]
    for batch in sorted({name for replay in replays for name in replay.pending()}):
        for replay in replays:
            replay.release([batch])
        scanned_counts.append(
            count_scanned_rows(job.spark, lambda: job.catch_up(*streams))
        )
    return scanned_counts


def test_large_order_batch_append_and_lookup_use_few_scans(spark, tmp_path):
    batch_size = 20_000
    order_dfs, payment_dfs = [], []
    for start, arrival_month in [(0, "2025-03"), (batch_size, "2025-04")]:
        declined_df = create_payments_df(
            spark, [make_payment(approved=False, arrived=arrival_month)]
        )
        order_dfs.append(
            numbered(
                create_orders_df(spark, [make_order(arrived=arrival_month)]),
                start,
                start + batch_size,
            )
        )
        payment_dfs.append(numbered(declined_df, start, start + batch_size, step=100))
    job = DeclinedOrders(spark, str(tmp_path))
    march_scanned, april_scanned = count_scanned_rows_by_month(
        job, union_all(order_dfs), union_all(payment_dfs)
    )
    # Orders are scanned to append, count and join. April also scans both months for one lookup.
    assert march_scanned < 3.2 * batch_size and april_scanned < 5.2 * batch_size
    assert job.result().count() == 2 * batch_size / 100


def test_declines_join_duplicate_and_edge_case_orders_across_compaction(
    spark, tmp_path
):
    def make_decline(order_id, arrival_month, **overrides):
        return make_payment(
            order_id, approved=False, arrived=arrival_month, **overrides
        )

    orders = [make_order("monthly", arrived=f"2025-0{n}") for n in range(1, 10)]
    orders += [make_order("late", price=None, state=None, arrived="2025-09")] * 2
    orders += [
        make_order(None),
        make_order("timeless", time=None),
        make_order(""),
        make_order("paid"),
    ]
    payments = [make_decline("monthly", "2025-02"), make_decline("monthly", "2025-09")]
    payments += [make_decline("late", "2025-01", method=None)] * 2
    payments += [
        make_decline(order_id, "2025-03")
        for order_id in (None, "timeless", "", "unknown")
    ]
    payments += [make_decline("paid", "2025-03", time=None), make_payment("paid")]
    job = DeclinedOrders(spark, str(tmp_path))
    results = run_monthly_batches(
        job, create_orders_df(spark, orders), create_payments_df(spark, payments)
    )
    assert [len(result) for result in results] == [0, 2, 4, 5, 6, 7, 8, 9, 23]
    assert_rows_equal(
        [row[:4] for row in results[-1]],
        [("monthly", "AA", "CARD", 10)] * 18
        + [("late", None, None, None)] * 4
        + [("", "AA", "CARD", 10)],
    )
    assert (job.orders.read().count(), job.declines.read().count()) == (13, 7)


def test_late_order_merges_two_sessions(spark, tmp_path):
    arrivals = zip(
        ["10:00", "11:00", "10:30", "09:45"], ["2025-03"] * 2 + ["2025-04", "2025-05"]
    )
    rows = [
        make_order(time=f"2025-03-10T{time}", arrived=arrival_month)
        for time, arrival_month in arrivals
    ]
    results = run_monthly_batches(
        OrderSessions(spark, str(tmp_path)), create_orders_df(spark, rows)
    )

    def make_session(start, end, order_count):
        return (
            1,
            at(f"2025-03-10T{start}"),
            at(f"2025-03-10T{end}"),
            order_count,
            10 * order_count,
        )

    assert_rows_equal(
        results[0],
        [make_session("10:00", "10:00", 1), make_session("11:00", "11:00", 1)],
    )
    assert results[1:] == [
        [make_session("10:00", "11:00", 3)],
        [make_session("09:45", "11:00", 4)],
    ]


def test_order_becomes_overdue_and_is_cleared_by_late_arriving_payment(spark, tmp_path):
    orders_df = create_orders_df(
        spark, [make_order(time="2025-03-10T12:00", arrived="2025-02")]
    )
    payments = [
        make_payment(None, time="2025-03-13T12:00", arrived="2025-03"),
        make_payment(None, time="2025-03-13T12:00:00.000001", arrived="2025-04"),
        make_payment(time="2025-03-13T12:00", arrived="2025-05"),
    ]
    job = UnpaidOrders(spark, str(tmp_path))
    results = run_monthly_batches(job, orders_df, create_payments_df(spark, payments))
    assert [len(result) for result in results] == [0, 0, 1, 0]


def test_orders_paid_on_time_are_scanned_once(spark, tmp_path):
    batch_size = 2_000
    order_dfs, payment_dfs = [], []
    for start, arrival_month in [(0, "2025-03"), (batch_size, "2025-04")]:
        order_df = create_orders_df(
            spark, [make_order(time=f"{arrival_month}-10T12:00", arrived=arrival_month)]
        )
        payment_df = create_payments_df(
            spark,
            [make_payment(time=f"{arrival_month}-10T13:00", arrived=arrival_month)],
        )
        order_dfs.append(numbered(order_df, start, start + batch_size))
        payment_dfs.append(numbered(payment_df, start + 10, start + batch_size))
    job = UnpaidOrders(spark, str(tmp_path))
    scanned_counts = count_scanned_rows_by_month(
        job, union_all(order_dfs), union_all(payment_dfs)
    )
    assert max(scanned_counts) < 2.1 * batch_size
    assert_rows_equal(
        job.result().select("order_id"), [(str(order_id),) for order_id in range(10)]
    )


def test_pending_order_upserts_handle_duplicates_nulls_and_late_data(spark, tmp_path):
    orders = [
        make_order(order_id)
        for order_id in ("untouched", "resent", "earlier", "paid", "late", "", None)
    ]
    orders += [
        make_order("resent"),
        make_order("resent", arrived="2025-04"),
        make_order("timeless", time=None),
    ]
    orders += [make_order("earlier", time="2025-03-09T02:30", arrived="2025-04")]
    payments = [
        make_payment("paid", arrived="2025-04"),
        make_payment("untouched", time=None),
    ] * 2
    payments += [make_payment("resent", approved=None, arrived="2025-04")]
    payments += [make_payment("late", time="2025-03-20T12:00", arrived="2025-05")]
    # A batch with only earlier event times, or none, must not move the watermark backward.
    payments += [make_payment(None, time="2025-01-01T00:00", arrived="2025-06")]
    orders += [
        make_order("delayed", arrived="2025-07"),
        make_order(None, arrived="2025-08"),
    ]
    job = UnpaidOrders(spark, str(tmp_path))
    results = run_monthly_batches(
        job, create_orders_df(spark, orders), create_payments_df(spark, payments)
    )
    assert [len(result) for result in results] == [0, 0, 5, 5, 6, 6]
    default_times = at("2025-03-10T12:00"), at("2025-03-13T12:00")
    assert_rows_equal(
        results[-1],
        [
            (order_id, *default_times)
            for order_id in ("untouched", "resent", "late", "", "delayed")
        ]
        + [("earlier", at("2025-03-09T02:30"), at("2025-03-12T02:30"))],
    )


def test_customer_drops_out_of_and_reenters_top_n(spark, tmp_path):
    customer_spend = [
        (1, 50, "2025-01"),
        (2, 40, "2025-01"),
        (1, -20, "2025-02"),
        (1, 15, "2025-03"),
    ]
    rows = [
        make_order(customer=customer_id, price=price, arrived=month)
        for customer_id, price, month in customer_spend
    ]
    job = TopCustomers(
        spark,
        str(tmp_path),
        create_customers_df(spark, [make_customer(1), make_customer(2)]),
        1,
    )
    results = run_monthly_batches(job, create_orders_df(spark, rows))
    top_customers = [(row.customer_id, row.total_amount) for (row,) in results]
    assert top_customers == [(1, 50), (2, 40), (1, 45)]


def test_orders_beyond_allowed_lateness_are_quarantined(spark, tmp_path):
    rows = [make_order(f"o{n}", arrived=f"2025-0{n}") for n in (3, 4, 5)]
    job = DailyStateSales(spark, str(tmp_path))
    *_, (daily_sales,) = run_monthly_batches(job, create_orders_df(spark, rows))
    assert (
        daily_sales.order_rows,
        daily_sales.total_amount,
        daily_sales.too_late_rows,
    ) == (2, 20, 1)
    assert_rows_equal(job.too_late.read(), rows[2:])


def test_state_is_stored_on_disk_without_changing_session_conf(spark, tmp_path):
    run_monthly_batches(
        UniquePayments(spark, str(tmp_path)),
        create_payments_df(spark, [make_payment()]),
    )
    assert any(Path(tmp_path, "checkpoint/state").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_rejects_existing_output_without_checkpoint(spark, tmp_path):
    job = UniquePayments(spark, str(tmp_path))
    payments_df = create_payments_df(spark, [make_payment()])
    job.output.commit(payments_df, 0)
    with pytest.raises(RuntimeError, match="no checkpoint"):
        run_monthly_batches(job, payments_df)


def test_running_query_processes_batches_as_they_arrive(spark, tmp_path):
    rows = [
        make_payment(),
        make_payment(arrived="2025-04"),
        make_payment("o2", arrived="2025-05"),
    ]
    job = UniquePayments(spark, str(tmp_path))
    replay = by_month(create_payments_df(spark, rows))
    query = job.start(replay.stream, every="50 milliseconds")
    row_counts = []
    try:
        for batch in replay.pending():
            replay.release([batch])
            query.processAllAvailable()
            # The first call may return on a source poll that began before the batch was released.
            query.processAllAvailable()
            row_counts.append(job.result().count())
    finally:
        query.stop()
    assert row_counts == [1, 1, 2]

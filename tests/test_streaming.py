"""Tests for the streaming jobs, restarting each between deliveries and replaying one batch."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests import shops
from tillhouse.datasets import CREDIT, PAYMENTS, PURCHASES, SALES
from tillhouse.plans.tables import dim_product
from tillhouse.streaming import ledger_stream, quality
from tillhouse.streaming.ledger_stream import STATE_SETTINGS, emit_watermark
from tillhouse.streaming.payments import LiveReconciliation, UnpaidSales
from tillhouse.streaming.quality import QualityMonitor
from tillhouse.streaming.sales import DailyRevenue
from tillhouse.streaming.stock import StockAlerts


def night(day):
    return date(2026, 3, day)


def make_sale(
    row_seq, arrival_day, sale_id, sold=1, amount="10", quantity="1", method="CASH"
):
    sale_date = str(night(sold))
    return (
        row_seq,
        night(arrival_day),
        sale_id,
        sale_date,
        "A",
        None,
        quantity,
        "",
        amount,
        method,
    )


def make_payment(row_seq, sale_id, paid=1, amount="10", transaction=None):
    return (
        row_seq,
        night(1),
        transaction or f"T{row_seq}",
        sale_id,
        str(night(paid)),
        amount,
        "",
    )


def make_purchase(row_seq, arrival_day, quantity, product="A", cost="1"):
    return (
        row_seq,
        night(arrival_day),
        f"R{row_seq}",
        "2026-03-01",
        "V1",
        product,
        quantity,
        cost,
        "",
    )


def run_stream_batches(spark, base_dir, job_class, deliveries, *lookups):
    """Run a new job for each delivery. The second fails after its writes, forcing a batch replay."""

    class FailingJob(job_class):
        def absorb(self, arrivals):
            super().absorb(arrivals)
            raise OSError("power cut")

    job_args = (spark, str(base_dir / "inbox"), str(base_dir / "target"), *lookups)
    for index, delivery in enumerate(deliveries):
        for ledger, rows in delivery.items():
            path = (
                base_dir / "inbox" / ledger.name / f"delivery-{index}" / "rows.parquet"
            )
            shops.write_raw(path, ledger, rows[::-1])
        if index == 1:
            with pytest.raises(StreamingQueryException, match="power cut"):
                FailingJob(*job_args).drain()
        job = job_class(*job_args)
        job.drain()
    return job


def get_messy_ledger_rows(ledger):
    return sorted(shops.generate_messy_rows(seed=7)[ledger.name])


def test_daily_revenue_counts_late_sales_after_future_dated_sale(spark, tmp_path):
    job = run_stream_batches(
        spark,
        tmp_path,
        DailyRevenue,
        [
            {
                SALES: [
                    make_sale(1, 1, "a"),
                    make_sale(2, 1, "a", amount="99"),
                    make_sale(3, 1, "future", sold=31),
                ]
            },
            {
                SALES: [
                    make_sale(4, 4, "just in time", amount=None),
                    make_sale(5, 5, "late", amount="7"),
                ]
            },
            {SALES: [make_sale(6, 30, "a")]},
        ],
    )
    assert sorted(job.result().collect()) == [
        (night(1), 3, 17, 1, 7),
        (night(31), 1, 10, 0, 0),
    ]


def test_flags_are_raised_updated_and_withdrawn(spark, tmp_path):
    job = run_stream_batches(
        spark,
        tmp_path,
        UnpaidSales,
        [
            {
                SALES: [
                    make_sale(1, 1, "paid later"),
                    make_sale(2, 1, "too late"),
                    make_sale(3, 1, "settled"),
                ],
                PAYMENTS: [
                    make_payment(1, "early"),
                    make_payment(2, "short", amount="4"),
                    make_payment(3, "settled"),
                ],
            },
            {
                SALES: [
                    make_sale(4, 2, "early"),
                    make_sale(5, 2, "short"),
                    make_sale(6, 2, "owed", method="CREDIT"),
                ],
                PAYMENTS: [
                    make_payment(4, "paid later", paid=4, amount="9"),
                    make_payment(5, "too late", paid=5),
                ],
            },
            {
                SALES: [
                    make_sale(7, 3, "no amount", amount=None),
                    make_sale(8, 3, "some paid", amount=None),
                ],
                PAYMENTS: [
                    make_payment(6, "short", amount="4"),
                    make_payment(7, "short", amount="4", transaction="T2"),
                    make_payment(8, "some paid", amount=None),
                    make_payment(9, "settled"),
                ],
            },
        ],
    )
    assert sorted(job.result().drop("sale_date").collect()) == [
        ("no amount", None, 0, 0),
        ("short", 10, 2, 8),
        ("too late", 10, 0, 0),
    ]
    assert job.waiting.read(before=1).count() == 2 and job.waiting.read().isEmpty()
    assert "too late" not in {
        row.sale_id for row in job.flags.log.read_batches([2]).collect()
    }


def test_product_alerts_again_only_after_stock_recovers(spark, books_of, tmp_path):
    products_df = books_of(products="A,Alpha,Food,1,2,5").dim_product
    deliveries = [
        {
            PURCHASES: [
                make_purchase(1, 1, "10"),
                make_purchase(2, 1, "9", product="unknown"),
            ],
            SALES: [
                make_sale(9, 2, "a", quantity="2"),
                make_sale(1, 3, "a", quantity="50"),
            ],
        },
        {
            SALES: [
                make_sale(2, 4, "b", quantity="3"),
                make_sale(3, 5, "c", quantity="7"),
            ]
        },
        {
            PURCHASES: [make_purchase(3, 6, "20")],
            SALES: [make_sale(4, 7, "d", quantity="14")],
        },
    ]
    job = run_stream_batches(spark, tmp_path, StockAlerts, deliveries, products_df)
    assert job.result().count() == 1 and job.pending.read().collect() == [
        ("A", night(7), -14)
    ]
    emit_watermark(spark, job.inbox, PURCHASES, night(7))
    job.drain()
    assert sorted(job.result().collect()) == [
        ("A", night(4), 5, 5),
        ("A", night(7), 4, 5),
    ]
    assert job.stock.read().collect() == [("A", 4)] and job.pending.read().isEmpty()


@pytest.mark.parametrize(
    "order", [[[SALES], [PURCHASES]], [[PURCHASES], [SALES]], [[SALES, PURCHASES]]]
)
def test_stock_alerts_are_independent_of_ledger_arrival_order(
    spark, books_of, tmp_path, order
):
    rows_by_ledger = {
        PURCHASES: [
            make_purchase(1, 1, "10"),
            make_purchase(2, 2, "20"),
            make_purchase(3, 3, "1"),
        ],
        SALES: [
            make_sale(1, 2, "a", quantity="8"),
            make_sale(2, 3, "b", quantity="19"),
        ],
    }
    deliveries = [{PURCHASES: [rows_by_ledger[PURCHASES].pop(0)]}]
    deliveries += [
        {ledger: rows_by_ledger[ledger] for ledger in ledgers} for ledgers in order
    ]
    products_df = books_of(products="A,Alpha,Food,1,2,5").dim_product
    job = run_stream_batches(spark, tmp_path, StockAlerts, deliveries, products_df)
    assert job.result().collect() == [("A", night(3), 4, 5)]


def test_quality_counts_accumulate_when_a_date_spans_batches(spark, tmp_path):
    job = run_stream_batches(
        spark,
        tmp_path,
        QualityMonitor,
        [
            {
                SALES: [make_sale(1, 1, "a")],
                PURCHASES: [make_purchase(1, 1, "1", cost="?")],
            },
            {SALES: [make_sale(2, 1, "a"), make_sale(3, 1, "b")]},
            {SALES: [make_sale(4, 2, "b"), make_sale(5, 2, None)], CREDIT: []},
        ],
    )
    assert sorted(job.result().collect()) == [
        ("purchases", night(1), 1, 1, 0, 0, 1, "WARN"),
        ("sales", night(1), 3, 2, 1, 0, 0, "PASS"),
        ("sales", night(2), 2, 0, 1, 1, 0, "WARN"),
    ]


def test_running_job_processes_new_deliveries_and_checkpoints_state(spark, tmp_path):
    job = DailyRevenue(spark, str(tmp_path / "inbox"), str(tmp_path / "target"))
    query = job.start("1 second")
    try:
        for index in (1, 2):
            hidden_dir = tmp_path / "inbox" / "sales" / f"_{index}"
            shops.write_raw(
                hidden_dir / "rows.parquet", SALES, [make_sale(index, 1, f"S{index}")]
            )
            hidden_dir.rename(hidden_dir.with_name(f"delivery-{index}"))
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.result().first().sale_count == index
    finally:
        query.stop()
    assert list(tmp_path.glob("target/_progress/state/**/*.changelog"))
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)


def test_only_duplicate_and_missing_ids_are_staged_as_extra_rows(spark, tmp_path):
    sales = [make_sale(n, 1, f"S{n % 20}") for n in range(1, 22)]
    payments = [make_payment(n, f"S{n}") for n in range(1, 21)]
    job = run_stream_batches(
        spark, tmp_path, UnpaidSales, [{SALES: sales, PAYMENTS: payments}]
    )
    staged_df = spark.read.parquet(f"{job._staging}/arrivals").filter("row_seq IS NULL")
    assert sorted(row.record_id for row in staged_df.collect()) == ["S1", "S20"]
    assert [row.sale_id for row in job.result().collect()] == ["S0"]
    assert [row.sale_id for row in job.waiting.read().collect()] == ["S20"]


@pytest.mark.parametrize("backlog", [0, 5000])
def test_early_payments_accumulate_regardless_of_backlog(spark, tmp_path, backlog):
    unmatched_payments = [make_payment(-n, f"stray {n}") for n in range(backlog)]
    unpaid_sales = [make_sale(-n, 1, f"unpaid {n}") for n in range(backlog)]
    job = run_stream_batches(
        spark,
        tmp_path,
        UnpaidSales,
        [
            {
                SALES: [*unpaid_sales, make_sale(1, 1, "b")],
                PAYMENTS: [*unmatched_payments, make_payment(1, "a", amount="2")],
            },
            {
                SALES: [make_sale(2, 1, "a", quantity="0")],
                PAYMENTS: [make_payment(2, "a", amount="3")],
            },
            {
                SALES: [make_sale(3, 1, "a")],
                PAYMENTS: [make_payment(3, "a", amount="1"), make_payment(4, "b")],
            },
        ],
    )
    assert job.result().filter("length(sale_id) = 1").collect() == [
        ("a", night(1), 10, 3, 6)
    ]
    assert job.result().count() == backlog + 1 and job.waiting.read().count() == backlog


def test_batch_without_duplicates_stages_each_row_once(spark, tmp_path):
    delivery = {
        SALES: [make_sale(1, 1, "a"), make_sale(2, 1, "b")],
        PAYMENTS: [make_payment(1, "a")],
    }
    job = run_stream_batches(spark, tmp_path, LiveReconciliation, [delivery])
    assert spark.read.parquet(f"{job._staging}/arrivals").count() == 3
    assert job.result().collect() == [(night(1), 20, 10, 10, "MISMATCH")]


def test_id_shared_across_ledgers_is_not_a_duplicate(spark, tmp_path):
    sales = [make_sale(1, 1, "R1"), make_sale(2, 1, "tiny", quantity="1e-9")]
    job = run_stream_batches(
        spark,
        tmp_path,
        QualityMonitor,
        [{SALES: sales, PURCHASES: [make_purchase(1, 1, "1")]}],
    )
    assert spark.read.parquet(f"{job._staging}/arrivals").count() == 3
    assert sorted(job.result().collect()) == [
        ("purchases", night(1), 1, 1, 0, 0, 0, "PASS"),
        ("sales", night(1), 2, 1, 0, 1, 0, "WARN"),
    ]


def test_deduplication_keeps_earliest_arrival_without_sorting(
    spark, books_of, tmp_path, capsys
):
    sales = [
        make_sale(2**63 - 1, 1, "a", quantity="2"),
        make_sale(-(2**63), 2, "a", quantity="50"),
    ]
    products_df = books_of(products="A,Alpha,Food,1,2,5").dim_product
    delivery = {SALES: sales, PURCHASES: [make_purchase(1, 2, "10")]}
    job = run_stream_batches(spark, tmp_path, StockAlerts, [delivery], products_df)
    assert job.stock.read().collect() == [("A", 8)]
    job._arrivals().explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Sort" not in plan


def test_drained_job_deduplicates_without_state_store(spark, tmp_path):
    job = run_stream_batches(
        spark,
        tmp_path,
        LiveReconciliation,
        [
            {
                SALES: [make_sale(1, 1, "a"), make_sale(2, 1, "b", quantity="0")],
                PAYMENTS: [make_payment(1, "a")],
            },
            {
                SALES: [
                    make_sale(3, 1, "a", amount="99"),
                    make_sale(4, 1, "b", amount="5"),
                    make_sale(5, 1, "b"),
                ]
            },
            {
                SALES: [make_sale(6, 2, "b")],
                PAYMENTS: [make_payment(2, "b", transaction="T1")],
            },
        ],
    )
    assert job.result().collect() == [(night(1), 15, 10, 5, "MISMATCH")]
    assert not (tmp_path / "target" / "_progress" / "state").exists()


@pytest.mark.parametrize("intervals", [("1 second", None), (None, "1 second")])
def test_seen_ids_persist_across_restart_with_different_trigger(
    spark, tmp_path, intervals
):
    for index, interval in enumerate(intervals):
        rows = [make_sale(2 * index, 1, "a"), make_sale(2 * index + 1, 1, f"S{index}")]
        shops.write_raw(
            tmp_path / "inbox" / "sales" / str(index) / "rows.parquet", SALES, rows
        )
        job = DailyRevenue(spark, str(tmp_path / "inbox"), str(tmp_path / "target"))
        query = job.start(interval)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    assert job.result().first().sale_count == 3


def test_small_batch_is_grouped_only_with_matching_historical_ids(
    spark, tmp_path, monkeypatch
):
    input_counts = []
    original_exceptions = ledger_stream._exceptions

    def exceptions_spy(df, *measures):
        input_counts.append(df.count())
        return original_exceptions(df, *measures)

    monkeypatch.setattr(ledger_stream, "_exceptions", exceptions_spy)
    job = run_stream_batches(
        spark,
        tmp_path,
        UnpaidSales,
        [
            {
                SALES: [
                    make_sale(-n, 1, f"S{n}", method="CREDIT") for n in range(20_000)
                ]
            },
            {
                SALES: [make_sale(1, 1, "S7"), make_sale(2, 1, "a")],
                PAYMENTS: [make_payment(1, "S8"), make_payment(2, "b")],
            },
        ],
    )
    assert input_counts[-1] == 8
    assert [row.sale_id for row in job.result().collect()] == ["a"]
    assert [row.sale_id for row in job.waiting.read().collect()] == ["b"]


def test_flags_are_the_same_with_the_state_store(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UnpaidSales, "_uses_state_store", lambda *_: True)
    test_flags_are_raised_updated_and_withdrawn(spark, tmp_path)


def test_quality_log_computes_all_counts_in_one_pass(spark, tmp_path, monkeypatch):
    input_counts = []
    original_updated_totals = quality.updated_totals

    def updated_totals_spy(stored, additions, keys):
        input_counts.append(additions.count())
        return original_updated_totals(stored, additions, keys)

    monkeypatch.setattr(quality, "updated_totals", updated_totals_spy)
    first_purchase = make_purchase(1, 1, "1", cost="?")
    rows = [
        first_purchase,
        (2, *first_purchase[1:]),
        make_purchase(3, 1, "0", cost="?"),
        make_purchase(4, 1, "1"),
    ]
    job = run_stream_batches(spark, tmp_path, QualityMonitor, [{PURCHASES: rows}])
    assert job.result().collect() == [("purchases", night(1), 4, 2, 1, 1, 1, "WARN")]
    assert input_counts == [4]

"""Streams end with the batch result, whatever the batch boundaries, repeats and stops."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rentalmart import Tables, TableStore
from rentalmart.plans.desk import sql as desk_sql
from rentalmart.plans.mart.jobs import load_dim_store
from rentalmart.plans.mart.loading import publish_if_valid
from rentalmart.plans.mart.sql import FACTS_AFTER_CHANGES
from rentalmart.plans.mart.star import open_mart
from rentalmart.sources.store import Draft
from rentalmart.streaming import jobs, sql, totals
from tests import datasets
from tests.datasets import parse_ts, change
from tests.helpers import (
    assert_matches_sql,
    rows,
    count_rows_read,
    count_rows_shuffled,
    settings,
    write_rows,
    write_tables,
)

STREAMS = {
    jobs.stream_changes: ("change_log", sql.REPLICA_ROWS),
    jobs.stream_daily_revenue: ("change_log", sql.DAILY_REVENUE),
    jobs.stream_store_stock: ("change_log", sql.STORE_STOCK),
    jobs.stream_denied_requests: ("desk_request", sql.HOURLY_DENIALS),
    jobs.stream_rental_desk: ("desk_request", desk_sql.DESK_OUTCOMES),
    jobs.stream_onboard_customers: ("desk_request", desk_sql.SIGNUP_OUTCOMES),
    jobs.stream_fact_load: ("rental", sql.FACTS_WITHOUT_DATE_KEY),
    jobs.stream_mart_changes: ("change_log", FACTS_AFTER_CHANGES),
}
SEQ_ORDERED_JOBS = (jobs.stream_rental_desk, jobs.stream_onboard_customers)


class FileStreamFeed:
    """Tables of which one arrives file by file."""

    def __init__(self, folder, tables, table):
        self.data_dir = write_tables(folder, tables, leave_out=table)
        self.folder = folder / f"{table}.parquet"
        self.table = table
        self.files = 0
        self.folder.mkdir()

    def deliver(self, records):
        self.files += 1
        # A running stream must not find the file before it is complete.
        write_rows(self.folder / "_arriving", self.table, records)
        (self.folder / "_arriving").rename(self.folder / f"{self.files}.parquet")


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_survives_repeats_and_stops_on_either_side_of_publishing(
    spark, messy, tmp_path, location, monkeypatch, job
):
    table, statement = STREAMS[job]
    tables = datasets.make_dirty_dataset()
    log = (
        sorted(tables[table], key=lambda row: row["seq"])
        if job in SEQ_ORDERED_JOBS
        else tables[table]
    )
    first, second, third = (
        log[len(log) * n // 3 : len(log) * (n + 1) // 3] for n in range(3)
    )
    feed = FileStreamFeed(tmp_path, tables, table)
    publish = Draft.publish

    def run_until_it_stops(published):
        def stop(draft):
            if published:
                publish(draft)
            raise InterruptedError("made-up stop")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up stop"
        ):
            patch.setattr(Draft, "publish", stop)
            job(spark, feed.data_dir, location)

    feed.deliver(first)
    job(spark, feed.data_dir, location)
    feed.deliver(second + first[::7])
    run_until_it_stops(published=False)
    run_until_it_stops(published=True)
    feed.deliver(third + second[::5] + first[1::7])
    assert_matches_sql(
        job(spark, feed.data_dir, location).drop("date_key"), messy, statement
    )

    if job is jobs.stream_rental_desk:
        assert_matches_sql(
            TableStore(spark, location).current().read("rental"),
            messy,
            desk_sql.RENTALS_AFTER_DESK,
        )


def test_a_late_day_gets_the_next_key_and_the_mart_stays_valid(
    spark, shop, tmp_path, location
):
    tables = datasets.make_shop_dataset()
    feed = FileStreamFeed(tmp_path, tables, "rental")
    feed.deliver(tables["rental"][2:])
    jobs.stream_fact_load(spark, feed.data_dir, location)
    earlier = rows(open_mart(spark, location).table("dim_date"))

    feed.deliver(tables["rental"][1:2])
    feed.deliver(tables["rental"][:1])
    jobs.stream_fact_load(spark, feed.data_dir, location, files_per_batch=1)
    assert sorted(rows(open_mart(spark, location).table("dim_date"))) == [
        *sorted(earlier),
        (6, 2005, 5, 24),
    ]
    load = publish_if_valid(Tables(spark, shop), TableStore(spark, location).begin())
    assert load.published and all(
        check.max_key == check.row_count for check in load.checks
    )


def test_a_rental_that_arrives_before_its_copy_counts_once_the_copy_does(
    spark, tmp_path, location
):
    feed = FileStreamFeed(tmp_path, datasets.make_shop_dataset(), "change_log")
    feed.deliver([change(2, "rental", "I", rental_id=9, inventory_id=6)])
    assert sorted(rows(jobs.stream_store_stock(spark, feed.data_dir, location))) == [
        (1, 3, 1, 2),
        (2, 2, 1, 1),
    ]
    feed.deliver([change(1, "inventory", "I", inventory_id=6, store_id=2)])
    assert sorted(rows(jobs.stream_store_stock(spark, feed.data_dir, location))) == [
        (1, 3, 1, 2),
        (2, 3, 2, 1),
    ]


def test_streams_that_share_a_location_do_not_use_up_each_others_changes(
    spark, tmp_path, location
):
    feed = FileStreamFeed(tmp_path, datasets.make_shop_dataset(), "change_log")
    for seq, rental_id in enumerate((5, 8)):
        feed.deliver([change(seq, "rental", "D", rental_id=rental_id)])
        revenue = jobs.stream_daily_revenue(spark, feed.data_dir, location)
        stock = jobs.stream_store_stock(spark, feed.data_dir, location)
    assert (
        revenue.filter("open_rentals > 0").count()
        == stock.filter("copies_out > 0").count()
        == 0
    )


def test_an_invalid_mart_is_followed_but_never_shown(spark, tmp_path, location):
    feed = FileStreamFeed(
        tmp_path,
        {**datasets.make_shop_dataset(), "film_actor": [{"film_id": 1, "actor_id": 1}]},
        "change_log",
    )
    feed.deliver([change(1, "rental", "D", rental_id=1)])
    feed.deliver([change(2, "rental", "D", rental_id=2)])
    facts = jobs.stream_mart_changes(spark, feed.data_dir, location, files_per_batch=1)
    assert sorted(rows(facts.select("rental_id"))) == [(6,), (7,), (8,)]
    assert not TableStore(spark, location).current().tables


def test_a_batch_too_large_to_broadcast_shuffles_neither_all_rentals_nor_all_facts(
    spark, tmp_path, location
):
    tables = datasets.make_high_volume_dataset(rentals=30_000)
    feed = FileStreamFeed(tmp_path, tables, "change_log")
    jobs.stream_mart_changes(spark, feed.data_dir, location)
    feed.deliver(tables["change_log"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_rows_shuffled(
                spark, lambda: jobs.stream_mart_changes(spark, feed.data_dir, location)
            )
            < 30_000
        )
    facts = jobs.stream_mart_changes(spark, feed.data_dir, location)
    assert_matches_sql(
        facts, write_tables(tmp_path / "whole", tables), FACTS_AFTER_CHANGES
    )


def test_the_mart_reads_a_batch_once_to_check_it_and_once_to_apply_it(
    spark, tmp_path, location
):
    feed = FileStreamFeed(tmp_path, datasets.make_shop_dataset(), "change_log")
    jobs.stream_mart_changes(spark, feed.data_dir, location)
    payments = [
        change(seq, "payment", "D", payment_id=seq) for seq in range(10, 20_010)
    ]
    feed.deliver(
        [
            change(1, "rental", "D", rental_id=1),
            change(2, "inventory", "D"),
            change(3, None, "D"),
            *payments,
        ]
    )
    assert count_rows_read(
        spark, lambda: jobs.stream_mart_changes(spark, feed.data_dir, location)
    ) < 2.5 * len(payments)
    assert open_mart(spark, location).facts().filter("rental_id = 1").isEmpty()


def test_lookups_too_large_to_broadcast_as_rows_shuffle_neither_all_rentals_nor_all_facts(
    spark, tmp_path, location
):
    data_dir = write_tables(
        tmp_path, datasets.make_large_dimension_dataset(members=1000, rentals=100_000)
    )
    out = str(tmp_path / "out")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "6k"}):
        shuffled = count_rows_shuffled(
            spark,
            lambda: jobs.stream_mart_changes(spark, data_dir, location).write.parquet(
                out
            ),
        )
    assert shuffled < 100_000
    assert_matches_sql(spark.read.parquet(out), data_dir, FACTS_AFTER_CHANGES)


def test_a_resumed_fact_stream_rebuilds_withdrawn_facts(spark, shop, location):
    jobs.stream_fact_load(spark, shop, location)
    load_dim_store(spark, shop, location)
    assert (
        jobs.stream_fact_load(spark, shop, location).count()
        == open_mart(spark, location).facts().count()
        == 7
    )


def create_sample_feed(folder, sample, table):
    """A feed with the other tables of a sample, and the rows of this one in the order of their arrival."""
    feed = FileStreamFeed(folder, {}, table)
    for path in folder.glob("*.parquet"):
        if path.is_file():
            shutil.copyfile(f"{sample}/{path.name}", path)
    return feed, pq.read_table(f"{sample}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("job", SEQ_ORDERED_JOBS, ids=lambda job: job.__name__)
def test_overtaken_requests_are_served_in_call_order(
    spark, sample, tmp_path, location, job
):
    feed, log = create_sample_feed(tmp_path, sample, "desk_request")
    first, second, third = (
        log[len(log) * n // 3 : len(log) * (n + 1) // 3] for n in range(3)
    )
    feed.deliver(first)
    assert 0 < job(spark, feed.data_dir, location, lateness_hours=73).count()
    feed.deliver(third)
    feed.deliver(second)
    assert_matches_sql(
        job(spark, feed.data_dir, location, files_per_batch=1), sample, STREAMS[job][1]
    )


def test_a_request_too_late_to_be_ordered_stops_the_stream(spark, tmp_path, location):
    feed = FileStreamFeed(tmp_path, datasets.make_shop_dataset(), "desk_request")
    earlier, later = datasets.requests(*[{"kind": "return", "rental_id": 5}] * 2)
    feed.deliver([later])
    jobs.stream_rental_desk(spark, feed.data_dir, location)
    feed.deliver([earlier])
    with pytest.raises(
        StreamingQueryException, match="Request 1 arrived after later ones"
    ):
        jobs.stream_rental_desk(spark, feed.data_dir, location)


def test_an_arriving_file_without_a_column_stops_the_stream(spark, tmp_path, location):
    feed = FileStreamFeed(tmp_path, {}, "change_log")
    feed.deliver([change(1, "rental", "I", rental_id=1)])
    pq.write_table(
        pq.read_table(feed.folder / "1.parquet").drop(["return_date"]),
        feed.folder / "2.parquet",
    )
    with pytest.raises(StreamingQueryException, match="column return_date is missing"):
        jobs.stream_daily_revenue(spark, feed.data_dir, location)


@pytest.mark.parametrize(
    "job",
    [jobs.stream_daily_revenue, jobs.stream_store_stock],
    ids=lambda job: job.__name__,
)
def test_a_small_batch_reads_only_around_its_keys(
    spark, large_sample, tmp_path, location, job
):
    feed, log = create_sample_feed(tmp_path, large_sample, "change_log")
    setup = count_rows_read(spark, lambda: job(spark, feed.data_dir, location))
    feed.deliver([row for row in log if row["source_table"] == "rental"][:3])
    assert (
        count_rows_read(spark, lambda: job(spark, feed.data_dir, location)) < setup / 10
    )


def test_a_running_stream_publishes_as_changes_arrive(spark, tmp_path, location):
    feed = FileStreamFeed(tmp_path, {}, "change_log")
    store = TableStore(spark, location)
    source = Tables(spark, feed.data_dir)
    query = totals.track_daily_revenue(
        source.stream("change_log"), source, store, every="100 milliseconds"
    )
    try:
        feed.deliver(
            [change(1, "rental", "I", rental_id=1, rental_date=parse_ts("2025-01-01"))]
        )
        query.processAllAvailable()
        assert rows(store.current().read(totals.DAILY_REVENUE)) == [
            (parse_ts("2025-01-01").date(), 1, 1, 500)
        ]
        redated = {
            "rental_date": parse_ts("2025-01-02"),
            "return_date": parse_ts("2025-01-05"),
        }
        feed.deliver([change(2, "rental", "U", rental_id=1, **redated)])
        query.processAllAvailable()
        assert rows(store.current().read(totals.DAILY_REVENUE)) == [
            (parse_ts("2025-01-02").date(), 1, 0, 1500)
        ]
    finally:
        query.stop()

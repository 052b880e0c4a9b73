"""Tests for loading, validating, publishing and updating the star schema."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rentalmart import Tables, TableStore
from rentalmart.plans.catalog.search import register_persistent_search
from rentalmart.plans.mart import jobs, sql
from rentalmart.plans.mart.dimensions import DIMENSIONS
from rentalmart.plans.mart.incremental import (
    apply_changes,
    update_mart_incrementally,
    init_incremental_mart,
)
from rentalmart.plans.mart.loading import (
    FACT_KEYS_ISSUED,
    append_facts,
    publish_if_valid,
    refresh,
)
from rentalmart.plans.mart.sql_names import register_views
from rentalmart.plans.mart.star import ATTRIBUTES, FACT_TABLE, MART_SCHEMAS, open_mart
from rentalmart.sources.schemas import SCHEMAS
from tests import datasets
from tests.datasets import parse_ts, change
from tests.helpers import (
    assert_matches_sql,
    collect_multiset,
    rows,
    count_rows_read,
    count_rows_shuffled,
    settings,
    write_tables,
)

EXPECTED_SHOP_TABLE_COUNTS = Counter(
    [
        ("dim_place", 3, 3, None),
        ("dim_store", 2, 2, None),
        ("dim_film", 3, 3, None),
        ("dim_date", 6, 6, None),
        (FACT_TABLE, 7, 7, 27_500),
    ]
)


def test_shop_mart_matches_hand_computed_values(spark, shop, location):
    assert collect_multiset(
        jobs.refresh_mart(spark, shop, location)
    ) == collect_multiset(jobs.refresh_mart(spark, shop, location))
    mart = open_mart(spark, location)
    assert collect_multiset(mart.sizes()) == EXPECTED_SHOP_TABLE_COUNTS
    assert {name: mart.table(name).schema for name in MART_SCHEMAS} == MART_SCHEMAS
    assert rows(
        spark.sql("SELECT actors FROM dim_film WHERE title = 'Iron Matrix'")
    ) == [("Al Cruz, Al Rey, Zoe Paz, Zoe Paz",)]
    assert rows(
        spark.sql(
            "SELECT count(*), sum(fee), count_if(actor = 'Jr') FROM fact_by_actor"
        )
    ) == [(24, 104_000, 2)]


def test_fact_keys_are_contiguous_from_one(spark, messy, either_size):
    facts = jobs.load_fact_rental(spark, messy)
    assert_matches_sql(facts.drop("fact_key"), messy, sql.FACTS_WITHOUT_KEY)
    assert sorted(rows(facts.select("fact_key"))) == [
        (key,) for key in range(1, facts.count() + 1)
    ]


@pytest.mark.parametrize("data", ["messy", "small_sample", "nothing"])
def test_actor_view_explodes_facts_by_actor_name(spark, request, data):
    data_dir = request.getfixturevalue(data)
    view = jobs.fact_by_actor(spark, data_dir)
    assert_matches_sql(view.drop("fact_key"), data_dir, sql.ACTOR_FACTS_WITHOUT_KEY)
    facts = set(rows(view.select("fact_key", "rental_id", "category")))
    assert (
        len(facts)
        == len({fact[0] for fact in facts})
        == len({fact[1:] for fact in facts})
    )


def test_actors_can_be_sorted_with_spanish_collation(spark, tmp_path):
    actors = datasets.make_records(
        "film_actor",
        (3, 1, "Zoe", "a"),
        (3, 2, "Ángel", "b"),
        (3, 3, "ana", "c"),
        (3, 4, None, "d"),
    )
    data_dir = write_tables(
        tmp_path, {**datasets.make_shop_dataset(), "film_actor": actors}
    )
    assert jobs.load_dim_film(spark, data_dir).first().actors == "Zoe a, ana c, Ángel b"
    assert (
        jobs.load_dim_film(spark, data_dir, collation="es").first().actors
        == "ana c, Ángel b, Zoe a"
    )


@pytest.mark.parametrize(
    "load",
    [jobs.load_dim_place, jobs.load_dim_store, jobs.load_dim_film, jobs.load_dim_date],
)
def test_dimension_reload_truncates_facts_and_adds_no_rows(spark, shop, location, load):
    jobs.refresh_mart(spark, shop, location)
    load(spark, shop, location)
    assert collect_multiset(
        open_mart(spark, location).sizes()
    ) - EXPECTED_SHOP_TABLE_COUNTS == {(FACT_TABLE, 0, None, 0): 1}


def test_invalid_mart_is_reported_and_previous_version_stays_published(
    spark, shop, location, tmp_path
):
    jobs.refresh_mart(spark, shop, location)
    tables = datasets.make_shop_dataset()
    tables["film_actor"].append({"film_id": 3, "actor_id": 9, "first_name": "Nameless"})
    report = jobs.refresh_mart(spark, write_tables(tmp_path, tables), location)

    assert rows(
        report.filter("violations > 0 OR published").select("table_name", "violations")
    ) == [("dim_film", 1)]
    assert (
        collect_multiset(open_mart(spark, location).sizes())
        == EXPECTED_SHOP_TABLE_COUNTS
    )
    assert spark.table(FACT_TABLE).count() == 7


def test_invalid_facts_are_counted_and_not_published(spark, shop, location):
    tables = Tables(spark, shop)
    store = TableStore(spark, location)
    refresh(tables, store)
    draft, key = store.begin(), F.col("fact_key")
    invalid_columns = {
        "rental_count": F.when(key == 1, 2).otherwise(1),
        "film_key": F.when(key <= 2, 99).otherwise(F.col("film_key")),
        "fact_key": F.least(key, F.lit(6)),
    }
    draft.replace(FACT_TABLE, draft.read(FACT_TABLE).withColumns(invalid_columns))
    result = publish_if_valid(tables, draft, [FACT_TABLE])
    assert (result.published, result.checks[0].violations, store.current().number) == (
        False,
        4,
        1,
    )


def test_refresh_can_be_retried_after_fact_load_failure(spark, shop, location):
    tables = Tables(spark, shop)
    store = TableStore(spark, location)
    refresh(tables.replacing(rental=tables["rental"].filter("rental_id <= 2")), store)
    previous_counts = collect_multiset(open_mart(spark, location).sizes())

    unreadable_rentals = tables["rental"].withColumn(
        "return_date", F.raise_error("made-up read error").cast("timestamp_ntz")
    )
    with pytest.raises(PySparkException, match="made-up read error"):
        refresh(tables.replacing(rental=unreadable_rentals), store)
    assert all(len(list(Path(location, name).iterdir())) == 2 for name in DIMENSIONS)
    assert (
        collect_multiset(open_mart(spark, location).sizes())
        == previous_counts
        != EXPECTED_SHOP_TABLE_COUNTS
    )

    refresh(tables, store)
    assert (
        collect_multiset(open_mart(spark, location).sizes())
        == EXPECTED_SHOP_TABLE_COUNTS
    )


def test_incremental_updates_are_idempotent_and_match_full_reload(
    spark, messy, location
):
    source = Tables(spark, messy)
    store = TableStore(spark, location)
    change_log = source["change_log"]
    for batch in (change_log.filter("seq % 2 = 0"), change_log):
        assert update_mart_incrementally(source, batch, store).published
    version_number = store.current().number

    facts = update_mart_incrementally(source, change_log, store).mart.facts()
    assert store.current().number == version_number
    assert_matches_sql(
        facts.select("rental_id", *ATTRIBUTES, "fee"), messy, sql.FACTS_AFTER_CHANGES
    )


def test_changes_update_only_affected_facts_and_dimension_rows(
    spark, location, tmp_path
):
    tables = datasets.make_shop_dataset()
    tables["change_log"] = [
        change(1, "rental", "D", rental_id=1),
        change(
            2,
            "rental",
            "I",
            rental_id=9,
            rental_date=parse_ts("2006-01-01"),
            inventory_id=1,
            customer_id=1,
        ),
        change(3, "rental_customer", "U", customer_id=2, address_id=4),
        change(4, "staff", "U", staff_id=2, store_id=3),
        change(5, "inventory", "U", inventory_id=5, film_id=5, store_id=3),
    ]
    data_dir = write_tables(tmp_path, tables)
    jobs.refresh_mart(spark, data_dir, location)
    fact_keys = dict(
        rows(open_mart(spark, location).facts().select("rental_id", "fact_key"))
    )

    jobs.refresh_mart_from_changes(spark, data_dir, location)
    mart = open_mart(spark, location)
    assert sorted(
        rows(mart.facts().select("rental_id", "fact_key", "country", "store_id"))
    ) == [
        (2, fact_keys[2], "UK", 1),
        (6, fact_keys[6], "UK", 3),
        (7, fact_keys[7], "Costa Rica", 1),
        (8, fact_keys[8], "Costa Rica", 3),
        (9, 8, "Costa Rica", 1),
    ]
    assert sorted(rows(mart.table("dim_store"))) == [(1, 1), (3, 3)]
    assert sorted(rows(mart.table("dim_date").select("date_key"))) == [
        (key,) for key in range(2, 8)
    ]

    jobs.refresh_mart(spark, data_dir, location)
    assert_matches_sql(
        jobs.refresh_mart_from_changes(spark, data_dir, location),
        data_dir,
        sql.FACTS_AFTER_CHANGES,
    )


def test_extract_of_published_mart_overwrites_previous_extract(
    spark, shop, location, tmp_path
):
    jobs.refresh_mart(spark, shop, location)
    extracts_dir = str(tmp_path / "extracts")
    jobs.export_bi_extract(spark, shop, extracts_dir)
    assert_matches_sql(
        jobs.export_bi_extract(spark, shop, extracts_dir, mart=location),
        shop,
        sql.FLAT_EXTRACT,
    )
    assert [path.name for path in Path(extracts_dir, "extract").glob("year=*")] == [
        "year=2005"
    ]
    assert (
        spark.read.csv(
            f"{extracts_dir}/extract", header=True, recursiveFileLookup=True
        ).count()
        == 7
    )


def test_single_rental_update_reads_far_fewer_rows_than_full_refresh(
    spark, large_sample, location
):
    source = Tables(spark, large_sample)
    store = TableStore(spark, location)
    refresh_rows_read = count_rows_read(spark, lambda: refresh(source, store))
    incremental_mart = init_incremental_mart(source, store)
    fact = incremental_mart.mart.table(FACT_TABLE).filter("fee > 500").first()
    rental = source["rental"].filter(
        F.col("rental_id") == fact.rental_id
    ).first().asDict() | {"return_date": None}
    change_log = spark.createDataFrame(
        [change(1, "rental", "U", **rental)], SCHEMAS["change_log"]
    )

    assert (
        count_rows_read(
            spark, lambda: apply_changes(source, incremental_mart, change_log)
        )
        < refresh_rows_read / 10
    )
    assert (
        open_mart(spark, location)
        .table(FACT_TABLE)
        .filter(F.col("fact_key") == fact.fact_key)
        .first()
        .fee
        == 500
    )


def test_initial_load_scans_rentals_three_times_and_facts_once(
    spark, tmp_path, location
):
    tables = datasets.make_shop_dataset()
    bulk_rentals = [
        dict(
            rental_id=n,
            rental_date=parse_ts("2006-01-01"),
            inventory_id=1,
            customer_id=1,
        )
        for n in range(10, 20_010)
    ]
    tables["rental"] += [
        *bulk_rentals,
        bulk_rentals[0],
        {"rental_id": -1},
        {"rental_id": -2, "rental_date": parse_ts("2004-02-29")},
    ]
    source, store = Tables(
        spark, data_dir := write_tables(tmp_path, tables)
    ), TableStore(spark, location)
    assert count_rows_read(
        spark, lambda: init_incremental_mart(source, store)
    ) < 4.5 * len(bulk_rentals)

    mart = open_mart(spark, location)
    assert_matches_sql(mart.table("dim_date"), data_dir, sql.DATE_DIMENSION)
    draft = store.begin()
    facts = mart.table(FACT_TABLE).drop("fact_key")
    for empty_df in (facts.limit(0), facts.filter("fee < 0")):
        append_facts(draft, empty_df)
    assert draft.properties[FACT_KEYS_ISSUED] == facts.count()


def test_rental_customer_and_inventory_changes_scan_rentals_once(
    spark, tmp_path, location
):
    tables = datasets.make_shop_dataset()
    undated_rentals = [
        {"rental_id": n, "inventory_id": -n, "customer_id": -n}
        for n in range(10, 50_010)
    ]
    tables["rental"] += undated_rentals
    tables["change_log"] = [
        change(
            1,
            "rental",
            "U",
            rental_id=1,
            rental_date=parse_ts("2006-01-01"),
            inventory_id=5,
            customer_id=2,
        ),
        change(2, "rental", "U", rental_id=2),
        change(3, "rental_customer", "U", customer_id=2, address_id=4),
        change(4, "inventory", "U", inventory_id=5, film_id=1, store_id=1),
    ]
    source = Tables(spark, data_dir := write_tables(tmp_path, tables))
    incremental_mart = init_incremental_mart(source, TableStore(spark, location))
    assert count_rows_read(
        spark, lambda: apply_changes(source, incremental_mart, source["change_log"])
    ) < 1.5 * len(undated_rentals)
    assert_matches_sql(
        incremental_mart.mart.facts().select("rental_id", *ATTRIBUTES, "fee"),
        data_dir,
        sql.FACTS_AFTER_CHANGES,
    )


def test_changes_too_large_to_broadcast_avoid_full_shuffle_of_rentals_and_facts(
    spark, tmp_path, location
):
    data_dir = write_tables(tmp_path, datasets.make_high_volume_dataset(rentals=30_000))
    source = Tables(spark, data_dir)
    incremental_mart = init_incremental_mart(source, TableStore(spark, location))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_rows_shuffled(
                spark,
                lambda: apply_changes(source, incremental_mart, source["change_log"]),
            )
            < 30_000
        )
    facts = open_mart(spark, location).facts().select("rental_id", *ATTRIBUTES, "fee")
    assert_matches_sql(facts, data_dir, sql.FACTS_AFTER_CHANGES)


@pytest.mark.parametrize("data", ["messy", "nothing"])
def test_each_refresh_is_visible_to_other_sessions_via_catalog(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        jobs.publish_sql_catalog(spark, data_dir), data_dir, sql.CATALOG_STATS
    )


def test_views_reflect_updates_and_compaction_and_search_is_sorted(
    spark, messy, tmp_path
):
    source = Tables(spark, messy)
    store = TableStore(spark, str(tmp_path / "o'mart [1]"))
    reader_session = spark.newSession()
    for _ in range(2):
        register_views(store, "followed")
        register_persistent_search(source, "followed")
    assert (
        store.current().number == 1
        and reader_session.table("followed.fact_by_actor").isEmpty()
    )
    reader_session.sql("USE followed")
    titles = [
        row.title
        for row in reader_session.sql("SELECT * FROM search_films(?)", [None]).collect()
    ]
    assert titles == sorted(titles) and len(set(titles)) > 1

    for predicate, broadcast_threshold in (("seq % 2 = 0", "10m"), ("true", "-1")):
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
        ):
            mart = update_mart_incrementally(
                source, source["change_log"].filter(predicate), store
            ).mart
        assert collect_multiset(
            reader_session.table("followed.fact_by_actor")
        ) == collect_multiset(mart.facts_by_actor())
    assert mart.version.tables[FACT_TABLE].compacted
    assert_matches_sql(
        mart.facts().select("rental_id", *ATTRIBUTES, "fee"),
        messy,
        sql.FACTS_AFTER_CHANGES,
    )

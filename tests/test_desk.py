"""Batch processing gives the same outcomes and tables as serial processing, regardless of batch boundaries.

All names and addresses are fictional.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rentalmart import Tables, TableStore
from rentalmart.plans.access.sql import AUDITED_REQUESTS
from rentalmart.plans.catalog.sql import SEARCH_RESULTS
from rentalmart.plans.desk import counter, jobs, outbox, rentals, signups, sql
from rentalmart.plans.desk.ledger import Ledger
from rentalmart.plans.mart.star import open_mart
from rentalmart.sources.schemas import SCHEMAS
from rentalmart.sources.store import Draft
from tests import datasets
from tests.helpers import (
    query_duckdb,
    assert_matches_sql,
    collect_multiset,
    rows,
    count_rows_read,
    write_tables,
)
from tests.serial import SerialReference


def rent(inventory_id, customer=1):
    return {
        "kind": "rent",
        "inventory_id": inventory_id,
        "customer_id": customer,
        "staff_id": 1,
    }


def give_back(rental_id=None, rent_seq=None):
    return {"kind": "return", "rental_id": rental_id, "rent_seq": rent_seq}


def sign_up(first_name, last_name, email, store=1, city="cartago", address="7 new st"):
    customer = {
        "store_id": store,
        "first_name": first_name,
        "last_name": last_name,
        "email": email,
    }
    return {"kind": "onboard", **customer, "city": city, "address": address}


@pytest.fixture
def outcomes(spark, tmp_path):
    """Run a job on the shop dataset with the given requests and return the selected columns as sorted rows."""

    def run(job, columns, *requests):
        result = job(
            spark,
            write_tables(
                tmp_path,
                {
                    **datasets.make_shop_dataset(),
                    "desk_request": datasets.requests(*requests),
                },
            ),
        )
        return rows(result.orderBy(result.columns[0]).select(*columns))

    return run


def test_rejected_rental_leaves_inventory_available(outcomes):
    assert outcomes(
        jobs.register_rentals,
        ["status", "rental_id"],
        rent(1, 99),
        rent(1),
        rent(1),
        rent(4, 99),
    ) == [
        ("REJECTED", None),
        ("REGISTERED", 9),
        ("UNAVAILABLE", None),
        ("UNAVAILABLE", None),
    ]


def test_rental_can_be_returned_only_once(outcomes):
    assert outcomes(
        jobs.register_returns, ["message"], *map(give_back, (5, 5, 1, 99))
    ) == [
        ("Rental 5 is returned.",),
        ("Rental 5 was returned before.",),
        ("Rental 1 was returned before.",),
        ("There is no such rental.",),
    ]


def test_inventory_can_be_rented_and_returned_within_one_batch(outcomes):
    requests = [
        rent(4),
        give_back(rent_seq=1),
        give_back(5),
        give_back(rent_seq=5),
        rent(4),
        give_back(9),
        rent(4),
        give_back(rent_seq=5),
        give_back(rent_seq=5),
        rent(4),
    ]
    assert outcomes(jobs.process_desk_log, ["status", "rental_id"], *requests) == [
        ("UNAVAILABLE", None),
        ("NOT_FOUND", None),
        ("RETURNED", 5),
        ("NOT_FOUND", None),
        ("REGISTERED", 9),
        ("NOT_FOUND", None),
        ("UNAVAILABLE", None),
        ("RETURNED", 9),
        ("ALREADY_RETURNED", 9),
        ("REGISTERED", 10),
    ]


def test_signups_match_within_store_and_never_on_null(outcomes):
    requests = [
        sign_up("ANA", "mora", "Ana@Example.com"),
        sign_up("ANA", "mora", "Ana@Example.com", store=2),
        sign_up("Luis", "Vega", None, store=2),
        sign_up("Luis", "Vega", None, store=2),
        *(
            sign_up("Eva", "Paz", "", city=city)
            for city in ("nowhere", "london", "nowhere")
        ),
    ]
    assert outcomes(
        jobs.onboard_customers, ["status", "customer_id", "address_id"], *requests
    ) == [
        ("EXISTING", 1, None),
        ("CREATED", 3, 5),
        ("CREATED", 4, 6),
        ("CREATED", 5, 7),
        ("REJECTED", None, None),
        ("CREATED", 6, 8),
        ("EXISTING", 6, None),
    ]


def test_new_customer_is_normalized_and_gets_lowest_matching_city_id(outcomes):
    request = sign_up(
        "mary-jane", "o'BRIEN", "MJ@Example.com", city="LONDON", address="4TH ave"
    )
    assert outcomes(
        jobs.onboarded_rows,
        ["first_name", "last_name", "email", "address", "city_id"],
        request,
    ) == [("Mary-Jane", "O'Brien", "mj@example.com", "4th Ave", 2)]


def submit_in_batches(spark, tmp_path, tables, submit, kinds, batches):
    """Submit growing prefixes of the request log, so each batch replays all previous batches."""
    ledger = Ledger(
        Tables(spark, write_tables(tmp_path, tables)),
        TableStore(spark, str(tmp_path / "ledger")),
    )
    seqs = sorted(request["seq"] for request in tables["desk_request"])
    for batch in range(1, batches + 1):
        max_seq = seqs[len(seqs) * batch // batches - 1]
        submit(
            ledger,
            ledger.source["desk_request"].filter(
                F.col("kind").isin(*kinds) & (F.col("seq") <= max_seq)
            ),
        )
    return ledger


@pytest.mark.parametrize("batches", [1, 2])
def test_dangling_address_id_does_not_match_new_address(spark, tmp_path, batches):
    tables = datasets.make_shop_dataset()
    tables["rental_customer"][0]["address_id"] = 5
    tables["desk_request"] = datasets.requests(
        sign_up("Eva", "Paz", ""), sign_up("Ana", "Mora", "ana@example.com")
    )
    ledger = submit_in_batches(
        spark, tmp_path, tables, signups.submit_signups, ["onboard"], batches
    )
    assert sorted(rows(ledger.read(signups.SIGNUP_OUTCOMES))) == [
        (1, "CREATED", 3, 5),
        (2, "CREATED", 4, 6),
    ]


def assert_same_tables(ledger, reference, *names):
    for name in names:
        assert collect_multiset(ledger.tables()[name]) == reference.table(name), name


parametrize_batches = pytest.mark.parametrize(("seed", "batches"), [(2, 1), (3, 3)])


@parametrize_batches
def test_desk_log_matches_serial_reference(spark, tmp_path, either_size, seed, batches):
    reference = SerialReference(tables := datasets.make_dirty_dataset(seed))
    expected = reference.serve({"rent": reference.rent, "return": reference.take_back})
    ledger = submit_in_batches(
        spark, tmp_path, tables, rentals.submit_desk_log, ["rent", "return"], batches
    )
    assert len({status for _, status, _ in expected}) == 6
    assert (
        collect_multiset(
            ledger.read(rentals.DESK_OUTCOMES).select("seq", "status", "rental_id")
        )
        == expected
    )
    assert_same_tables(ledger, reference, "rental", "payment")


@parametrize_batches
def test_rentals_match_serial_reference(spark, tmp_path, seed, batches):
    reference = SerialReference(tables := datasets.make_dirty_dataset(seed))
    ledger = submit_in_batches(
        spark, tmp_path, tables, rentals.submit_rents, ["rent"], batches
    )
    expected = reference.serve({"rent": reference.rent})
    assert (
        collect_multiset(
            ledger.read(rentals.DESK_OUTCOMES).select("seq", "status", "rental_id")
        )
        == expected
    )
    assert_same_tables(ledger, reference, "rental", "payment")


@parametrize_batches
def test_returns_match_serial_reference(spark, tmp_path, seed, batches):
    tables = datasets.make_dirty_dataset(seed)
    tables["desk_request"] = [
        request | {"rent_seq": None} for request in tables["desk_request"]
    ]
    reference = SerialReference(tables)
    expected = Counter(
        outcome[:2] for outcome in reference.serve({"return": reference.take_back})
    )
    ledger = submit_in_batches(
        spark, tmp_path, tables, rentals.submit_returns, ["return"], batches
    )
    assert (
        collect_multiset(ledger.read(rentals.DESK_OUTCOMES).select("seq", "status"))
        == expected
    )
    assert_same_tables(ledger, reference, "rental", "payment")


@parametrize_batches
def test_signups_match_serial_reference(spark, tmp_path, seed, batches):
    reference = SerialReference(tables := datasets.make_dirty_dataset(seed))
    ledger = submit_in_batches(
        spark, tmp_path, tables, signups.submit_signups, ["onboard"], batches
    )
    assert collect_multiset(ledger.read(signups.SIGNUP_OUTCOMES)) == reference.serve(
        {"onboard": reference.sign_up}
    )
    assert_same_tables(ledger, reference, "rental_customer", "address")


@parametrize_batches
def test_addresses_match_serial_reference(spark, tmp_path, seed, batches):
    reference = SerialReference(tables := datasets.make_dirty_dataset(seed))
    ledger = submit_in_batches(
        spark, tmp_path, tables, signups.submit_addresses, ["onboard"], batches
    )
    assert collect_multiset(ledger.read(signups.ADDRESS_OUTCOMES)) == reference.serve(
        {"onboard": reference.resolve_address}
    )
    assert_same_tables(ledger, reference, "address")


@pytest.mark.parametrize(
    "job",
    [
        jobs.rental_payments,
        jobs.register_returns,
        jobs.process_desk_log,
        jobs.onboarded_rows,
        jobs.resolve_addresses,
    ],
)
def test_rerun_after_interrupted_publish_is_idempotent(
    spark, messy, location, monkeypatch, job
):
    def interrupt_publish(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "publish", interrupt_publish)
        job(spark, messy, location)
    assert not TableStore(spark, location).current().tables
    assert (
        collect_multiset(job(spark, messy, location))
        == collect_multiset(job(spark, messy, location))
        == collect_multiset(job(spark, messy))
    )


def test_jobs_sharing_a_ledger_process_each_request_once(spark, tmp_path, location):
    requests = datasets.requests(
        rent(1), rent(2), give_back(9), give_back(rent_seq=2), rent(1)
    )
    data_dir = write_tables(
        tmp_path, {**datasets.make_shop_dataset(), "desk_request": requests}
    )
    jobs.register_rentals(spark, data_dir, location)
    jobs.register_returns(spark, data_dir, location)
    assert sorted(
        rows(jobs.process_desk_log(spark, data_dir, location).drop("kind"))
    ) == [
        (1, "REGISTERED", 9),
        (2, "REGISTERED", 10),
        (3, "RETURNED", 9),
        (4, "RETURNED", 10),
        (5, "UNAVAILABLE", None),
    ]
    assert TableStore(spark, location).current().read("payment").count() == 3


def test_desk_to_mart_publishes_new_rental_exactly_once(spark, tmp_path, location):
    data_dir = write_tables(
        tmp_path,
        {**datasets.make_shop_dataset(), "desk_request": datasets.requests(rent(2))},
    )
    for _ in range(2):
        summary = jobs.desk_to_mart(spark, data_dir, location)
        assert sorted(rows(summary)) == [
            (1, 3, 3, 1500, 1500),
            (2, 4, 6, 26_000, 27_000),
        ]
    assert open_mart(spark, f"{location}/mart").facts().count() == 9


def test_ledger_with_copied_source_does_not_read_source_files(spark, messy):
    assert not any(
        messy in path for path in jobs.rentals_after_returns(spark, messy).inputFiles()
    )


def test_signups_are_deduplicated_when_capitalization_changes_name(spark, tmp_path):
    tables = {
        **datasets.make_shop_dataset(),
        "desk_request": datasets.requests(*[sign_up("ışıl", "Paz", "")] * 2),
    }
    ledger = submit_in_batches(
        spark, tmp_path, tables, signups.submit_signups, ["onboard"], batches=2
    )
    assert sorted(rows(ledger.read(signups.SIGNUP_OUTCOMES).select("status"))) == [
        ("CREATED",),
        ("EXISTING",),
    ]


def test_unmet_demand_needs_no_payments_and_publishes_nothing(
    spark, messy, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Draft, "publish", lambda _: pytest.fail("a report must not publish")
    )
    data_dir = write_tables(
        tmp_path, datasets.make_dirty_dataset(), leave_out="payment"
    )
    assert_matches_sql(jobs.unmet_demand(spark, data_dir), messy, sql.UNMET_DEMAND)


def test_denied_request_is_noop_and_customer_can_rent_only_after_signup(outcomes):
    requests = [
        sign_up("Eva", "Paz", ""),
        rent(1, customer=3),
        sign_up("Eva", "Paz", "") | {"username": "manager"},
        rent(1) | {"username": "guest"},
        give_back(rent_seq=4),
        rent(1, customer=3),
        {"kind": "search", "fragment": "iron"},
    ]
    assert outcomes(
        jobs.serve_desk_requests,
        ["status", "rental_id", "customer_id", "films"],
        *requests,
    ) == [
        ("DENIED", None, None, None),
        ("REJECTED", None, None, None),
        ("CREATED", None, 3, None),
        ("DENIED", None, None, None),
        ("NOT_FOUND", None, None, None),
        ("REGISTERED", 9, None, None),
        ("ANSWERED", None, None, 2),
    ]


def test_all_request_kinds_match_serial_reference(spark, tmp_path):
    tables = datasets.make_dirty_dataset(4)
    kinds = ["rent", "return", "onboard", "search", "audit"]
    tables["role_grant"] += datasets.make_records(
        "role_grant", ("r7", "execute", "return"), ("u0", "execute", "audit")
    )
    new_customer_id = max(row["customer_id"] for row in tables["rental_customer"]) + 5
    for request in tables["desk_request"]:
        request["customer_id"] = (
            new_customer_id if request["seq"] % 3 == 0 else request.get("customer_id")
        )
    ledger = submit_in_batches(
        spark, tmp_path, tables, counter.submit_requests, kinds, batches=2
    )

    reference = SerialReference(tables)
    allowed_seqs = {
        seq
        for seq, *_, is_allowed in query_duckdb(str(tmp_path), AUDITED_REQUESTS)[1]
        if is_allowed
    }
    film_counts = {
        seq: count for seq, count, _ in query_duckdb(str(tmp_path), SEARCH_RESULTS)[1]
    }

    def handle_request(request):
        match request["kind"] if request["seq"] in allowed_seqs else None:
            case "rent" | "return" as kind:
                return (
                    *(reference.rent if kind == "rent" else reference.take_back)(
                        request
                    ),
                    None,
                    None,
                )
            case "onboard":
                status, customer_id, _ = reference.sign_up(request)
                return status, None, customer_id, None
            case "search":
                return "ANSWERED", None, None, film_counts[request["seq"]]
            case kind:
                return "REJECTED" if kind else "DENIED", None, None, None

    assert collect_multiset(
        ledger.read(counter.REQUEST_OUTCOMES).drop("kind")
    ) == reference.serve(dict.fromkeys(kinds, handle_request))
    assert_same_tables(
        ledger, reference, "rental", "payment", "rental_customer", "address"
    )
    assert ledger.store.current().number == 2


def test_change_feed_matches_serial_reference_without_duplicates(
    spark, tmp_path, location
):
    reference, changes = SerialReference(tables := datasets.make_dirty_dataset()), []
    handlers = {
        "rent": reference.rent,
        "return": reference.take_back,
        "onboard": reference.sign_up,
    }

    def handle_request(request):
        status, key, *_ = handlers[request["kind"]](request)
        insert_tables = {
            "REGISTERED": ["rental", "payment"],
            "CREATED": ["address", "rental_customer"],
        }.get(status, [])
        writes = [(table, "I", reference.tables[table][-1]) for table in insert_tables]
        writes += [
            ("rental", "U", row)
            for row in reference.find("rental", "rental_id", key)
            if status == "RETURNED"
        ]
        for table, op, row in writes:
            header = {
                "seq": len(changes) + 1,
                "request_seq": request["seq"],
                "ts": request["ts"],
                "source_table": table,
            }
            changes.append(
                {
                    **header,
                    "op": op,
                    **{column: row.get(column) for column in SCHEMAS[table].names},
                }
            )
        return ()

    reference.serve(dict.fromkeys(handlers, handle_request))
    requests = sorted(tables["desk_request"], key=lambda request: request["seq"])
    for run, log in enumerate([requests[:500], requests]):
        data_dir = write_tables(tmp_path / str(run), tables | {"desk_request": log})
        feed = jobs.capture_desk_changes(spark, data_dir, location)
    assert collect_multiset(feed) == Counter(
        tuple(map(change.get, feed.columns)) for change in changes
    )
    assert set(feed.columns) == set().union(*changes)


def test_change_feed_does_not_scan_snapshot(spark, tmp_path, location):
    tables = datasets.make_shop_dataset()
    now = datasets.parse_ts("2006-01-01")
    undated_rentals = [{"rental_id": n} for n in range(10, 5000)]
    tables["rental"] += [*undated_rentals, undated_rentals[1]]
    # This existing payment references the ID that will be assigned to the next rental.
    tables["payment"] = [{"payment_id": 1, "rental_id": 5000}, {"payment_id": 2}]
    requests = [
        rent(1),
        {"kind": "return", "rent_seq": 1},
        {"kind": "return", "rental_id": 10},
        rent(None),
    ]
    tables["desk_request"] = [
        {"seq": seq, "ts": now, **request} for seq, request in enumerate(requests, 1)
    ] * 2
    jobs.capture_desk_changes(spark, write_tables(tmp_path, tables), location)

    source = Tables(spark, str(tmp_path))
    store = TableStore(spark, f"{location}/second_feed")
    ledgers = [
        Ledger(source, TableStore(spark, f"{location}/{name}"))
        for name in ("desk", "signups")
    ]
    assert count_rows_read(spark, lambda: outbox.emit_changes(*ledgers, store)) < 100
    feed = store.current().read(outbox.DESK_FEED).orderBy("seq")
    assert rows(
        feed.select("source_table", "op", "rental_id", "payment_id", "return_date")
    ) == [
        ("rental", "I", 5000, None, None),
        ("payment", "I", 5000, 3, None),
        ("rental", "U", 5000, None, now),
        ("rental", "U", 10, None, now),
    ]


@pytest.mark.parametrize("job", [jobs.serve_desk_requests, jobs.capture_desk_changes])
def test_empty_input_returns_no_rows(spark, nothing, job):
    assert job(spark, nothing).isEmpty()

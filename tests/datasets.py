"""Small test datasets, handwritten or generated from a seed. All names, addresses and usernames are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from rentalmart.sources.schemas import SCHEMAS, get_key_column

parse_ts = datetime.fromisoformat


def make_records(table: str, *values: tuple) -> list[dict]:
    """Build records by mapping each tuple to the table's leading columns."""
    return [dict(zip(SCHEMAS[table].names, row)) for row in values]


def requests(*payloads: dict) -> list[dict]:
    """Build desk requests one minute apart, with sequence numbers starting at 1."""
    return [
        {
            "seq": seq,
            "ts": parse_ts("2025-01-01") + timedelta(minutes=seq),
            "username": "clerk",
            **payload,
        }
        for seq, payload in enumerate(payloads, 1)
    ]


def change(seq: int, table: str, op: str, **values) -> dict:
    """Build a change log record."""
    ts = parse_ts("2025-01-01") + timedelta(minutes=seq)
    return {
        "seq": seq,
        "ts": ts,
        "received_ts": ts,
        "source_table": table,
        "op": op,
        **values,
    }


def make_shop_dataset() -> dict[str, list[dict]]:
    """Build a dataset with two stores, five single-copy films and eight rentals that each exercise a business rule."""
    return {
        "city": make_records(
            "city",
            (1, "Cartago", 1, "Costa Rica"),
            (2, "London", 2, "Canada"),
            (3, "London", 3, "UK"),
        ),
        "staff": make_records("staff", (1, 1, "clerk"), (2, 2, "manager")),
        "role_grant": make_records(
            "role_grant",
            ("clerk", "role", "emp"),
            ("manager", "role", "admin"),
            ("admin", "role", "emp"),
            ("emp", "execute", "rent"),
            ("emp", "execute", "return"),
            ("emp", "execute", "search"),
            ("admin", "execute", "onboard"),
        ),
        "address": make_records(
            "address",
            (1, "1 Oak St", None, "North", 1),
            (2, "1 Oak St", None, "North", 1),
            (3, "9 Elm Rd", None, "East", 2),
            (4, "5 Ash Ln", None, "West", 3),
        ),
        "rental_customer": make_records(
            "rental_customer",
            (1, 1, "Ana", "Mora", "ana@example.com", 1),
            (2, 2, "Luis", "Vega", None, 3),
        ),
        "film": make_records(
            "film",
            (1, "Iron Matrix", None, 1999, ["Action"]),
            (2, "Two Ways", None, 2001, ["Action", "Drama"]),
            (3, "No Cast", None, 2002, ["Drama"]),
            (4, "matrix 100%", None, 2003, []),
            (5, "Iron Matrix", None, 2004, ["Action"]),
        ),
        "film_actor": make_records(
            "film_actor",
            (1, 1, "Zoe", "Paz"),
            (1, 2, "Al", "Rey"),
            (1, 3, "Al", "Cruz"),
            (2, 4, "Bo", "Diaz, Jr"),
            (4, 1, "Zoe", "Paz"),
            (5, 1, "Zoe", "Paz"),
        ),
        "inventory": make_records(
            "inventory", (1, 1, 1), (2, 2, 2), (3, 3, 1), (4, 4, 1), (5, 5, 2)
        ),
        "rental": make_records(
            "rental",
            (1, parse_ts("2005-05-24 23:00"), 1, 1, 1, parse_ts("2005-05-26 22:59")),
            (2, parse_ts("2005-05-27 10:00"), 1, 2, 1, parse_ts("2005-05-27 12:00")),
            (3, parse_ts("2005-05-27 10:00"), 2, 1, 1, parse_ts("2005-05-30 10:00")),
            (4, parse_ts("2005-06-01 09:00"), 3, 1, 1, parse_ts("2005-06-03 09:00")),
            (5, parse_ts("2005-06-01 09:00"), 4, 2, 1, None),
            (6, parse_ts("2005-06-02 10:00"), 5, 2, 1, parse_ts("2005-07-17 10:00")),
            (7, parse_ts("2005-06-05 10:00"), 1, 1, 1, parse_ts("2005-06-03 10:00")),
            (8, parse_ts("2005-07-20 08:00"), 5, 1, 1, None),
        ),
        "payment": make_records(
            "payment", (40, 1, 1, 1, Decimal("4.99"), parse_ts("2005-05-24 23:00"))
        ),
    }


def make_high_volume_dataset(rentals: int) -> dict[str, list[dict]]:
    """Build the shop dataset with many rentals and a change log that updates 1% of them across the key range."""
    rental_date = parse_ts("2005-05-24")
    rental_rows = make_records(
        "rental",
        *((n, rental_date, 2, 2 if n % 1000 == 1 else 1) for n in range(rentals)),
    )
    change_log = [
        change(
            row["rental_id"], "rental", "U", **row, return_date=parse_ts("2005-05-27")
        )
        for row in rental_rows[::100]
    ]
    change_log += [
        change(
            rentals,
            "rental",
            "I",
            rental_id=rentals,
            rental_date=parse_ts("2006-01-01"),
            inventory_id=1,
            customer_id=1,
        ),
        change(rentals + 1, "rental", "D", rental_id=2),
        change(rentals + 2, "rental_customer", "U", customer_id=2, address_id=4),
    ]
    return {**make_shop_dataset(), "rental": rental_rows, "change_log": change_log}


def make_large_dimension_dataset(members: int, rentals: int) -> dict[str, list[dict]]:
    """Build the shop dataset with large dimension tables and a change log that marks 5% of rentals as returned."""
    tables = make_shop_dataset()
    rental_date = parse_ts("2005-05-24")
    ids = range(members)
    rental_rows = make_records(
        "rental",
        *((n, rental_date, n % members, n // 7 % members) for n in range(rentals)),
    )
    change_log = [
        change(
            row["rental_id"], "rental", "U", **row, return_date=parse_ts("2005-05-27")
        )
        for row in rental_rows[::20]
    ]
    change_log += [
        change(rentals, "rental_customer", "U", customer_id=2, address_id=4),
        change(rentals + 1, "inventory", "D", inventory_id=3),
    ]
    return tables | {
        "address": [
            {
                "address_id": n,
                "address": f"{n} Oak St",
                "city_id": tables["city"][0]["city_id"],
            }
            for n in ids
        ],
        "rental_customer": [{"customer_id": n, "address_id": n} for n in ids],
        "film": [
            {"film_id": n, "title": f"Part {n}", "categories": ["Caper"]} for n in ids
        ],
        "film_actor": make_records(
            "film_actor", *((n, 1, "Ana", f"Paz {n}") for n in ids)
        ),
        "inventory": make_records("inventory", *((n, n, 1) for n in ids)),
        "rental": rental_rows,
        "change_log": change_log,
    }


_CITIES = ["Ávila", "ÁVILA", "Avila", "León", "Луга", "X", "San José", "San José "]
_NAMES = [
    "ana",
    "ANA",
    "Ána",
    "vel-tor o'RAL",
    "ЖЭЛ",
    "жэл",
    "",
    "Bo ",
    " Jr, ,vel\t",
    "4TH",
    None,
]
_EMAILS = [
    "a@example.com",
    "A@Example.com",
    "b@example.com",
    "ñ@example.com",
    "Ñ@example.com",
    "",
    None,
    None,
]
_STREETS = [
    "1 oak st",
    "1 OAK ST",
    "1 oak st ",
    '"9", elm\\rd',
    "",
    " two\nlines\r\n",
    "#5",
    "\\N",
    "null",
]
_TITLES = [
    "Matrix",
    "the MATRIX's end",
    "Mätrix",
    "100% m_trix",
    "1000",
    "a\\b",
    'Ñandú, "the" film ',
    "Ana's hour",
    "ab",
    "ЖЭЛ of the long winter evenings",
    "the long winter evening",
    "",
    "😀 two\nlines",
    "kiln%",
]
_CATEGORIES = [
    ["Caper"],
    ["Niños", "Caper"],
    ["Melodrama", None, "Melodrama"],
    ["Noir"],
    [""],
    [],
    [None],
    None,
]
_FRAGMENTS = [
    "matrix",
    "MATRIX",
    " matrix ",
    "m_trix",
    "m\\atrix",
    "100%",
    "100\\%",
    "\\_",
    "a\\\\b",
    "kiln\\",
    "\\",
    "%",
    "_",
    "__%_____",
    "_" * 40,
    "",
    None,
    "жэл",
    "e%e%e",
    "the long winter evenings",
    "long_winter",
    "😀_t",
    "two_lines",
    "'s ",
    "nowhere",
    "a",
    "ab",
    ".*",
]

# Timestamps at day, year and DST boundaries.
_TIMESTAMPS = [
    parse_ts(text)
    for text in (
        "2022-11-30 12:00",
        "2023-12-30 10:00",
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-02-29 08:00",
        "2024-03-08 02:30",
        "2024-03-10 02:30",
        "2024-07-01",
        "2024-11-03 01:30",
        "2024-12-10 18:00",
        "2025-01-01",
    )
]
_MICROSECOND = timedelta(microseconds=1)
_DURATIONS = [
    timedelta(0),
    -timedelta(3),
    timedelta(hours=5),
    timedelta(2) - _MICROSECOND,
    timedelta(2),
    timedelta(2, minutes=40),
    timedelta(7),
    timedelta(9),
    timedelta(400),
]
_AMOUNTS = [
    Decimal("0.00"),
    Decimal("-1.50"),
    Decimal("4.99"),
    Decimal("99999999.99"),
    None,
]
_LARGE_INT = 2**33


class _DirtyDataGenerator:
    """Generate low-cardinality rows to force key collisions. About a third of foreign keys reference a hot key."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = {
            "city_id": [300, *range(1, 10)],
            "store_id": [1, 2, 3, _LARGE_INT],
            "staff_id": [*range(1, 7)],
            "address_id": [*range(1, 40, 2), _LARGE_INT],
            "customer_id": [*range(1, 40), _LARGE_INT],
            "film_id": [*range(1, 30), _LARGE_INT],
            "inventory_id": [*range(1, 100, 2), _LARGE_INT],
            "rental_id": [*range(1, 900, 3), _LARGE_INT],
            "payment_id": [*range(1, 250), _LARGE_INT],
        }

    def pick(self, values):
        return self.random.choice(values)

    def pointer(self, key: str) -> int | None:
        return self.random.choices(
            [self.ids[key][0], self.pick(self.ids[key]), -7, None], [30, 62, 4, 4]
        )[0]

    def value(self, column: str):
        if column in self.ids:
            return self.pointer(column)
        return self.pick(
            {
                "first_name": _NAMES,
                "last_name": _NAMES[:4] + [None],
                "district": _NAMES,
                "email": _EMAILS,
                "address": _STREETS,
                "address2": _STREETS + [None],
                "phone": ["1", "2", "3", "", None],
                "postal_code": ["007", None],
                "title": _TITLES,
                "description": ["", "one\ntwo", None],
                "categories": _CATEGORIES[:4] * 3 + _CATEGORIES,
                "release_year": [-1, 0, 1999, 10000, 10001, None],
                "amount": _AMOUNTS,
                "activebool": [True, False, None],
                "active": [0, 1, 2, None],
                "create_date": [_TIMESTAMPS[0].date(), None],
                "username": ["u0", "u1", "u2", "U2", "r3", None],
                "city": _CITIES,
                "country": ["Perú", "Chile"],
                "country_id": [1, 2],
            }.get(column, _TIMESTAMPS + [None])
        )

    def values(self, *columns: str) -> dict:
        return {column: self.value(column) for column in columns}

    def row(self, table: str, key: int | None) -> dict:
        row = self.values(*SCHEMAS[table].names) | {get_key_column(table): key}
        if table == "rental" and row["rental_date"] and row["return_date"]:
            row["return_date"] = row["rental_date"] + self.pick(_DURATIONS)
        return row

    def delivered(self, events: list[dict]) -> list[dict]:
        with_duplicates = events + self.random.sample(events, len(events) // 10)
        return self.random.sample(with_duplicates, len(with_duplicates))

    def request(self, seq: int, tables: dict[str, list[dict]]) -> dict:
        kind = self.pick(
            ["rent"] * 3 + ["return"] * 5 + ["onboard"] * 2 + ["search", "audit"]
        )
        record = {
            "seq": seq,
            "ts": self.pick(_TIMESTAMPS),
            "kind": kind,
            "username": self.value("username") or "guest",
        }
        if kind == "rent":
            return record | self.values(
                "customer_id", "inventory_id", "staff_id", "amount"
            )
        if kind == "return":
            open_rental_ids = [
                row["rental_id"]
                for row in tables["rental"]
                if row["return_date"] is None
            ]
            record["rental_id"] = self.pick(
                [self.pointer("rental_id"), self.pick(open_rental_ids), _LARGE_INT + 1]
            )
            return record | {
                "rent_seq": self.pick([None, None, seq + 1, *range(seq - 6, seq + 1)])
            }
        if kind == "onboard":
            customer = self.pick(
                [
                    self.pick(tables["rental_customer"]),
                    self.row("rental_customer", None),
                ]
            )
            customer = self.pick(
                [
                    customer,
                    customer | {"store_id": 2, "first_name": "Eva", "last_name": "Paz"},
                ]
            )
            record |= self.values("address2", "district", "phone", "postal_code")
            record["address"] = self.pick(_STREETS + ["new rd", "NEW RD", None])
            record["city"] = self.pick(
                _CITIES * 2 + ["leon", "луги", "xyz", "", "sanjose", "far away", None]
            )
            return record | {
                column: customer[column]
                for column in ("store_id", "first_name", "last_name", "email")
            }
        return record | {"fragment": self.pick(_FRAGMENTS)}

    def change(self, seq: int) -> dict:
        table = self.pick(
            ["rental"] * 4
            + ["rental_customer"] * 3
            + ["inventory"] * 2
            + ["payment", "staff", "film"]
        )
        key = self.pointer(get_key_column(table))
        op = self.pick("IUUUUD")
        values = (
            {get_key_column(table): key}
            if op == "D" or table == "film"
            else self.row(table, key)
        )
        ts = parse_ts("2025-01-13") + timedelta(minutes=20 * seq)
        received_ts = ts + self.pick(
            [-_MICROSECOND, timedelta(0), timedelta(minutes=20), timedelta(2)]
        )
        return {
            "seq": _LARGE_INT + seq,
            "ts": ts,
            "received_ts": received_ts,
            "source_table": table,
            "op": op,
            **values,
        }


def make_dirty_dataset(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all tables with nulls, orphaned foreign keys, hot keys, duplicates, ties and edge-case strings."""
    generator = _DirtyDataGenerator(seed)
    keyed_tables = (
        "city",
        "staff",
        "address",
        "rental_customer",
        "film",
        "inventory",
        "rental",
        "payment",
    )
    tables = {
        table: [
            generator.row(table, key) for key in generator.ids[get_key_column(table)]
        ]
        for table in keyed_tables
    }

    for index, row in enumerate(tables["staff"]):
        row["store_id"] = generator.ids["store_id"][index % 4]
    for payment, rental in zip(tables["payment"][:150], tables["rental"]):
        payment |= {
            column: rental[column]
            for column in ("rental_id", "customer_id", "staff_id")
        }
        payment["payment_date"] = rental["rental_date"]
    # Make the hot-key copy available and fully populate the hot-key rows so they are not filtered out of results.
    for rental in tables["rental"]:
        if rental["inventory_id"] == 1:
            rental["return_date"] = rental["return_date"] or _TIMESTAMPS[-1]
    tables["inventory"][0] |= {"film_id": 1, "store_id": 1}
    tables["film"][0]["categories"] = ["Niños", "Caper"]
    tables["rental_customer"][0]["address_id"] = 1
    tables["address"][0]["city_id"] = 300

    tables["film_actor"] = [
        {"film_id": film_id, "actor_id": actor_id}
        | (
            generator.values("first_name", "last_name")
            if actor_id
            else {"first_name": "Zoe", "last_name": "Paz"}
        )
        for film_id in [-7, *generator.ids["film_id"]]
        for actor_id in range(3 if film_id == 1 else generator.pick([0, 1, 3, 4]))
    ]
    role_chain = [(f"r{n}", "role", f"r{n + 1}") for n in range(9)]
    tables["role_grant"] = make_records(
        "role_grant",
        *role_chain,
        *role_chain[:2],
        ("r9", "role", "r6"),
        ("r1", "role", "r3"),
        ("r2", "role", "r2"),
        ("u0", "role", "r0"),
        ("u1", "role", "r5"),
        ("u2", "execute", "search"),
        ("r9", "execute", "rent"),
        ("r2", "execute", "onboard"),
        ("r6", "execute", "rent"),
        ("U2", "owner", "r0"),
    )
    tables["desk_request"] = generator.delivered(
        [generator.request(_LARGE_INT + seq, tables) for seq in range(900)]
    )
    tables["change_log"] = generator.delivered(
        [generator.change(seq) for seq in range(300)]
    )
    return tables

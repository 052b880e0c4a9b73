"""Reference implementation that processes one request at a time, used to validate the batch jobs."""

import copy
import re
from collections import Counter

from rentalmart.sources.schemas import SCHEMAS, get_key_column


def capitalize_words(text: str | None) -> str | None:
    return text and re.sub(r"[^\W_]+", lambda match: match[0].capitalize(), text)


def equals_ignore_case(a: str | None, b: str | None) -> bool:
    return a is not None and b is not None and a.lower() == b.lower()


class SerialReference:
    def __init__(self, tables: dict[str, list[dict]]) -> None:
        self.tables = copy.deepcopy(tables)
        self.stored_rentals = {row["rental_id"]: row for row in self.tables["rental"]}
        self.opened_by: dict[int, dict] = {}

    def serve(self, handlers: dict) -> Counter:
        """Process requests in seq order and return their (seq, ...) outcomes, skipping kinds with no handler."""
        requests = {
            request["seq"]: request
            for request in self.tables["desk_request"]
            if request["kind"] in handlers
        }
        return Counter(
            (seq, *handlers[requests[seq]["kind"]](requests[seq]))
            for seq in sorted(requests)
        )

    def table(self, name: str) -> Counter:
        return Counter(
            tuple(row.get(column) for column in SCHEMAS[name].names)
            for row in self.tables[name]
        )

    def find(self, table: str, column: str, value) -> list[dict]:
        return [
            row
            for row in self.tables[table]
            if value is not None and row.get(column) == value
        ]

    def insert(self, table: str, values: dict, **overrides) -> dict:
        key_column = get_key_column(table)
        row = {
            **values,
            **overrides,
            key_column: max((row[key_column] for row in self.tables[table]), default=0)
            + 1,
        }
        self.tables[table].append(row)
        return row

    def rent(self, request: dict) -> tuple:
        if any(
            row.get("return_date") is None
            for row in self.find("rental", "inventory_id", request["inventory_id"])
        ):
            return "UNAVAILABLE", None
        if not all(
            self.find(t, get_key_column(t), request[get_key_column(t)])
            for t in ("inventory", "rental_customer", "staff")
        ):
            return "REJECTED", None
        rental = self.insert(
            "rental", request, rental_date=request["ts"], last_update=request["ts"]
        )
        self.opened_by[request["seq"]] = rental
        self.insert("payment", rental, payment_date=request["ts"])
        return "REGISTERED", rental["rental_id"]

    def take_back(self, request: dict) -> tuple:
        use_rental_id = request["rent_seq"] is None
        rental = (
            self.stored_rentals.get(request["rental_id"])
            if use_rental_id
            else self.opened_by.get(request["rent_seq"])
        )
        if rental is None:
            return "NOT_FOUND", None
        if rental.get("return_date") is not None:
            return "ALREADY_RETURNED", rental["rental_id"]
        rental.update(return_date=request["ts"], last_update=request["ts"])
        return "RETURNED", rental["rental_id"]

    def city_id(self, name: str | None) -> int | None:
        return min(
            (
                row["city_id"]
                for row in self.tables["city"]
                if equals_ignore_case(row["city"], name)
            ),
            default=None,
        )

    def sign_up(self, request: dict) -> tuple:
        existing_customer_ids = [
            row["customer_id"]
            for row in self.find("rental_customer", "store_id", request["store_id"])
            if all(
                equals_ignore_case(row[column], request[column])
                for column in ("first_name", "last_name", "email")
            )
            for address in self.find("address", "address_id", row["address_id"])
            if self.find("city", "city_id", address["city_id"])
        ]
        if existing_customer_ids:
            return "EXISTING", min(existing_customer_ids), None
        if self.city_id(request["city"]) is None or not self.find(
            "staff", "store_id", request["store_id"]
        ):
            return "REJECTED", None, None
        normalized_request = request | {
            c: capitalize_words(request[c])
            for c in ("first_name", "last_name", "address", "address2", "district")
        }
        address = self.insert(
            "address",
            normalized_request,
            city_id=self.city_id(request["city"]),
            last_update=request["ts"],
        )
        account_fields = {
            "email": request["email"] and request["email"].lower(),
            "create_date": request["ts"].date(),
        }
        customer = self.insert(
            "rental_customer", address | account_fields, activebool=True, active=1
        )
        return "CREATED", customer["customer_id"], address["address_id"]

    def resolve_address(self, request: dict) -> tuple:
        city_id = self.city_id(request["city"])
        if city_id is None or request["address"] is None:
            return "REJECTED", city_id, None, None
        matches = [
            row
            for row in self.find("address", "city_id", city_id)
            if equals_ignore_case(row["address"], request["address"])
        ]
        if matches:
            return (
                "EXISTING",
                city_id,
                *min((row["address_id"], row["address"]) for row in matches),
            )
        row = self.insert(
            "address",
            {},
            address=capitalize_words(request["address"]),
            city_id=city_id,
            last_update=request["ts"],
        )
        return "CREATED", city_id, row["address_id"], row["address"]

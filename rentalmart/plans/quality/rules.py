"""Data quality constraints for the operational tables, keyed by table name."""

REQUIRED_COLUMNS = {
    "address": ["city_id"],
    "rental_customer": ["store_id", "first_name", "last_name", "address_id"],
    "inventory": ["film_id", "store_id"],
    "rental": ["rental_date", "inventory_id", "customer_id", "staff_id"],
    "payment": ["rental_id", "amount", "payment_date"],
}

NATURAL_KEYS = {
    "address": ["city_id", "address"],
    "film": ["title"],
    "rental_customer": ["store_id", "first_name", "last_name", "email"],
    "rental": ["rental_date", "inventory_id", "customer_id"],
}

# Sign-up matches these columns case-insensitively, so the uniqueness check does too.
CASELESS_COLUMNS = {"rental_customer": ["first_name", "last_name", "email"]}

PREDICATES = {
    "film": {"year_range": "release_year BETWEEN 0 AND 10000"},
    "rental_customer": {"active_range": "active BETWEEN 0 AND 1"},
    "rental": {"return_order": "return_date >= rental_date"},
    "payment": {"amount_sign": "amount >= 0"},
}

# Maps each foreign key to its parent table, where the referenced column has the same name.
FOREIGN_KEYS = {
    "address": {"city_id": "city"},
    "rental_customer": {"store_id": "staff", "address_id": "address"},
    "film_actor": {"film_id": "film"},
    "inventory": {"film_id": "film", "store_id": "staff"},
    "rental": {
        "inventory_id": "inventory",
        "customer_id": "rental_customer",
        "staff_id": "staff",
    },
    "payment": {
        "customer_id": "rental_customer",
        "staff_id": "staff",
        "rental_id": "rental",
    },
}

"""Small synthetic advert tables for tests, including deliberately invalid values."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.sources.tables import (
    ADVERT_SCHEMA,
    APPRAISALS,
    LISTING_FEED,
    LISTING_UPLOADS,
    LISTINGS,
)

NAN, INFINITY = float("nan"), float("inf")
SCHEMAS = {
    table.name: to_arrow_schema(table.schema)
    for table in (LISTINGS, LISTING_UPLOADS, LISTING_FEED, APPRAISALS)
}
START = datetime(2024, 12, 27, 23, 59, 59)

# The last two fuel types sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_VALUES = {
    "model": [None, "", " ", "NaN", " nan ", "Tourée", "Tourée", "long, " * 600],
    "year": [None, None, 1970, 0],
    "price": [None, None, 0, -500, 99999],
    "transmission": [None, "", " ", "manual", 'it\'s \\ "odd"'],
    "mileage": [None, None, 0, -1, 10, 2, 999999],
    "fuel_type": [None, "", "NaN", "Diesel ", "Ｄ", "\U0001f697"],
    "engine_size": [None, NAN, INFINITY, -INFINITY, 0.0, -1.0],
}
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "n/a",
        "12,995",
        "£12995",
        "41k",
        "4.10E+04",
        "1.6f",
        "0x10",
        "٢٠١٩",
        "2019\n",
        "\t2019",
    ),
    *(
        "2019.",
        ".5",
        "+",
        "--1",
        "20 19",
        " 2019 ",
        "2019.7",
        "-0.5",
        "+7",
        "0000000000000041000",
    ),
    *(
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "99999999999999999999999",
    ),
]


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the four advert tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_advert(rng: random.Random, edge_case_rate: float = 0.0) -> dict:
    """Generate an advert whose price decreases with age and mileage.

    Each field is replaced by an edge-case value with probability ``edge_case_rate``.
    """
    age = min(int(rng.expovariate(0.3)), 14)
    mileage = rng.choice([1, 1000]) * max(1, int(age * 8 + rng.gauss(10, 6)))
    fuel = rng.choices(["Diesel", "Petrol", "Hybrid"], [6, 4, 1])[0]
    advert = {
        "model": rng.choices(["Alder", "Birch", "Cedar", "Rowan"], [20, 8, 3, 1])[0],
        "year": 2024 - age,
        "price": int(
            34000 * 0.86**age
            - mileage / 30
            + 3000 * (fuel == "Hybrid")
            + rng.gauss(0, 1500)
        ),
        "transmission": rng.choices(["Automatic", "Manual"], [3, 2])[0],
        "mileage": mileage,
        "fuel_type": fuel,
        "engine_size": rng.choice([1.0, 1.6, 2.0, 3.0]),
    }
    return {
        name: (
            rng.choice(EDGE_CASE_VALUES[name])
            if rng.random() < edge_case_rate
            else advert[name]
        )
        for name in advert
    }


def misspelt_listings() -> list[dict]:
    """Generate listings with noise-free prices, 3,000 of which have a unique spelling of their fuel type."""
    rng, listings = random.Random(17), []
    for key in range(6000):
        age = rng.randrange(4)
        mileage = rng.choice([10_000, 60_000])
        fuel = (
            f"Diesel {key}" if key % 2 else rng.choice(["Diesel", "Petrol", "Hybrid"])
        )
        price = int(
            34000 * 0.6**age
            - mileage / 30
            + 6000 * (fuel == "Hybrid")
            + 900 * (key < 8)
        )
        overrides = {
            "listing_id": key,
            "year": 2024 - age,
            "price": price,
            "mileage": mileage,
            "fuel_type": fuel,
        }
        listings.append(make_advert(rng) | overrides)
    return listings


def dealership_listings() -> list[dict]:
    """Generate enough listings to measure model accuracy, with an edge-case value in about one row in eight."""
    rng = random.Random(11)
    return [{"listing_id": key, **make_advert(rng, 0.02)} for key in range(4000)]


def edge_case_tables() -> dict[str, list[dict]]:
    """Generate tables with missing values, unusual strings, ties, duplicates, late messages and singleton levels."""
    rng = random.Random(7)
    ids = [-(2**63), -3, 0, 2**63 - 1, *range(2**33, 2**33 + 496)]
    listings = [{"listing_id": key, **make_advert(rng, 0.12)} for key in ids]
    for i, listing in enumerate(listings[10:22]):
        listing.update(make_advert(rng), fuel_type=f"Only {i}")

    uploads = [dict.fromkeys(ADVERT_SCHEMA.names)]
    uploads += [
        {
            name: str(value)
            for name, value in make_advert(rng, 0.1).items()
            if value is not None
        }
        for _ in range(60)
    ]
    uploads += [dict.fromkeys(ADVERT_SCHEMA.names, text) for text in EDGE_CASE_NUMBERS]

    feed, appraisals = [], []
    for i in range(240):
        sent_at = START + timedelta(hours=rng.randrange(40) * 9)
        received_at = sent_at + timedelta(hours=rng.choice([0, 0, 1, 200, -3]))
        listing_id = rng.choice([ids[5], rng.choice(ids), 77_000 + rng.randrange(30)])
        message = {
            "message_id": i,
            "listing_id": listing_id,
            "received_at": received_at,
            **make_advert(rng, 0.12),
        }
        message |= {"fuel_type": "Electric", "year": 2025} if i % 25 == 0 else {}
        feed.append(message | {"sent_at": None if i % 9 == 0 else sent_at})

        price = make_advert(rng, 0.2)["price"]
        estimate = (
            rng.choice([None, NAN, INFINITY, -40.0])
            if i % 7 == 0
            else (price or 0) + rng.gauss(90, 900)
        )
        appraisals.append(
            {
                "appraisal_id": i,
                "listing_id": rng.choice(
                    [listing_id, listing_id, rng.choice(ids[:24]), None]
                ),
                "appraiser": (
                    "once" if i == 1 else rng.choice(["acme", "Acme", "", None])
                ),
                "appraised_at": None if i % 11 == 0 else sent_at,
                "price": price,
                "estimate": estimate,
            }
        )
    appraisals.append({"appraisal_id": -1, "appraiser": "never usable"})
    return {
        "listings": listings,
        "listing_uploads": uploads + uploads[::5],
        "listing_feed": rng.sample(feed + feed[::6] + feed[3:4] * 100, 380),
        "appraisals": rng.sample(
            appraisals + appraisals[::6] + appraisals[3:4] * 100, 382
        ),
    }


def constant_tables() -> dict[str, list[dict]]:
    """Generate tables whose non-key columns are constant and whose listings have no mileage."""
    common_fields = {
        "model": "Alder",
        "year": 2019,
        "price": 9999,
        "transmission": "Manual",
        "fuel_type": "Diesel",
    }
    return {
        "listings": [
            {"listing_id": key, "engine_size": 1.6, **common_fields}
            for key in range(49)
        ],
        "listing_uploads": [
            {name: str(value) for name, value in common_fields.items()}
        ],
        "listing_feed": [
            {
                "message_id": 1,
                "listing_id": 1,
                "received_at": START,
                "mileage": 7,
                **common_fields,
            }
        ],
        "appraisals": [
            {"appraisal_id": key, "listing_id": key, "price": 9999, "estimate": 9000.1}
            for key in range(49)
        ],
    }

"""Generate a small register by sampling boundary and malformed values, so that ties and edge cases are common.

All data is synthetic, including the names, phone numbers and intentionally malformed JSON.
"""

import json
from datetime import date, timedelta
from random import Random

from brokerlake.feeds import FEEDS, RECORD_KEYS, ACCESSED_AT_COL
from tests.support import CRAWL_START

BUSIEST_AGENT = "R5000000A"
REGISTRATION_NUMBERS = [
    BUSIEST_AGENT,
    "R011469G",
    "R011469F",
    "R011469H",
    "r5000000a",
    "",
    'R"7\\',
    "R9\U0001f3e0",
    "R9Ａ",
]
REGISTRATION_NUMBERS += [f"R{serial:07d}B" for serial in range(0, 4_000_000, 160_000)]

LOAD_TIMESTAMPS = [
    "2024-01-05 01:00:00 ",
    "2024-01-05 01:00:00",
    "2024-02-09 01:00:00 ",
    "2024-03-15 01:00:01 ",
    "2024-07-01 00:00:00",
    "2024-11-03 01:30:00 ",
    "2025-01-01 00:00:00 ",
    "2025-03-09 02:30:00 ",
    "2025-06-01 00:00:00",
    " 2024-08-01 00:00:00",
    "2024-02-30 00:00:00",
    "2024-05-05 24:00:00",
    "yesterday",
]
DAYS = [
    *(
        f"{year}-{month_day}T00:00:00"
        for year in (2022, 2023, 2024)
        for month_day in ("01-01", "04-01", "12-31")
    ),
    *(
        "2023-01-02",
        "2023-04-02",
        "2024-02-29",
        "2023-07-01",
        "2024-03-31T23:30:00-05:00",
    ),
    *(
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "2024-1-5",
        " 2024-01-05",
    ),
    *("31/12/2022", "", None),
]
TOWNS = [
    "ALDER",
    "ALDEN",
    "BIRCH/VALE",
    "alder",
    "ALDER ",
    "ALDEX",
    "ÅLDÉR",
    "BIRCH",
    "",
    " ",
    None,
]
DISTRICTS = [
    "01",
    "1",
    " 02",
    "2 ",
    "03",
    "00",
    "77",
    "9" * 18,
    "9" * 19,
    "D01",
    "+1",
    "1\n",
    "١",
    "",
    None,
]
PLACES = ["Quay", "quay", 'The "Rise", East', "Côte\nHill", "", None]
CLIENTS = ["Buyer", "BUYER ", "Seller", "Vendeur É", "vendeur é", " ", None]
NAMES = [
    "Ana Lim",
    " ana  LIM ",
    "Anna Lim",
    "Ana Lin",
    "Ána Lim",
    "na Lim",
    "Ana Li\U0001f3e0",
    "Bo Ng",
]
NAMES += ["Ob Ng", "a", "b", " ", None]
MOBILES = [
    "81034300",
    "81034299",
    "98999999",
    "99000000",
    "85550100",
    "8555 0100",
    "+0085550100",
    "n/a",
    "",
]
MOBILES += [str(number) for number in range(81035290, 81035320)]
LICENSES = ["L1", "L1", "L2", "L3", "", None]
PROFILES = [f"profile-{serial}" for serial in range(60)] + ["", None]
SNAPSHOTS = [
    date(2023, 1, 1),
    date(2023, 4, 1),
    date(2023, 7, 1),
    date(2024, 1, 1),
    date(2024, 4, 1),
]
DISTRICT_LOOKUP = [
    (1, "North", "Inner"),
    (2, ' "Bay", East ', ""),
    (104, "West", "Outer"),
]
ITEM_SECONDS = [0, 0.05, 0.15, 0.25, -0.35, -900, 60, 1.000001, 5000]

EDGE_CASE_BODIES = [
    None,
    "",
    " \t\r\n",
    " ",
    "<html>busy</html>",
    '{"data":[{"id":"t1"}',
    '{"data":[]} trailing',
    '{"data":[]}{"data":[]}',
    '{"data":[]},{"seal":"0"}',
    '{"data":[]}],"other":[1',
    '{"data":[{"id":"t1"},]}',
    "{'data':[]}",
    '{"data":[{"id":NaN}]}',
    '{"data":[{"id":01}]}',
    '{"data":5,"note":}',
    '[{"data":[]}]',
    '"data"',
    '""',
    "null",
    "7",
    "{}",
    '{"Data":[],"nested":{"data":[]}}',
    '{"data":null}',
    '{"data":{"error":"lookup failed"}}',
    '{"data":"[]"}',
    '{"data":""}',
    '{"data":[null]}',
    '{"data":[[]]}',
    '{"data":[{"id":"t1"},3]}',
    '{"data":["{}"]}',
    '{"data":[{}]}',
    '{"data":[{"twice":1,"twice":2,"nested":{"k":1,"k":2},"huge":1e300,"long":'
    + "9" * 50
    + "}]}",
    '\n{ "seal": [1], "error": "none", "values": 2,\n "data": [ ] }\n',
    '{"data":[{"id":9,"ID":"t2","district":9,"client":true,"property":{"z":1, "a":[null, "\\u00f4"]}}]}',
    '{"data":[{"id":"","town":"A\\"B\\\\","source":{"id":"desk"},"storey":-1.5,"tags":[],"a.b":"1"}]}',
]


def build_edge_case_register(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, skewed so that one agent has about a third of the deliveries."""
    rng = Random(seed)
    return {
        **{
            feed: _with_duplicates(rng, [_random_delivery(rng) for _ in range(260)])
            for feed in FEEDS
        },
        "agents": _with_duplicates(
            rng,
            [_random_profile(rng, _random_registration_number(rng)) for _ in range(45)],
        ),
        "mobile_numbers": _with_duplicates(
            rng, [_random_contact(rng) for _ in range(24)]
        ),
        "directory_entries": _with_duplicates(rng, _random_directory(rng)),
        "feed_pages": _random_pages(rng),
        "fetch_log": _with_duplicates(rng, _random_log(rng)),
        "districts": [
            {
                "property_district_number": district,
                "region": region,
                "central_region_category": category,
            }
            for district, region, category in DISTRICT_LOOKUP
        ],
        "towns": [
            {
                "property_town": town,
                "region": region,
                "central_region_category": "Outer\\",
            }
            for town, region in [
                ("ALDER", "North"),
                ("ALDEN", "South"),
                ("BIRCH/VALE", "Two\nLines"),
            ]
        ],
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_registration_number(rng: Random) -> str | None:
    return rng.choice([*REGISTRATION_NUMBERS[:-3], None])


def _random_trading_agent(rng: Random) -> str:
    return BUSIEST_AGENT if rng.random() < 1 / 3 else rng.choice(REGISTRATION_NUMBERS)


def _random_delivery(rng: Random) -> dict:
    return {
        "id": (
            rng.choice([None, "", "0"])
            if rng.random() < 0.1
            else f"t{rng.randrange(110)}"
        ),
        "transactiondate": rng.choice(DAYS),
        "town": rng.choice(TOWNS),
        "district": rng.choice(DISTRICTS),
        "generallocation": rng.choice(PLACES),
        "property": rng.choice(["Flat", "Villa", None]),
        "client": rng.choice(CLIENTS),
        "rentaltype": rng.choice(["Room", "Unit", None]),
        "registrationnumber": _random_trading_agent(rng),
        ACCESSED_AT_COL: (
            LOAD_TIMESTAMPS[0] if rng.random() < 0.4 else rng.choice(LOAD_TIMESTAMPS)
        ),
    }


def _random_profile_id(rng: Random, registration_number: str | None) -> str | None:
    return (
        f"profile-{registration_number}" if rng.random() < 0.7 else rng.choice(PROFILES)
    )


def _random_profile(rng: Random, registration_number: str | None) -> dict:
    return {
        "id": _random_profile_id(rng, registration_number),
        "registrationnumber": registration_number,
        "name": rng.choice(NAMES),
        "businessname": rng.choice(["Alias", "", None]),
        "validitydatestart": rng.choice(DAYS),
        "validitydateend": rng.choice(DAYS),
        "currentea": rng.choice(["Oak Homes", "OAK HOMES", None]),
        "licensenumber": rng.choice(LICENSES),
        "contactnumber": rng.choice([*MOBILES[:14], None]),
        ACCESSED_AT_COL: rng.choice(LOAD_TIMESTAMPS),
    }


def _random_contact(rng: Random) -> dict:
    registration_number = (
        BUSIEST_AGENT if rng.random() < 0.2 else _random_registration_number(rng)
    )
    return {
        "mobile_number": rng.choice(MOBILES),
        "id": _random_profile_id(rng, registration_number),
        "registration_number": registration_number,
        ACCESSED_AT_COL: rng.choice(LOAD_TIMESTAMPS[:3]),
    }


def _random_directory(rng: Random) -> list[dict]:
    entries = [
        {"profiletype": 1, "name": "Oak Homes", "snapshot_date": date(2022, 10, 1)}
    ]
    for registration_number in [*REGISTRATION_NUMBERS[:-2], BUSIEST_AGENT, None]:
        profile = _random_profile(rng, registration_number)
        for snapshot_date in SNAPSHOTS:
            for column, value in _random_profile(rng, registration_number).items():
                if rng.random() < 0.15:
                    profile[column] = value
            profile_type = rng.choice([2] * 8 + [1, None])
            entries.append(
                {**profile, "snapshot_date": snapshot_date, "profiletype": profile_type}
            )
    return entries


def _random_body(rng: Random, record_count: int) -> str:
    deliveries = [_random_delivery(rng) for _ in range(record_count)]
    records = [
        {key: row[field] for field, key in RECORD_KEYS.items() if rng.random() < 0.9}
        for row in deliveries
    ]
    return json.dumps(
        {
            "data": [
                {**record, "registrationNumber": "someone else"} for record in records
            ]
        }
    )


def _random_pages(rng: Random) -> list[dict]:
    responses = [
        (rng.choice(REGISTRATION_NUMBERS), rng.choice(FEEDS), 1, body)
        for body in EDGE_CASE_BODIES
    ]
    for registration_number in REGISTRATION_NUMBERS[:14]:
        for feed in (*FEEDS, "shops", ""):
            last_page = rng.choice([1, 1, 2, 3])
            for page_number in range(
                rng.choice([0, 1, 1, 1, 1, 2]), last_page + rng.choice([1, 1, 1, 3])
            ):
                record_count = rng.choice(
                    [100, 100, 101] if page_number < last_page else [0, 3, 99, 100]
                )
                body = (
                    rng.choice(EDGE_CASE_BODIES)
                    if rng.random() < 0.1
                    else _random_body(rng, record_count)
                )
                responses.append((registration_number, feed, page_number, body))
    pages = []
    for page_id, (registration_number, feed, page_number, body) in enumerate(
        _with_duplicates(rng, responses)
    ):
        offset_seconds = rng.choice([0, 60, 299, 300, 43_200, rng.randrange(900)])
        requested_at = CRAWL_START + timedelta(seconds=offset_seconds)
        latency = timedelta(microseconds=rng.randrange(-1000, 900_000))
        pages.append(
            {
                "page_id": page_id,
                "run_id": rng.choice([1, 1, 1, 1, 2]),
                "feed": feed,
                "registration_number": registration_number,
                "page_number": page_number,
                "requested_at": requested_at,
                "received_at": None if rng.random() < 0.1 else requested_at + latency,
                "http_status": rng.choice([200] * 6 + [500, None]),
                "body": body,
            }
        )
    return pages


def _random_log(rng: Random) -> list[dict]:
    runs = {
        1: (230, range(1, 231)),
        2: (300, [*range(1, 150), *range(151, 260)]),
        3: (2, range(-1, 5)),
        4: (2**62, range(2, 9)),
        5: (200, range(1, 201)),
    }
    unfinished = {(1, 205), (3, 4), (4, 2)}
    items = []
    for run_id, (total_items, item_numbers) in runs.items():
        finished_at = CRAWL_START
        for item_number in item_numbers:
            finished_at += timedelta(
                seconds=rng.choice([0] * 20 + [60, 60, 60.000001, 59.999999])
            )
            duration = timedelta(seconds=rng.choice(ITEM_SECONDS))
            items.append(
                {
                    "run_id": run_id,
                    "item_number": item_number,
                    "total_items": total_items,
                    "registration_number": _random_trading_agent(rng),
                    "started_at": finished_at - duration,
                    "finished_at": (
                        None if (run_id, item_number) in unfinished else finished_at
                    ),
                }
            )
    return items

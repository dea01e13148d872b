"""Generate a small test dataset made up mostly of edge cases.

All data is synthetic, including the malformed JSON. Values are drawn from short lists of boundary
cases to produce duplicate keys, tied timestamps and nulls in every nullable column.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

ABSENT = object()

ISO3_CODES = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "GGG", "aaa"]
ISO2_CODES = ["AA", "AA", "BB", "CC", "aa", "ZZ", None]
NAMES = [
    "Alba",
    "alba",
    " Alba ",
    "Ölburg",
    "Port Alba, North Quay",
    "a%_.*",
    "",
    " ",
    None,
]
METER_SERIALS = ["M1", "M1", "M1", "M2", "m1", " M1", "M3", None]
ROUTES = ["R1", "R2", "r1", None]
ALARMS = ["leak", " LEAK ", "backflow", "tamper", "", None]
COORDINATES = [
    (0, 179.995),
    (0, -179.99),
    (0.02, -179.98),
    (89.99, 10),
    (89.99, -170),
    (10, 20),
    (10, 20),
    (10.025, 20),
    (10.05, 20.001),
    (10.4, 20),
    (95, 20),
    (10, None),
]
RUNS = [
    (datetime(2026, 2, 27, 23, 55), "z"),
    (datetime(2026, 2, 28, 0, 0), "b"),
    (datetime(2026, 2, 28, 0, 0), "a"),
    *((datetime(2026, 3, 1, hour), "it's " + "za"[hour % 2]) for hour in range(7)),
]
# Covers month boundaries, lookback window boundaries and New York's spring-forward DST gap.
TIME_WINDOW_STARTS = [
    datetime(2025, 3, 9, 1),
    datetime(2025, 4, 30, 22),
    datetime(2026, 1, 30, 22),
    datetime(2026, 2, 22, 21),
    datetime(2026, 2, 23, 21),
    datetime(2026, 2, 28, 21),
]
MALFORMED_BODIES = [
    "",
    " ",
    "<p>\né</p>",
    '[{"cca3":"AAA"}',
    "{} {}",
    "[1] x",
    "{'a':1}",
    "null",
    "7",
]
REQUEST_KINDS = [
    "code",
    "code",
    "name",
    "region",
    "subregion",
    "keyword",
    "station",
    "geo",
    "bounds",
]


class RandomDataGenerator(Random):
    def one(self, *choices):
        return self.choice(choices)

    def rarely(self, default, *edge_cases, chance: float = 0.15):
        return self.choice(edge_cases) if self.random() < chance else default

    def some(self, choices: list, most: int = 3) -> list | None:
        return self.rarely(self.choices(choices, k=self.randint(0, most)), None)

    def decimal(self, *choices) -> Decimal | None:
        value = self.choice(choices)
        return None if value is None else Decimal(str(value))

    def time(self) -> datetime:
        minutes = 60 * self.randrange(6) + self.rarely(0, 1, 30, 59)
        return self.choice(TIME_WINDOW_STARTS) + timedelta(minutes=minutes)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    dice = RandomDataGenerator(seed)
    return {
        "country_responses": _responses(dice, _generate_country_call, per_run=16),
        "feed_responses": _responses(dice, _generate_feed_call, per_run=16),
        "countries": [
            _generate_country(dice, country_id, code)
            for country_id, code in enumerate(ISO3_CODES[2:], 1)
        ],
        "weather_history": _deduplicate_and_assign_ids(
            (_generate_weather_reading(dice) for _ in range(120)), "city"
        ),
        "air_history": _deduplicate_and_assign_ids(
            (_generate_air_reading(dice) for _ in range(500)), "station_id"
        ),
        "lookup_requests": [
            _generate_lookup_request(dice, request_id) for request_id in range(200)
        ],
        **_generate_meter_tables(dice),
    }


def _drop_absent_fields(**fields) -> dict:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def _responses(dice: RandomDataGenerator, generate_call, per_run: int) -> list[dict]:
    rows = []
    for index in range(per_run * len(RUNS)):
        run_ts, execution_id = dice.rarely(RUNS[index // per_run], *RUNS)
        request, payload = generate_call(dice)
        status = dice.rarely(200, 0, 0, 304, 404, 429, 503)
        body = dice.rarely(f" {json.dumps(payload)}\n", *MALFORMED_BODIES, chance=0.06)
        ok = status in (200, 304)
        row = {
            "response_id": 40_000 * index,
            "execution_id": execution_id,
            "run_ts": run_ts,
            "url": f"https://service.example/{dice.randrange(12)}",
            "status": status,
            "ok": ok,
            "elapsed_ms": dice.randrange(500),
            "body": body if ok else dice.one(body, "timeout", "Timeout", "𝄞" * 300),
            **request,
        }
        rows += [row] * dice.rarely(1, 2, 3)
    dice.shuffle(rows)
    return rows


def _generate_country_call(dice: RandomDataGenerator) -> tuple[dict, object]:
    field_set = dice.choice(
        ["basic", "geo", "culture", "region"] * 2 + ["wide", "political", "x"]
    )
    codes = dice.sample(ISO3_CODES, dice.randrange(8)) + dice.rarely(
        [], ["AAA"] * 2, [None], [ABSENT]
    )
    records = [
        dice.rarely(_record(dice, code), None, "text", 5, [], chance=0.05)
        for code in codes
    ]
    request = {
        "field_set": field_set,
        "region_name": dice.one("east", "west", "East", None),
    }
    return request, dice.rarely(records, {"message": "no"}, chance=0.05)


def _record(dice: RandomDataGenerator, code: object) -> dict:
    native_name = dice.one(
        {"zz": {"common": "ж"}, "aa": None}, {}, None, "text", ABSENT
    )
    name = _drop_absent_fields(
        common=dice.rarely("Alba", *NAMES), official="Republic", nativeName=native_name
    )
    return _drop_absent_fields(
        cca2=dice.choice(ISO2_CODES),
        cca3=code,
        CCA3="wrong case",
        ccn3=dice.one("004", None, ABSENT),
        name=dice.rarely(name, None, "text", [], {}, ABSENT),
        capital=dice.rarely(["A", "B"], ["B", "A"], [None], [], None, "text", ABSENT),
        region=dice.rarely("East", "east", None, ABSENT),
        area=dice.rarely(2.675, -0.005, 1e3, 1e15, "wide", None, ABSENT),
        population=dice.rarely(
            100, 110, 111, 89, 0, -5, 2.5, "many", None, ABSENT, chance=0.5
        ),
        latlng=dice.rarely(
            [1.0000005, -2.0000005], [], [1], ["n", 3], [1e5, 1], None, {}, ABSENT
        ),
        landlocked=dice.one(True, False, None, "perhaps", ABSENT),
        borders=dice.some(ISO3_CODES),
        languages=dice.one({"b": "B", "a": "A", "É": "E"}, {}, None, ["a"], ABSENT),
        currencies=dice.one({"XXX": {"symbol": "¤"}}, ABSENT),
        timezones=dice.some(["UTC", "UTC+05:30"]),
        flag="🇦🇦",
        flags=dice.rarely({"svg": "a.svg"}, {}, None, "text", ABSENT),
        independent=dice.one(True, False, None),
        unMember=dice.one(True, False, ABSENT),
    )


def _generate_feed_call(dice: RandomDataGenerator) -> tuple[dict, object]:
    def generate_number():
        valid_value = dice.one(1, -2.675, 999.994, 1e2, 0.005, None, ABSENT)
        return dice.rarely(valid_value, 999.995, 1e30, "n/a", True, {}, chance=0.006)

    iso_time = dice.time().isoformat(dice.one(" ", "T"), dice.one("minutes", "seconds"))
    invalid_times = ("2026-02-30 10:00", "2026-03-01", f"{iso_time}Z", "", None, ABSENT)
    time = dice.rarely(iso_time, *invalid_times, chance=0.03)
    request = {
        "feed": dice.rarely(dice.one("air", "weather"), "Air", chance=0.03),
        "country_code": dice.rarely(dice.one("AA", "BB"), "ÅÅÅ", chance=0.01),
        "city": dice.rarely(
            dice.one("Alba", "alba", "é" * 100), "x" * 101, chance=0.01
        ),
    }
    if request["feed"] == "weather":
        current = _drop_absent_fields(
            time=time, temperature_2m=generate_number(), weather_code=generate_number()
        )
        return request, _drop_absent_fields(latitude=generate_number(), current=current)
    data = _drop_absent_fields(
        idx=dice.rarely(dice.randrange(4), None, ABSENT, chance=0.02),
        aqi=dice.rarely(
            dice.one(50, 151, "151", "-", None, ABSENT), 2**31, "?", chance=0.02
        ),
        dominentpol=dice.rarely("pm25", "x" * 11, chance=0.01),
        city=dice.rarely(
            {"name": dice.choice(NAMES), "url": "u", "geo": [1.5]}, "text", ABSENT
        ),
        time=_drop_absent_fields(
            s=time, tz=dice.one("+05:30", "-00:30", "0530", ABSENT), v=generate_number()
        ),
        iaqi={
            "t": _drop_absent_fields(v=generate_number()),
            "pm25": dice.rarely(_drop_absent_fields(v=generate_number()), None, 3),
        },
    )
    return request, _drop_absent_fields(
        data=dice.rarely(data, {}, {"other": 1}, "text", [1], None, ABSENT)
    )


def _generate_country(dice: RandomDataGenerator, country_id: int, code: str) -> dict:
    load_times = (datetime(2025, 1, 1), datetime(2027, 1, 1), None)
    return {
        "id": country_id,
        "code_iso2": dice.choice(ISO2_CODES),
        "code_iso3": code,
        "name_common": dice.choice(NAMES),
        "name_official": dice.choice(NAMES),
        "capital": dice.some(NAMES),
        "region": dice.one("East", "east", "", None),
        "subregion": dice.one("East", "Ölburg", None),
        "area": dice.decimal(-1, 0.01, 7, None),
        "landlocked": dice.one(True, True, False, None),
        "population": dice.one(100, 0, 111, None),
        "languages": dice.one("{}", None),
        "timezones": dice.some(
            ["UTC", "UTC+01:00", "UTC-00:30", "UTC+1", "GMT", "+01:00", None]
        ),
        "borders": dice.some([*ISO3_CODES, None], most=2),
        "first_loaded_at": dice.choice(load_times),
        "last_updated_at": dice.choice(load_times),
        "version": dice.one(0, 1, 2, None),
    }


def _deduplicate_and_assign_ids(rows, location_col: str) -> list[dict]:
    rows_by_key = {(row[location_col], row["measured_at"]): row for row in rows}
    return [
        {"id": row_id, **row} for row_id, row in enumerate(rows_by_key.values(), -3)
    ]


def _generate_weather_reading(dice: RandomDataGenerator) -> dict:
    return {
        "city": dice.choice(NAMES[:4]),
        "measured_at": dice.time(),
        "country": dice.choice(ISO2_CODES),
        "temperature": dice.decimal(-0.01, 20.5, None),
        "precipitation": dice.decimal(0, 1.25, None),
        "wind_speed": dice.decimal(3, None),
    }


def _generate_air_reading(dice: RandomDataGenerator) -> dict:
    latitude, longitude = dice.choice(COORDINATES)
    return {
        "station_id": dice.rarely(dice.randrange(3), *range(20), chance=0.4),
        "measured_at": dice.time()
        + timedelta(microseconds=dice.rarely(0, 1, chance=0.03)),
        "city_name": dice.choice(NAMES),
        "country_code": dice.choice(ISO2_CODES),
        "latitude": dice.decimal(latitude),
        "longitude": dice.decimal(longitude),
        "aqi": dice.one(-1, 50, 51, 150, 151, 151, 200, 300, 301, 999, None),
        "pm25": dice.decimal(-1, 0, 35.5, None),
        "humidity": dice.decimal(0, 100, 100.01, None),
        "execution_id": dice.one("a", "A", None),
    }


def _generate_lookup_request(dice: RandomDataGenerator, request_id: int) -> dict:
    def generate_point() -> tuple:
        latitude, longitude = dice.choice(COORDINATES)
        latitude += dice.one(0, 0, 0.013, -0.3, 0.46)
        return dice.rarely(latitude, None, math.nan, math.inf, -1e300), longitude

    terms = [
        " aaa ",
        "BBB",
        "ccc",
        "aa",
        "A",
        "ÖL",
        "%",
        "east",
        "alba, north qua",
        "albx",
    ]
    return {
        "request_id": request_id,
        "requested_at": dice.choice(RUNS)[0]
        + timedelta(hours=dice.one(-30, -0.5, 0, 0.5, 900)),
        "kind": dice.rarely(dice.choice(REQUEST_KINDS), "Geo", chance=0.05),
        "term": dice.choice(NAMES + terms),
        "station_id": dice.one(0, 1, 1, 7, 999, None),
        **dict(
            zip(
                ["lat1", "lng1", "lat2", "lng2"],
                generate_point() + generate_point(),
                strict=True,
            )
        ),
    }


def _generate_meter_tables(dice: RandomDataGenerator) -> dict[str, list[dict]]:
    def add_extract_metadata(rows) -> list[dict]:
        extract_times = (
            datetime(2026, 2, 19),
            datetime(2026, 2, 20),
            datetime(2026, 3, 1),
            None,
        )
        return [
            {
                "id": n,
                "execution_id": f"e{n % 7}",
                "extracted_at": dice.choice(extract_times),
                **row,
            }
            for n, row in enumerate(rows)
        ]

    def generate_reading() -> dict:
        return {
            "meter_serial": dice.choice(METER_SERIALS),
            "timestamp_utc": dice.rarely(
                dice.time(), None, datetime(2026, 3, 2), chance=0.02
            ),
            "index_value": dice.one(0, 5, 100, 130, 4_294_967_295, None),
        }

    def generate_date() -> date | None:
        return dice.rarely(
            date(2026, 2, 21) + timedelta(dice.randrange(12)), None, chance=0.03
        )

    leak_readings = [
        {
            "meter_serial": "LEAKY",
            "timestamp_utc": datetime(2026, 2, 9, 23) + timedelta(minutes=30 * step),
            "index_value": dice.rarely(step, None, 0, chance=0.02),
        }
        for step in range(150)
    ]
    account_payloads = (
        '{"account":{"name":"Ann\\n"}}',
        '{"account":{}}',
        '{"account":1}',
        "{",
        None,
    )
    return {
        "telemetry": add_extract_metadata(
            [generate_reading() for _ in range(400)] + leak_readings
        ),
        "manual_reads": add_extract_metadata(
            {**generate_reading(), "read_comment": "a\nb"} for _ in range(120)
        ),
        "daily_backflow": add_extract_metadata(
            {
                "meter_serial": dice.choice(METER_SERIALS),
                "backflow_date": generate_date(),
                "backflow_volume": dice.decimal(
                    -1, 0, 0.001, 10, 10.001, 100, 100.001, 5, None
                ),
                "backflow_count": dice.one(1, None),
            }
            for _ in range(200)
        ),
        "meter_alarms": add_extract_metadata(
            {
                "meter_serial": dice.choice(METER_SERIALS),
                "alarm_date": generate_date(),
                "alarm_types": dice.some(ALARMS),
            }
            for _ in range(120)
        ),
        "meters": add_extract_metadata(
            {
                "meter_serial": dice.one("M1", "M2", "m1", "LEAKY", "UNREAD", None),
                "account_ref": dice.one("A1", "a1", None),
                "units": dice.one("L", None),
                "collection_method": dice.one("lpwan", "LPWAN", "by hand", None),
                "route_code": dice.choice([*ROUTES, "R" * 51]),
                "raw_data": dice.choice(account_payloads),
            }
            for _ in range(20)
        ),
        "routes": add_extract_metadata(
            {
                "route_code": dice.choice(ROUTES),
                "meter_serials": dice.some(METER_SERIALS, most=6),
            }
            for _ in range(10)
        ),
    }

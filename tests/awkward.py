"""Small synthetic input tables covering the edge cases that the jobs must handle.

The data is skewed: one driver, passenger, route and trip ID each account for about a third of the
rows. Timestamps fall on a coarse grid, so ties and exact boundaries are common, and every nullable
column contains nulls.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from curbflow import schemas
from tests.support import INF, NAN

_MEASURES = ("distance_km", "duration_min", "price", "surge_multiplier")
# Busy periods around midnight and around the jobs' input cutoff dates.
_TRIP_HOURS = [
    datetime(2025, 3, 3, 23),
    datetime(2025, 3, 6, 23),
    datetime(2025, 3, 10, 23),
    datetime(2025, 3, 14, 23),
    datetime(2025, 3, 16, 8),
]
_HISTORY_HOURS = [
    datetime(2025, 2, 28, 0),
    datetime(2025, 3, 1, 5, 30),
    datetime(2025, 3, 3, 23),
]
_STORED_HOURS = [
    datetime(2025, 2, 26, 5, 30),
    datetime(2025, 2, 27, 5, 30),
    datetime(2025, 2, 27, 20),
    datetime(2025, 2, 27, 23),
    datetime(2025, 2, 28, 7),
]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(random.Random(seed))
    trips = generator.deliveries(1500, _TRIP_HOURS)
    return {
        "trips": trips,
        "trip_messages": generator.messages(500),
        "trip_history": generator.history(500, trips),
        "metric_lines": generator.metric_lines(900),
        "lookup_requests": generator.requests(150),
        "locations": generator.locations(),
    }


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng

    def skewed(self, hot_key: object, other_keys: list, edge_cases: list) -> object:
        draw = self.chance.random()
        return (
            hot_key
            if draw < 0.35
            else self.chance.choice(edge_cases if draw > 0.94 else other_keys)
        )

    def rarely(
        self, default: object, edge_cases: list, probability: float = 0.06
    ) -> object:
        return (
            self.chance.choice(edge_cases)
            if self.chance.random() < probability
            else default
        )

    def moment(self, base_times: list[datetime], step: int = 30) -> datetime:
        aligned_time = self.chance.choice(base_times) + timedelta(
            seconds=self.chance.randrange(0, 7200, step)
        )
        return aligned_time + timedelta(milliseconds=self.rarely(0, [-1, 1, 250], 0.15))

    def driver(self) -> object:
        return self.skewed(
            "D0001", [f"D{n:04}" for n in range(2, 16)], [None, "", "d0001", "Dé "]
        )

    def passenger(self) -> object:
        edge_cases = [None, "", "P00001 ", "D0001", "P" * 700]
        return self.skewed("P00001", [f"P{n:05}" for n in range(2, 60)], edge_cases)

    def route(self) -> dict:
        location_ids = [
            self.skewed(1, list(range(8)), [None, -1, 999]) for _ in schemas.ROUTE_KEYS
        ]
        return dict(
            zip(
                schemas.ROUTE_KEYS,
                (0, 1) if self.chance.random() < 0.3 else location_ids,
            )
        )

    def trip(self, index: int, base_times: list[datetime]) -> dict:
        start = self.moment(base_times)
        minutes = self.rarely(self.chance.randrange(1, 40) / 2, [0, -3, 200])
        distance = round(self.chance.uniform(0.5, 20), self.rarely(2, [5]))
        surge = self.chance.choice([1.0, 1.0, 1.3, 1.5, 1.7, 2.4])
        price = round((3 + distance + minutes / 4) * surge, 2)
        trip = {
            "trip_id": self.rarely(f"T{index}", [None, ""], 0.02),
            "driver_id": self.driver(),
            "passenger_id": self.passenger(),
            "start_time": self.rarely(start, [None], 0.02),
            "end_time": self.rarely(start + timedelta(minutes=minutes), [None], 0.03),
            **self.route(),
            "distance_km": distance,
            "duration_min": minutes + self.rarely(0.0, [1.0, 1.01, 0.005], 0.2),
            "price": self.rarely(price, [price * 40], 0.02),
            "surge_multiplier": surge,
            "vehicle_type": self.skewed(
                "car", ["van", "premium", None], ["", "CAR", " car", "vélo"]
            ),
        }
        for name in _MEASURES:
            trip[name] = self.rarely(
                trip[name], [None, NAN, INF, -INF, 0.0, -0.0, -7.125, 3e6]
            )
        return trip

    def deliveries(self, count: int, base_times: list[datetime]) -> list[dict]:
        hot_trip = self.trip(0, base_times) | {
            "trip_id": "T0",
            "start_time": base_times[0],
            "driver_id": "D0001",
        }
        offsets = self.chance.sample(range(count * 3), count)
        rows: list[dict] = []
        for index, offset in enumerate(offsets, start=1):
            draw = self.chance.random()
            if draw < 0.3:
                trip = hot_trip
            elif draw < 0.36 and rows:
                updates = self.rarely(
                    {}, [{"price": 9.5}, {"price": None}, {"driver_id": None}], 0.6
                )
                trip = self.chance.choice(rows) | updates
            else:
                trip = self.trip(index, base_times)
            lag = self.rarely(
                self.chance.choice([0, 0, 30]), [-600, 300, 330, 900, 7200], 0.15
            )
            arrived_at = (trip["start_time"] or base_times[0]) + timedelta(seconds=lag)
            rows.append(trip | {"offset_id": offset, "arrived_at": arrived_at})
        return rows

    def time_text(self, timestamp: datetime | None) -> str | None:
        if timestamp is None:
            return None
        valid_values = [
            timestamp.isoformat(),
            timestamp.isoformat(" "),
            f"{timestamp.isoformat()}Z",
            f"{(timestamp + timedelta(hours=3)).isoformat()}+03:00",
            f"{(timestamp - timedelta(minutes=330)).isoformat()}-05:30",
            (timestamp + timedelta(microseconds=999)).isoformat(),
        ]
        invalid_values = [
            "",
            "NaT",
            "2025-02-30 10:00:00",
            "0000-00-00 00:00:00",
            "2025-03-01",
        ]
        return self.rarely(self.chance.choice(valid_values), invalid_values, 0.02)

    def messages(self, count: int) -> list[dict]:
        rows = []
        for trip in self.deliveries(count, [datetime(2025, 3, 18, 8)]):
            fields = {
                name: trip[name] for name in schemas.TRIP_WITH_VEHICLE_SCHEMA.names
            }
            fields |= {
                name: self.time_text(trip[name]) for name in ("start_time", "end_time")
            }
            name = self.chance.choice(list(fields))
            edge_cases = [
                7,
                7.0,
                3.5,
                "7",
                "12,50",
                "NaN",
                "true",
                True,
                {"price": 1},
                [],
                2**31,
            ]
            fields[name] = self.rarely(fields[name], edge_cases, 0.25)
            fields |= self.rarely(
                {}, [{"Price": 1}, {"promo": {"price": "x"}}, {"note": 'ç "\\'}], 0.2
            )
            if self.chance.random() < 0.15:
                del fields[self.chance.choice(list(fields))]
            text = json.dumps(fields, indent=self.rarely(None, [1]), ensure_ascii=False)
            # Deliberately malformed payloads.
            malformed_payloads = [
                None,
                "",
                " \n",
                "{}",
                "[]",
                "null",
                "ping",
                text[:-9],
                text + "}",
                f"[{text}]",
            ]
            payload = self.rarely(text, malformed_payloads, 0.08)
            rows.append(
                {name: trip[name] for name in schemas.DELIVERY_SCHEMA.names}
                | {"payload": payload}
            )
        return rows

    def history(self, count: int, trips: list[dict]) -> list[dict]:
        historical = self.deliveries(count, _HISTORY_HOURS)
        historical = [
            trip | {"trip_id": trip["trip_id"] and f"H{trip['trip_id']}"}
            for trip in historical
        ]
        overlap = [
            trip | self.rarely({}, [{"price": 1.25}], 0.2)
            for trip in trips[: count // 2]
        ]
        return [
            trip | {"start_time": self.time_text(trip["start_time"])}
            for trip in historical + overlap
        ]

    def metric_lines(self, count: int) -> list[dict]:
        rows = []
        for line_no in range(1, count + 1):
            table = self.chance.choice(schemas.METRIC_TABLES)
            start = self.moment(_STORED_HOURS, step=300).replace(microsecond=0)
            end = start + timedelta(minutes=self.rarely(5, [0, 10, -5]))
            keys = {
                "driver_id": self.driver(),
                "passenger_id": self.passenger(),
                **self.route(),
            }
            fields = {
                **{name: keys[name] for name in table.keys},
                "trip_count": self.rarely(
                    self.chance.randrange(1, 5), [None, 0, -1, "x", 2.5]
                ),
                **{
                    name: self.rarely(
                        round(self.chance.uniform(-5, 90), 2), [None, "n/a", True]
                    )
                    for name in table.measures
                },
                "window_start": self.rarely(str(start), [None, start.isoformat(), 5]),
                "window_end": self.rarely(str(end), [None, "soon"]),
                **self.rarely({}, [{"job_run": 3}, {"passenger_id": "P00001"}]),
            }
            text = json.dumps(fields)
            name = f"part-{self.chance.choice('abcé')}"
            other_paths = [
                f"{table.folder}/_{name}",
                f"{table.folder}/archive/{name}",
                f"debug/{name}",
            ]
            other_paths += [f"{table.folder}-old/{name}", f"{table.folder}/"]
            rows.append(
                {
                    "object_key": self.rarely(f"{table.folder}/{name}", other_paths),
                    "line_no": line_no,
                    "modified_at": datetime(2025, 3, 1, self.chance.randrange(3)),
                    # Deliberately malformed lines.
                    "line": self.rarely(text, [None, "", text[:40], "{}", "[]"], 0.04),
                }
            )
        return rows

    def requests(self, count: int) -> list[dict]:
        def generate_range_bound() -> str | None:
            timestamp = self.moment(_STORED_HOURS, step=150).replace(microsecond=0)
            valid_values = [
                None,
                "",
                str(timestamp),
                timestamp.isoformat(),
                str(timestamp.date()),
            ]
            return self.rarely(
                self.chance.choice(valid_values), ["last week", "2025-02-31", " "]
            )

        rows = []
        for request_id in range(count):
            endpoint = self.rarely(
                self.chance.choice(["driver", "passenger", "location"]), ["Driver"]
            )
            rows.append(
                {
                    "request_id": request_id,
                    "requested_at": datetime(2025, 3, 1),
                    "endpoint": endpoint,
                    "entity_id": (
                        self.driver() if endpoint == "driver" else self.passenger()
                    ),
                    **{
                        name: self.rarely(value, [None], 0.4)
                        for name, value in self.route().items()
                    },
                    "range_start": generate_range_bound(),
                    "range_end": generate_range_bound(),
                }
            )
        return rows

    def locations(self) -> list[dict]:
        return [
            {
                "location_id": location_id,
                "location_name": (
                    None if location_id == 3 else f"Place {location_id % 7}"
                ),
                "district": ["North", "Süd", "unknown", None][location_id % 4],
                "x_km": {5: None, 6: NAN}.get(location_id, self.chance.uniform(-4, 4)),
                "y_km": self.chance.uniform(-4, 4),
            }
            for location_id in [*range(7), 8, 2**40]
        ]

"""Input tables for the tests. All names, numbers and corrupted values are synthetic."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from haulcast.sources.schemas import LOAD_COLUMNS, LOAD_NUMERIC_COLUMNS, TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_EDGE_CASE_NAMES = [
    "hubton",
    "Hubton ",
    "",
    "Café",
    "Café",
    'Old "Depot", East',
    "\U0001f69a",
    "￮",
    "a\\b",
]
_EDGE_CASE_NUMBERS = [None, None, math.nan, math.inf, -math.inf, 0.0, -0.0]
_INVALID_DATES = [
    None,
    "",
    "TBD",
    "2025-02-30",
    "2025-1-01",
    "2025-03-01 ",
    "2025-03-01\n",
    "0000-01-01",
    "20250301",
]
_EQUIPMENT = (
    ["Dry Van"] * 8
    + ["Reefer"] * 4
    + ["Flatbed"] * 3
    + ["Tanker", "dry van", "Reefer ", None]
)
DECEMBER_DATES = [f"2025-12-{day:02d}" for day in range(1, 32)]


def load(**changes):
    """Build a valid priced load record, with ``changes`` overriding the defaults."""
    values = (
        "PL-1",
        "Ashby",
        "Birch",
        35.0,
        -90.0,
        38.0,
        -85.0,
        400.0,
        "Dry Van",
        3e4,
        "2025-03-03",
        1.0,
        2.2,
        900.0,
    )
    return dict(zip(LOAD_COLUMNS, values, strict=True)) | changes


def with_row_numbers(rows):
    """Return the rows with an increasing ``row_no`` that has gaps and starts below zero."""
    return [row | {"row_no": i * i - 50} for i, row in enumerate(rows)]


def write_part(data_dir, table, rows, part_name="part"):
    """Write one Parquet part file to a table's directory."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table].items()]
    )
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path / f"{part_name}.parquet")


def write_tables(data_dir, **tables):
    """Write each table in random order across three part files, so that nothing can rely on row order."""
    for table, rows in tables.items():
        shuffled = random.Random(0).sample(rows, len(rows))
        for part in range(3):
            write_part(data_dir, table, shuffled[part::3], f"part-{part}")
    return str(data_dir)


def csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_dirty_tables():
    """Generate small versions of all eight tables, with far more invalid values and skew than the supplied data."""
    generator = _DataGenerator(random.Random(7))
    history = [generator.load(f"PL-{i}", date(2025, 1, 1), 310) for i in range(1500)]
    history += [history[3]] * 40 + [history[4] | {"weight": 1.0}]
    history += [
        load(load_date=day)
        for day in ("2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31")
    ]
    loads_to_score = [
        generator.load(f"TE-{i:06d}", date(2025, 10, 25), 60, True)
        for i in range(1, 201)
    ]
    loads_to_score[10], loads_to_score[11], loads_to_score[20] = (
        loads_to_score[11],
        loads_to_score[10],
        loads_to_score[19],
    )
    load_ids = [row["load_id"] for row in loads_to_score]
    requests = [
        row for scenario_id in range(1, 15) for row in generator.scenario(scenario_id)
    ]
    return {
        "load_history": with_row_numbers(history),
        "loads_to_score": with_row_numbers(loads_to_score),
        "prediction_template": with_row_numbers(
            {"load_id": load_id}
            for load_id in [*load_ids[:150], "te-000151", *load_ids[:151:-1]]
        ),
        "scenario_inputs": with_row_numbers(requests),
        "submitted_rates": with_row_numbers(generator.submitted_rates(load_ids)),
        "submitted_scenarios": with_row_numbers(
            generator.submitted_scenarios(requests)
        ),
        "load_file_lines": with_row_numbers(generator.file_lines()),
        "load_feed": generator.feed(),
    }


class _DataGenerator:
    def __init__(self, rng):
        self.chance = rng
        self.names = ["Hubton", *_EDGE_CASE_NAMES, *(f"Town {i}" for i in range(40))]
        self.points = {
            city: (rng.uniform(28, 47), rng.uniform(-120, -72)) for city in self.names
        }
        self.points["hubton"] = self.points["Town 39"] = self.points["Hubton"]

    def sometimes(self, probability, alternatives, default):
        return (
            self.chance.choice(alternatives)
            if self.chance.random() < probability
            else default
        )

    def load(self, load_id, first_day, num_days, with_new_cities=False):
        rng = self.chance
        load_date = first_day + timedelta(rng.randrange(num_days))
        cities = self.names[
            : None if with_new_cities else 40 if load_date.month >= 9 else 36
        ]
        pickup, delivery = self.sometimes(
            1 / 3, [("Hubton", "Town 0")], rng.choices(cities, k=2)
        )
        miles = round(
            math.dist(self.points[pickup], self.points[delivery]) * rng.uniform(55, 80)
            + 20,
            1,
        )
        market_index = round(rng.gauss(1, 0.1), 3)
        row = load(
            load_id=self.sometimes(0.02, [None], load_id),
            pickup=self.sometimes(0.02, [None], pickup),
            delivery=self.sometimes(0.02, [None], delivery),
            distance=self.sometimes(0.05, [200.0, 500.0, 2000.0, -5.0], miles),
            equipment=rng.choice(_EQUIPMENT),
            weight=self.sometimes(
                0.3,
                [47500.0, 47500.0, 20000.0, -47500.0, -900.0],
                rng.uniform(2e3, 5e4),
            ),
            load_date=self.sometimes(0.03, _INVALID_DATES, load_date.isoformat()),
            market_index=None if load_date.day == 13 else market_index,
            quote_signal=rng.gauss(2.2, 0.3),
            posted_rate=round(
                (150 + 2 * miles)
                * market_index
                * self.sometimes(0.04, [0.2, 4], rng.gauss(1, 0.05)),
                2,
            ),
        )
        row["pickup_lat"], row["pickup_lon"] = self.points[pickup]
        row["delivery_lat"], row["delivery_lon"] = self.points[delivery]
        return row | {
            column: self.sometimes(0.03, _EDGE_CASE_NUMBERS, row[column])
            for column in LOAD_NUMERIC_COLUMNS
        }

    def scenario(self, scenario_id):
        pickup, delivery = self.chance.choices(self.names, k=2)
        shipment = {
            "scenario_id": scenario_id,
            "pickup": pickup,
            "delivery": delivery,
            "equipment": "Reefer",
        }
        shipment |= {"distance": self.chance.randrange(50, 2500), "weight": 32000}
        shipment |= {
            1: {"weight": None},
            2: {"delivery": None},
            3: {"distance": 0},
            4: {"distance": None},
        }.get(scenario_id, {})
        dates_by_scenario = {
            5: DECEMBER_DATES[1:],
            6: [*DECEMBER_DATES[:-1], "2025-11-30"],
            7: [*DECEMBER_DATES[:9], "TBD", *DECEMBER_DATES[10:]],
            8: DECEMBER_DATES * 7,
            9: [None],
        }
        return [
            shipment | {"load_date": day}
            for day in dates_by_scenario.get(scenario_id, DECEMBER_DATES)
        ]

    def submitted_rates(self, load_ids):
        valid_rates = ["975", " 2.15e+03 ", "+.5", "7."]
        invalid_rates = [
            None,
            "",
            "0",
            "-3",
            "NaN",
            "inf",
            "1e999",
            "$1,250.00",
            "5d",
            "0x10",
            "1\n",
            "\t1",
            "１",
        ]
        submissions = {
            "careful": [
                (load_id, self.chance.choice(valid_rates))
                for load_id in sorted(set(load_ids) - {None})
            ],
            "sloppy": [
                (load_id, self.chance.choice(valid_rates + invalid_rates))
                for load_id in [*load_ids[5:], "te-000001", *[load_ids[7]] * 300]
            ],
            "blank": [(None, None)],
        }
        for submitter, rows in submissions.items():
            yield from (
                {"submitter": submitter, "load_id": load_id, "predicted_rate": rate}
                for load_id, rate in rows
            )

    def submitted_scenarios(self, requests):
        invalid_overrides = [
            {"weight": "32001"},
            {"weight": "32000.1"},
            {"distance": "9 mi"},
            {"pickup": None},
        ]
        invalid_overrides += [
            {"predicted_rate": "-1"},
            {"load_date": "2026-01-01"},
            {"scenario_id": 99},
        ]
        for request in (row for row in requests if row["scenario_id"] != 10):
            string_fields = {
                column: None if request[column] is None else str(request[column])
                for column in ("distance", "weight")
            }
            override = self.sometimes(
                0.5 * (request["scenario_id"] == 11), invalid_overrides, {}
            )
            yield request | string_fields | {
                "predicted_rate": str(self.chance.randrange(500, 900))
            } | override

    def file_lines(self):
        def make_csv_lines(columns, num_rows):
            loads = (
                self.load(f"DR-{i}", date(2025, 9, 1), 90) for i in range(num_rows)
            )
            return [
                csv_line(columns),
                *(
                    csv_line(row.get(column, "x") for column in columns).replace(
                        "\n", ""
                    )
                    for row in loads
                ),
            ]

        columns = list(LOAD_COLUMNS)
        header = csv_line(columns)
        valid_line = csv_line(load().values())
        edge_case_lines = [
            valid_line.replace("Ashby", text)
            for text in ('Ash"by', '"Ashby', '"Ash"by', '"Ash""by"', '""', ' "A"')
        ]
        edge_case_lines += [
            valid_line[:30],
            f"{valid_line},",
            header,
            "",
            None,
            valid_line.replace("400.0", '" 4e2 "'),
            "," * 13,
        ]
        files = {
            "plain.csv": make_csv_lines(columns, 120)
            + edge_case_lines
            + [valid_line.replace("Ashby", '"' + 'a"",' * 20_000 + '"')],
            "shuffled.csv": make_csv_lines(
                ["remarks", *columns[::-1], "", "weight"], 20
            ),
            "short.csv": make_csv_lines(columns[1:-1], 3),
            "upper.csv": [header.upper(), valid_line],
            "quoted.csv": [header.replace("pickup,", '"pickup",'), valid_line, header],
            "broken_header.csv": [f'{header},"', valid_line],
            "null_header.csv": [None, valid_line],
            "empty_header.csv": ["", valid_line],
            "header_only.csv": [header],
        }
        return [
            {"file_name": name, "line_text": line}
            for name, content in files.items()
            for line in content
        ]

    def feed(self):
        rng, events = self.chance, []
        for event_id in rng.sample(range(1000), 450):
            load_id = self.sometimes(
                0.15, [f"PL-{rng.randrange(30)}"], f"LV-{rng.randrange(90)}"
            )
            event = self.load(
                self.sometimes(1 / 3, ["LV-busy"], load_id), date(2025, 11, 1), 40, True
            )
            changed_at = datetime(2025, 11, 1) + timedelta(hours=6 * rng.randrange(60))
            changed_at += timedelta(microseconds=self.sometimes(0.2, [-1, 1], 0))
            delay = timedelta(seconds=rng.choice([5, 5, 5, 3600, 3601, 900_000]))
            event |= {
                "event_id": event_id,
                "changed_at": changed_at,
                "received_at": changed_at + delay,
            }
            event["posted_rate"] = self.sometimes(0.5, [None], event["posted_rate"])
            events += [event] * self.sometimes(0.1, [2, 3], 1)
        return events

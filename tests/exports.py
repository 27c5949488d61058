"""Builders for small test exports. All names, texts and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.schemas import raw
from starmart.schemas.attributes import ATTRIBUTES, AttributeKind

SCHEMAS = {
    "raw_business": raw.BUSINESS,
    "raw_user": raw.USER,
    "raw_review": raw.REVIEW,
    "raw_checkin": raw.CHECKIN,
    "raw_tip": raw.TIP,
    "business_updates": raw.BUSINESS_UPDATE,
    "user_updates": raw.USER_UPDATE,
    "review_updates": raw.REVIEW_UPDATE,
    "deletions": raw.DELETION,
    "json_lines": raw.JSON_LINE,
    "tip_csv": raw.CSV_RECORD,
}


def write_export(output_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet. Missing fields are null and omitted tables are written empty."""
    assert set(tables) <= set(SCHEMAS)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def update(update_id: int, day: int = 1, **fields: object) -> dict:
    """Build an update record delivered on the given day of January 2022."""
    return {"update_id": update_id, "delivered_at": datetime(2022, 1, day), **fields}


_BUSINESS_IDS = [f"b{i}" for i in range(36)] + ["B1", "b1 ", "bé", "b🙂"]
_USER_IDS = [f"u{i}" for i in range(46)] + ["U1", "uﬁ", "u🙂", "None"]
_BUSINESS_NAMES = [
    "Café Nord",
    "cafe  nord ",
    "CAFÉ NORD",
    "Cafe Sud",
    "Café Nord🙂",
    "a",
    "ab",
    "",
    " ",
    "x" * 71,
    None,
]
_TEXTS = [
    'a "quoted", word',
    "two\nlines\r\nor\tthree",
    "back\\slash\\",
    " padded ",
    "é🙂",
    "",
    None,
]
_INTEGER_STRINGS = [
    "0",
    "7",
    " 12 ",
    "+3",
    "-1",
    "1.0",
    "1e2",
    "\t4",
    "5\n",
    "٣",
    "9" * 20,
    "many",
    "",
    None,
]
_COUNTERS = [*range(12)] * 4 + [-1, 2**31 - 1, 2**31, -(2**31) - 1, None]
_STARS = [1.0, 2.0, 3.0, 3.5, 4.0, 5.0] * 4 + [0.0, None]
_EDGE_CASE_TIMESTAMPS = [
    "2020-02-30 10:00:00",
    "2020-02-29",
    " 2021-01-01 00:00:00 ",
    "2020-12-31T23:59:59",
    "2020-12-31 24:00:00",
    "2020-12-31 10:00:00.5",
    "\t2020-12-31 10:00:00",
    "2020-1-5 10:00:00",
    "1969-12-28 10:00:00",
    "0000-00-00 00:00:00",
    "2020",
    "unknown",
    "",
    None,
]
_ATTRIBUTE_TEXTS = {
    AttributeKind.FLAG: ["True", "False", "true", " True", "1"],
    AttributeKind.PRICE: ["1", "4", "5", " 2", "02", "2.0"],
    AttributeKind.CHOICE: [
        "u'free'",
        "'no'",
        "u'none'",
        "no",
        "'None'",
        "''",
        "'",
        "u'it's'",
        "'a\nb'",
        "'cut",
    ],
    AttributeKind.DICTIONARY: [
        "{'lot': True, u'valet': False, 'street': None}",
        "{ 'lot' :True ,'Lot':True, 'é': True }",
        "{'lot': True, u'lot': False}",
        "{'lot': None, 'a, b: c': True, 'lot': True}",
        "{}",
        "{'lot': True,}",
        "{'lot': true}",
        "{'lot': True, 'val",
        "{'lot': True} x",
    ],
}
_HOURS = [
    "9:0-17:30",
    "09:00-17:30",
    "18:0-2:0",
    "0:0-0:0",
    "24:0-1:0",
    "9:60-10:0",
    " 9:0-10:0",
    "closed",
    "",
    None,
]
_BAD_LINES = [
    "",
    "  ",
    "\t",
    "plain text",
    "{",
    "null",
    "[]",
    "5",
    "{}",
    "{} {}",
    "{},{}",
    "{'user_id': 'u1'}",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate every table from small pools of edge-case values, so keys, locations and timestamps collide."""
    generator = _EdgeCaseGenerator(seed)
    review_ids = [f"r{i}" for i in range(500)]
    tips = [generator.tip() for _ in range(150)]
    return {
        "raw_business": [
            generator.business(business_id) for business_id in _BUSINESS_IDS
        ],
        "raw_user": [generator.user(user_id) for user_id in _USER_IDS],
        "raw_review": [generator.review(review_id) for review_id in review_ids],
        "raw_checkin": generator.with_repeats([generator.checkin() for _ in range(60)]),
        "raw_tip": generator.with_repeats(tips),
        "business_updates": generator.updates(
            generator.business, [*_BUSINESS_IDS[:5], "new business"], 50
        ),
        "user_updates": generator.updates(
            generator.user, [*_USER_IDS[:12], "new user"], 30
        ),
        "review_updates": generator.updates(
            generator.review, [*review_ids[:60], "new 1", "new 2", "new 3"], 120
        ),
        "json_lines": [{"line_id": i, **generator.json_line()} for i in range(240)],
        "tip_csv": [
            {"record_id": i, "record": generator.csv_record(tip)}
            for i, tip in enumerate(tips)
        ],
        "deletions": generator.deletions(
            business=[*_BUSINESS_IDS[1:8], "new business", "u0"],
            user=[*_USER_IDS[1:15:2], "new user", "nobody"],
            review=[*review_ids[40:80], "new 1", "R0"],
            User=["u0"],
        ),
    }


class _EdgeCaseGenerator(random.Random):
    def business_id(self) -> str | None:
        return self.choice(
            [*_BUSINESS_IDS, *["b0", "b1"] * 12, "new business", "nowhere", "B2", None]
        )

    def user_id(self) -> str | None:
        return self.choice(
            [*_USER_IDS, *["u0", "u1"] * 12, "new user", "nobody", "U2", None]
        )

    def time(self) -> str | None:
        start = self.choice(
            [datetime(2016, 12, 20), datetime(2020, 12, 20), datetime(2021, 12, 25)]
        )
        if self.random() < 0.25:
            return self.choice(_EDGE_CASE_TIMESTAMPS)
        return str(start + self.randrange(42) * timedelta(hours=12))

    def packed(self, items: list[str | None]) -> str | None:
        parts = [item or "" for item in items] + self.sample(
            ["", " ", "None"], self.randrange(2)
        )
        return (
            None
            if self.random() < 0.05
            else self.choice([",", ", ", " ,  "]).join(parts)
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10)

    def business(self, business_id: str | None) -> dict:
        latitude, longitude = self.choice(
            [(48.0, 2.0), (48.0, 2.0), (0.0, 179.999), (0.0, -179.999), (89.998, 0.0)]
        )
        attributes = {
            a.field: self.choice([*_ATTRIBUTE_TEXTS[a.kind], "None", "", None])
            for a in ATTRIBUTES
        }
        return {
            "business_id": business_id,
            "name": self.choice(_BUSINESS_NAMES),
            "address": self.choice(["1 Main St"] * 5 + [" 1  MAIN st", "", None]),
            "city": self.choice(
                ["Évry"] * 5 + ["ÉVRY", " évry", "Evry", "🙂" * 50, "y" * 51, None]
            ),
            "state": self.choice(["AA"] * 6 + ["aa", "", None]),
            "postal_code": self.choice(["01000"] * 5 + ["1000", "", None]),
            "latitude": self.choice(
                [latitude, latitude, latitude + 0.002, latitude - 0.004, 91.0, None]
            ),
            "longitude": longitude + self.choice([0, 0, 0.001, -0.003]),
            "stars": self.choice(_STARS),
            "review_count": self.choice(_COUNTERS),
            "is_open": self.choice([1] * 8 + [0, 2, None]),
            "attributes": self.choice([attributes] * 9 + [None]),
            "categories": self.packed(
                self.choices(
                    ["Food", "food", "Bars", "Cafés", "z" * 60], k=self.randrange(5)
                )
            ),
            "hours": self.choice(
                [{weekday: self.choice(_HOURS) for weekday in raw.WEEKDAYS}, None]
            ),
        }

    def user(self, user_id: str | None) -> dict:
        years = ["2020", "2021", "+2020", "n/a", "2020.0", "3000000000"]
        return {
            "user_id": user_id,
            "name": self.choice(_BUSINESS_NAMES),
            "member_since": self.time(),
            "average_stars": self.choice(_STARS),
            "friends": self.packed(
                [self.user_id() for _ in range(self.choice([0, 0, 1, 3, 30]))]
            ),
            "elite": self.packed(self.choices(years, k=self.choice([0, 0, 0, 1, 3]))),
            **{
                name: self.choice(_COUNTERS)
                for name in ("review_count", "fans", *raw.REACTIONS, *raw.COMPLIMENTS)
            },
        }

    def review(self, review_id: str | None) -> dict:
        return {
            "review_id": review_id,
            "user_id": self.user_id(),
            "business_id": self.business_id(),
            "stars": self.choice(_STARS),
            "useful": self.choice(_INTEGER_STRINGS),
            "funny": self.choice(_COUNTERS),
            "cool": self.choice(_COUNTERS),
            "text": self.choice(_TEXTS),
            "date": self.time(),
        }

    def checkin(self) -> dict:
        return {
            "business_id": self.business_id(),
            "date": self.packed([self.time() for _ in range(self.randrange(15))]),
        }

    def tip(self) -> dict:
        values = (
            self.business_id(),
            self.choice(_INTEGER_STRINGS),
            self.time(),
            self.choice(_TEXTS),
            self.user_id(),
        )
        return dict(zip(raw.TIP.names, values))

    def updates(self, make_record, ids: list[str], count: int) -> list[dict]:
        """Generate updates from few timestamps and two versions per record to produce ties, duplicates and reverts."""
        versions = [make_record(record_id) for record_id in ids * 2]
        return self.with_repeats(
            [
                update(n, self.randint(1, 9), **self.choice(versions))
                for n in range(count)
            ]
        )

    def deletions(self, **ids_by_entity: list[str]) -> list[dict]:
        keys = [
            {"entity": entity, "entity_id": entity_id}
            for entity, ids in ids_by_entity.items()
            for entity_id in ids
        ]
        return self.with_repeats(
            [update(n, self.randint(5, 9), **key) for n, key in enumerate(keys * 2)]
        )

    def json_line(self) -> dict:
        record_id = self.choice(["x"] * 9 + [None])
        records = {
            "business": self.business(record_id),
            "user": self.user(record_id),
            "review": self.review(record_id),
            "checkin": self.checkin(),
            "photo": {"photo_id": record_id},
        }
        source = self.choice(list(records))
        fields = {
            name: value
            for name, value in records[source].items()
            if self.random() < 0.9
        }
        if self.random() < 0.4:
            name = self.choice(
                ["stars", "cool", "review_count", "hours", "Stars", "extra"]
            )
            fields[name] = self.choice(["3", "", 3, 2.5, 2**63, True, [1], {"a": "b"}])
        line = json.dumps(fields, ensure_ascii=self.random() < 0.5)
        line = self.choice(
            [line] * 12
            + [
                f"  {line} ",
                line[:-1],
                f"{line} x",
                f"[{line}]",
                self.choice(_BAD_LINES),
            ]
        )
        return {"source": source, "line": line}

    def csv_record(self, tip: dict) -> str:
        fields = [*tip.values(), "surplus"][: self.choice([5] * 8 + [2, 4, 6])]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

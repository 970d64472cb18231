"""A small synthetic data lake for tests, in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicates, overlaps and conflicts are common. The data is skewed:
one member accounts for a third of the rows in each table.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Edge-case strings: delimiters, quotes, line breaks, and distinct values that look identical.
TEXTS = [
    *(None, "", " ", "NULL", "null", "\\N", "#1", " Ada ", "ada", "Ada"),
    *(
        "a|b",
        "a,b",
        "1 Way, Town,  North ",
        "ends,",
        '"',
        '""',
        'say "hi"',
        "back\\slash",
        "ends\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "\n",
        "tab\t",
        "\u00e9",
        "e\u0301",
        "\uffee",
        "\U0001f600",
        "x" * 5_000,
    ),
]
HOT_ID = 7
IDS = [None, 0, -1, 2**63 - 1, -(2**63), *range(1, 40)]
AGES = [None, 0, -1, 9, 10, 2**31 - 1]
FLAGS = ["i", "u", "u", "d", "d", "D", "d ", "", "x", None]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    12.5,
    -3.25,
    0.1 + 0.2,
    1e-7,
    float("nan"),
    float("inf"),
    float("-inf"),
]

OPEN = "9999-12-31"
HISTORY_DAYS = [
    *(
        "1500-03-01",
        "2022-12-31",
        "2023-01-01",
        "2023-01-31",
        "2023-02-01",
        "2023-07-02",
        "2023-07-03",
        "2023-10-02",
    ),
    *(
        "2023-12-04",
        "2023-12-05",
        "2024-01-01",
        "2024-02-28",
        "2024-02-29",
        "2024-03-05",
        "2025-01-01",
        OPEN,
    ),
]
DELIVERIES = [
    dt.date.fromisoformat(f"2024-{day}")
    for day in ("02-26", "02-28", "02-29", "03-01", "03-04")
]
TIMES = [
    None,
    *(
        dt.datetime.fromisoformat(f"{day}T{time}Z")
        for day in ("1969-12-31", *HISTORY_DAYS[1:-1:2], "2024-03-10")
        for time in ("00:00:00", "02:30:00.000001", "23:59:59.999999")
    ),
]

# Field values for delimited lines, by type: (valid values, deliberately malformed values).
_CELLS = {
    "long": (
        ["7", "007", "+7", '"7"', "", "9223372036854775807"],
        ["9223372036854775808", "7.0", " 7", "\u0667"],
    ),
    "int": (["1", "-0", "", '""', "2147483647"], ["2147483648", "1 ", "one", "+"]),
    "double": (
        ["12.5", "12.50", "-0.0", "0", "+3", ""],
        ["1e3", "NaN", "1,5", "12.5d", "Infinity"],
    ),
    "boolean": (["true", "TRUE", "False", ""], ["yes", "1", "t"]),
    "date": (
        ["2024-02-29", "1582-10-10", ""],
        ["2023-02-29", "2024-2-3", "2024-02-29 00:00:00"],
    ),
    "timestamp": (
        [
            "2024-03-10 02:30:00",
            "2024-03-10 02:30:00.000",
            "1899-12-31 23:59:59.999999",
            "",
        ],
        [
            "2024-03-10",
            "2024-03-10T02:30:00",
            "2024-03-10 24:00:00",
            "2024-03-10 02:30:00.1234567",
        ],
    ),
    "string": (
        [
            "a",
            '"a"',
            "A",
            " a",
            '"a|b"',
            '"a,b"',
            "",
            '""',
            "#",
            "NULL",
            "\u00e9",
            "e\u0301",
        ],
        ["\U0001f600"],
    ),
    "flag": (["u", "u", "i", "d", '"d"', "D", ""], ["d "]),
}
_MEMBER_FIELDS = {
    "id": "long",
    "name": "string",
    "age": "int",
    "address": "string",
    "flag": "string",
}
_PAYMENT_FIELDS = {
    **{
        "payment_id": "long",
        "member_id": "long",
        "paid_at": "timestamp",
        "value_date": "date",
        "amount": "double",
    },
    **{"fee_rate": "float", "units": "int", "settled": "boolean", "channel": "string"},
}
_HEADERS = [
    *("id|name|age|address|flag", ' ID |"Name"|age|address|FLAG'),
    *("name|id|age|address|flag", "id|id|age", "", "  "),
]
_FILE_NAMES = [
    "a.txt",
    "a.txt",
    "A.txt",
    "_b",
    ".c",
    "processed",
    "d e+f%20=.txt",
    "g/../ü*?[1]{2}:",
    "",
    "007",
    "~h",
]

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_MEMBER_SCHEMA = "id bigint, name string, age int, address string"
_LINES_SCHEMA = (
    "file_id bigint, drop_date date, file_name string, line_no bigint, line string"
)
_TABLE_SCHEMAS = {
    "member_history": f"{_MEMBER_SCHEMA}, start_date__ string, end_date__ string",
    "member_feed": f"seq bigint, feed_date date, changed_at timestamp, {_MEMBER_SCHEMA}, flag string",
    "member_extracts": f"seq bigint, extract_date date, {_MEMBER_SCHEMA}, tier string",
    "payments": "seq bigint, load_date date, payment_id bigint, leg int, member_id bigint, paid_at timestamp, "
    "value_date date, amount double, fee_rate float, settled boolean, channel string, memo string",
    "member_lines": _LINES_SCHEMA,
    "payment_lines": _LINES_SCHEMA,
    "word_lines": "file_id bigint, line_no bigint, line string",
    "census_blocks": "block_code string, sa2_maincode_2016 string, c11_p_add_dl_15_19 string, "
    "c11_p_add_dl_20_24 string, c11_p_add_dl_25_34 string, c11_p_add_dl_35_44 string",
    "passengers": "passenger_id bigint, survived int, pclass int, sex string, age double, relatives int, "
    "fare double, port string",
    "schema_versions": "version_id bigint, schema_name string, version_no int, response string",
    "load_jobs": "job_id bigint, flag_exists boolean, header_exists boolean, primary_key string, schema_name string, "
    "source_location string, process string, delete_flag string, target_db string, target_table string, "
    "destination string, value_separator string, flag_column string, insert_flag string, update_flag string",
}


def registry_response(fields: dict[str, object]) -> str:
    """Build a schema registry response for an Avro record with the given field names and types."""
    avro_schema = {
        "type": "record",
        "fields": [{"name": name, "type": dtype} for name, dtype in fields.items()],
    }
    return json.dumps({"schemaText": json.dumps(avro_schema)})


def write_table(folder: Path, name: str, rows: Sequence[tuple]) -> None:
    """Write ``rows`` to Parquet using the schema of the named lake table."""
    columns = [column.split() for column in _TABLE_SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, _TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def write_edge_case_lake(folder: Path, seed: int, size: int = 400) -> Path:
    """Write all tables with about ``size`` rows each. The registry and job tables are populated even at size 0."""
    generator = _TableGenerator(seed, size)
    for name in _TABLE_SCHEMAS:
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        write_table(folder, name, rows)
    return folder


class _TableGenerator(random.Random):
    """Seeded random row generator with one method per table."""

    def __init__(self, seed: int, size: int):
        super().__init__(seed)
        self._size = size

    def member_history(self) -> list[tuple]:
        def make_version(_: int) -> tuple:
            start, end = self.choices(HISTORY_DAYS, k=2)
            return *self._member(), *self.choice(
                [(start, end), sorted([start, end]), (start, OPEN)]
            )

        return self._with_copies(make_version)

    def member_feed(self) -> list[tuple]:
        pick = self.choice
        return self._with_copies(
            lambda seq: (
                seq,
                pick(DELIVERIES),
                pick(TIMES),
                *self._member(),
                pick(FLAGS),
            )
        )

    def member_extracts(self) -> list[tuple]:
        tiers = [None, None, "", "gold"]
        return [
            (seq, self.choice(DELIVERIES[::2]), *self._member(), self.choice(tiers))
            for seq in range(self._size)
        ]

    def payments(self) -> list[tuple]:
        pick = self.choice
        payloads = [
            (
                self._id(),
                pick(TIMES),
                pick([None, *DELIVERIES]),
                pick(AMOUNTS),
                pick(AMOUNTS),
            )
            + (pick([None, True, False]), pick(TEXTS), pick(TEXTS))
            for _ in range(self._size)
        ]

        def make_payment(seq: int) -> tuple:
            payment_id = self._id()
            leg = pick([1, 1, 2, None])
            default_payload = payloads[
                ((payment_id or 0) * 3 + (leg or 0)) % self._size
            ]
            return (
                seq,
                pick(DELIVERIES),
                payment_id,
                leg,
                *pick([default_payload, payloads[seq]]),
            )

        return self._with_copies(make_payment)

    def member_lines(self) -> list[tuple]:
        return self._files(
            _HEADERS,
            lambda: self._line(["long", "string", "int", "string", "flag"], "|"),
        )

    def payment_lines(self) -> list[tuple]:
        field_types = [
            dtype.replace("float", "double") for dtype in _PAYMENT_FIELDS.values()
        ]
        return self._files([], lambda: self._line(field_types, "|"))

    def word_lines(self) -> list[tuple]:
        lines = self._files(
            ["id,word,tag", "other", ""],
            lambda: self._line(["long", "string", "string"], ","),
        )
        return [(file_id, line_no, line) for file_id, _, _, line_no, line in lines]

    def census_blocks(self) -> list[tuple]:
        areas = ["01", "1", *TEXTS]
        counts = [None, None, "", "..", "3"]
        return self._with_copies(
            lambda code: (str(code), self.choice(areas), *self.choices(counts, k=4))
        )

    def passengers(self) -> list[tuple]:
        choices = [
            [0, 1, 1, 2, None],
            [1, 2, 3, -1, None],
            TEXTS[:10],
            AMOUNTS,
            AGES,
            AMOUNTS,
            TEXTS,
        ]
        return self._with_copies(lambda index: (index - 10, *map(self.choice, choices)))

    def schema_versions(self) -> list[tuple]:
        millis = {"type": "long", "logicalType": "Timestamp-Millis"}
        supported = [
            "string",
            "LONG",
            ["NULL", "int"],
            ["float", "null"],
            millis,
            ["null", millis],
            {"type": "boolean"},
        ]
        unsupported = [
            "bytes",
            {"type": "array", "items": "int"},
            {"type": "bytes", "logicalType": "decimal"},
        ]
        field_names = [
            "id",
            "longitude",
            "Flag",
            "flag_long",
            "start_date",
            "Äge",
            "End_Date__",
        ]
        malformed = [
            None,
            "",
            "{",
            "[]",
            '{"code": 404}',
            '{"schemaText": "{"}',
            registry_response({}),
        ]

        def make_response() -> str | None:
            fields = self.sample(field_names, self.randint(1, 4))
            well_formed = registry_response(
                {name: self.choice(supported * 4 + unsupported) for name in fields}
            )
            return well_formed if self.random() < 0.8 else self.choice(malformed)

        versions = [
            ("member_change", 9, registry_response({"id": "int"})),
            ("member_change", 10, registry_response(_MEMBER_FIELDS)),
            (
                "payment",
                1,
                registry_response({**_PAYMENT_FIELDS, "paid_at": ["null", millis]}),
            ),
            ("withdrawn", 1, registry_response(_MEMBER_FIELDS)),
            ("withdrawn", 2, None),
            ("priced", 1, registry_response({"price": unsupported[-1]})),
            *[
                (f"schema {n}", version, make_response())
                for n in range(20)
                for version in self.sample(range(1, 12), 4)
            ],
        ]
        return [(version_id, *version) for version_id, version in enumerate(versions)]

    def load_jobs(self) -> list[tuple]:
        jobs = [
            (True, True, "ID", "member_change", "member_lines", "d", "D"),
            (False, False, "id", "member_change", "member_lines", "f", "d"),
            (False, False, "payment_id", "payment", "payment_lines", "d", "d"),
            (False, True, "payment_id", "payment", "payment_lines", "i", "d"),
            (True, True, "id", "withdrawn", "nowhere", "x", "d"),
            (True, True, "id", "priced", "nowhere", "x", "d"),
            (True, True, "id", "member_change", "nowhere", "x", "d"),
            (True, True, "id", "member_change", "member_lines", "D", "d"),
        ]
        return [
            (n, *job, "lake", f"table_{n}", f"lake/table_{n}", "|", "flag", "i", "u")
            for n, job in enumerate(jobs)
        ]

    def _id(self) -> int | None:
        return HOT_ID if self.random() < 1 / 3 else self.choice(IDS)

    def _member(self) -> tuple:
        if self.random() < 0.6:
            return (
                self._id(),
                "Ada",
                self.choice([None, 9]),
                self.choice([None, None, "1 Way, North"]),
            )
        return self._id(), self.choice(TEXTS), self.choice(AGES), self.choice(TEXTS)

    def _with_copies(self, make_row: Callable[[int], tuple]) -> list[tuple]:
        return [
            row
            for index in range(self._size)
            for row in [make_row(index)] * self.choice([1, 1, 1, 1, 2, 3])
        ]

    def _line(self, field_types: Sequence[str], separator: str) -> str:
        fields = [
            self.choice(_CELLS[dtype][self.random() < 0.04]) for dtype in field_types
        ]
        if self.random() < 2 / 3:
            fields[0] = str(self.randrange(60))
        (output_fields,) = self.choices(
            [fields, fields[:-1], [*fields, ""], [""], ["  "], ["\t"]],
            [30, 1, 1, 1, 1, 1],
        )
        return separator.join(output_fields)

    def _files(
        self, headers: Sequence[str], make_line: Callable[[], str]
    ) -> list[tuple]:
        line_pool = [make_line() for _ in range(self._size // 2)]
        files = [
            self.sample(headers, min(len(headers), 1))
            + self.choices(line_pool, k=self.choice([0, 1, 10, 60]))
            or [" "]
            for _ in range(self._size // 20)
        ]
        redelivered_files = [*files[:2], *[lines[::-1] for lines in files[:2]]]
        return [
            (file_id, *file_metadata, line_no, text)
            for file_id, lines in enumerate(files + redelivered_files, start=-1)
            for file_metadata in [
                (self.choice(DELIVERIES[1:3]), self.choice(_FILE_NAMES))
            ]
            for line_no, text in enumerate(lines, start=1)
        ]

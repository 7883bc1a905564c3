"""Synthetic edge-case rows that cover the boundary values of the input tables."""

from __future__ import annotations

import gzip
import math
import random
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MAX_INT64 = 2**63 - 1
SKIPPED_TIME = datetime(2024, 3, 10, 2, 30)
REPEATED_TIME = datetime(2023, 11, 5, 1, 30)

TEXTS = [
    None,
    "",
    " ",
    "\t",
    "\r",
    "a\n",
    "a\r\nb",
    '"',
    "'",
    "\\",
    '\\"',
    "a,b",
    "a\x00b",
    "#x",
]
TEXTS += [
    "\u2028x\u3000",
    "\x85é",
    "\ufeffmark",
    "🍜",
    "null",
    "NaN",
    "${x}",
    "%s",
    "x" * 50_000,
]
TIMES = [
    None,
    SKIPPED_TIME.replace(microsecond=999_999),
    REPEATED_TIME,
    datetime(2021, 1, 1),
]
TIMES += [
    datetime(2024, 1, 1),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 3, 18),
]

Pick = Callable[[list], object]
Rows = Iterator[tuple]


def store_orders(pick: Pick) -> Rows:
    dates = [
        None,
        str(SKIPPED_TIME),
        str(REPEATED_TIME),
        "1969-12-31 23:59:59",
        "2024-1-13",
    ]
    dates += [
        f"2024-01-13 {time}"
        for time in ("00:00:00", "23:59:60", "24:00:00", "10:00", "")
    ]
    guest_counts = [
        None,
        "+3",
        "-0",
        "1e18",
        "1e19",
        ".5",
        "5.",
        "10e-1",
        "inf",
        "0x10",
        "1e400",
        "٣",
    ]
    for n in range(300):
        yield (
            pick([MAX_INT64 - n, n - MAX_INT64, 10**6 + n // 3]),
            pick(TEXTS),
            pick([None, MAX_INT64, -MAX_INT64 - 1, 0]),
            pick([None, MAX_INT64, -1, 1001, 9001, 9002, 9003]),
            pick([None, MAX_INT64]),
            pick(TIMES),
            pick(dates),
            pick(
                [
                    None,
                    math.inf,
                    -math.inf,
                    math.nan,
                    -0.0,
                    1e-9,
                    123_456_789.125,
                    2.675 / 1.13,
                ]
            ),
            pick(guest_counts),
            pick([None, 0, 1, 2, 3, 2**31 - 1]),
            pick(
                [None, MAX_INT64, 999_999 - MAX_INT64, 0, 999, 1000, 489_999, 490_000]
            ),
            pick(
                [
                    None,
                    MAX_INT64,
                    -MAX_INT64 - 1,
                    0,
                    1 - 10**9,
                    1 - 10**12,
                    10**10 - 1,
                    10**13 - 1,
                ]
            ),
            pick(
                [None, [], [None], [MAX_INT64, 1], [MAX_INT64, 1, -1], [-MAX_INT64, -1]]
            ),
            pick(TEXTS),
            SKIPPED_TIME + timedelta(microseconds=n),
        )


def order_feed(pick: Pick) -> Rows:
    fields = [
        b"",
        b" ",
        b'"',
        b'""',
        b'"1"',
        b' "1"',
        b'"1" ',
        b'a"b',
        b'"a"b',
        b"+1",
        b"\t1",
    ]
    fields += [b"%d" % (MAX_INT64 + 1), b"1\r", b"\xff1", b"\x00"]
    dates = [b"", b"2024-01-13", b"2024-01-14", b"2024-02-30", b"2024-03-10 02:30:00"]
    dates += [b"0001-01-01", b"1582-10-10", b"9999-12-31"]
    ids = fields + [b"2"] * 20
    amounts = fields + [b"1.50", b"-0", b"17.70"] * 7
    for n in range(1, 400):
        yield "extreme.csv", n, b",".join(
            map(pick, [fields, ids, ids, dates, ids, amounts])
        )


def stores(_: Pick) -> Rows:
    yield 9001, "", "", "Australia/Lord_Howe"
    yield 9002, None, None, "+05:00"
    yield 9003, "é", None, " America/Toronto"
    yield MAX_INT64, "x", "x", "UTC"


def fiscal_weeks(_: Pick) -> Rows:
    yield -5, "2024-01-09", "2024-01-01", 1, 1, 1, 1
    yield -4, "junk", "2024-01-01", 1, 1, 1, 1
    yield 9999, "2020-01-01", "2023-06-01", None, None, 9, 9


def bucket_messages(pick: Pick) -> Rows:
    payloads = [
        None,
        b"{}",
        b"null",
        b'{"a":1}x',
        b"\xef\xbb\xbf{}",
        b'{"name":"\xff"}',
    ]
    payloads += [
        b'{"size":1.0}',
        b'{"size":%d,"Size":1}' % (MAX_INT64 + 1),
        b'{"etag":"p","name":null}',
    ]
    payloads += [b' {"size":"+5","name":"","updated":"2024-03-10T02:30:00.1234567Z"} ']
    attribute_choices = {
        "bucketId": ["b", "", None],
        "objectId": ["o", "O"],
        "objectGeneration": [str(MAX_INT64), "-1", "01", "1", "2", "3", " 1", None],
        "overwroteGeneration": [str(MAX_INT64), "-1", "+1", "2", None],
        "eventType": ["OBJECT_FINALIZE", "OBJECT_FINALIZE", "OBJECT_DELETE", "other"],
        "eventTime": [
            "2024-03-10T02:59:59.9999999Z",
            "1969-12-31T23:30:00Z",
            "2024-03-10T02:00:00",
        ],
        "etag": [None, "a"],
    }
    for n in range(300):
        attributes = [(key, pick(values)) for key, values in attribute_choices.items()]
        time = SKIPPED_TIME + timedelta(minutes=n * 7 % 200)
        yield MAX_INT64 - n, time, pick(payloads), pick(
            [None, []] + [attributes] * 8
        ), pick(TEXTS[:5])


def topic_records(pick: Pick) -> Rows:
    values = [
        None,
        b"",
        b"\x00",
        b"null",
        b" 1 ",
        b'\n"x"\n',
        b'"a" "b"',
        b'"\\ud83c\\udf5c"',
    ]
    values += [
        b'{"index":"-0","key":""}',
        b'{"index":%d}' % MAX_INT64,
        b'{"index":[1],"key":null}',
    ]
    for n in range(150):
        topic = pick(["till.", "till.a\nb", "TILL.x", ""])
        key = pick([None, b"", b"\xfe", b"\xff"])
        yield topic, pick([-1, 2**31 - 1]), MAX_INT64 - n, datetime(
            1960, 1, 1
        ), key, pick(values)


def job_logs(pick: Pick) -> Rows:
    suffixes = [
        "[ERROR] : <> : ",
        "[ERROR] : <a> :",
        "[WARNING] : <a.> : x\ny",
        "[É] : <a> : ERROR",
    ]
    lines = [
        f"{SKIPPED_TIME} {suffix}"
        for suffix in [*suffixes, "[INFO] : <a\r> : End of the job"]
    ]
    lines += [
        "2024-02-30 02:30:00 [ERROR] : <a> : x",
        "1969-12-31 23:59:59 [CRITICAL] : <.b> : > : ",
    ]
    lines += ["", "ERROR \u2028 🍜", "WARNING cache is cold"]
    for n in range(200):
        yield pick(["extreme", ""]), n * 10**15 + 1, pick(["%s", "a$1\\"]), pick(lines)


def landing_files(_: Pick) -> Rows:
    tsv_template = b"5\t1\t1\t1\t1\t%b\t0\t0\t0\t0\t-1\t%b\r\n"
    files = {
        "costs/d/a.csv": b'id,name,cost\r\n+7,"a\r\nb",1\r\n\r\n%d,x,1\n7,x,1,2\n7'
        % (MAX_INT64 + 1),
        "costs/d/deeper/a_fix.csv": b"id,cost\n2,2\n",
        "costs/d/empty.csv": b"",
        "costs/top.csv": b"cost,id\n1,1",
        "films/d/empty.csv": b"",
        "films/d/header.csv": b"title,extra\n",
        "people/d/a.jsonl": b'{"id":%d,"age":%d,"name":"a;\\r\\n\\"b"}\r\n{}\nnull'
        % (MAX_INT64, MAX_INT64),
        "people/d/b.jsonl": b'{"id":%d,"name":" ","age":1e1}\n{"id":1.0}' % -(2**62),
        "calendar/d/both.json": b'{"data":{"fiscalCalendar":[],"fiscalCalendarDate":{"year":1}}}',
        "calendar/d/bare.json": b'{"data":{"fiscalCalendarDate":{}}}',
        "calendar/d/list.json": b"[]",
        "schemas/d/none.json": b"[]",
        "schemas/d/sparse.json": b'[{},null,{"name":"","type":"date","mode":"Required"}]',
        "scans/d/a.tsv": b"header\r\n"
        + tsv_template % (b"2147483648", b"x")
        + tsv_template % (b"-1", b"\xc2\xa0"),
        "scans/d/a.box": b"  1 2 3 4\n\n",
        "scans/d/a.osd": b"Script: \nRotate: 99999999999\nRotate: +1",
        "scans/d/empty.osd": b"",
        "pos/1/d/nothing.csv.gz": gzip.compress(b""),
        "rules/more.txt": "🍜,\r\n".encode(),
    }
    for key, data in files.items():
        yield key, len(data), datetime(2024, 3, 29), "tag", None, data


def members(pick: Pick) -> Rows:
    phone = {"kind": "phone", "last_seen": SKIPPED_TIME.replace(microsecond=1)}
    for n in range(60):
        yield (
            pick([MAX_INT64 - n, -n - 1]),
            pick(TEXTS),
            pick([None, {}, {"age": 40, "contact": {}}]),
            pick(
                [
                    None,
                    {"tier": "silver", "points": MAX_INT64},
                    {"tier": "gold"},
                    {"tier": "basic"},
                ]
            ),
            pick([None, [None, "newsletter"]]),
            pick([None, [None], [phone], [{"last_seen": datetime.min}]]),
        )


def movies(_: Pick) -> Rows:
    yield MAX_INT64, "🍜" * 45, Decimal(-99)
    yield -1, None, Decimal(9999)


def reviews(pick: Pick) -> Rows:
    for n in range(80):
        foreign_keys = pick([MAX_INT64, -1, None]), pick([MAX_INT64, -1, None])
        yield pick([MAX_INT64, -5, -7, 10**6 + n]), pick(TEXTS), pick(
            [None, 0, 3, 2**31 - 1]
        ), *foreign_keys


def movie_guests(pick: Pick) -> Rows:
    for n in range(60):
        time = pick([*TIMES, datetime.min, datetime(9999, 12, 31)])
        yield pick([MAX_INT64, -1, None]), pick([None, -1, n]), time, pick(
            [None, -(2**31), 0, 300]
        )


def documents(_: Pick) -> Rows:
    for n, text in enumerate([*TEXTS, "²Ⅷ_'a’b e\u0301 𝐀𝐁"]):
        yield 10**6 + n, text, "en", "extreme", 1


BUILDERS = (
    store_orders,
    order_feed,
    stores,
    fiscal_weeks,
    bucket_messages,
    topic_records,
)
BUILDERS += (job_logs, landing_files, members, movies, reviews, movie_guests, documents)


def copy_with_extreme_rows(source_dir: Path, target_dir: Path) -> Path:
    """Copy each input table to `target_dir` with its edge-case rows appended."""
    for builder in BUILDERS:
        file_name = f"{builder.__name__}.parquet"
        source_table = pq.read_table(source_dir / file_name)
        rows = [
            dict(zip(source_table.schema.names, row))
            for row in builder(random.Random(3).choice)
        ]
        edge_case_table = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]), target_dir / file_name
        )
    return target_dir

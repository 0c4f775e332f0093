"""Small raw tables covering the edge cases that the jobs must handle.

All names, account numbers, card secrets and corrupted values are synthetic. A third of the mandates belong to one
account, many with the same timestamp; others are late, duplicated, or exactly on a threshold.
"""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskweave.sources import schemas
from riskweave.sources.schemas import Feed
from tests.xlsx_writer import workbook

FEEDS = [feed for feed in vars(schemas).values() if isinstance(feed, Feed)]
ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
# The last two sort differently by code point and by UTF-16 code unit.
ACCOUNTS = ["POOL", *[f"{i:04d}" for i in range(40)], "Ａ", "\U0001f600"]
USERS = ["SERVICE", *[f"U{i}" for i in range(50)], "u1"]
# Shortly before the daylight saving gap in the test session's time zone.
START = datetime(2024, 3, 10, 1, 50)
GAPS = [
    *[
        timedelta(minutes=minutes)
        for minutes in (0, 0, 1, 5, 10, 20, 300, 24 * 60, 7 * 24 * 60)
    ],
    timedelta(minutes=10, microseconds=-1),
    timedelta(days=181),
    timedelta(days=181, microseconds=-1),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-02-30",
    "2025-01-01 24:00:00",
    "0000-01-01",
    "31/12/2024",
    "2025",
    "2025-01-01+05:30",
]
EDGE_CASE_AMOUNTS = [
    None,
    " ",
    "nan",
    "inf",
    "12d",
    "1e999",
    "1.2.3",
    "0",
    "-0",
    "-40",
    "₹1,23,456.50",
    "2.5E+05",
    ".5",
]
EDGE_CASE_TEXT = [
    None,
    "",
    " padded ",
    'a "quoted", text',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline\r",
    "नाम",
    "#",
    '"',
]
EDGE_CASE_TEXT += ["lone\rreturn", '""', "next\x85line", "\0"]


def write_table(path: Path, feed: Feed, rows: list[dict]) -> None:
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in feed.types.items()})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(input_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every feed to ``input_dir`` and return its path. Tables not in ``rows_by_table`` are written empty."""
    for feed in FEEDS:
        write_table(
            input_dir / f"{feed.table}.parquet", feed, rows_by_table.get(feed.table, [])
        )
    return str(input_dir)


def append_file(input_dir: Path, feed: Feed, rows: list[dict]) -> None:
    """Add a part file to a table directory, with a later modification time than the existing files."""
    table_dir = input_dir / f"{feed.table}.parquet"
    part_index = len(list(table_dir.glob("*.parquet")))
    write_table(table_dir / f"part-{part_index}.parquet", feed, rows)
    os.utime(
        table_dir / f"part-{part_index}.parquet", (1_700_000_000 + part_index,) * 2
    )


def mandate(
    tblid: int, account: str | None, time: object, amount: object, **overrides
) -> dict:
    string_fields = {
        "dbtr_accno": account,
        "credttm": str(time),
        "colltnamt": str(amount),
    }
    return {"tblid": tblid, "transactionid": f"T{tblid}", **string_fields, **overrides}


@cache
def tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    mandates = _generate_mandates(rng)
    return {
        "mandates": mandates,
        "logins": _generate_logins(rng),
        "deposits": _generate_deposits(rng),
        "account_links": _generate_links(rng),
        "analyst_decisions": _generate_decisions(rng, mandates),
        "deposit_report_rows": _generate_listings(rng),
        "workbooks": _generate_workbooks(),
        "threshold_configs": _generate_configs(),
    }


def _pick_skewed_value(rng: random.Random, values: list[str]) -> str | None:
    """Pick a random value, choosing the first a third of the time. The result is occasionally padded, blank or null."""
    value = values[0] if rng.random() < 1 / 3 else rng.choice(values)
    return rng.choices(
        [value, f" {value}\t", f" {value}　", " ", None], [90, 3, 3, 2, 2]
    )[0]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return [row for row in rows for _ in range(rng.choices([1, 2, 3], [92, 6, 2])[0])]


def _generate_mandates(rng: random.Random) -> list[dict]:
    latest_times, rows = {}, []
    for i in range(700):
        account = _pick_skewed_value(rng, ACCOUNTS)
        key = (account or "").strip()
        step = rng.choice(GAPS[:10] if key == "POOL" else GAPS) * (
            key != "POOL" or not 200 < i < 400
        )
        time = latest_times[key] = latest_times.get(key, START) + step
        if rng.random() < 0.2:
            time -= rng.choice(GAPS)
        formatted_time = rng.choice(
            [str(time), time.isoformat(), time.strftime(" %m/%d/%Y %H:%M:%S.%f ")]
        )
        amount = rng.choices(
            ["1,200", "1200.00", "0.1", "200000", "200000.01", rng.randrange(9_000)],
            [3, 3, 2, 1, 1, 12],
        )
        rows.append(
            mandate(
                i * 10 - 50,
                account,
                (
                    formatted_time
                    if rng.random() < 0.96
                    else rng.choice(INVALID_TIMESTAMPS)
                ),
                amount[0] if rng.random() < 0.92 else rng.choice(EDGE_CASE_AMOUNTS),
                transactionid=rng.choices(
                    [f"T{i}", f"T{rng.randrange(700)}", None, ""], [76, 6, 17, 1]
                )[0],
                usr_id=_pick_skewed_value(rng, USERS),
                requestreceivedtime=rng.choice(
                    ["2025-11-30 23:59:59.999"] * 6 + ["2025-12-01", None, "soon"]
                ),
                maxamt=rng.choice([None] * 30 + EDGE_CASE_AMOUNTS),
                mnd_status=rng.choice([None, "", " Accepted\t", "waiting"]),
                dbtr_nm=rng.choice(EDGE_CASE_TEXT),
                schm_nm=rng.choice([None] * 50 + ["long " * 3_000]),
                cvv="made-up-secret",
            )
        )
    return _with_duplicates(rng, rows)


def _generate_logins(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        user = _pick_skewed_value(rng, USERS)
        time = START + rng.choice(GAPS) * rng.randrange(3) + rng.choice(GAPS)
        user_index = USERS.index(user.strip()) if user and user.strip() else 0
        devices = [
            f"D{user_index}",
            f"D{user_index + (user_index % 12 > 0)}",
            "KIOSK" if user_index % 9 == 0 else None,
        ]
        rows.append(
            {
                "usr_id": user,
                "frst_lgin_dte_day": rng.choice(
                    [datetime.combine(time, datetime.min.time())] * 20 + [time, None]
                ),
                "frst_lgin_tme_day": rng.choice(
                    [f" {time.time()}"] * 20 + [None, "25:00:00", "9:00", ""]
                ),
                "lst_lgin_dev_id": rng.choice(devices * 3 + ["", "unknown_device"]),
                "lst_lgin_ip": rng.choice(
                    ["192.0.2.1", f"192.0.2.{user_index}"] * 3
                    + [None, "", "unknown_ip"]
                ),
                "fld_lgin_cnt": rng.randrange(3),
            }
        )
    return _with_duplicates(rng, rows)


def _generate_deposits(rng: random.Random) -> list[dict]:
    names = [
        "Ann  Lee",
        "ANN LEE",
        "ANNA LEA",
        "ÁNN LEE",
        "BOB RAY",
        "ROB RAYE",
        "A",
        "BC",
        None,
    ]
    rows = [
        {
            "fd_a_c_no_in_ssfb": f"F{rng.randrange(100)}",
            "linked_fino_a_c_no": _pick_skewed_value(
                rng, [*ACCOUNTS[:30], "NO MANDATES"]
            ),
            "linked_fino_a_c_cif": _pick_skewed_value(
                rng, [f"C{i}" for i in range(300)]
            ),
            "linked_fino_a_c_customer_name": rng.choice(names),
            "linked_fino_a_c_customer_dob": _pick_skewed_value(
                rng, ["1900-01-01", "1980-05-05", "1990-06-06"]
            ),
            "fd_amount": rng.choice(
                ["500", "500.00", "1,000", " 70.25 "] * 6 + EDGE_CASE_AMOUNTS
            ),
            "lgr_bal": rng.choice(["1,000"] * 30 + EDGE_CASE_AMOUNTS),
            "fd_closure_date": rng.choice(["2024-03-10 02:30:00", *INVALID_TIMESTAMPS]),
        }
        for _ in range(120)
    ]
    return _with_duplicates(rng, rows)


def _generate_links(rng: random.Random) -> list[dict]:
    chain = [
        {"account_id": ACCOUNTS[n], "usr_id": USERS[n + step]}
        for n in range(20, 40)
        for step in (0, 1)
    ]
    random_links = [
        {
            "account_id": _pick_skewed_value(rng, ACCOUNTS[:15]),
            "usr_id": _pick_skewed_value(rng, [*USERS[:15], "GHOST"]),
        }
        for _ in range(40)
    ]
    return _with_duplicates(rng, chain + random_links)


def _generate_decisions(rng: random.Random, mandates: list[dict]) -> list[dict]:
    transaction_ids = [row["transactionid"] for row in mandates[:250]] + ["UNKNOWN"]
    rows = [
        {
            "decision_id": decision_id,
            "transactionid": (
                "T1" if rng.random() < 1 / 3 else rng.choice(transaction_ids)
            ),
            "decided_at": rng.choice([None, *[START + gap for gap in GAPS]]),
            "analyst_decision": rng.choice([None, "CLEARED", "CONFIRMED"]),
            "customer_confirmation": rng.choice([None, "", "DISPUTED"]),
            "final_label": rng.choices(
                [None, " ", "genuine", " Fraud ", "unknown_pending"], [2, 2, 20, 2, 2]
            )[0],
        }
        for decision_id in range(240)
    ]
    return _with_duplicates(rng, rows)


def _generate_listings(rng: random.Random) -> list[dict]:
    standard_header = [
        " FD Amount ",
        "Linked Fino A C No.",
        "FD A C No In SSFB",
        None,
        "Remark",
    ]
    layouts = [
        (2, standard_header, 90),
        (29, [None, "Account Id", "Linked Fino Account", "fd amount(₹)"], 8),
        (30, standard_header, 3),
        (0, ["FD Amount", "fd_amount", "account_id"], 3),
        (1, ["FD A C No", "Account Id"], 3),
        (0, ["FD amount by branch"], 3),
        (0, standard_header, 0),
    ]
    cells = [None, "", " ", "500", "500.00", "007", " 007", "2024-01-01"]
    rows = []
    for report_id, (header_offset, header, num_rows) in enumerate(layouts):
        sheet = [
            rng.choice([None, [], ["Listing", None], ["fd", "amount"]])
            for _ in range(header_offset)
        ] + [header]
        sheet += [
            rng.choice([None, header] + [rng.choices(cells, k=rng.randrange(7))] * 9)
            for _ in range(num_rows)
        ]
        rows += [
            {"report_id": report_id, "row_no": row_no, "cells": row}
            for row_no, row in enumerate(sheet)
        ]
    return rows


def _generate_workbooks() -> list[dict]:
    noon = datetime(2025, 1, 1, 12)
    workbook_with_ids = workbook(
        [
            ["Transactionid", " Dbtr Accno. ", "CREDTTM", "Colltnamt(₹)", None],
            ["W1", "007", "junk", 10],
            ["W1", " 007", noon, "₹3,00,000"],
            [None, None, None, None, "under no name"],
            ["W2", "007", noon, 10],
            [None, "001", noon, 10],
            [None, "002", noon, 10],
        ]
    )
    header_rows = [
        ["Deposit listing"],
        [],
        ["FD Amount", "Linked Fino Account", "Remark"],
    ]
    files = [
        ("mandate", workbook_with_ids),
        (
            "mandate",
            workbook(
                [
                    ["account_hash", "credttm", "colltnamt"],
                    ["h", noon, 5],
                    ["h", noon, 5],
                ],
                False,
            ),
        ),
        ("mandate", workbook_with_ids),
        (
            "login",
            workbook([["Usr Id", "Stat"], ["U1", "ON"], [" U1 ", "ON"], [None, "ON"]]),
        ),
        (
            "fd",
            workbook(
                [
                    *header_rows,
                    [500, "007"],
                    ["500.00", " 007"],
                    [500, "007", "other"],
                    ["1,000", "008"],
                ]
            ),
        ),
        ("fd", workbook([["Principal", "Holder"], [500, "007"]])),
        ("mandate", workbook([["credttm", "Credttm", "colltnamt"]])),
        ("mandate", workbook([[], ["account_id", "credttm", "colltnamt"]])),
        ("mandate", workbook_with_ids[:200]),
        ("fd", b"not a workbook"),
        ("Mandate", workbook_with_ids),
        (None, b""),
        (None, b""),
    ]
    return [
        {
            "workbook_id": workbook_id,
            "file_name": "up.xlsx",
            "dataset": dataset,
            "uploaded_at": noon,
            "content": content,
        }
        for workbook_id, (dataset, content) in enumerate(files)
    ]


def _generate_configs() -> list[dict]:
    pairs = ["6, 3", "8.0, 1e0", "20, -1", "5, 5", '"7", 2.5', "3000000000, 1"]
    payloads = [
        '{{"high_threshold": {},\n"medium_threshold": {}}}'.format(*pair.split(", "))
        for pair in pairs
    ]
    return [
        {"config_id": i, "config_json": payload}
        for i, payload in enumerate([*payloads, None, "[]", "{"])
    ]

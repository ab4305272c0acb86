"""Generate small tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import random
import string
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# 30 seconds before the daylight saving time gap in New York, where 02:00-03:00 is skipped.
START = datetime(2024, 3, 10, 1, 59, 30)

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us")
HEADERS = pa.list_(pa.struct({"key": TEXT, "value": pa.binary()}))
LINE_COLUMNS = {"log_id": TEXT, "seq": LONG, "line": TEXT, "ts": TIME}

EDGE_CASE_NUMBERS = [
    "+7",
    "-0",
    "007",
    "2147483647",
    "-2147483648",
    "2147483648",
    "٣",
    "1.0",
    "1e3",
    "-",
]
EDGE_CASE_LISTS = [
    *[
        "[]",
        " [ ]\n",
        "[-0]",
        "[ 4,\r\n\t-1 ,4 ]",
        "[2147483647,-2147483648]",
        str([*range(3000)]),
    ],
    *[
        "",
        "null",
        "7",
        "[01]",
        "[+1]",
        "[1.0]",
        "[1e2]",
        "[1,]",
        "[1 2]",
        "[null]",
        '["1"]',
    ],
    *["[[1]]", "[1]x", "[1][2]", "[1,2147483648]", "\u00a0[1]", "[1", None],
]


def _generate_amount_lines(rng: random.Random, n: int) -> list[str]:
    choices = ["", "", "5", "5", "-9", rng.choice(EDGE_CASE_NUMBERS)]
    return [rng.choice([*choices, str(rng.randint(-50, 99))]) for _ in range(n)]


def _generate_round_lines(rng: random.Random, n: int) -> list[str]:
    return [f"{rng.choice('AAABBCCDé')} {rng.choice('XXYYZZABCW')}" for _ in range(n)]


def _generate_pack_lines(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abzAZ é😀1", k=rng.randint(0, 11))) for _ in range(n)]


def _generate_range_lines(rng: random.Random, n: int) -> list[str]:
    def generate_range() -> str:
        lo = rng.choice(
            [rng.randint(2, 20), rng.randint(2, 300), 2**31 - rng.randint(1, 12)]
        )
        return f"{lo:0{rng.choice([1, 1, 12])}}-{lo + rng.choice([-2, -1, 0, 0, 1, 3, 16])}"

    return [f"{generate_range()},{generate_range()}" for _ in range(n)]


def _generate_yard_lines(rng: random.Random, n: int) -> list[str]:
    def generate_stack_row() -> str:
        cells = [
            f"[{rng.choice(string.ascii_uppercase)}]" for _ in range(rng.randint(1, 11))
        ]
        return " ".join(rng.choice([cell, cell, "   "]) for cell in cells) + rng.choice(
            ["", " "]
        )

    def generate_move() -> str:
        source, target = rng.choices([0, 1, 1, 2, 2, 3, "03", 10, 12], k=2)
        return f"move {rng.choice([0, 1, 2, 2, 3, 5, 2**31 - 1, 2**31])} from {source} to {target}"

    preamble = [
        rng.choice(
            [
                generate_stack_row(),
                generate_stack_row(),
                generate_stack_row(),
                generate_move(),
            ]
        )
        for _ in range(min(n, rng.randint(0, 16)))
    ]
    body = [
        rng.choice([generate_move() for _ in range(12)] + [generate_stack_row(), ""])
        for _ in range(n)
    ]
    return [*preamble, " 1   2   3 ", "", *body][:n]


def _generate_signal_lines(rng: random.Random, n: int) -> list[str]:
    alphabet = "ab😀😁 \u0301A.*\\\ncdefghijklmnopqrstuvwxyz"[
        : rng.choice([3, 6, 20, 40])
    ]
    return [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 5, 40]))) for _ in range(n)
    ]


def _generate_shell_lines(rng: random.Random, n: int) -> list[str]:
    names = [
        "a",
        "a",
        "a",
        "b",
        "b",
        "b",
        "a/b",
        "/",
        "//",
        "/a",
        "B",
        "é x",
        "😀",
        "\uffff",
    ]
    sizes = [
        0,
        7,
        -7,
        50_000,
        2**63,
        *[millions * 10**6 for millions in (9, 9, 31, 31, 45, -20)],
    ]
    lines, depth = [], 0
    for _ in range(n):
        name = rng.choice(names if depth else ["/", "/", "/", "/", "//", "/a", "b"])
        cd_line = f"$ cd {name}"
        file_line = f"{rng.choice(sizes)} f"
        other_lines = ["$ cd ..", rng.choice(["$ ls", "dir a", "$ cd ", "+7"])]
        lines.append(
            rng.choice(
                [cd_line] * 4
                + [file_line] * 5
                + ["$ cd .."] * (depth - 1) * 2
                + other_lines
            )
        )
        depth = max(depth + {cd_line: 1, "$ cd ..": -1}.get(lines[-1], 0), 0)
    return lines


LINE_GENERATORS: dict[str, Callable[[random.Random, int], list[str]]] = {
    "amount": _generate_amount_lines,
    "round": _generate_round_lines,
    "pack": _generate_pack_lines,
    "range": _generate_range_lines,
    "yard": _generate_yard_lines,
    "signal": _generate_signal_lines,
    "shell": _generate_shell_lines,
}


def _corrupt_line(rng: random.Random, line: str) -> str | None:
    if rng.random() > 0.08:
        return line
    return rng.choice(
        [None, " ", f" {line}", f"{line} ", f"{line}\r", f"{line}\n", line[:-1]]
    )


def _generate_line_rows(rng: random.Random, kind: str) -> list[tuple]:
    rows = [(f"{kind}_nulls", seq, None, START) for seq in (0, 1, 1)]
    for log_index, length in enumerate([1, 2, 5, 9, 20, 20, 30, 30, 45, 60, 200]):
        seq = rng.choice([0, 0, 0, 3, -9])
        for index, line in enumerate(LINE_GENERATORS[kind](rng, length)):
            delay = rng.choice([0] * 12 + [5, 900])
            ts = START + timedelta(minutes=10 * (index // 2 + delay))
            row = (
                f"{kind}_{'aé😀'[log_index % 3]}{log_index}",
                seq,
                _corrupt_line(rng, line),
                ts,
            )
            rows += [row] * rng.choice([1] * 9 + [2, 5])
            seq += rng.choice([1] * 40 + [2, 10**12])
    return rows


def _generate_file_rows(rng: random.Random) -> list[tuple]:
    bodies = [
        "",
        "\n",
        "\r\n\r",
        "\ufeff",
        "\ufeff1\n2",
        "a\u2028b\x0bc\x85 \n\n",
        "4\n\n5\n",
    ]
    names = ["_x", ".y", "a b+c%41", "d/e:f*", "é.gz", "g=h", "{i}"]
    rows = [
        (name, "amount", body, START) for name, body in zip(names, bodies, strict=True)
    ]
    rows += [
        (f"other_{i}", kind, "1\n", START)
        for i, kind in enumerate(["memo", "Amount", ""])
    ]
    for kind, generate_lines in LINE_GENERATORS.items():
        for length in (3, 25, 70):
            lines = [
                _corrupt_line(rng, line) or "" for line in generate_lines(rng, length)
            ]
            body = "".join(
                line + rng.choice(["\n", "\n", "\r\n", "\r"]) for line in lines
            )
            rows.append(
                (f"{kind}_{length}", kind, body[: rng.choice([-1, None])], START)
            )
    return rows


def _generate_record_rows(rng: random.Random) -> list[tuple]:
    values_by_topic = {
        "amounts": [
            *EDGE_CASE_NUMBERS,
            None,
            "",
            " 5",
            *map(str, range(-60_000, 90_000, 5_000)),
        ],
        "lists": EDGE_CASE_LISTS,
    }
    topics = ["items_a", "items_b", "items_c", "amounts"] * 4 + [
        "lists",
        "lists",
        "",
        "a/b=%c",
    ]
    rows = [(-(10**6), "keyless", None, "x", START, [None])]
    record_id = -500
    for index in range(700):
        record_id += rng.choice([1, 1, 40, 900])
        topic = rng.choice(topics)
        key = rng.choice([*"00001", "01", "k", "K", "", " 1", None, f"{index // 30}"])
        value = rng.choice(
            values_by_topic.get(
                topic, ["a", "a", "b", "Z", "é", "😀", "", " a", "a\n", None]
            )
        )
        ts = START + timedelta(
            milliseconds=500 * (index // 5 - rng.choice([0] * 8 + [1, 20, 21]))
        )
        header_names = rng.choices(
            ["MESSAGE_ID", "message_id", "index", None], k=rng.randint(0, 3)
        )
        headers = [
            (name, rng.choice([None, b"", b"\xff", b"1", b"%d" % index]))
            for name in header_names
        ]
        rows.append(
            (record_id, topic, key, value, ts, rng.choice([headers] * 5 + [None]))
        )
    return rows


def _generate_event_rows(rng: random.Random) -> list[tuple]:
    event_types = ["view", "purchase", "signup", "click", "error", "View", "", None]
    values = [
        0.005,
        1.005,
        -2.675,
        0.125,
        -0.125,
        19.99,
        None,
        float("nan"),
        float("-inf"),
    ]
    rows = [
        (
            rng.randint(-20, 150),
            rng.choice([None, START + timedelta(hours=rng.randint(0, 300))]),
            rng.choice([None, 1, 1, 1, 2, rng.randint(3, 12)]),
            rng.choice(event_types),
            rng.choice(values),
        )
        for _ in range(500)
    ]
    return rows + rows[:40]


def _generate_page_rows() -> list[tuple]:
    urls = [
        *[
            "http://Example.COM/A//b/?x=/y",
            "HTTPS://example.com/A/b#c?d",
            "https://example.com",
        ],
        *[
            "http:///É.example/a\nb/",
            "http://",
            "http://?q",
            "ftp://example.com",
            " http://x",
        ],
        *["httpſ://example.com", None],
    ]
    pages = [(url, html) for url in urls for html in ("<p>😀</p>", None)]
    return [(page_id, *page) for page_id, page in enumerate(pages)]


# One (context, action_code) pair has no rule, and two (context, outcome) pairs have several.
RULES = [
    *[
        ("A", "X", "draw", 4),
        ("A", "Y", "win", 8),
        ("A", "Z", "lose", 3),
        ("A", "B", "win", 11),
    ],
    *[("B", "X", "lose", 1), ("B", "Y", "draw", 5), ("é", "Z", "tie", -2)],
    *[("C", "X", "win", 7), ("C", "Y", "lose", 2), ("C", "Z", "lose", 6)],
]


def write_edge_case_tables(
    folder: Path, seed: int = 1, keep: Callable[[list], list] = list
) -> None:
    """Write all input tables to ``folder``; ``keep`` can filter each table's shuffled rows."""
    rng = random.Random(seed)

    def write_table(name: str, rows: list[tuple], **columns: pa.DataType) -> None:
        shuffled = keep(rng.sample(rows, len(rows)))
        records = [dict(zip(columns, row, strict=True)) for row in shuffled]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")

    for kind in LINE_GENERATORS:
        write_table(f"{kind}_lines", _generate_line_rows(rng, kind), **LINE_COLUMNS)
    write_table(
        "input_files",
        _generate_file_rows(rng),
        log_id=TEXT,
        kind=TEXT,
        body=TEXT,
        ts=TIME,
    )
    record_columns = {
        "record_id": LONG,
        "topic": TEXT,
        "rec_key": TEXT,
        "rec_value": TEXT,
    }
    write_table(
        "topic_records",
        _generate_record_rows(rng),
        **record_columns,
        ts=TIME,
        headers=HEADERS,
    )
    write_table(
        "score_rules",
        RULES,
        context=TEXT,
        action_code=TEXT,
        outcome=TEXT,
        score=pa.int32(),
    )
    event_columns = {"event_id": LONG, "ts": TIME, "user_id": LONG, "event_type": TEXT}
    write_table(
        "events", _generate_event_rows(rng), **event_columns, value=pa.float64()
    )
    write_table("pages", _generate_page_rows(), page_id=LONG, url=TEXT, html=TEXT)

"""Brute-force Python reference implementations of the jobs that cannot be expressed in SQL."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from linewise.plans import (
    amounts_sql,
    packs_sql,
    ranges_sql,
    rounds_sql,
    shells_sql,
    signals_sql,
)
from tests.compare import fetch

MODES = ("single", "block")


def read_logs(data_dir: str, table: str) -> dict[str, list[tuple[int, str | None]]]:
    """Return each log's distinct (seq, line) pairs in order."""
    logs = defaultdict(list)
    for log_id, seq, line in fetch(
        data_dir, f"SELECT DISTINCT log_id, seq, line FROM {table}"
    ):
        logs[log_id].append((seq, line))
    return {log_id: sorted(lines) for log_id, lines in logs.items()}


def replay_yard(lines: list[tuple[int, str | None]], mode: str) -> tuple[dict, list]:
    """Return the non-empty stacks of (start location, start level, letter), and the shortfalls."""
    drawing, stacks, shortfalls = [], None, []
    for seq, line in lines:
        if line is None:
            continue
        if stacks is None and re.fullmatch(
            r"(\[[A-Z]\]|   )( \[[A-Z]\]|    )* ?", line
        ):
            drawing.append(line[1::4])
        elif stacks is None and line == "":
            stacks = defaultdict(list)
            for row in reversed(drawing):
                for location, letter in enumerate(row, start=1):
                    if letter != " ":
                        stacks[location].append(
                            (location, len(stacks[location]) + 1, letter)
                        )
        elif stacks is not None and re.fullmatch(
            "move [0-9]+ from [0-9]+ to [0-9]+", line
        ):
            quantity, source, target = map(int, line.split()[1::2])
            if (
                max(quantity, source, target) >= 2**31
                or 0 in (source, target)
                or source == target
            ):
                continue
            available = len(stacks[source])
            if quantity > available:
                shortfalls.append((seq, source, quantity, available))
            moved_items = [
                stacks[source].pop() for _ in range(min(quantity, available))
            ]
            stacks[target] += moved_items if mode == "single" else moved_items[::-1]
    return {
        location: items for location, items in sorted((stacks or {}).items()) if items
    }, shortfalls


def yard_tops(logs: dict) -> Iterator[tuple]:
    for log_id, lines in logs.items():
        final_stacks = [replay_yard(lines, mode)[0].values() for mode in MODES]
        yield log_id, *[
            "".join(items[-1][2] for items in stacks) for stacks in final_stacks
        ]


def yard_heights(logs: dict) -> Iterator[tuple]:
    for log_id, lines in logs.items():
        for location, items in replay_yard(lines, "single")[0].items():
            yield log_id, location, len(items)


def yard_inventory(logs: dict) -> Iterator[tuple]:
    for log_id, lines in logs.items():
        for mode in MODES:
            for location, items in replay_yard(lines, mode)[0].items():
                for level, item in enumerate(items, start=1):
                    yield log_id, mode, *item, location, level


def yard_shortfalls(logs: dict) -> Iterator[tuple]:
    for log_id, lines in logs.items():
        for shortfall in replay_yard(lines, "single")[1]:
            yield log_id, *shortfall


def _iter_shell_files(
    lines: list[tuple[int, str | None]],
) -> Iterator[tuple[set[str], int]]:
    stack = []
    for _, line in lines:
        match (line or "").split(" "):
            case ["$", "cd", "..", *_]:
                stack = stack[:-1]
            case ["$", "cd", name, *_] if name:
                stack = [*stack, name]
            case [size, *_] if (
                re.fullmatch("[+-]?[0-9]+", size) and -(2**63) <= int(size) < 2**63
            ):
                ancestor_paths = (
                    "/".join(stack[: depth + 1]) for depth in range(len(stack))
                )
                yield {re.sub("^//", "/", path) for path in ancestor_paths}, int(size)


def compute_cleanup_steps(logs: dict, limit: int = 40_000_000) -> Iterator[tuple]:
    for log_id, lines in logs.items():
        files, step_no = list(_iter_shell_files(lines)), 0
        while True:
            totals = Counter()
            for paths, size in files:
                for path in paths:
                    totals[path] += size
            excess = totals.pop("/", 0) - limit
            if excess <= 0 or not totals:
                break
            candidates = [
                (total, path) for path, total in totals.items() if total > excess
            ]
            _, deleted_path = min(
                candidates or [(-total, path) for path, total in totals.items()]
            )
            step_no += 1
            yield log_id, step_no, deleted_path, totals[deleted_path]
            files = [
                (paths, size) for paths, size in files if deleted_path not in paths
            ]


def compute_labelled_answers(data_dir: str) -> Iterator[tuple]:
    """Yield the (log_id, label, answer) rows of all seven line tables."""
    summaries = {
        1: fetch(data_dir, amounts_sql.TOP_SEGMENTS_SQL),
        2: fetch(data_dir, rounds_sql.RULE_SCORES_SQL),
        3: fetch(data_dir, packs_sql.SHARED_ITEM_WEIGHTS_SQL),
        4: fetch(data_dir, ranges_sql.INTERVAL_PAIR_COUNTS_SQL),
        5: yard_tops(read_logs(data_dir, "yard_lines")),
        7: fetch(data_dir, shells_sql.HIERARCHY_USAGE_SQL),
    }
    for day, rows in summaries.items():
        for row in rows:
            for part, answer in enumerate(row[-2:], start=1):
                if answer is not None:
                    yield row[0], f"day{day}part{part}", str(answer)
    for log_id, n, end_pos in fetch(data_dir, signals_sql.FIRST_DISTINCT_RUN_SQL):
        yield log_id, "day6part1" if n == 4 else "day6part2", str(end_pos)

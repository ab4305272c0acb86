"""End-to-end tests from text files to labelled answers, using small, hand-checkable logs of each kind."""

import pytest

from linewise.logs.analysis import analyse_folder
from linewise.sinks.outputs import Outputs
from linewise.sources.tables import read_table
from linewise.streaming.files import watch_folder
from linewise.streaming.job import StreamJob
from tests.compare import assert_rows, rows_of

AMOUNTS = "1000\n2000\n3000\n\n4000\n\n5000\n6000\n\n7000\n8000\n9000\n\n10000"

PACKS = """\
vJrwpWtwJgWrhcsFMMfFFhFp
jqHRNqRjqzjGDLGLrsFMfFZSrLrFZsSL
PmmdzqPrVvPwwTWBwg
wMqvLMZHhHMvwLHjbvcjnnSBnvTQFn
ttgJtRGJQctTZtZT
CrZsJsPPZsGzwwsLwLmpwMDw
"""

YARD = """\
    [D]
[N] [C]
[Z] [M] [P]
 1   2   3

move 1 from 2 to 1
move 3 from 1 to 3
move 2 from 2 to 1
move 1 from 1 to 2
"""

SHELL = """\
$ cd /
$ ls
dir a
14848514 archive
8504156 backup
$ cd a
29116 notes
2557 list
62596 draft
$ cd e
584 key
$ cd ..
$ cd ..
$ cd d
4060174 spring
8033020 summer
5626152 autumn
7214296 winter
"""

# File path -> (file contents, day number used in labels, part 1 answer, part 2 answer).
EXAMPLES = {
    "amount/a": (AMOUNTS, 1, 24000, 45000),
    "round/b": ("A Y\nB X\nC Z\n", 2, 15, 12),
    "pack/c": (PACKS, 3, 157, 70),
    "range/d": (
        "2-4,6-8\n2-3,4-5\n5-7,7-9\n2-6,4-8\n2-8,3-7\n6-6,4-6\n8-91,8-91\n1-2",
        4,
        3,
        5,
    ),
    "yard/e": (YARD, 5, "CMZ", "MCD"),
    "signal/f": ("mjqjpqmgbljsphdztnvjfqwrcgsmlb", 6, 7, 19),
    "signal/g": ("bvwbjplbgvbhsrlpgdmjqwftvncz", 6, 5, 23),
    "signal/h": ("nppdvjthqldpwncqszvftbrmjlhg", 6, 6, 23),
    "signal/i": ("nznrnfrfntjfmvfwmzdfjlvtqnbhcprsg", 6, 10, 29),
    "signal/j": ("zcfzfwzzqfrljwzlrfnpqdbhtmscgvjw", 6, 11, 26),
    "shell/k": (SHELL, 7, 95437, 24933642),
}
EXPECTED_ANSWERS = [
    (path.split("/")[1], f"day{day}part{part}", str(answer))
    for path, (_, day, *answers) in EXAMPLES.items()
    for part, answer in enumerate(answers, start=1)
]
TEXTS = {
    "memo/z": "call back",
    **{path: example[0] for path, example in EXAMPLES.items()},
}
EXPECTED_QUARANTINE = [
    ("range", "d", 7, "1-2", "format"),
    ("memo", "z", 0, "call back", "unknown kind"),
]


@pytest.fixture
def rules(spark, sample_dir):
    return read_table(spark, sample_dir, "score_rules")


def write_files(folder, paths):
    for path in paths:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(TEXTS[path])


def test_analyse_folder_returns_all_answers_and_is_idempotent(spark, rules, tmp_path):
    write_files(tmp_path / "in", TEXTS)
    outputs = Outputs(spark, str(tmp_path / "out"))
    for _ in range(2):
        assert_rows(
            analyse_folder(str(tmp_path / "in"), rules, outputs), EXPECTED_ANSWERS
        )
        assert_rows(outputs.quarantine.read(), EXPECTED_QUARANTINE)

    timings = dict(
        rows_of(outputs.table("timings", "kind string, seconds double").read_last())
    )
    assert len(timings) == 7 and min(timings.values()) > 0


def test_watch_folder_processes_only_new_files_after_restart(spark, rules, tmp_path):
    for new_paths in (list(TEXTS)[:5], list(TEXTS)[5:]):
        write_files(tmp_path / "in", new_paths)
        with StreamJob(spark, str(tmp_path / "out")) as job:
            answers_table = watch_folder(job, str(tmp_path / "in"), rules)
            job.catch_up()

    assert_rows(answers_table.read(), EXPECTED_ANSWERS)
    assert_rows(answers_table.history().drop("version"), EXPECTED_ANSWERS)
    assert_rows(job.outputs.quarantine.read(), EXPECTED_QUARANTINE)

"""Test line numbering for whole and split text files, and relaying lines through topics."""

import shutil

import pyarrow.parquet as pq
import pytest

from linewise.logs.analysis import ingest_folder
from linewise.plans.feeds import relay_broker_topics
from linewise.session import settings
from linewise.sinks.outputs import Outputs
from linewise.sources.tables import LINE_KINDS, table_path
from linewise.sources.text_files import read_numbered_lines
from linewise.sources.topics import ANSWER_TOPIC, RECORD_SCHEMA, records_to_lines
from tests.brute_force import compute_labelled_answers
from tests.compare import assert_rows, fetch

# Synthetic texts covering every line terminator, plus characters that must not end a line.
TEXTS = {
    "empty": "",
    "one_break": "\n",
    "mixed": "a\nb\r\nc\rd\r\r\n\n e \n\n",
    "unfinished": "x\x0b\x0c\x85\u2028y\nz",
    "marked": "\ufeff1\n\ufeff2\n",
    "only_mark": "\ufeff",
    "long": "\ufeff"
    + "".join(f"{n}😀" + ("\n", "\r\n", "\r", "\n\n")[n % 4] for n in range(900)),
}


def make_line_rows(log_id, kind, text):
    lines = text.encode().splitlines()
    return [(log_id, kind, seq, line.decode()) for seq, line in enumerate(lines)]


@pytest.fixture
def folder(tmp_path):
    notes_dir = tmp_path / "in put" / "note"
    notes_dir.mkdir(parents=True)
    for name, text in TEXTS.items():
        (notes_dir / name).write_bytes(text.encode())
    return notes_dir.parent


EXPECTED = [
    row for name, text in TEXTS.items() for row in make_line_rows(name, "note", text)
]


def test_small_files_are_numbered_without_splitting(spark, folder):
    assert_rows(read_numbered_lines(spark, str(folder)), EXPECTED)


def test_large_files_keep_line_numbers_across_splits(spark, folder):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "257"}):
        assert_rows(read_numbered_lines(spark, str(folder), limit=3), EXPECTED)


def test_file_names_are_percent_decoded(spark, tmp_path):
    (tmp_path / "a%2Fb").mkdir()
    (tmp_path / "a%2Fb" / "%5Fc+é 100%25").write_text("x")
    (tmp_path / "50%").write_text("y")
    expected = [("_c+é 100%", "a/b", 0, "x"), ("50%", "", 0, "y")]
    assert_rows(read_numbered_lines(spark, str(tmp_path)), expected)


def test_reingestion_adds_only_new_files(spark, folder, tmp_path):
    outputs = Outputs(spark, str(tmp_path / "out"))
    ingest_folder(str(folder), outputs)
    (folder / "note" / "later").write_text("new")
    ingested_df = ingest_folder(str(folder), outputs).read()

    assert_rows(
        ingested_df.drop("message_id"), [*EXPECTED, ("later", "note", 0, "new")]
    )
    assert ingested_df.select("message_id").distinct().count() == len(EXPECTED) + 1
    assert list((tmp_path / "out" / "lines").glob("*/kind=note"))


def test_analyses_consume_from_topics_and_publish_answers(spark, data_dir, tmp_path):
    files = fetch(data_dir, "SELECT log_id, kind, body FROM input_files")
    lines = [row for file in files for row in make_line_rows(*file)]
    lines_df = spark.createDataFrame(
        lines, "log_id string, kind string, seq bigint, line string"
    )
    for kind in LINE_KINDS:
        arrow_table = lines_df.filter(lines_df.kind == kind).toArrow()
        pq.write_table(arrow_table, table_path(str(tmp_path), f"{kind}_lines"))
    shutil.copyfile(
        table_path(data_dir, "score_rules"), table_path(str(tmp_path), "score_rules")
    )

    answers_df = relay_broker_topics(spark, data_dir, str(tmp_path / "out"))
    assert_rows(answers_df, compute_labelled_answers(str(tmp_path)))
    records_df = spark.read.schema(RECORD_SCHEMA).parquet(f"{tmp_path}/out/topics/*")
    assert_rows(
        records_to_lines(records_df.filter(records_df.topic != ANSWER_TOPIC)), lines
    )

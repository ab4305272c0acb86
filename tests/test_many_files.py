"""Check that reading many small files does not launch one task per file."""

from linewise.folders import Folder
from linewise.streaming import files
from linewise.streaming.job import StreamJob


def test_watch_folder_lists_and_reads_files_with_bounded_task_count(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "amount").mkdir()
    for index in range(600):
        (tmp_path / "amount" / str(index)).write_text("1")
    line_counts, original_conf = [], spark.conf.getAll
    monkeypatch.setattr(
        files, "analyse_all", lambda lines_df, *_: line_counts.append(lines_df.count())
    )

    with StreamJob(spark) as job:
        files.watch_folder(job, str(tmp_path), rules=None)
        job.catch_up()

    tracker = spark.sparkContext.statusTracker()
    job_ids = tracker.getJobIdsForGroup(job.queries["text_files"].runId)
    stage_ids = [
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    ]
    max_stage_tasks = max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )
    assert line_counts == [600]
    assert max_stage_tasks <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.getAll == original_conf


def test_empty_files_are_listed_recursively(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    for name, text in {"empty": "", "a/full": "1", "a/b/empty": ""}.items():
        (tmp_path / name).write_text(text)
    folder = Folder(spark, str(tmp_path))
    assert sorted(folder.empty_files()) == [
        f"{folder.uri}/a/b/empty",
        f"{folder.uri}/empty",
    ]

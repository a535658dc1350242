"""End-to-end CLI tests, from CSV ingestion to the warehouse load."""

import pytest

from tests.support import assert_matches, rows_of, run_sql, settings, get_reference_sql
from tillflow.cli import main
from tillflow.jobs.inputs import JOB_LAKE_SETTING
from tillflow.jobs.registry import JOBS
from tillflow.plans.loading import loaded_star
from tillflow.schemas import LINE_FIELDS
from tillflow.sources.topics import FolderTopic
from tillflow.sources.warehouse import LakeWarehouse
from tillflow.streaming.monitor import Monitor


def write_export(path, *order_ids):
    lines = [
        f'1,{order_id},garden_m,2,{order_id}/3/2021,11:20:{second:02},12.50,25,M,Veggie,"Fig, Leek",Fig'
        for second, order_id in enumerate(order_ids)
    ]
    path.write_text("\n".join([",".join(LINE_FIELDS), *lines, "END OF DAY"]))
    return str(path)


def test_stages_run_individually_or_as_full_pipeline(lake, tmp_path):
    main(
        ["publish", write_export(tmp_path / "monday.csv", 1, 1, 2), "--lake", lake.root]
    )
    for command in (
        ["bronze"],
        ["silver"],
        ["gold", "dim_date"],
        ["gold"],
        ["warehouse"],
    ):
        main([*command, "--lake", lake.root])
    main(["publish", write_export(tmp_path / "tuesday.csv", 2, 3), "--lake", lake.root])
    main(["publish", str(tmp_path / "monday.csv"), "--lake", lake.root])
    main(["all", "--lake", lake.root, "--monitor"])

    assert FolderTopic(lake).read().count() == 5
    fact_df = loaded_star(LakeWarehouse(lake)).fact_order_item
    assert rows_of(fact_df.select("date_id", "time_id", "pizza_sk", "total_price")) == [
        (date_id, 1120, 4161073592, 25) for date_id in (20210301, 20210302, 20210303)
    ]
    assert Monitor(lake).table.read().count() == 9


def test_job_command_prints_result(spark, small_dir, capsys):
    main(["job", "order_metrics", small_dir])
    assert "avg_order_value" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["daily_kpis", "order_lines_upsert", "stream_best_sellers"]
)
def test_job_with_persistent_lake_is_idempotent(spark, small_dir, tmp_path, name):
    with settings(spark, {JOB_LAKE_SETTING: ""}):
        for output_path in (f"{tmp_path}/first", f"{tmp_path}/second"):
            main(
                [
                    "job",
                    name,
                    small_dir,
                    "--lake",
                    str(tmp_path),
                    "--output",
                    output_path,
                ]
            )
            assert_matches(
                spark.read.parquet(output_path),
                run_sql(small_dir, get_reference_sql(JOBS[name])),
            )
    assert (tmp_path / "jobs" / name).is_dir()


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions_by_job = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions_by_job) == list(JOBS)


@pytest.mark.parametrize("command", ["job nothing data", "silver nothing --lake lake"])
def test_unknown_names_are_rejected(command, capsys):
    with pytest.raises(SystemExit):
        main(command.split())
    assert "invalid choice: 'nothing'" in capsys.readouterr().err

"""Tests for the CLI, run in the test suite's SparkSession."""

import pytest

from shelfwright import cli
from tests.support.catalogs import make_published_tables
from tests.support.results import sorted_tuples


@pytest.fixture
def shell(spark, capsys):
    def run_cli(*args):
        cli.run(spark, cli.build_parser().parse_args(args))
        return capsys.readouterr().out.strip()

    return run_cli


@pytest.mark.parametrize("job", cli.discover_commands(*cli.JOB_MODULES))
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0
    assert job in capsys.readouterr().out


@pytest.mark.parametrize(
    "words",
    [
        ["index_sync_release"],
        ["index_sync_file"],
        ["index_rollback"],
        ["index_sync_release", "--version", "nan"],
    ],
)
def test_job_requires_valid_version_or_id(words):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*words, "--data-dir", "somewhere"])
    assert exc_info.value.code == 2


def test_passes_options_to_job_and_saves_result(spark, shell, catalog, tmp_path):
    data_dir = catalog(**make_published_tables("a", "b"))
    output_dir = str(tmp_path / "saved")
    shell(
        "facet_filtered_counts",
        "--data-dir",
        data_dir,
        "--selection",
        '{"sex": ["Male"]}',
        "--save",
        output_dir,
    )
    assert sorted_tuples(
        spark.read.parquet(output_dir), "facet_value", "n_documents", "selected"
    ) == [("Female", 2, False)]
    assert "file_count" in shell(
        "stream_release_counts", "--data-dir", data_dir, "--files-per-batch", "1"
    )


def test_index_lifecycle(shell, catalog, work_dir):
    index_dir = f"{work_dir}/file_cases"
    backup_dir = f"{work_dir}/spare"
    shell("table", "create", index_dir)
    with pytest.raises(FileExistsError):
        shell("table", "create", index_dir)
    data_dir = catalog(**make_published_tables("a", "b", "c"))
    for public_id in ("a", "c"):
        shell(
            "index_sync_file",
            "--data-dir",
            data_dir,
            "--work-dir",
            work_dir,
            "--public-ids",
            public_id,
        )
    assert shell("table", "count", index_dir) == "2"
    assert '"file_size":30' in shell("table", "get", index_dir, "--doc-id", "c")

    shell("table", "copy", index_dir, "--destination", backup_dir)
    assert shell("table", "names", "--work-dir", work_dir).split() == [
        "file_cases",
        "spare",
    ]
    assert "2 values did not convert" in shell(
        "table", "retype", index_dir, "--field", "access", "--new-type", "int"
    )
    assert shell("table", "mapping", index_dir, "--field", "access") == "access int"
    assert (
        "cases.samples.protocol array<string>"
        in shell("table", "mapping", backup_dir).splitlines()
    )

    compacted_dir = shell("table", "compact", backup_dir)
    shell("table", "drop", backup_dir)
    assert "spare" not in shell("table", "names", "--work-dir", work_dir)
    assert compacted_dir in shell("table", "unused", backup_dir).splitlines()

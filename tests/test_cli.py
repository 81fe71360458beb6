import json
from pathlib import Path

import pytest

from alertloom.catalog import all_jobs
from alertloom.cli import main
from alertloom.sources.versions import Version
from tests.compare import collect_values
from tests.sites import alert


def test_list(capsys):
    main(["list"])
    assert (
        "incident_board             Build every incident's" in capsys.readouterr().out
    )


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in all_jobs() if f"| `{name}` |" not in readme] == []


def test_rejects_as_of_without_timezone(tmp_path, capsys):
    (tmp_path / "site.toml").write_text("as_of = 2026-07-01")
    with pytest.raises(SystemExit):
        main(
            [
                "run",
                "active_alerts",
                "--data-dir",
                "x",
                "--settings",
                f"{tmp_path}/site.toml",
            ]
        )
    assert "not a time with a zone" in capsys.readouterr().err


def test_run_with_settings(spark, site, tmp_path):
    site.incident()
    site.episode()
    (tmp_path / "site.toml").write_text("as_of = 2026-07-01T02:00:00+01:00")
    options = [
        "--settings",
        f"{tmp_path}/site.toml",
        "--result-dir",
        f"{tmp_path}/result",
    ]
    main(["run", "active_alerts", "--data-dir", site.write(), *options])
    assert collect_values(spark.read.parquet(f"{tmp_path}/result"), "age_seconds") == [
        7200.0
    ]


def test_rejects_unsupported_job_option():
    with pytest.raises(SystemExit, match="takes no output_dir"):
        main(
            ["run", "incident_board", "--data-dir", "tables", "--output-dir", "output"]
        )


def test_advance(site, tmp_path, capsys):
    site.webhook(alert())
    main(["advance", "--data-dir", site.write(), "--state-dir", f"{tmp_path}/state"])
    assert capsys.readouterr().out == "version 1 is current through seq 1\n"


def test_stream_json_lines(spark, site, tmp_path):
    site.webhook(alert())
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.json").write_text(
        json.dumps(site.rows["deliveries"][0], default=str)
    )
    options = ["--inbox", f"{tmp_path}/inbox", "--output-dir", f"{tmp_path}/output"]
    main(
        [
            "stream",
            "deliveries",
            "--data-dir",
            site.write(),
            "--format",
            "json",
            *options,
        ]
    )
    assert collect_values(
        Version.latest(spark, f"{tmp_path}/output").read("accepted"), "seq"
    ) == [1]

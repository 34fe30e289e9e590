"""End-to-end tests for the CLI commands."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from dockmark.cli import main
from tests.support import make_drop_line, write_drops, write_files


@pytest.fixture
def command(spark, capsys):
    def run(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run


def test_station_commands(command, tmp_path):
    drops_dir = write_drops(
        tmp_path / "drops",
        {
            "estaciones_20250301.json": [
                make_drop_line("1", 4),
                make_drop_line("2", 5),
                make_drop_line("3", -1),
            ]
        },
    )
    stdout = command(
        "run-stations", drops_dir, tmp_path / "batch", "--clock", "2025-03-02T06:00"
    )
    assert (
        stdout.startswith("batch_20250302060000_")
        and "3 rows read, 1 quarantined" in stdout
    )
    assert "| Centro | 4.50 |" in Path(stdout.split("Report: ")[1].strip()).read_text(
        "utf-8"
    )
    assert "|Centro|4.5 " in command("stream-stations", drops_dir, tmp_path / "stream")


def test_site_commands(command, tmp_path):
    content_dir = write_files(
        tmp_path / "content",
        {"Brakes.md": "Check the cables. #repair", "Tyres.md": "Brake gently."},
    )
    command("build-site", content_dir, tmp_path / "site", "--search-index")
    assert command("search-site", tmp_path / "site", "brak", "#rep").splitlines() == [
        "brak\t1\tBrakes\ttitle",
        "brak\t2\tTyres\tcontent",
        "#rep\t1\tBrakes\ttags",
    ]
    add_event = {
        "change_seq": 1,
        "file_path": "Bell.md",
        "change_type": "add",
        "body": "[[Brakes]]",
    }
    events_dir = write_files(tmp_path / "events", {"1.json": json.dumps(add_event)})
    assert (
        command("watch-site", content_dir, events_dir, tmp_path / "state")
        == "3 files are tracked\n"
    )
    command(
        "watch-site",
        content_dir,
        events_dir,
        tmp_path / "site-state",
        "--output",
        tmp_path / "site",
    )
    assert command("search-site", tmp_path / "site", "bell") == "bell\t1\tBell\ttitle\n"
    assert Path(
        command("current-paths", tmp_path / "site").strip(), "sitemap.xml"
    ).exists()

"""Tests for unpacking archived landing files."""

import pytest

from quayside.paths import SharedPath
from quayside.sources.archive import unpack_archive

LINES = "folder STRING, file_name STRING, line_no BIGINT, line_text STRING"


def test_unpack_restores_files_byte_for_byte(spark, frame, tmp_path):
    files = {
        ("in/a=b", "long.csv"): [f"line {i}" for i in range(9000)],
        ("in", "odd 100% é.txt"): ["", "ends in CR\r", " 🌿 ", ""],
        ("in", "blank"): [""],
    }
    rows = [
        (*file, i - 5, line)
        for file, lines in files.items()
        for i, line in enumerate(lines)
    ]
    unpack_archive(
        frame(LINES, *reversed(rows)).repartition(3), SharedPath(spark, str(tmp_path))
    )

    assert [path.name for path in tmp_path.iterdir()] == ["in"]
    for (folder, name), lines in files.items():
        assert (tmp_path / folder / name).read_bytes().decode() == "\n".join(
            lines
        ) + "\n"


def test_unpack_rejects_overwrite_and_path_traversal(spark, frame, land, tmp_path):
    root = SharedPath(spark, land("root", {"in/f": "first"}))
    with pytest.raises(FileExistsError):
        unpack_archive(frame(LINES, ("in", "f", 1, "second")), root)
    with pytest.raises(ValueError, match="outside"):
        unpack_archive(frame(LINES, ("in/../..", "f", 1, "")), root)
    assert (tmp_path / "root/in/f").read_text() == "first"

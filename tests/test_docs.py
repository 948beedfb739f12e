"""Tests that the documentation lists every CLI command and job."""

from inspect import isfunction
from pathlib import Path
from re import findall

from quayside.cli import Commands

REPO_ROOT = Path(__file__).parent.parent


def test_readme_lists_every_command():
    readme = (REPO_ROOT / "README.md").read_text()
    commands = [name for name, member in vars(Commands).items() if isfunction(member)]
    assert [
        n for n in commands if n[0] != "_" and f"`{n.replace('_', '-')}" not in readme
    ] == []


def test_jobs_doc_lists_every_job():
    code = "".join(
        path.read_text() for path in (REPO_ROOT / "quayside/jobs").glob("*.py")
    )
    jobs = findall(
        r"def ([a-z]\w+)\(spark: SparkSession, data_dir: str\) -> DataFrame", code
    )
    _, _, sections = (REPO_ROOT / "JOBS.md").read_text().partition("## ")
    assert sorted(findall(r"\n\| `(\w+)`", sections)) == sorted(jobs)

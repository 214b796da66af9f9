"""The command-line entry point lists jobs and rejects unknown ones."""

from walletscope.__main__ import main
from walletscope.plans import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in JOBS:
        assert name in out


def test_unknown_job_is_rejected(capsys):
    assert main(["run", "no_such_job", "--tables", "/nowhere"]) == 2
    assert "unknown job" in capsys.readouterr().err

"""The command line lists every job with its one-line description."""

from __future__ import annotations

import contextlib
import io

from bodega.__main__ import main
from bodega.catalog import READ_JOBS, WRITE_JOBS


def test_list_names_every_job():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["list"])
    listed = {line.split(":", 1)[0] for line in out.getvalue().splitlines()}
    assert listed == set(READ_JOBS) | set(WRITE_JOBS)

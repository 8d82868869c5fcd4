"""Pytest hooks that distribute test files across worker processes, each with its own session.

Most tests run small Spark jobs sequentially, so they only use one or two cores. Set
``TEST_PROCESSES`` to 1 to run all tests in the main pytest process.
"""

import json
import os
import subprocess
import sys
import tempfile
import time
from contextlib import ExitStack
from itertools import groupby
from pathlib import Path

import pytest

# Environment variable set only in workers: the worker's report file, in a shared directory.
_REPORTS = "TEST_WORKER_REPORTS"


def pytest_runtestloop(session):
    items_by_file = [
        list(items) for _, items in groupby(session.items, lambda item: item.path)
    ]
    if _REPORTS in os.environ:
        _run_unclaimed_files(items_by_file, Path(os.environ[_REPORTS]).parent, session)
        return True
    num_workers = min(
        int(os.environ.get("TEST_PROCESSES", min(os.cpu_count() // 2, 4))),
        len(items_by_file),
    )
    options = session.config.option
    if num_workers < 2 or session.testsfailed or options.collectonly or options.usepdb:
        return None
    with tempfile.TemporaryDirectory(ignore_cleanup_errors=True) as folder:
        num_finished = _relay_reports(session, Path(folder), num_workers)
    if session.shouldfail:
        raise session.Failed(session.shouldfail)
    if num_finished != len(session.items):
        pytest.exit(f"The workers ran {num_finished} of {len(session.items)} tests.", 1)
    return True


def pytest_runtest_logreport(report):
    if _REPORTS in os.environ:
        with open(os.environ[_REPORTS], "a") as report_file:
            print(json.dumps(report._to_json(), default=str), file=report_file)


def _run_unclaimed_files(items_by_file, folder, session):
    parent_pid = os.getppid()
    for file_index, items in enumerate(items_by_file):
        try:
            (folder / f"claim-{file_index}").mkdir()
        except FileExistsError:
            continue
        for item, next_item in zip(items, [*items[1:], None]):
            if session.shouldfail or os.getppid() != parent_pid:
                return
            item.ihook.pytest_runtest_protocol(item=item, nextitem=next_item)


def _relay_reports(session, folder, count):
    """Start workers, forward their reports to this session, and return the finished test count."""
    invocation = session.config.invocation_params
    num_finished = 0
    with ExitStack() as stack:
        workers = {}
        for path in (folder / f"reports-{worker_id}" for worker_id in range(count)):
            command = [
                sys.executable,
                "-m",
                "pytest",
                *invocation.args,
                f"--basetemp={path}-files",
            ]
            env = {**os.environ, _REPORTS: str(path)}
            worker = subprocess.Popen(
                command, cwd=invocation.dir, env=env, stdout=subprocess.DEVNULL
            )
            stack.callback(worker.terminate)
            path.touch()
            workers[worker] = stack.enter_context(path.open("rb"))
        while workers and not session.shouldfail:
            time.sleep(0.5)
            for worker, report_file in list(workers.items()):
                if worker.poll() is not None:
                    del workers[worker]
                while (line := report_file.readline()).endswith(b"\n"):
                    report = pytest.TestReport._from_json(json.loads(line))
                    session.config.hook.pytest_runtest_logreport(report=report)
                    num_finished += report.when == "teardown"
                report_file.seek(-len(line), os.SEEK_CUR)
    return num_finished

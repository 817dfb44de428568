"""Fault injection helpers that make a job fail at a chosen point."""

from __future__ import annotations

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tillhouse.sinks.table import Table

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def fail_before_commit(path_suffix: str):
    """Inject a failure before a commit to the table whose path ends in ``path_suffix``; expect the block to raise it."""
    original_commit = Table.commit

    def fail_or_commit(table, *args):
        if table.path.endswith(path_suffix):
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original_commit(table, *args)

    with patch.object(Table, "commit", fail_or_commit), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def make_failing_ids(spark):
    return spark.range(0, 40, 1, 4).selectExpr(
        f"if(id = 35, raise_error('{INJECTED_FAILURE_MESSAGE}'), id) AS id"
    )

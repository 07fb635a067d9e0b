"""Jobs that sort or compare all transactions read small parts of files and
shuffle to many groups, and leave the session's settings as they were."""

import os

import pytest

from quire.plans import sales, sinks
from quire.session import SMALL_TASKS


@pytest.mark.parametrize("job", ["dedup_transaction_lines", "validate_transaction_rows"])
def test_job_has_small_tasks(spark, monkeypatch, job):
    write, seen = sinks.write_parquet, []

    def watched(df, *args):
        seen.append({name: spark.conf.get(name, None) for name in SMALL_TASKS})
        write(df, *args)

    monkeypatch.setattr(sinks, "write_parquet", watched)
    before = {name: spark.conf.get(name, None) for name in SMALL_TASKS}
    getattr(sales, job)(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert seen and all(s == SMALL_TASKS for s in seen)
    assert {name: spark.conf.get(name, None) for name in SMALL_TASKS} == before != SMALL_TASKS

"""Working folders live under the session's checkpoint folder."""

from __future__ import annotations

import datetime as dt

from leaselake.context import RunContext
from leaselake.session import checkpoint_dir, work_folder


def test_work_folders_are_fresh_and_shared(spark):
    base = checkpoint_dir(spark)
    a, b = work_folder(spark, "x"), work_folder(spark, "x")
    assert a != b and a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))


def test_run_context_is_utc_and_formats_batch_ids():
    aware = dt.datetime(2024, 2, 29, 15, 0, 5, tzinfo=dt.timezone(dt.timedelta(hours=3)))
    ctx = RunContext(aware)
    assert ctx.run_ts == dt.datetime(2024, 2, 29, 12, 0, 5)
    assert ctx.batch_id == "20240229_120005" and ctx.as_of == dt.date(2024, 2, 29)
    assert RunContext(dt.datetime(2024, 1, 1), dt.date(2023, 12, 31)).as_of == dt.date(2023, 12, 31)

"""The run context: one clock reading per run.

Every lineage column and every "as of today" report reads its time from a
``RunContext`` instead of calling ``current_timestamp()`` inside a plan, so
all tables written by one run share one timestamp and one batch id, and a
test can pin both.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


@dataclass(frozen=True)
class RunContext:
    """Run timestamp (naive, UTC) and the reporting date derived from it.

    ``as_of`` defaults to the calendar date of ``run_ts``.
    """

    run_ts: dt.datetime = field(default_factory=_utc_now)
    as_of: dt.date | None = None

    def __post_init__(self) -> None:
        if self.run_ts.tzinfo is not None:
            utc = self.run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
            object.__setattr__(self, "run_ts", utc)
        if self.as_of is None:
            object.__setattr__(self, "as_of", self.run_ts.date())

    @property
    def batch_id(self) -> str:
        """The run timestamp formatted ``yyyyMMdd_HHmmss``."""
        return self.run_ts.strftime("%Y%m%d_%H%M%S")

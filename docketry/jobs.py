"""Registry of jobs that can be run by name.

A job is any public function in the modules below whose first two parameters are ``spark`` and ``data_dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from docketry.plans.audits import markup
from docketry.plans.audits import reports as audit_reports
from docketry.plans.creditors import crawls, folders, harvest, lists, processes
from docketry.plans.creditors import reports as creditor_reports
from docketry.plans.debts import reports as debt_reports
from docketry.plans.extraction import (
    all_courts,
    dispatch,
    exports,
    fail_fast,
    ledger,
    links,
    raw_folder,
    single_entity,
    unified,
)
from docketry.plans.models import claim_exits, column_roles, current_values, segments
from docketry.plans.snapshots import archive, published, register, store
from docketry.streaming import (
    capture_ends,
    daily_snapshots,
    dashboard,
    paged_feeds,
    snapshots,
)

_JOB_MODULES = (
    *(
        raw_folder,
        all_courts,
        fail_fast,
        single_entity,
        exports,
        ledger,
        dispatch,
        unified,
        links,
    ),
    *(harvest, crawls, folders, lists, processes, creditor_reports),
    *(store, published, register, archive, debt_reports, audit_reports, markup),
    *(claim_exits, current_values, column_roles, segments),
    *(daily_snapshots, dashboard, capture_ends, paged_feeds, snapshots),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

# Streams that can run continuously, keyed by the name of their backfill job.
STREAMS = {
    "stream_daily_snapshots": daily_snapshots.DailySnapshots,
    "stream_capture_end": capture_ends.CaptureEnds,
    "stream_grid_cells_once": dashboard.CellReadings,
    "stream_grid_rows": dashboard.GridRows,
    "stream_scroll_sessions": dashboard.ScrollSessions,
    "stream_paged_rows": paged_feeds.PagedRows,
    "stream_run_completeness": paged_feeds.RunCompleteness,
    "stream_landing_windows": paged_feeds.LandingHours,
    "stream_current_snapshots": snapshots.CurrentSnapshots,
}

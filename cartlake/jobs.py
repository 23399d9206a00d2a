"""Registry of all jobs by name.

A job is a function that takes a SparkSession and a folder of input tables and returns a DataFrame.
Jobs that write tables also take ``warehouse_dir``; if it is omitted, they use scratch space.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from cartlake import (
    analytics,
    gold,
    ingest,
    late,
    maintenance,
    models,
    plans,
    quality,
    silver,
    star,
    streaming,
)
from cartlake.ingest.rewind import rewind_topics
from cartlake.plans import live, upkeep

type Job = Callable[..., DataFrame | None]

PACKAGES = (
    plans,
    ingest,
    silver,
    gold,
    star,
    late,
    streaming,
    quality,
    maintenance,
    analytics,
    models,
)

JOBS: dict[str, Job] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}

# These require a persistent warehouse. The first two run until they are stopped.
OPERATIONS: dict[str, Job] = {
    job.__name__: job
    for job in (
        live.follow_topics,
        live.follow_late_data,
        rewind_topics,
        upkeep.load_delivery,
        upkeep.backfill_history,
        upkeep.maintain_warehouse,
        upkeep.compact_stream_outputs,
        upkeep.compact_bronze,
        upkeep.list_expired_bronze,
        upkeep.reconcile_layers,
        upkeep.check_gold_totals,
        upkeep.replay_queued_dates,
    )
}


def equivalent_sql(job: Job, suffix: str = "") -> str | None:
    """Return the equivalent DuckDB query stored next to a job's module, or None if absent."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}{suffix}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None

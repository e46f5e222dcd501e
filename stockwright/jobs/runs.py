"""Shared job utilities: input and output setup, run metadata and resumable steps."""

import hashlib
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from stockwright.plans.network import SupplyNetwork
from stockwright.session import run_in_parallel
from stockwright.sources.store import Store

log = logging.getLogger(__name__)

DAILY_RUN_TIME = time(6)
_RUN_ID_DIGITS = 12


class StepFailedError(RuntimeError):
    """Raised when a step fails. Completed steps are kept, so retrying the run resumes it."""


@dataclass(frozen=True)
class Run:
    """Run metadata: a timestamp, an ID and an optional ID from an external scheduler."""

    at: datetime = field(default_factory=datetime.now)
    id: str = field(default_factory=lambda: uuid4().hex[:_RUN_ID_DIGITS])
    external_id: str | None = None

    @classmethod
    def repeatable(
        cls, run_at: datetime, *parameters: object, external_id: str | None = None
    ) -> "Run":
        """Create a run whose ID is a hash of its time and parameters, so retries reuse the ID."""
        digest = hashlib.sha256(repr((run_at, *parameters)).encode()).hexdigest()
        return cls(run_at, digest[:_RUN_ID_DIGITS], external_id)


def scheduled_time(as_of: date) -> datetime:
    """Return a date's scheduled run time. As the default, it makes a same-day rerun a retry."""
    return datetime.combine(as_of, DAILY_RUN_TIME)


def open_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    as_of: date | None = None,
    *,
    reuse: bool = False,
) -> tuple[SupplyNetwork, Store]:
    """Return a job's inputs and output store. Input schemas are validated before any overwrite."""
    return SupplyNetwork(spark, data_dir, as_of, reuse=reuse), Store(spark, out_dir)


def run_steps(
    store: Store, run: Run, steps: Mapping[str, Callable[[], object]]
) -> None:
    """Run independent steps in parallel, skipping those completed by an earlier attempt."""

    def run_step(name: str) -> None:
        success_marker = store.root / f"_runs/{run.id}/{name}"
        if success_marker.exists():
            log.info("Run %s: %s was already done", run.id, name)
            return
        try:
            steps[name]()
        except Exception as error:
            log.error("Run %s: %s failed: %s", run.id, name, error)
            raise StepFailedError(f"step {name} of run {run.id} failed") from error
        success_marker.create_text(datetime.now().isoformat())
        log.info("Run %s: %s is done", run.id, name)

    run_in_parallel(store.spark, [partial(run_step, name) for name in steps])

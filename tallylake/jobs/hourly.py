"""Hourly job that merges newly landed CSV files into the silver store."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.feeds import Bronze
from tallylake.functions.time import hour_start, timestamp_ntz_literal
from tallylake.jobs.incremental import SilverStore
from tallylake.periods import to_utc
from tallylake.session import run_concurrently
from tallylake.sources.files import RunLog
from tallylake.sources.landing import accepted_lines, rejected_lines
from tallylake.sources.ledger import FileLedger

log = logging.getLogger(__name__)

_HOUR = timedelta(hours=1)


class HourlyMerge:
    """Incrementally load a silver store from the landing zone, tracking which files have been merged.

    A run is logged when it starts, and is committed only once its completion is logged as the final step.
    After an interrupted run, the same files are merged again.
    """

    def __init__(self, store: SilverStore):
        self.store = store
        state_dir = f"{store.root}/landing"
        self._starts = RunLog(store.spark, f"{state_dir}/_starts")
        self._runs = RunLog(store.spark, f"{state_dir}/_runs")
        self._ledger = FileLedger(store.spark, state_dir)

    def rejects(self) -> DataFrame:
        """Return the malformed lines rejected by completed runs."""
        return self._ledger.rejects.read(through=self._runs.last()["run"])

    def last_started(self) -> datetime | None:
        """Return the cutoff time of the last started run, or None if no run has started."""
        return _get_run_time(self._starts)

    def last_completed(self) -> datetime | None:
        """Return the cutoff time of the last completed run. Silver includes all files that landed before it."""
        return _get_run_time(self._runs)

    def run(self, landed_df: DataFrame, before: datetime | None = None) -> int:
        """Merge all unprocessed files that landed earlier than `before`, regardless of age; return the file count."""
        run_id = self._runs.last()["run"] + 1
        cutoff = to_utc(before)
        self._starts.append(landed_before=cutoff)
        eligible_df = (
            landed_df
            if before is None
            else landed_df.where(F.col("landed_at") < timestamp_ntz_literal(before))
        )
        file_count, parsed_df = self._ledger.take(eligible_df, run_id)
        tasks = [partial(self._ledger.rejects.write, rejected_lines(parsed_df), run_id)]
        if file_count:
            tasks.append(
                partial(
                    self.store.merge,
                    Bronze.load(partial(accepted_lines, parsed_df)),
                    landing_run=run_id,
                )
            )
        run_concurrently(self.store.spark, tasks)
        self._runs.record(run_id, files=file_count, landed_before=cutoff)
        log.info("Merged %d landed files in run %d", file_count, run_id)
        return file_count

    def catch_up(self, landed_df: DataFrame, num_runs: int) -> list[int]:
        """Process a backlog in `num_runs` runs with roughly equal time spans; return each run's file count."""
        first_hour, last_hour = landed_df.agg(
            F.min(hour_start("landed_at")), F.max(hour_start("landed_at"))
        ).first()
        if first_hour is None:
            return []
        total_hours = (last_hour - first_hour) // _HOUR + 1
        return [
            self.run(landed_df, first_hour + total_hours * step // num_runs * _HOUR)
            for step in range(1, num_runs + 1)
        ]


def _get_run_time(run_log: RunLog) -> datetime | None:
    cutoff = run_log.last().get("landed_before")
    return to_utc(datetime.fromisoformat(cutoff)) if cutoff else None

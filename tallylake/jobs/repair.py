"""Jobs that rewrite published gold partitions to account for late-arriving events."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from tallylake.periods import Period
from tallylake.plans.gold import EXCLUDED_STATUSES, build_gold, diff_gold
from tallylake.session import cached
from tallylake.sources.files import RunLog
from tallylake.sources.gold_partitions import GoldFolder, RewriteResult

log = logging.getLogger(__name__)


def backfill_dates(
    silver: DataFrame,
    gold_dir: str,
    dates: Collection[date],
    excluded: Sequence[str] = EXCLUDED_STATUSES,
) -> RewriteResult:
    """Recompute the given dates from `silver`, whether or not they are already published."""
    if not dates:
        return RewriteResult([], [])
    recomputed_df = build_gold(silver, Period(min(dates), max(dates)), excluded)
    return _log_rewrite(
        GoldFolder(silver.sparkSession, gold_dir).rewrite(recomputed_df, dates)
    )


def repair_stale_dates(
    silver: DataFrame,
    gold_dir: str,
    period: Period,
    excluded: Sequence[str] = EXCLUDED_STATUSES,
) -> RewriteResult:
    """Rewrite only the published dates in `period` that are out of sync with `silver`.

    The dates are logged to `<gold_dir>/_repairs` before any is rewritten. An interrupted overwrite
    leaves a date looking unpublished, so the next repair relies on this log to find it.
    """
    spark = silver.sparkSession
    gold = GoldFolder(spark, gold_dir)
    repair_log = RunLog(spark, f"{gold_dir}/_repairs")
    last_run = repair_log.last()
    with cached(build_gold(silver, period, excluded)) as recomputed_df:
        differences = diff_gold(gold.read().where(period.holds("date")), recomputed_df)
        stale_dates = {
            row.date for row in differences.select("date").distinct().collect()
        }
        pending_dates = stale_dates | set(
            map(date.fromisoformat, last_run.get("pending", ()))
        )
        dates_to_repair = pending_dates & set(period.days())
        if not dates_to_repair:
            return _log_rewrite(RewriteResult([], []))
        repair_log.record(last_run["run"] + 1, pending=sorted(pending_dates))
        result = gold.rewrite(recomputed_df, dates_to_repair)
    repair_log.record(
        last_run["run"] + 2,
        pending=sorted(pending_dates - dates_to_repair),
        **asdict(result),
    )
    return _log_rewrite(result)


def _log_rewrite(result: RewriteResult) -> RewriteResult:
    log.info(
        "Rewrote %s; withdrew %s",
        list(map(str, result.rewritten)),
        list(map(str, result.withdrawn)),
    )
    return result

"""Corpus test fixtures that supplement the shared session and data directory fixtures."""

from __future__ import annotations

from pathlib import Path

import pytest

import tallylake
from tallylake.llm.frames import BROADCAST_ROWS_CONFIG_KEY


@pytest.fixture(autouse=True)
def small_session(spark, configure) -> None:
    """Reduce shuffle partitions and let Python workers import the library from any working directory."""
    spark.sparkContext.environment["PYTHONPATH"] = str(
        Path(tallylake.__file__).parents[1]
    )
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure) -> None:
    """Run a test once with broadcast joins enabled, and once with them disabled to force shuffle joins."""
    if request.param == "shuffled":
        configure(
            {
                BROADCAST_ROWS_CONFIG_KEY: "-1",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            }
        )

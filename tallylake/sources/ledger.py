"""Track the landed files ingested by each run of a job, along with their rejected lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallylake.feeds import LONG, TIMESTAMP_NTZ, build_schema
from tallylake.functions.time import timestamp_ntz_literal
from tallylake.sources.batches import BatchTable
from tallylake.sources.landing import REJECT_SCHEMA, parse_lines
from tallylake.sources.tables import materialize


class FileLedger:
    """A log of ingested files. The job assigns run IDs and tracks completion; an interrupted run's ID is reused."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.rejects = BatchTable(spark, f"{base_dir}/rejects", REJECT_SCHEMA)
        self._files = BatchTable(
            spark,
            f"{base_dir}/files",
            build_schema(file_id=LONG, landed_at=TIMESTAMP_NTZ),
        )
        self._staging = f"{base_dir}/staging"

    def take(self, landed: DataFrame, run_id: int) -> tuple[int, DataFrame]:
        """Record all files not ingested by an earlier run, regardless of age; return their count and parsed lines."""
        observation = Observation()
        pending = landed.select("file_id", "landed_at").join(
            self._files.read(through=run_id - 1), "file_id", "left_anti"
        )
        metrics = F.count("*").alias("files"), F.min("landed_at").cast("string").alias(
            "oldest"
        )
        self._files.write(pending.observe(observation, *metrics), run_id)
        if not observation.get["files"]:
            return 0, parse_lines(landed.limit(0))

        # The lower bound on `landed_at` lets the scan skip the contents of older, already ingested files.
        recent = landed.where(
            F.col("landed_at")
            >= timestamp_ntz_literal(datetime.fromisoformat(observation.get["oldest"]))
        )
        new_files = recent.join(self._files.read_batch(run_id), "file_id", "left_semi")
        return observation.get["files"], materialize(
            parse_lines(new_files), self._staging
        )

"""File system operations not provided by the DataFrame API, and a log of completed runs."""

from __future__ import annotations

import json
from codecs import BOM_UTF8
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def _get_jvm_class(spark: SparkSession, class_name: str):
    """Look up a JVM class by its fully qualified name, which takes one Py4J call instead of one per package."""
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def require_replaceable(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise if `path` contains anything but a Spark-written table, unpartitioned or with the given partitioning.

    An overwrite deletes everything at the target, so a mistyped path would otherwise destroy unrelated data.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    data_patterns = f"{partition_by[0]}=*,part-*" if partition_by else "part-*"
    _, table_glob = _get_fs_and_path(
        spark, f"{path}/{{{data_patterns},_SUCCESS,_runs,_temporary,.*.crc}}"
    )
    if len(file_system.listStatus(hadoop_path)) != len(
        file_system.globStatus(table_glob) or ()
    ):
        raise FileExistsError(
            f"{path} holds something other than a table and will not be replaced"
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way in every session."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def modified_at(spark: SparkSession, path: str) -> datetime:
    """Return a file's last modification time in UTC."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return datetime.fromtimestamp(
        file_system.getFileStatus(hadoop_path).getModificationTime() / 1000,
        timezone.utc,
    )


def size_of(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def setting_in_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a Spark size setting, such as `128m`, in bytes."""
    return _get_jvm_class(
        spark, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(key))


def estimate_split_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Estimate the bytes scanned per task, which is below the maximum split size if cores would otherwise be idle."""
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    open_cost_bytes = setting_in_bytes(spark, "spark.sql.files.openCostInBytes")
    return min(
        setting_in_bytes(spark, MAX_PARTITION_BYTES_SETTING),
        max(open_cost_bytes, bytes_per_core),
    )


def _get_codec(spark: SparkSession, path: str):
    """Return the Hadoop compression codec for the file's extension, or None."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory = _get_jvm_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(file_system.getConf())
    return codec_factory.getCodec(hadoop_path)


def is_compressed(spark: SparkSession, path: str) -> bool:
    """Return whether Spark decompresses the file on read."""
    return _get_codec(spark, path) is not None


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first non-empty line, including any trailing carriage return, without reading the whole file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    buffer = b""
    try:
        if codec := _get_codec(spark, path):
            stream = codec.createInputStream(stream)
        while b"\n" not in buffer and (chunk := stream.readNBytes(4096)):
            buffer = (buffer + chunk).removeprefix(BOM_UTF8).lstrip(b"\r\n")
    finally:
        stream.close()
    return buffer.partition(b"\n")[0].decode(errors="replace")


@dataclass(frozen=True)
class RunLog:
    """A directory with one small JSON record per run, numbered from 1. Assumes a single writer."""

    spark: SparkSession
    folder: str

    def last(self) -> dict[str, Any]:
        """Return the latest record, with its run number under `run`, or `{"run": 0}` if the log is empty."""
        file_system, pattern = _get_fs_and_path(self.spark, f"{self.folder}/*.json")
        record_files = file_system.globStatus(pattern)
        if not record_files:
            return {"run": 0}
        stream = file_system.open(record_files[len(record_files) - 1].getPath())
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, **details: Any) -> None:
        """Append a record with the next run number."""
        self.record(self.last()["run"] + 1, **details)

    def record(self, run: int, **details: Any) -> None:
        """Write a record atomically by renaming a temporary file, so readers never see a partial write."""
        file_system, target_path = _get_fs_and_path(
            self.spark, f"{self.folder}/{run:010d}.json"
        )
        _, temp_path = _get_fs_and_path(self.spark, f"{self.folder}/{run:010d}.draft")
        content = {"run": run, "recorded_at": datetime.now(timezone.utc), **details}
        stream = file_system.create(temp_path, True)
        try:
            stream.write(json.dumps(content, default=str).encode())
        finally:
            stream.close()
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise RuntimeError(
                f"could not record run {run} in {self.folder}; is another writer active?"
            )

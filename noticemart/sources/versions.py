"""Atomic, versioned commits for Spark writes to a folder.

Spark's overwrite mode deletes before it writes, and cannot replace files that the same job reads. Instead, each write
goes to a new subfolder and is then committed by adding a small manifest that lists the current subfolders:

    <path>/data/<write id>/<partition>/part-...
    <path>/versions/0000000007.json

Files are never modified or deleted. If a job fails before committing, the previous version remains current, and a
DataFrame keeps reading the snapshot it was created from.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrameWriter, SparkSession

from noticemart.sources.folders import Folder, Journal


@dataclass(frozen=True)
class Version:
    """A manifest of each partition's write ids, plus commit metadata. Version 0 is the state before any write."""

    number: int = 0
    partitions: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._journal = Journal(spark, f"{self.path}/versions")

    def current(self) -> Version:
        _, record = self._journal.latest()
        return Version(**record) if record else Version()

    def exists(self) -> bool:
        return self.current().number > 0

    def locations(
        self, partitions: Iterable[str] | None = None, version: Version | None = None
    ) -> list[str]:
        """Return the data folders of `version` (the current one by default), optionally limited to `partitions`."""
        manifest = (version or self.current()).partitions
        names = sorted(
            manifest if partitions is None else manifest.keys() & set(partitions)
        )
        return [
            f"{self.path}/data/{write_id}/{name}".rstrip("/")
            for name in names
            for write_id in manifest[name]
        ]

    def superseded_writes(self) -> list[str]:
        """Return the folders not referenced by the current version. They can be deleted while no job is running."""
        active_ids = {
            write_id
            for write_ids in self.current().partitions.values()
            for write_id in write_ids
        }
        data_dir = f"{self.path}/data"
        return [
            f"{data_dir}/{write_id}"
            for write_id in Folder(self.spark, data_dir).names()
            if write_id not in active_ids
        ]

    def _publish(
        self,
        writer: DataFrameWriter,
        partition_by: Sequence[str],
        base: Version,
        replaced: Iterable[str],
        notes: dict | None = None,
    ) -> Version:
        """Write the data, then commit a new version: `base` minus the `replaced` partitions, plus the new files.

        Raises ConcurrentWriteError if another job has committed since `base` was read.
        """
        write_id = uuid.uuid4().hex
        folder = f"{self.path}/data/{write_id}"
        writer.partitionBy(*partition_by).save(folder)
        replaced_names = set(replaced)
        partitions = {
            name: write_ids
            for name, write_ids in base.partitions.items()
            if name not in replaced_names
        }
        for name in Folder(self.spark, folder).subfolders(len(partition_by)):
            partitions[name] = [*partitions.get(name, []), write_id]
        version = Version(base.number + 1, partitions, {**base.notes, **(notes or {})})
        self._journal.add(version.number, asdict(version))
        return version

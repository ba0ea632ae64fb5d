"""Versioned output folders that are updated by committing revisions, never by overwriting files.

Each revision is written to a new subfolder and becomes visible once its empty commit marker
exists. As a result, readers never see a partial write, a job can read the revision it is about to
replace, and a restarted run skips any step that has already committed under its label.
Each folder supports only one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from couchvote.runtime import resolve_hadoop_path

_log = logging.getLogger(__name__)

_COMMIT_MARKER_DIR = "_committed"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists, on any file system that Spark can read."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


@dataclass(frozen=True, order=True)
class Revision:
    """A single write, identified by its sequence number, label and storage path."""

    number: int
    label: str
    path: str


class RevisionFolder:
    """A folder of revisions named ``<number>-<label>-<attempt>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: set[Revision] = set()

    def revisions(self) -> list[Revision]:
        """Return the committed revisions, oldest first."""
        file_system, marker_dir = resolve_hadoop_path(
            self.spark, f"{self.path}/{_COMMIT_MARKER_DIR}"
        )
        if not file_system.exists(marker_dir):
            return []
        # Fetch the listing as one string: streams create thousands of markers and JVM calls are slow.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(marker_dir))
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        names = re.findall(rf"/{_COMMIT_MARKER_DIR}/(\d+-[\w-]+)", listing)
        return sorted(self._revision(name) for name in names)

    def latest(self) -> Revision | None:
        """Return the latest committed revision, or ``None`` if there is none."""
        return max(self.revisions(), default=None)

    def has(self, label: str) -> bool:
        """Return whether a revision was committed under ``label``."""
        return any(revision.label == label for revision in self.revisions())

    def commit(self, label: str, write_fn: Callable[[Revision], None]) -> Revision:
        """Write the next revision with ``write_fn`` and commit it if the write succeeds."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, _ and -, unlike {label!r}"
            )
        file_system, folder = resolve_hadoop_path(self.spark, self.path)
        if file_system.isFile(folder):
            raise FileExistsError(
                f"{self.path} is a file and is not overwritten; write elsewhere"
            )
        latest = self.latest()
        name = (
            f"{latest.number + 1 if latest else 0:08d}-{label}-{uuid.uuid4().hex[:8]}"
        )
        revision = self._revision(name)
        write_fn(revision)
        _, marker = resolve_hadoop_path(
            self.spark, f"{self.path}/{_COMMIT_MARKER_DIR}/{name}"
        )
        file_system.create(marker).close()
        _log.info("committed %s", revision.path)
        self._written.add(revision)
        return revision

    def withdraw(self, revision: Revision) -> None:
        """Roll back a revision committed by this instance, deleting its commit marker first."""
        if revision not in self._written:
            raise ValueError(
                f"{revision.path} was not written by this run and is not removed"
            )
        name = revision.path.rsplit("/", 1)[1]
        for path in (f"{self.path}/{_COMMIT_MARKER_DIR}/{name}", revision.path):
            file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)

    def _revision(self, name: str) -> Revision:
        number, suffix = name.split("-", 1)
        return Revision(int(number), suffix.rsplit("-", 1)[0], f"{self.path}/{name}")

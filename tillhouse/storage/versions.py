"""Table versioning that keeps a table readable while it is overwritten.

A fully overwritten table alternates between two directories. The next version is written to the
inactive one and published by creating a single marker file. A failed write or an unpublished draft
leaves the current version unchanged.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillhouse.storage import files


@dataclass(frozen=True)
class TableVersions:
    """Tracks the versions of the table at ``root``."""

    spark: SparkSession
    root: str

    def latest(self) -> int:
        """Return the current version number, or 0 if none has been published."""
        return max(map(int, files.list_names(self.spark, self._markers)), default=0)

    def current(self) -> str:
        """Return the path of the current version, or the root if none has been published."""
        latest = self.latest()
        return self._folder(latest) if latest else self.root

    def draft(self) -> str:
        """Return the path to write the next version to."""
        return self._folder(self.latest() + 1)

    def publish(self) -> None:
        """Make the draft the current version."""
        files.touch(self.spark, f"{self._markers}/{self.latest() + 1}")

    @property
    def _markers(self) -> str:
        layer_path, _, name = self.root.rpartition("/")
        return f"{layer_path}/_versions/{name}"

    def _folder(self, version: int) -> str:
        return f"{self.root}/{'odd' if version % 2 else 'even'}"

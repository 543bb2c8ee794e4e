"""Directory and file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, given as a path or Hadoop URI."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self):
        """Return the fully qualified path as a JVM ``URI``."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def make(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's direct children, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to this file, which must not already exist."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist. Renaming a file is atomic."""
        fs, path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def copy_to(self, target: Location) -> None:
        """Copy a small file or directory through the driver. The target must not already exist."""
        if target.exists():
            raise FileExistsError(f"{target.path} already exists")
        fs, path = self._resolve()
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(fs, path, *target._resolve(), False, fs.getConf())

    def _resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location.

        Uses the same configuration as Spark's readers, including session-level mounts and credentials.
        """
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )


@dataclass(frozen=True)
class OwnFolder(Location):
    """A directory created by the current run, and therefore the only kind of location that can be deleted."""

    @classmethod
    def create(cls, location: Location) -> OwnFolder:
        if location.exists():
            raise FileExistsError(f"{location.path} already exists")
        location.make()
        return cls(location.spark, location.path)

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)

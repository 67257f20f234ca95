"""Path utilities for any Hadoop-compatible file system available to the Spark session."""

import re
import uuid
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Return a unique file name made of `prefix` and a random UUID."""
    return f"{prefix}-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape glob characters in `path` so that Spark readers treat it literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the absolute URI."""
        fs, path = self._handles()
        return fs.makeQualified(path).toUri().toASCIIString()

    def absolute(self) -> "Location":
        """Return the fully qualified location, including the file system scheme."""
        fs, path = self._handles()
        return Location(self.spark, fs.makeQualified(path).toString())

    def parent(self) -> "Location":
        fs, path = self._handles()
        return Location(self.spark, fs.makeQualified(path).getParent().toString())

    def exists(self) -> bool:
        fs, path = self._handles()
        return fs.exists(path)

    def make_folder(self) -> None:
        fs, path = self._handles()
        fs.mkdirs(path)

    def names(self, pattern: str = "*", last: int | None = None) -> list[str]:
        """List the sorted names in this directory that match a glob, optionally limited to the final `last` entries."""
        fs, path = (Location(self.spark, escape_glob(self.path)) / pattern)._handles()
        matches = fs.globStatus(path) or []
        start_index = 0 if last is None else max(len(matches) - last, 0)
        return [
            matches[index].getPath().getName()
            for index in range(start_index, len(matches))
        ]

    def read_text(self) -> str:
        """Read a small file into a string."""
        fs, path = self._handles()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> "OwnPath":
        """Write a small file atomically by renaming a temporary file. Fails if the file exists."""
        temp_file = self.parent() / unique_name("_pending")
        fs, path = temp_file._handles()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
        return OwnPath(self.spark, self.path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Fails if the target exists."""
        fs, path = self._handles()
        if target.exists():
            raise FileExistsError(target.path)
        if not fs.rename(path, target._handles()[1]):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def move_over(self, target: "Location") -> None:
        """Rename this file, atomically overwriting the target."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        fs, path = self._handles()
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(path, target._handles()[1], options)

    def new_folder(self, prefix: str) -> "OwnPath":
        """Create a uniquely named subdirectory."""
        subdir = OwnPath(self.spark, (self / unique_name(prefix)).path)
        subdir.make_folder()
        return subdir

    def _handles(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnPath(Location):
    """A directory or file created by this run with `new_folder` or `write_text`. Only these paths can be deleted."""

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def remove(self) -> None:
        fs, path = self._handles()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._handles()
        fs.deleteOnExit(path)

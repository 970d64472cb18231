"""Path operations on any file system Spark supports. Handles only file names and small marker files, not table data."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, cached_property
from itertools import batched
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

PARALLEL_MOVES = 8

_NAMES_PER_COMMAND = 500
_GLOB_METACHARACTERS = re.compile(r"[\\?*\[\]{}]")

# Cache class lookups, since each one is a call into the JVM.
_java_class = cache(getattr)


class Location:
    """A file or directory, identified by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str | os.PathLike | Location):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        if not self.uri:
            raise ValueError("a location must name a file or folder below the root")

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.uri}/{name}")
        child._file_system = self._file_system
        return child

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> Location:
        """Return this location as a fully qualified URI, including the scheme."""
        return Location(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def encoded_path(self) -> str:
        """The absolute path, spelled as in Spark's ``_metadata.file_path``."""
        return self._file_system.makeQualified(self._path).toUri().getRawPath()

    def contains(self, other: Location) -> bool:
        """Return whether ``other`` is this location or one of its descendants."""
        return f"{other.qualified()}/".startswith(f"{self.qualified()}/")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self, hidden: bool = False) -> list[str]:
        """List visible entries, sorted, or only ``_x`` and ``.x`` if ``hidden``. Empty if the directory is missing."""
        if not self.exists():
            return []
        # Join the paths in the JVM to fetch the listing in one Py4J call instead of three per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(self._path)
        )
        joined_paths = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        entries = f",{joined_paths[1:-1]}".split(f",{self.qualified()}/")[1:]
        return sorted(name for name in entries if name.startswith(("_", ".")) == hidden)

    def first_file(self) -> Location | None:
        """Return the first visible file under this directory, searching recursively in name order."""
        entries = (self / name for name in self.names())
        return next(
            filter(
                None,
                (entry if entry.is_file() else entry.first_file() for entry in entries),
            ),
            None,
        )

    def partition_folders(self) -> dict[str, Location]:
        """Return the ``column=value`` subdirectories, keyed by partition value."""
        return {
            unquote(name.partition("=")[2]): self / name
            for name in self.names()
            if "=" in name
        }

    def make_folder(self) -> Location:
        self._file_system.mkdirs(self._path)
        return self

    def move_to(self, target: Location) -> None:
        """Rename to ``target`` without overwriting. Raises ``FileExistsError`` if the target exists."""
        if target.exists():
            raise FileExistsError(target.uri)
        parent = target._path.getParent()
        if not self._file_system.exists(parent):
            self._file_system.mkdirs(parent)
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def move_entries(self, names: Sequence[str], target: Location) -> None:
        """Move the named entries into the ``target`` directory in batches, without overwriting."""
        if not names:
            return
        target_glob = target.make_folder()._glob()

        def move_batch(batch: Sequence[str]) -> None:
            # FsShell cannot parse paths that contain a colon.
            if ":" in "".join([self.encoded_path(), target.encoded_path(), *batch]):
                for name in batch:
                    (self / name).move_to(target / name)
            else:
                self._run_shell(
                    "-mv", *[(self / name)._glob() for name in batch], target_glob
                )

        with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
            list(pool.map(move_batch, batched(names, _NAMES_PER_COMMAND)))

    def touch_all(self) -> None:
        """Recursively set the modification time of everything under this directory to the current time."""
        pattern = self._glob()
        while self._file_system.globStatus(
            Location(self.spark, pattern := f"{pattern}/*")._path
        ):
            self._run_shell("-touch", "-m", "-c", pattern)

    def modified_ms(self) -> int:
        return self._file_system.getFileStatus(self._path).getModificationTime()

    def set_modified_ms(self, timestamp_ms: int) -> None:
        self._file_system.setTimes(self._path, timestamp_ms, -1)

    def read_bytes(self, max_bytes: int = 2**31 - 1) -> bytes:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_new(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = Location(
            self.spark, f"{self.uri.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        )
        temp_file.write_text(text)
        temp_file.move_to(self)

    def claim(self) -> bool:
        """Atomically create an empty file if none exists. Among concurrent callers, only its creator gets ``True``."""
        try:
            if self._file_system.getScheme() == "file":
                # Check-and-create is not atomic on Hadoop's local file system.
                local_path = (
                    self._file_system.makeQualified(self._path).toUri().getPath()
                )
                os.makedirs(os.path.dirname(local_path), exist_ok=True)
                open(local_path, "x").close()
            else:
                self._file_system.create(self._path, False).close()
        except (FileExistsError, Py4JJavaError):
            if self.exists():
                return False
            raise
        return True

    def _java(self, class_name: str):
        return _java_class(self.spark._jvm, class_name)

    def _glob(self) -> str:
        """Return an escaped glob pattern that matches only this location."""
        return _GLOB_METACHARACTERS.sub(r"\\\g<0>", self.uri)

    def _run_shell(self, *args: str) -> None:
        """Run a Hadoop FsShell command inside the JVM."""
        shell = self._java("org.apache.hadoop.fs.FsShell")(
            self.spark._jsc.hadoopConfiguration()
        )
        if shell.run(
            self._java("java.util.regex.Pattern").compile("\0").split("\0".join(args))
        ):
            raise OSError(f"{args[0]} failed in {self}; the log says why")


class TempLocation(Location):
    """A temporary file or directory owned by a run. This is the only type of location that can be deleted."""

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

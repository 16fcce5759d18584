"""File operations using the Hadoop FileSystem API, for any path Spark can read: HDFS, object stores or local."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Maximum number of concurrent requests to a remote store.
PARALLEL_REQUESTS = 16

_SPARK_PREFIXES = ("part-", "_", ".spark-staging-")


def escape_glob_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat them literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def status(self, path: str) -> JavaObject:
        """Return a file's Hadoop ``FileStatus``, including its full path, size and timestamps."""
        return self._files.getFileStatus(self._path(path))

    def total_bytes(self, paths: Iterable[str]) -> int:
        """Return the total size of the given files in bytes."""
        with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
            return sum(pool.map(lambda path: self.status(path).getLen(), paths))

    def names_in(self, folder: str) -> list[str]:
        """Return the names of the direct children of ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
        )

    def files_under(self, root: str) -> list[str]:
        """Recursively list file paths relative to ``root``, including those that Spark treats as hidden."""

        def list_children(folder: str) -> list[str]:
            statuses = self._files.listStatus(self._path(f"{root}/{folder}"))
            return [
                folder + status.getPath().getName() + "/" * status.isDirectory()
                for status in statuses
            ]

        files, folders = [], [""]
        with ThreadPoolExecutor(PARALLEL_REQUESTS) as pool:
            while folders:
                entries = [
                    path
                    for children in pool.map(list_children, folders)
                    for path in children
                ]
                files += [path for path in entries if not path.endswith("/")]
                folders = [path for path in entries if path.endswith("/")]
        return sorted(files)

    def require_replaceable(self, folder: str, *extra_prefixes: str) -> None:
        """Raise if ``folder`` contains anything but previous output: Spark files or names with the given prefixes."""
        allowed_prefixes = (*_SPARK_PREFIXES, *extra_prefixes)
        if unexpected_names := [
            name
            for name in self.names_in(folder)
            if not name.startswith(allowed_prefixes)
        ]:
            raise FileExistsError(
                f"refusing to replace {folder}, because it holds {unexpected_names[0]}"
            )

    def absolute(self, path: str) -> str:
        """Return ``path`` as an absolute path, without scheme or host."""
        return self._files.makeQualified(self._path(path)).toUri().getPath()

    def first_line(self, path: str) -> str:
        """Return the first line of a UTF-8 file without reading the whole file."""
        scanner = getattr(self._jvm, "java.util.Scanner")(self._open(path), "UTF-8")
        try:
            line = scanner.nextLine() if scanner.hasNextLine() else ""
            if scanner.ioException() is not None:
                raise OSError(f"could not read {path}: {scanner.ioException()}")
            return line.removeprefix("\N{BYTE ORDER MARK}")
        finally:
            scanner.close()

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def make_temporary_folder(self, folder: str) -> Callable[[], None]:
        """Create ``folder``, which must not exist. It is deleted on application exit or by the returned callback."""
        temp_path = self._path(folder)
        if self._files.exists(temp_path):
            raise FileExistsError(folder)
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)

        def cleanup() -> None:
            if self._files.cancelDeleteOnExit(temp_path):
                self._files.delete(temp_path, True)

        return cleanup

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._files.create(self._path(path)).close()

    def publish(self, path: str, text: str) -> None:
        """Write a small text file under a temporary name, then rename it so ``path`` is never partially written."""
        output_stream = self._files.create(self._path(f"{path}.part"))
        try:
            output_stream.write(text.encode())
        finally:
            output_stream.close()
        self.move(f"{path}.part", path)

    def modified(self, path: str) -> float:
        """Return a file's modification time in epoch seconds."""
        return self.status(path).getModificationTime() / 1000

    def set_modified(self, path: str, epoch_seconds: float) -> None:
        """Set a file's modification time, on file systems that support it."""
        self._files.setTimes(self._path(path), round(1000 * epoch_seconds), -1)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to ``target``, which must not exist yet."""
        target_path = self._path(target)
        if self._files.exists(target_path):
            raise FileExistsError(target)
        self._files.mkdirs(target_path.getParent())
        if not self._files.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def _open(self, path: str) -> JavaObject:
        # Hadoop cannot build the checksum path for a local file whose name contains a colon.
        skip_checksum = (
            ":" in path.rpartition("/")[2]
            and self._files.getUri().getScheme() == "file"
        )
        return (self._files.getRawFileSystem() if skip_checksum else self._files).open(
            self._path(path)
        )

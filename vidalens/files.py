"""File operations using the Hadoop FileSystem API, which supports any path Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_hidden(path: str) -> bool:
    """Return whether the base name starts with ``_`` or ``.``, which Spark's readers skip."""
    return path.rpartition("/")[2].startswith(("_", "."))


def task_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and path, for tasks without JVM access."""
    scheme, _, rest = path.partition(":")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}")


class Files:
    """Wrapper for the Hadoop file system at ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("fs.Path")
        self._fs = self._path(location).getFileSystem(self._conf)

    def _hadoop(self, class_name: str) -> JavaObject:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.{class_name}")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match the pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def hidden(self, pattern: str) -> tuple[list[str], list[str]]:
        """Return the hidden (``_`` or ``.`` prefix) files and folders at or below a pattern."""
        depth, hidden_paths = 0, [
            path for path in self.glob(pattern) if is_hidden(path)
        ]
        hidden_paths = [
            path for path in hidden_paths if self._fs.isFile(self._path(path))
        ]
        while self._fs.globStatus(self._path(f"{pattern}{'/*' * depth}/*")):
            hidden_paths += self.glob(f"{pattern}{'/[^_.]*' * depth}/[_.]*")
            depth += 1
        folders = {
            path for path in hidden_paths if self._fs.isDirectory(self._path(path))
        }
        return sorted(set(hidden_paths) - folders), sorted(folders)

    def qualified(self, path: str) -> str:
        """Return the absolute path with its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path, without glob expansion."""
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def _make_new_folder(self, path: str) -> None:
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted on application exit. It must not already exist."""
        self._make_new_folder(path)
        self._fs.deleteOnExit(self._path(path))

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new folder in ``parent``, hidden from Spark's readers, and delete it on exit."""
        folder = f"{parent}/_staging-{uuid4().hex}"
        self._make_new_folder(folder)
        try:
            yield folder
        finally:
            self.remove(folder)

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders the caller created."""
        self._fs.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, atomically replacing any existing file."""
        source_path = self._path(source)
        target_path = self._path(target)
        if self._fs.exists(target_path):
            rename_enum = self._hadoop("fs.Options$Rename")
            options = self._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop("fs.FileContext").getFileContext(
                self._fs.getUri(), self._conf
            )
            context.rename(source_path, target_path, options)
        elif not self._fs.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")

    def write_line(self, path: str, line: str) -> None:
        """Atomically create or overwrite a single-line UTF-8 file."""
        folder, _, name = path.rpartition("/")
        with self.staging_folder(folder) as staging:
            with closing(
                self._fs.create(self._path(f"{staging}/{name}"), False)
            ) as stream:
                stream.write(f"{line}\n".encode())
            self.move(f"{staging}/{name}", path)

    def read_line(self, path: str) -> str:
        """Read the first line of a file, as written by ``write_line``."""
        text = self._hadoop("io.Text")()
        with closing(
            self._hadoop("util.LineReader")(self._fs.open(self._path(path)))
        ) as reader:
            reader.readLine(text)
        return text.toString()

"""Folder utilities for any Hadoop-compatible file system: HDFS, an object store or a local disk."""

import json
import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for the metadata operations that tables and streams need."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own_names: set[str] = set()

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toString()

    def is_file(self) -> bool:
        return self._fs.isFile(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._fs.exists(self._root):
            return []
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        array_utils = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils")
        paths = file_util.stat2Paths(self._fs.listStatus(self._root))
        if not paths:
            return []
        # Format as {path,path} in the JVM to fetch a large listing in a single Py4J call.
        entries = array_utils.toString(paths).split(
            f"{paths[0].getParent().toString()}/"
        )
        return sorted(entry[:-1] for entry in entries[1:])

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def size_of(self, name: str) -> int:
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        stream = self._fs.create(self._entry(f"{name}.draft"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(f"{name}.draft", name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating parent folders as needed. The target must not exist."""
        target = self._entry(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._entry(name), target):
            raise OSError(f"could not create {self.path}/{new_name}")

    def new_name(self, prefix: str) -> str:
        """Generate a unique name for an entry that the caller is about to write."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._own_names.add(name)
        return name

    def remove_if_own(self, name: str) -> None:
        """Delete an entry only if this instance generated its name."""
        if name in self._own_names:
            self._own_names.remove(name)
            self._fs.delete(self._entry(name), True)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a subfolder that is deleted on application exit and return its path."""
        name = self.new_name(prefix)
        self._fs.mkdirs(self._entry(name))
        self._fs.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}"

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")


class VersionedState:
    """Small persistent key-value state, replaced atomically. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._name: str | None = None
        self._values: dict = {}

    def get(self) -> dict:
        """Return the latest state, or an empty dict if it was never set."""
        names = (
            name for name in self._folder.names() if re.fullmatch(r"\d+-\w+", name)
        )
        latest = max(names, default=None)
        if latest != self._name:
            self._name = latest
            self._values = json.loads(self._folder.read_text(latest)) if latest else {}
        return self._values

    def set(self, values: dict) -> None:
        self.get()
        previous = self._name
        name = self._folder.new_name(
            f"{int(previous.split('-')[0]) + 1 if previous else 0:012d}"
        )
        self._folder.write_text(name, json.dumps(values))
        self._name, self._values = name, values
        self._folder.remove_if_own(previous)

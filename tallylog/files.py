"""File utilities for any Hadoop file system (``hdfs://``, ``s3a://``, local paths)."""

import re
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str, depth: int = 1) -> list[str]:
        """Return sorted relative paths ``depth`` levels below ``folder``, skipping hidden ones."""
        pattern = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + "/[^_.]*" * depth
        statuses = self._fs.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Fetch all paths as one string, since a JVM round trip costs more than listing an entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)[1:-1]
        scheme = joined_paths.partition("/")[0]
        return sorted(
            "/".join(path.split("/")[-depth:])
            for path in joined_paths.split(f",{scheme}/")
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> bytes:
        """Read only the first line of a file, without its line feed, decompressing if needed."""
        hadoop_path = self._path(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = self._fs.open(hadoop_path)
        try:
            stream, buffer = codec.createInputStream(stream) if codec else stream, b""
            while b"\n" not in buffer and (chunk := stream.readNBytes(1024)):
                buffer += chunk
            return buffer.partition(b"\n")[0]
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        self.publish_bytes(path, text.encode())

    def publish_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        parent_dir, _, name = path.rpartition("/")
        temp_path = f"{parent_dir}/_{name}.{uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self.move(temp_path, path)
        except FileExistsError:
            self.remove(temp_path)
            raise

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist, creating parent directories."""
        self.make_folder(target.rpartition("/")[0])
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"cannot move {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Callers must only pass paths they created."""
        self._fs.delete(self._path(path), True)

    def make_folder(self, folder: str) -> None:
        if not self.exists(folder):
            self._fs.mkdirs(self._path(folder))

    def make_temporary(self, folder: str) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))

    @cached_property
    def _codecs(self):
        factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        return factory(self._fs.getConf())

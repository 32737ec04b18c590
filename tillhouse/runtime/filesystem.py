"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a listing."""

    path: str
    name: str
    size: int
    is_file: bool


def join_path(folder: str, *names: str) -> str:
    """Append path segments to ``folder``, which may be a path or URI."""
    return "/".join((str(folder).rstrip("/"), *names))


class FileSystem:
    """Wrapper around the Hadoop file systems configured for a Spark session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path_class = self._hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI, so it resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def entries(self, path: str) -> list[FileEntry]:
        """List a folder's contents sorted by name, or the file itself. Hidden entries are skipped."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return []
        visible_entries = []
        for status in fs.listStatus(hadoop_path):
            entry_path = status.getPath().toString()
            name = entry_path.rpartition("/")[2]
            if not name.startswith(("_", ".")):
                visible_entries.append(
                    FileEntry(entry_path, name, status.getLen(), status.isFile())
                )
        return sorted(visible_entries, key=lambda entry: entry.name)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        path = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    def remove_temporary_folder(self, path: str) -> None:
        """Immediately delete a folder created by ``make_temporary_folder``. Other paths are ignored."""
        fs, hadoop_path = self._locate(path)
        if fs.cancelDeleteOnExit(hadoop_path):
            fs.delete(hadoop_path, True)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        fs, hadoop_path = self._locate(path)
        if self.exists(new_path):
            raise FileExistsError(new_path)
        if not fs.rename(hadoop_path, self._path_class(new_path)):
            raise OSError(f"Could not rename {path} to {new_path}")

    def read_bytes(self, path: str, limit: int = 2**31 - 1) -> bytes:
        """Read up to ``limit`` bytes from the start of a file, decompressing if needed."""
        fs, hadoop_path = self._locate(path)
        codec_factory = self._hadoop.io.compress.CompressionCodecFactory(
            self._configuration
        )
        codec = codec_factory.getCodec(hadoop_path)
        raw_stream = fs.open(hadoop_path)
        with closing(
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        ) as stream:
            return bytes(stream.readNBytes(limit))

    def read_json(self, path: str) -> dict | None:
        """Read a small JSON file. Return None if it is missing or malformed, e.g. by a partial write."""
        if not self.exists(path):
            return None
        try:
            return json.loads(self.read_bytes(path))
        except json.JSONDecodeError:
            return None

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, True)) as stream:
            stream.write(bytearray(content))

    def concatenate(self, part_paths: Iterable[str], path: str) -> None:
        """Stream the part files, in order, into a new file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as output_stream:
            for part_path in part_paths:
                part_fs, part_hadoop_path = self._locate(part_path)
                with closing(part_fs.open(part_hadoop_path)) as input_stream:
                    input_stream.transferTo(output_stream)

    def write_json(self, path: str, document: dict) -> None:
        self.write_bytes(path, json.dumps(document).encode())

"""File operations that Spark has no API for, on any Hadoop-compatible storage."""

import re
import uuid
from contextlib import closing, suppress
from hashlib import sha256

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str, with_hidden: bool = False) -> list[str]:
        """List sorted entry names; empty for a missing folder. Spark hides ``.*`` and ``_*``."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(
            name for name in names if with_hidden or not name.startswith((".", "_"))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def largest_size(self, path: str) -> int:
        """Return the size in bytes of a file, or of the largest file in a folder."""
        return max(
            (entry.getLen() for entry in self._system.listStatus(self._path(path))),
            default=0,
        )

    def checksums(self, folder: str) -> dict[str, str]:
        """Recursively compute the SHA-256 of each non-hidden file. Intended for small files."""
        digests, root = {}, f"{self.qualified(folder)}/"
        entries = (
            self._system.listFiles(self._path(folder), True)
            if self.exists(folder)
            else None
        )
        while entries is not None and entries.hasNext():
            path = entries.next().getPath()
            if not re.search("(^|/)[._]", name := path.toString().removeprefix(root)):
                with closing(self._system.open(path)) as stream:
                    digests[name] = sha256(stream.readAllBytes()).hexdigest()
        return digests

    def parquet_columns(self, path: str) -> list[str] | None:
        """Return the column names of the first readable Parquet file under ``path``, or ``None``.

        Unreadable files are skipped here, since any scan will fail on them.
        """
        input_file_class = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        entries = self._system.listFiles(self._path(path), True)
        root = self.qualified(path)
        while entries.hasNext():
            entry = entries.next()
            if re.search("/[._]", entry.getPath().toString().removeprefix(root)):
                continue
            file = input_file_class.fromStatus(entry, self._system.getConf())
            with suppress(Py4JJavaError), closing(reader_class.open(file)) as reader:
                fields = reader.getFileMetaData().getSchema().getFields()
                return [field.getName() for field in fields]
        return None

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents, unless they exist."""
        self._system.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move a file or folder. The target must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a small file or folder to any file system. The target must not exist."""
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        target_fs = self._path(target).getFileSystem(self._system.getConf())
        copy_args = self._system, self._path(source), target_fs, self._path(target)
        file_util.copy(*copy_args, False, False, self._system.getConf())

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def try_read_text(self, path: str) -> str:
        """Like ``read_text``, but return an empty string if the file is missing or mid-rewrite."""
        try:
            return self.read_text(path) if self.exists(path) else ""
        except Py4JJavaError:
            return ""

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small file in place."""
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small file, failing if the path already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        self.rename(temp_path, path)

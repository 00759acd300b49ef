"""Direct file I/O from tasks to a directory shared by all executors."""

import pickle
import re
import uuid
from typing import Any, NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle

_ALIGNMENT_BYTES = 64


class Stored(NamedTuple):
    """Handle to a pickled object whose arrays are in a file. Small enough for the driver."""

    path: str
    pickled: bytes
    array_bytes: list[int]

    @classmethod
    def of(cls, value: Any, directory: str) -> "Stored":
        """Serialize ``value``, using a unique file name so that task attempts never collide."""
        path = f"{directory}/{uuid.uuid4().hex}.arrays"
        buffers = []
        pickled = cloudpickle.dumps(value, 5, buffers.append)
        fs, fs_path = locate(path)
        with fs.open_output_stream(fs_path) as file:
            for buffer in buffers:
                file.write(bytes(-file.tell() % _ALIGNMENT_BYTES))
                file.write(buffer.raw())
        return cls(path, pickled, [buffer.raw().nbytes for buffer in buffers])

    def loaded(self) -> Any:
        """Deserialize the object with read-only arrays.

        Files on a mounted file system are memory-mapped, so workers share their arrays.
        """
        fs, fs_path = locate(self.path)
        if isinstance(fs, LocalFileSystem):
            fs = LocalFileSystem(use_mmap=True)
        with fs.open_input_file(fs_path) as file:
            content, offset, buffers = file.read_buffer(), 0, []
        for n_bytes in self.array_bytes:
            offset += -offset % _ALIGNMENT_BYTES
            buffers.append(content[offset : offset + n_bytes])
            offset += n_bytes
        return pickle.loads(self.pickled, buffers=buffers)


def locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(path, safe=":/@")))

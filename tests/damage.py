"""Fault injection helpers that simulate corruption in a folder of Parquet files."""

import os
import shutil
from pathlib import Path


def first_data_file(folder: Path) -> Path:
    return min(folder.glob("*.parquet"))


def flip_bit(folder: Path) -> None:
    """Simulate bit rot in the first data file, preserving its size and timestamps."""
    file = first_data_file(folder)
    content = bytearray(file.read_bytes())
    original_stat = file.stat()
    content[len(content) // 2] ^= 1
    file.write_bytes(content)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def flip_bit_and_remove_checksum(folder: Path) -> None:
    flip_bit(folder)
    (folder / f".{first_data_file(folder).name}.crc").unlink()


def delete_folder(folder: Path) -> None:
    for file in folder.iterdir():
        file.unlink()
    folder.rmdir()


CORRUPTION_MODES = {
    "flipped": flip_bit,
    "flipped unnoticed": flip_bit_and_remove_checksum,
    "emptied": lambda folder: first_data_file(folder).write_bytes(b""),
    "file lost": lambda folder: first_data_file(folder).unlink(),
    "file doubled": lambda folder: shutil.copy(
        first_data_file(folder), folder / "again.parquet"
    ),
    "folder lost": delete_folder,
}

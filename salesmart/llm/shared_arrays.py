"""Numpy arrays as files in the cluster's shared folder, memory-mapped by the workers that read them."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
import pyarrow.fs as pafs
import zstandard


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array under its final name in one step, so that repeated tasks leave one whole file."""
    fs, path = pafs.FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with fs.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(values).data)
    fs.move(part, f"{path}/{name}")


def map_array(folder: str, name: str, dtype: type) -> np.ndarray:
    """The array, mapped into memory. From a store that cannot be mapped it is copied to an unnamed local file first."""
    fs, path = pafs.FileSystem.from_uri(folder)
    size = fs.get_file_info(f"{path}/{name}").size
    if not size:
        return np.empty(0, dtype)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype, "r")
    with tempfile.TemporaryFile() as copy, fs.open_input_stream(f"{path}/{name}") as stream:
        while block := stream.read(1 << 24):
            copy.write(block)
        copy.flush()
        return np.memmap(copy, dtype, "r")


def pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted integer keys with their counts, compressed."""
    steps = np.diff(keys.astype(np.int64), prepend=np.int64(0))
    return zstandard.compress(np.concatenate([steps, counts.astype(np.int64)]).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def add_counts(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of packed counts: sorted keys and their counts."""
    keys, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for data in packed:
        both = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
        keys.append(np.cumsum(both[: len(both) // 2]))
        counts.append(both[len(both) // 2 :])
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts

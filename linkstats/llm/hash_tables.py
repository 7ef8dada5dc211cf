"""Tables of hashes too large for one worker: sorted arrays in files, dealt out by ranges of the hash.

Tasks write one file per bucket and column to the session's shared folder.
Readers map the files they need into memory and find their keys by binary
search, so a table's size is not bound by a worker's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Equal ranges of the 64-bit keys, numbered upwards, so that sorted keys lie in sorted buckets."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def summed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sums of their columns."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in columns)


def packed(column: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of each number, first all lowest bytes, then all next ones: sorted keys and small counts then compress well."""
    return np.ascontiguousarray(column.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    whole = np.zeros((planes.shape[1], 8), np.uint8)
    whole[:, :size] = planes.T
    return whole.view("<u8").ravel()


def dealt(sort_keys: np.ndarray, buckets: int, columns: list[tuple[np.ndarray, int]]) -> Iterator[pa.RecordBatch]:
    """A row for each bucket with the packed columns of its keys; ``sort_keys`` are in order."""
    cuts = np.searchsorted(bucket_of(sort_keys, buckets), np.arange(buckets + 1))
    for bucket in np.flatnonzero(np.diff(cuts)):
        part = slice(cuts[bucket], cuts[bucket + 1])
        yield pa.RecordBatch.from_pydict({"bucket": pa.array([bucket], pa.int32()), "columns": [[packed(c[part], size) for c, size in columns]]})


def store(folder: str, name: str, columns: dict[str, np.ndarray]) -> None:
    """Write arrays as plain files. A repeated task writes the same files again, each under its final name only when whole."""
    system, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder.removeprefix('file:')}")
    system.create_dir(root, recursive=True)
    for column, values in columns.items():
        part = f"{root}/.{name}.{column}.{np.random.default_rng().integers(1 << 62)}"
        with system.open_output_stream(part) as out:
            out.write(np.ascontiguousarray(values).data)
        system.move(part, f"{root}/{name}.{column}")


def opened(folder: str, name: str, kind: str) -> np.ndarray:
    """A stored array: mapped into memory where the folder is mounted, else read from the store."""
    system, root = fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder.removeprefix('file:')}")
    path = f"{root}/{name}"
    if not system.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with system.open_input_file(path) as source:
        return np.frombuffer(source.read(), kind)


class HashTables:
    """The stored tables of one folder, opened as they are needed."""

    def __init__(self, folder: str, buckets: int):
        self.folder, self.buckets, self.files = folder, buckets, {}

    def rows(self, table: str, keys: np.ndarray, kind: str, width: int = 1, dealt_by: np.ndarray | None = None) -> np.ndarray:
        """The numbers stored for each key, zeros for keys that the table lacks.

        ``dealt_by`` are the hashes that chose the buckets, where those aren't the keys.
        """
        bucket = bucket_of(keys if dealt_by is None else dealt_by, self.buckets)
        order = np.argsort(keys) if dealt_by is None else np.lexsort((keys, bucket))
        found = np.zeros((len(keys), width), kind)
        cuts = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            name = f"{table}-{k}"
            if name not in self.files:
                self.files[name] = opened(self.folder, f"{name}.keys", "<u8"), opened(self.folder, f"{name}.values", kind).reshape(-1, width)
            stored, values = self.files[name]
            part = order[cuts[k] : cuts[k + 1]]
            if len(stored):
                at = np.minimum(np.searchsorted(stored, keys[part]), len(stored) - 1)
                found[part] = values[at] * (stored[at] == keys[part])[:, None]
        return found

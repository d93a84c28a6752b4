"""Hash tables as sorted arrays in shared storage, which tasks map into memory instead of loading.

A table is a folder with a few files for each shard: ``N.key.npy``, ascending 64-bit
hashes that begin with the shard's number, and further arrays beside it. Tables may be larger
than memory: only pages that are looked up are read, and all tasks of a machine share them.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow import fs


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range; no two of them meet."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shard_bits(size: float, shard_size: float, least: int = 4) -> int:
    """Bits of a shard number, so that ``size`` makes shards of at most ``shard_size``."""
    return max(least, int(np.ceil(np.log2(max(1.0, size / shard_size)))))


def shards_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def write_shard(folder: str, shard: int, key: np.ndarray, **columns: np.ndarray) -> None:
    """Write one shard with ascending keys. A repeated or speculative task writes the same
    files, each under a name of its own until it is whole."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    for name, values in {"key": key, **columns}.items():
        own = f"{root}/{uuid.uuid4().hex}"
        with store.open_output_stream(own) as out:
            header = io.BytesIO()
            np.lib.format.write_array_header_1_0(header, np.lib.format.header_data_from_array_1_0(values))
            out.write(header.getvalue())
            out.write(np.ascontiguousarray(values).data)
        store.move(own, f"{root}/{shard}.{name}.npy")


class HashTable:
    """Looks keys up in the table of ``columns`` in ``folder``."""

    def __init__(self, folder: str, bits: int, columns: tuple[str, ...]):
        self.store, self.root = fs.FileSystem.from_uri(folder)
        self.bits, self.columns = bits, columns
        self.shards: dict[int, dict[str, np.ndarray]] = {}

    def _shard(self, shard: int) -> dict[str, np.ndarray]:
        if shard not in self.shards:
            paths = {name: f"{self.root}/{shard}.{name}.npy" for name in ("key", *self.columns)}
            if self.store.get_file_info(paths["key"]).type == fs.FileType.NotFound:
                self.shards[shard] = {"key": np.zeros(0, dtype=np.uint64)}
            elif isinstance(self.store, fs.LocalFileSystem):
                self.shards[shard] = {name: np.load(path, mmap_mode="r") for name, path in paths.items()}
            else:
                self.shards[shard] = {name: np.load(io.BytesIO(self.store.open_input_file(path).read()))
                                      for name, path in paths.items()}
        return self.shards[shard]

    def find(self, keys: np.ndarray) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]]:
        """For each shard that holds some of ``keys``: its arrays, the positions in ``keys``
        that were found, and their positions in the arrays."""
        order = np.argsort(keys)
        ascending = keys[order]
        shards = shards_of(ascending, self.bits)
        edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
        for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            arrays = self._shard(int(shards[begin]))
            if len(arrays["key"]):
                at = np.minimum(np.searchsorted(arrays["key"], ascending[begin:end]), len(arrays["key"]) - 1)
                hit = arrays["key"][at] == ascending[begin:end]
                yield arrays, order[begin:end][hit], at[hit]

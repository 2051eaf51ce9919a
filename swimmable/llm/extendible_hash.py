"""An extendible hash table (Fagin et al., 1979), built in memory and queried from shared files.

The leading bits of a key select a directory slot, which points to a bucket. A full bucket is split
on the next bit. If only one slot points to that bucket, the directory is doubled first.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from swimmable.llm.shared_files import Extent, create_file, read_extents, read_file

KEY_BITS = 63

# Serialized directory slot: the offset and length of its bucket's page.
_SLOT = struct.Struct("<QI")


@dataclass(eq=False)
class Bucket:
    """Entry chains for keys that share a ``depth``-bit prefix."""

    depth: int
    chains: dict[int, list] = field(default_factory=dict)


class ExtendibleHash:
    """A hash table mapping keys to entry chains, with at most ``capacity`` keys per bucket."""

    def __init__(self, capacity: int = 128) -> None:
        self.capacity = capacity
        self.directory = [Bucket(depth=0)]

    def chain(self, key: int) -> list:
        """Return the mutable list of entries for ``key``, creating it if needed."""
        while True:
            chains = self.directory[_slot(key, len(self.directory))].chains
            if key in chains or len(chains) < self.capacity:
                return chains.setdefault(key, [])
            self._split(key)

    def store(
        self, folder_uri: str, name: str, serialize: Callable[..., bytes]
    ) -> None:
        """Write one page per bucket, encoding entries with ``serialize``, then the directory."""
        slots = {}
        with create_file(folder_uri, f"{name}.pages") as pages_file:
            for bucket in dict.fromkeys(self.directory):
                # Sort the entries so that task retries write identical bytes.
                entries = sorted(
                    serialize(entry)
                    for chain in bucket.chains.values()
                    for entry in chain
                )
                page = b"".join(entries)
                slots[bucket] = _SLOT.pack(pages_file.tell(), len(page))
                pages_file.write(page)
        with create_file(folder_uri, f"{name}.directory") as directory_file:
            directory_file.write(b"".join(slots[bucket] for bucket in self.directory))

    def _split(self, key: int) -> None:
        full_bucket = self.directory[_slot(key, len(self.directory))]
        if len(self.directory) == 1 << full_bucket.depth:
            self.directory = [bucket for bucket in self.directory for _ in range(2)]
        depth = full_bucket.depth + 1
        children = Bucket(depth), Bucket(depth)
        for existing_key, chain in full_bucket.chains.items():
            children[_slot(existing_key, 1 << depth) % 2].chains[existing_key] = chain
        width = len(self.directory) >> depth
        start = _slot(key, 1 << full_bucket.depth) * 2 * width
        self.directory[start : start + 2 * width] = [children[0]] * width + [
            children[1]
        ] * width


def read_pages(folder_uri: str, name: str, keys: Iterable[int]) -> Iterable[bytes]:
    """Read the pages of a persisted table that may contain entries for ``keys``."""
    directory = list(_SLOT.iter_unpack(read_file(folder_uri, f"{name}.directory")))
    slots = {directory[_slot(key, len(directory))] for key in keys}
    return read_extents(
        folder_uri, (Extent(f"{name}.pages", *slot) for slot in slots)
    ).values()


def _slot(key: int, n_slots: int) -> int:
    return key * n_slots >> KEY_BITS

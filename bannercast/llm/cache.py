"""A size-bounded cache for the words a task has encoded."""

from collections.abc import Callable, Iterable, Sequence

# Python's memory overhead for two byte strings and their dict entry, excluding their content.
_ENTRY_OVERHEAD_BYTES = 130


class ByteCache:
    """Memoize a batch function of byte strings, using at most about ``max_bytes`` of memory.

    The cache has two generations, and entries are added to the young one. When it exceeds half the
    limit, the old generation is dropped, evicting entries not accessed since the last rotation.
    """

    def __init__(
        self, compute_all: Callable[[list[bytes]], Iterable[bytes]], max_bytes: int
    ):
        self._compute_all = compute_all
        self._limit = max_bytes
        self._young: dict[bytes, bytes] = {}
        self._old: dict[bytes, bytes] = {}
        self._young_bytes = 0

    def get_all(self, keys: Sequence[bytes]) -> list[bytes]:
        """Return the value for each key, computing it on a cache miss. Keys must be distinct."""
        values = list(map(self._young.get, keys))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        entries = {keys[i]: self._old.pop(keys[i], None) for i in miss_indices}
        uncached_keys = [key for key, value in entries.items() if value is None]
        entries.update(zip(uncached_keys, self._compute_all(uncached_keys)))
        for i, value in zip(miss_indices, entries.values()):
            values[i] = value

        self._young |= entries
        self._young_bytes += sum(map(len, [*entries, *entries.values()]))
        self._young_bytes += _ENTRY_OVERHEAD_BYTES * len(entries)
        if 2 * self._young_bytes > self._limit:
            self._old = self._young if self._young_bytes <= self._limit else {}
            self._young, self._young_bytes = {}, 0
        return values

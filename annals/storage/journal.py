"""An append-only log of small JSON records, stored in files numbered consecutively from 1."""

from __future__ import annotations

import bisect
import json

from annals.storage.locations import Location


class Journal:
    def __init__(self, directory: Location):
        self._folder = directory

    def file(self, number: int, suffix: str = "") -> Location:
        return self._folder / f"{number:010d}{suffix}"

    def last_number(self, last_known: int = 0) -> int:
        """Return the highest record number, at least ``last_known``. Uses binary search to avoid listing all files."""
        stride = 1
        while self.file(last_known + stride).exists():
            stride *= 2
        candidates = range(last_known + 1, last_known + stride)
        return last_known + bisect.bisect(
            candidates, False, lo=stride // 2, key=lambda n: not self.file(n).exists()
        )

    def read(self, number: int) -> dict:
        return json.loads(self.file(number).read_text())

    def write(self, number: int, record: dict) -> None:
        """Append a record atomically. Raises ``FileExistsError`` if another writer has already used the number."""
        self.file(number).write_new(json.dumps(record))

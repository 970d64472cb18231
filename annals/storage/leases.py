"""Lease-based write locks, coordinated entirely through the file system."""

from __future__ import annotations

import logging
import threading
import time
import uuid

from py4j.protocol import Py4JError

from annals.storage.journal import Journal
from annals.storage.locations import Location, TempLocation

LEASE_SECONDS_SETTING = "spark.annals.leaseSeconds"
DEFAULT_LEASE_SECONDS = 300

_RENEWALS_PER_LEASE = 5
_INITIAL_BACKOFF_SECONDS = 0.02
_MAX_BACKOFF_SECONDS = 5

log = logging.getLogger(__name__)


class LeaseLost(RuntimeError):
    """Raised when the lease has expired and another writer has taken over."""


class Lease:
    """An exclusive write lease, held for the duration of a ``with`` block.

    Leases are numbered files, and a writer acquires the lease by creating the next one. It may only try once
    the previous lease has been released or has expired. A crashed job therefore blocks other writers for
    up to ``spark.annals.leaseSeconds`` and requires no cleanup.
    """

    def __init__(self, directory: Location):
        self.number = 0
        self.took_over = False
        self._folder = directory
        self._term = float(
            directory.spark.conf.get(LEASE_SECONDS_SETTING, str(DEFAULT_LEASE_SECONDS))
        )
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)

    def __enter__(self) -> Lease:
        while True:
            previous_number = Journal(self._folder).last_number()
            self._wait_for(previous_number)
            if self._file(previous_number + 1).claim():
                self.number = previous_number + 1
                self.took_over = (
                    previous_number > 0
                    and not self._file(previous_number, ".released").exists()
                )
                self._renewer.start()
                return self

    def __exit__(self, *exc_info) -> None:
        self._released.set()
        self._renewer.join()
        self._release()

    def confirm(self) -> None:
        """Raise :class:`LeaseLost` unless this is still the latest lease."""
        if self._file(self.number + 1).exists():
            raise LeaseLost(f"lease {self.number} in {self._folder} was taken over")

    def _release(self) -> None:
        self._file(self.number, ".released").claim()

    def _file(self, number: int, suffix: str = "") -> Location:
        return Journal(self._folder).file(number, suffix)

    def _file_system_seconds(self) -> float:
        """Return the file system's current time. Its clock timestamps the leases and may differ from the local one."""
        probe = TempLocation(
            self._folder.spark, self._folder / f"_clock-{uuid.uuid4().hex}"
        )
        probe.claim()
        try:
            return probe.modified_ms() / 1000
        finally:
            probe.remove()

    def _wait_for(self, number: int) -> None:
        """Block until the given lease is released or expires."""
        clock_offset = None
        backoff_seconds = _INITIAL_BACKOFF_SECONDS
        while number and not self._file(number, ".released").exists():
            clock_offset = (
                clock_offset or self._file_system_seconds() - time.monotonic()
            )
            if (
                time.monotonic()
                + clock_offset
                - self._file(number).modified_ms() / 1000
                > self._term
            ):
                return
            time.sleep(backoff_seconds)
            backoff_seconds = min(backoff_seconds * 1.1, _MAX_BACKOFF_SECONDS)

    def _keep_renewing(self) -> None:
        while not self._released.wait(self._term / _RENEWALS_PER_LEASE):
            try:
                self._file(self.number).write_text("")
            except Py4JError:
                log.warning(
                    "could not renew lease %d in %s",
                    self.number,
                    self._folder,
                    exc_info=True,
                )

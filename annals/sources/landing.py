"""Landing folder ingestion that loads each delivered file once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from annals.functions.dates import DateLike, iso_day
from annals.storage.leases import Lease
from annals.storage.locations import PARALLEL_MOVES, Location

Result = TypeVar("Result")

PROCESSED = "processed"

_QUARANTINE_FOLDER = "_set_aside"
_REASON_FILE = "_reason"


@dataclass(frozen=True)
class Batch:
    """The files claimed by one run. The folder name records the run date so a restart can recover it."""

    folder: Location

    @property
    def name(self) -> str:
        return self.folder.name

    @property
    def run_date(self) -> str:
        return self.name.split("_")[1]

    def reason(self) -> str | None:
        """Return the batch's last load error or quarantine reason, if any."""
        reason_file = self.folder / _REASON_FILE
        return reason_file.read_text() if reason_file.exists() else None


class LandingFolder:
    """A landing zone for files or folders of part files. Names starting with ``_`` or ``.`` are ignored,
    so a producer can upload under such a name and then rename.

    A run first moves pending files into a batch folder under ``claimed``, which isolates them from later arrivals
    and frees their names for reuse. After the load, a single rename moves that folder to ``processed/``. Nothing
    is copied or deleted.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self.claimed = folder / "_claimed"

    def consume(
        self, run_date: DateLike, load: Callable[[Batch], Result]
    ) -> list[Result]:
        """Retry any batch left by an interrupted run under its original run date, then load the pending files."""
        with self._lease() as lease:
            results = [
                self._finish(batch, load) for batch in _list_batches(self.claimed)
            ]
            if staging := self._gather():
                results.append(
                    self._finish(self._claim(staging, lease, run_date), load)
                )
        return results

    def hand_over(self, run_date: DateLike, read_claimed: Callable[[], None]) -> None:
        """Claim pending files, run a stream over everything in ``claimed``, and mark those batches as processed.

        Modification times are set to now because the file stream source ignores files much older than its newest.
        """
        with self._lease() as lease:
            if staging := self._gather():
                staging.touch_all()
                self._claim(staging, lease, run_date)
            read_claimed()
            for batch in _list_batches(self.claimed):
                self._archive(batch)

    def set_aside(self, reason: str | None = None) -> list[Batch]:
        """Quarantine a repeatedly failing batch so that later files can load. Its files are retained.

        If no ``reason`` is given, the batch's last load error remains as the reason.
        """
        with self._lease():
            failed_batches = _list_batches(self.claimed)
            for batch in failed_batches:
                if reason:
                    (batch.folder / _REASON_FILE).write_text(reason)
                batch.folder.move_to(self.folder / _QUARANTINE_FOLDER / batch.name)
        return [
            Batch(self.folder / _QUARANTINE_FOLDER / batch.name)
            for batch in failed_batches
        ]

    def processed(self) -> list[Batch]:
        """List the processed batches, oldest first."""
        return _list_batches(self.folder / PROCESSED)

    def requeue(self, batch: Batch) -> None:
        """Move a processed or quarantined batch's files back for reprocessing, e.g. after a rollback."""
        batch.folder.move_entries(batch.folder.names(), self.folder)

    def _lease(self) -> Lease:
        return Lease(self.folder / "_leases")

    def _gather(self) -> Location | None:
        """Stage pending files alongside any left by an interrupted run. Return the staging folder, or None if empty."""
        staging = self.folder / "_gathered"
        staged_names = staging.names()
        pending_names = sorted(set(self.folder.names()) - {PROCESSED, *staged_names})
        self.folder.move_entries(pending_names, staging)
        return staging if staged_names or pending_names else None

    def _claim(self, staging: Location, lease: Lease, run_date: DateLike) -> Batch:
        batch = Batch(
            self.claimed
            / f"{lease.number:08d}_{iso_day(run_date)}_{uuid.uuid4().hex[:8]}"
        )
        staging.move_to(batch.folder)
        return batch

    def _finish(self, batch: Batch, load: Callable[[Batch], Result]) -> Result:
        try:
            result = load(batch)
        except Exception as error:
            (batch.folder / _REASON_FILE).write_text(f"{type(error).__name__}: {error}")
            error.add_note(
                f"{batch.folder} is tried again by the next run, unless it is set aside"
            )
            raise
        self._archive(batch)
        return result

    def _archive(self, batch: Batch) -> None:
        batch.folder.move_to(self.folder / PROCESSED / batch.name)


def move_all(moves: Iterable[tuple[Location, Location]]) -> None:
    """Rename files in parallel, since each rename blocks on file system I/O."""
    with ThreadPoolExecutor(PARALLEL_MOVES) as pool:
        for future in [pool.submit(source.move_to, target) for source, target in moves]:
            future.result()


def _list_batches(folder: Location) -> list[Batch]:
    return [Batch(folder / name) for name in folder.names()]

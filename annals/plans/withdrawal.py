"""Roll back a single delivery from a history table after later deliveries have been applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.functions.dates import DateLike, iso_day
from annals.functions.versions import END_DATE, is_open
from annals.operators import scd2
from annals.operators.feeds import RUN_DATE, get_record_schema
from annals.operators.frames import collect_distinct_dates
from annals.operators.lookups import SizedLookup
from annals.storage.definitions import TableMismatch
from annals.storage.history import HistoryTable
from annals.storage.publishing import TransactionalTable
from annals.storage.scratch import checkpoint

WITHDRAWN = "withdrawn"

_COPIES_PER_TASK = 1_000_000


class DeliveryLog:
    """Load daily deliveries into a history table and log them so that any delivery can be withdrawn.

    A delivery's effect cannot be inferred from version dates: a no-op record creates no version, but can take
    effect once an earlier record is withdrawn. Three auxiliary tables therefore store the open rows before the
    first logged delivery (``baseline``), the ``deliveries``, and the ``corrections`` from each withdrawal.
    """

    def __init__(self, history: HistoryTable):
        def build_auxiliary_table(
            suffix: str, partition_by: Sequence[str] = ()
        ) -> TransactionalTable:
            name_and_location = (
                f"{history.name}__{suffix}",
                f"{history.location}.{suffix}",
            )
            return TransactionalTable(history.spark, *name_and_location, partition_by)

        self.history = history
        self.baseline = build_auxiliary_table("baseline")
        self.deliveries = build_auxiliary_table("deliveries", [RUN_DATE])
        self.corrections = build_auxiliary_table("corrections", [WITHDRAWN])

    def load(self, daily_changes: DataFrame) -> None:
        """Log and apply changes for new run dates. Dates already logged are skipped, even if withdrawn."""
        history = self.history
        deliveries = self.deliveries
        history.create_for(get_record_schema(daily_changes))
        deliveries.create_if_missing(daily_changes.schema)
        deliveries.add_columns(daily_changes.schema)
        with deliveries.writer() as writer:
            logged_dates = deliveries.partition_values()
            if not logged_dates:
                self.baseline.overwrite(history.read().filter(is_open()))
            staged = writer.stage(
                daily_changes.filter(~deliveries.in_partitions(logged_dates))
            )
            new_dates = sorted(
                path.partition("=")[2]
                for path in staged.places.keys() - deliveries.state.places.keys()
            )
            last_run_date = history.state.latest(history.location).run_date or ""
            if new_dates and new_dates[0] <= last_run_date:
                raise TableMismatch(
                    f"table {history.name} has a run of {last_run_date}, so {new_dates[0]} comes too late"
                )
            writer.publish(staged)
            pending_dates = [
                day for day in deliveries.partition_values() if day > last_run_date
            ]
            history.replay(
                deliveries.read().filter(deliveries.in_partitions(pending_dates))
            )

    def withdraw(self, day: DateLike) -> DataFrame:
        """Rewrite the history as if the delivery for ``day`` had never been applied, and return the correction.

        The correction lists each distinct row whose count changes, with ``copies_before`` and ``copies_after``.
        Only this delivery's keys are replayed, and only changed partitions are rewritten. The run's commit record
        marks the delivery as withdrawn, so repeated calls are idempotent and return the same correction.
        """
        history, day = self.history, iso_day(day)
        with history.writer() as writer:
            if not self.is_withdrawn(day):
                correction = checkpoint(self._correction(day))
                if not correction.filter("copies_after < 0").isEmpty():
                    raise TableMismatch(
                        f"table {history.name} was changed by more than its logged deliveries"
                    )
                self.corrections.create_if_missing(
                    correction.withColumn(WITHDRAWN, F.lit(day)).schema
                )
                self.corrections.add_columns(correction.schema)
                self.corrections.overwrite(correction.withColumn(WITHDRAWN, F.lit(day)))
                end_dates = collect_distinct_dates(correction, END_DATE)
                history_df = history.read().filter(history.in_partitions(end_dates))
                writer.replace(
                    _apply_correction(history_df, correction),
                    list(zip(end_dates)),
                    f"withdrawal-{day}",
                )
        return (
            self.corrections.read()
            .filter(self.corrections.in_partitions([day]))
            .drop(WITHDRAWN)
        )

    def is_withdrawn(self, day: DateLike) -> bool:
        return self.history.has_published(f"withdrawal-{iso_day(day)}")

    def _correction(self, day: str) -> DataFrame:
        history_df = self.history.read()
        keys = self.history.keys
        deliveries_df = self.deliveries.read()
        applied_dates = [
            run_date
            for run_date in self.deliveries.partition_values()
            if not self.is_withdrawn(run_date)
        ]
        is_withdrawn = self.deliveries.in_partitions([day])
        affected_keys = SizedLookup.of(
            deliveries_df.filter(is_withdrawn).select(
                *keys, F.lit(True).alias("affected__")
            ),
            keys,
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            return affected_keys.join(df).filter("affected__").select(*df.columns)

        def add_counts(df: DataFrame, copies: int, delta: int) -> DataFrame:
            return df.select(
                *history_df.columns,
                F.lit(copies).alias("copies__"),
                F.lit(delta).alias("change__"),
            )

        baseline = filter_affected(self.baseline.read().to(history_df.schema))
        changes = filter_affected(
            deliveries_df.filter(self.deliveries.in_partitions(applied_dates))
        )
        return (
            add_counts(filter_affected(history_df), 1, 0)
            .union(
                add_counts(scd2.compute_replay_outcomes(baseline, changes, keys), 0, -1)
            )
            .union(
                add_counts(
                    scd2.compute_replay_outcomes(
                        baseline, changes.filter(~is_withdrawn), keys
                    ),
                    0,
                    1,
                )
            )
            .filter(F.col(END_DATE) >= day)
            .groupBy(*history_df.columns)
            .agg(
                F.sum("copies__").alias("copies_before"),
                F.expr("sum(copies__ + change__) AS copies_after"),
            )
            .filter("copies_before != copies_after")
        )


def _apply_correction(history_df: DataFrame, correction: DataFrame) -> DataFrame:
    """Return the history rows absent from the correction, plus ``copies_after`` copies of each corrected row."""
    row_struct = F.struct(*history_df.columns).alias("row__")
    correction_lookup = SizedLookup.of(
        correction.select(row_struct, "copies_after"), ["row__"]
    )
    unchanged_df = correction_lookup.join(history_df.select(row_struct)).filter(
        F.isnull("copies_after")
    )
    batches_df = correction_lookup.entries.filter("copies_after > 0").selectExpr(
        "row__",
        f"explode(sequence(copies_after, 1, -{_COPIES_PER_TASK})) AS remaining__",
    )
    corrected_df = batches_df.repartition("row__", "remaining__").selectExpr(
        "row__", f"explode(sequence(1, least(remaining__, {_COPIES_PER_TASK})))"
    )
    return unchanged_df.select("row__.*").union(corrected_df.select("row__.*"))

"""Mixing sources to target weights by entropy balancing, in built-in functions only.

Of all sampling rates that give each source its target number of tokens, those closest to "every document once" in
relative entropy are min(max_copies, exp(multiplier x size)), with one multiplier per source. The multipliers
minimise a convex dual. Each Newton step on it takes its gradient and its diagonal Hessian from one aggregate.
(Hainmueller, "Entropy Balancing for Causal Effects", 2012.)

Rates are rounded to whole copies by Pareto sampling (Rosén, 1997): each document draws a ticket, and a source
rounds up those below the one cut that brings it closest to its target. A document's copies then follow from
three numbers of its source, so texts are never shuffled.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from annals.llm.frames import text_or_empty, temp_column_name
from annals.operators.frames import evaluate_once
from annals.storage.scratch import scratch_table

MAX_SOURCES = 200_000

Weights = Mapping[str | None, float]

_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
_SOURCE_PARAMS_SCHEMA = "array<struct<name: string, source_size: long, target: double, multiplier: double, cut: long>>"
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-4
_SAMPLE_KEY_BITS = 52
# Each pass narrows the cut down to one of 256 ranges of tickets.
_BITS_PER_PASS = 8


@dataclass(frozen=True)
class MixConfig:
    """The mix has ``share`` times the tokens of the corpus, divided among its sources by ``weights``.

    ``weights`` may be a function of the sources that occur, in the order of their code points with null last.
    A source without a weight is left out. No document is taken more than ``max_copies`` times; what a source
    cannot supply is shared out among the others by weight.

    With a ``tilt`` of 1 each document counts alike in the entropy. The mix then changes as few documents as it
    can, and so repeats or drops long ones first. With 0 each token counts alike, and a source has one rate.
    """

    weights: Weights | Callable[[Sequence[str | None]], Weights]
    share: float = 1.0
    max_copies: int = 3
    tilt: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_copies < 1 or not 0 <= self.tilt <= 1:
            raise ValueError(
                "share is at least 0, max_copies at least 1, and tilt between 0 and 1"
            )

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, float]:
        """The tokens to take from sources of these sizes."""
        sources = sorted(sizes, key=lambda source: (source is None, source or ""))
        weights = self.weights(sources) if callable(self.weights) else self.weights
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("weights are finite and not negative")
        targets = dict.fromkeys(sources, 0.0)
        wanted = [source for source in sources if weights.get(source, 0) > 0]
        tokens, weight = self.share * sum(sizes.values()), math.fsum(
            weights[source] for source in wanted
        )
        for source in sorted(
            wanted, key=lambda source: sizes[source] / weights[source]
        ):
            fair = tokens * weights[source] / max(weight, weights[source])
            targets[source] = float(min(fair, self.max_copies * sizes[source]))
            if targets[source] < fair:
                tokens, weight = tokens - targets[source], weight - weights[source]
        return targets


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """For each row: ``doc_id``, ``source``, ``size``, ``source_size``, its source's ``target``, ``rate``, ``copies``.

    Tokens are the runs between ASCII white space. A source misses its target by about half a document at most,
    and reruns agree. A null ``source`` is a source like any other. A null or empty text has size 0 and rate 1,
    unless its source is taken not at all or in full. Rows equal in ``doc_id``, text and source draw the same
    ticket and get the same copies. ``doc_id`` may be null, other columns are ignored, and no rows give no rows.
    Figures per source are broadcast, so more than ``MAX_SOURCES`` sources are refused.
    """
    measured = scratch_table(docs.select("doc_id", *_sampling_columns(recipe)))
    planned = _with_copies(measured, _solve_mix(measured, recipe), recipe)
    return planned.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Each row, unchanged and with all its columns, as many times as :func:`plan_mix` says."""
    sources = _solve_mix(scratch_table(docs.select(*_sampling_columns(recipe))), recipe)
    row = temp_column_name()
    measured = docs.select(
        F.struct("*").alias(row),
        evaluate_once(F.struct(*_sampling_columns(recipe))).alias("measures"),
    )
    planned = _with_copies(measured.select(row, "measures.*"), sources, recipe)
    return planned.select(
        row, F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select(f"{row}.*")


@dataclass
class _SourceState:
    """What is known of a source while its multiplier, which lies between ``low`` and ``high``, is sought."""

    size: int
    target: float
    multiplier: float = 0.0
    low: float = -math.inf
    high: float = math.inf
    cut: int = 0

    def improve(self, expected: float, slope: float) -> bool:
        """Take a Newton step from the tokens ``expected`` now, unless they are close enough. True if one was taken."""
        if abs(expected - self.target) <= _TOLERANCE * self.target:
            return False
        if expected < self.target:
            self.low = self.multiplier
        else:
            self.high = self.multiplier
        # On a logarithmic scale the tokens are nearly linear in the multiplier, which saves many steps.
        step = (
            self.multiplier + math.log(self.target / expected) * expected / slope
            if expected * slope
            else math.nan
        )
        self.multiplier = (
            step if self.low < step < self.high else (self.low + self.high) / 2
        )
        return True


def _solve_mix(
    measured: DataFrame, recipe: MixConfig
) -> dict[str | None, _SourceState]:
    histogram = scratch_table(
        measured.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
    )
    sizes = dict(histogram.groupBy("source").agg(F.sum("tokens")).take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"a mix has at most {MAX_SOURCES} sources; map them to fewer groups first"
        )
    sources = {
        name: _SourceState(sizes[name], target)
        for name, target in recipe.targets(sizes).items()
    }
    free = {
        name: source
        for name, source in sources.items()
        if 0 < source.target < recipe.max_copies * source.size
    }
    if free:
        _fit_multipliers(histogram, free, recipe)
        _find_cutoffs(measured, free, recipe)
    return sources


def _fit_multipliers(
    histogram: DataFrame, sources: Mapping[str | None, _SourceState], recipe: MixConfig
) -> None:
    """Find the multipliers of all sources at once. Documents of one size enter as one row of ``histogram``."""
    for source in sources.values():
        source.high = math.log(recipe.max_copies)
    taken = F.col("tokens") * F.col("rate")
    growth = F.when(
        F.col("exponent") <= math.log(recipe.max_copies),
        taken * _multiplier_sensitivity(recipe),
    ).otherwise(0.0)
    for _ in range(_MAX_ITERATIONS):
        sums = (
            _with_sampling_rates(histogram, sources, recipe)
            .groupBy("source")
            .agg(_deterministic_sum(taken), _deterministic_sum(growth))
        )
        sources = {
            name: sources[name]
            for name, *figures in sums.collect()
            if sources[name].improve(*figures)
        }
        if not sources:
            break


def _find_cutoffs(
    measured: DataFrame, sources: Mapping[str | None, _SourceState], recipe: MixConfig
) -> None:
    """Find the ticket at which the documents that are rounded up supply what the whole copies leave missing."""
    settled_bits = _SAMPLE_KEY_BITS + 1
    while sources:
        shift = max(settled_bits - _BITS_PER_PASS, 0)
        unsettled = {}
        for row in _find_cutoff_ranges(
            _with_copies(measured, sources, recipe), shift, settled_bits
        ):
            is_one_ticket = row.least == row.greatest
            sources[row.source].cut = row.least + (
                is_one_ticket and 2 * row.missing >= row.offered
            )
            if not is_one_ticket:
                unsettled[row.source] = sources[row.source]
        sources, settled_bits = unsettled, shift


def _find_cutoff_ranges(planned: DataFrame, shift: int, settled_bits: int) -> list[Row]:
    """Per source, the range of tickets that reaches the target, the tokens it ``offered`` and those ``missing``.

    Only the tickets that agree with the present cut above ``settled_bits`` are still undecided.
    """
    undecided = (
        F.shiftright("ticket", settled_bits) == F.shiftright("cut", settled_bits)
    ) & (F.col("rate") % 1 > 0)
    source = Window.partitionBy("source")
    offered_before = F.sum("offered").over(source.orderBy("range")) - F.col("offered")
    return (
        planned.groupBy(
            "source",
            "target",
            F.when(undecided, F.shiftright("ticket", shift)).alias("range"),
        )
        .agg(
            F.sum(F.when(undecided, F.col("size"))).alias("offered"),
            F.sum(F.col("size") * F.col("copies")).alias("taken"),
            F.min("ticket").alias("least"),
            F.max("ticket").alias("greatest"),
        )
        .withColumn(
            "missing", F.col("target") - F.sum("taken").over(source) - offered_before
        )
        .filter("missing > 0")
        .groupBy("source")
        .agg(F.max(F.struct("least", "greatest", "offered", "missing")).alias("last"))
        .select("source", "last.*")
        .collect()
    )


def _sampling_columns(recipe: MixConfig) -> list[Column]:
    """A document's ``source``, ``size``, and a repeatable ``draw`` strictly between 0 and 1."""
    hashed = F.shiftrightunsigned(
        F.xxhash64(F.lit(recipe.seed), "doc_id", text_or_empty()), 64 - _SAMPLE_KEY_BITS
    )
    return [
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text_or_empty(), F.lit(_TOKEN_PATTERN))
        .cast("long")
        .alias("size"),
        ((hashed.cast("double") + 0.5) / 2.0**_SAMPLE_KEY_BITS).alias("draw"),
    ]


def _with_sampling_rates(
    rows: DataFrame, sources: Mapping[str | None, _SourceState], recipe: MixConfig
) -> DataFrame:
    """The rows of these sources, with their source's figures and their ``rate``."""
    listed = [
        {
            "name": name,
            "source_size": each.size,
            "target": each.target,
            "multiplier": each.multiplier,
            "cut": each.cut,
        }
        for name, each in sources.items()
    ]
    figures = rows.sparkSession.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(listed)), _SOURCE_PARAMS_SCHEMA))
    )
    most = float(recipe.max_copies)
    rate = (
        F.when(F.col("target") == 0, 0.0)
        .when(F.col("target") >= most * F.col("source_size"), most)
        .otherwise(F.least(F.exp("exponent"), F.lit(most)))
    )
    joined = rows.join(F.broadcast(figures), F.col("source").eqNullSafe(F.col("name")))
    return joined.withColumn(
        "exponent", F.col("multiplier") * _multiplier_sensitivity(recipe)
    ).withColumn("rate", rate)


def _with_copies(
    rows: DataFrame, sources: Mapping[str | None, _SourceState], recipe: MixConfig
) -> DataFrame:
    """Also add ``copies``, and the ``ticket``, which is in the lower half as often as the rate's fraction says."""
    draw, fraction = F.col("draw"), F.col("rate") % 1
    against = draw * (1 - fraction)
    ticket = (
        against / (against + fraction * (1 - draw)) * 2.0**_SAMPLE_KEY_BITS
    ).cast("long")
    copies = F.floor("rate").cast("int") + (
        (F.col("ticket") < F.col("cut")) & (fraction > 0)
    ).cast("int")
    return (
        _with_sampling_rates(rows, sources, recipe)
        .withColumn("ticket", ticket)
        .withColumn("copies", copies)
    )


def _multiplier_sensitivity(recipe: MixConfig) -> Column:
    """How strongly the multiplier acts on a document."""
    return F.when(F.col("size") > 0, F.pow("size", recipe.tilt)).otherwise(0.0)


def _deterministic_sum(value: Column) -> Column:
    """A sum that does not depend on the order of its terms, so that reruns find the same multipliers."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")

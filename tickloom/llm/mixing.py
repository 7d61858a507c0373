"""Mix sources to target weights by balanced sampling with the cube method (Deville and Tillé, Biometrika 2004).

If a source's target is 2.4 times its size, each document is included twice, plus a third time with probability 0.4.
Independent draws would miss the target due to sampling variance. Instead, the flight phase runs a random walk on
the inclusion probabilities, preserving the expected word and document counts, until all but a few are 0 or 1.
The landing phase rounds the rest jointly to match both totals as closely as possible.

The flight phase runs on hash buckets (cells) of bounded size and is repeated on the units they leave undecided,
so a large source never has to fit in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from tickloom.kernels import register_pickle_by_value
from tickloom.operators.joins import join_lookup
from tickloom.operators.running import RunningAggregate, with_running_aggregates
from tickloom.session import materialize

register_pickle_by_value(__name__)

# Maximum number of undecided units after the flight phase. The landing phase enumerates all their roundings.
_LANDING_UNITS = 8

# Maximum number of initial flight steps that target the heaviest undecided unit.
_HEAVY_UNIT_STEPS = 64

_UNIT_KEYS = ("source", "unit", "id")


def word_count(text_column: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text_column, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Return (source, weight), assigning `weights` round-robin to the sources sorted by code point, nulls last."""
    sources = materialize(
        docs.select(col(source_column).alias("source")).distinct(), "sources"
    )
    numbered = with_running_aggregates(
        sources, [], [asc_nulls_last("source")], number=RunningAggregate(F.sum, lit(1))
    )
    weight_idx = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", lit([float(weight) for weight in weights])[weight_idx].alias("weight")
    )


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until the budget is met or all sources are capped."""
    budget = budget_ratio * (sources.select(F.sum("source_size")).first()[0] or 0)
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_size, uncapped_weight = sources.select(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _find_undecided_units(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly move each row forward or backward until one probability reaches 0 or 1, preserving expected values."""
    with np.errstate(divide="ignore"):
        to_one = (1 - probs) / np.abs(directions)
        to_zero = probs / np.abs(directions)
    forward = np.where(directions > 0, to_one, to_zero).min(axis=1)
    backward = np.where(directions > 0, to_zero, to_one).min(axis=1)
    step = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    new_probs = probs + step[:, None] * directions
    return np.where(
        np.abs(new_probs - np.rint(new_probs)) < 1e-12, np.rint(new_probs), new_probs
    )


def _heaviest_unit_direction(
    probs: np.ndarray, balance_matrix: np.ndarray
) -> np.ndarray | None:
    """Return a direction in which the other units, weighted by variance, offset the heaviest; None if infeasible."""
    heaviest = balance_matrix[1].argmax()
    scaled = balance_matrix / balance_matrix.max(axis=1, keepdims=True, initial=1)
    variances = probs * (1 - probs)
    variances[heaviest] = 0
    direction = -variances * (
        np.linalg.lstsq(scaled * variances @ scaled.T, scaled[:, heaviest])[0] @ scaled
    )
    direction[heaviest] = 1
    return direction if np.abs(scaled @ direction).max() < 1e-9 else None


def run_flight_phase(
    probs: np.ndarray, balance_matrix: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but a few probabilities to 0 or 1, preserving their expected values and ``balance_matrix @ probs``.

    `balance_matrix` has two rows: the document and word counts per unit. Very long documents are decided first,
    while enough other units remain to offset them. After that, any three units have a direction that preserves
    both totals, so disjoint triples are updated in one vectorized step.
    """
    probs = probs.copy()
    for _ in range(_HEAVY_UNIT_STEPS):
        if len(undecided := _find_undecided_units(probs)) <= _LANDING_UNITS:
            break
        if (
            direction := _heaviest_unit_direction(
                probs[undecided], balance_matrix[:, undecided]
            )
        ) is None:
            break
        probs[undecided] = _take_random_step(
            probs[None, undecided], direction[None], rng
        )[0]
    while len(undecided := _find_undecided_units(probs)) > _LANDING_UNITS:
        num_triples = min(len(undecided) // 3, len(undecided) - _LANDING_UNITS)
        triples = rng.permutation(undecided)[: 3 * num_triples].reshape(num_triples, 3)
        doc_counts, word_counts = balance_matrix[:, triples]
        direction = np.cross(doc_counts, word_counts)
        # If document and word counts are proportional, any direction that preserves one total preserves both.
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross(doc_counts[is_collinear], [0, 0, 1])
        probs[triples] = _take_random_step(probs[triples], direction, rng)
    return probs


def run_landing_phase(probs: np.ndarray, balance_matrix: np.ndarray) -> np.ndarray:
    """Return the rounding that minimizes word count error while keeping document count error below one unit."""
    undecided = _find_undecided_units(probs)
    roundings = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    doc_errors, word_errors = np.abs(
        balance_matrix[:, undecided] @ (roundings - probs[undecided]).T
    )
    exceeds_tolerance = doc_errors > balance_matrix[0, undecided].max(initial=1) - 1e-9
    probs = probs.copy()
    probs[undecided] = roundings[
        np.lexsort((doc_errors, word_errors, exceeds_tolerance))[0]
    ]
    return probs


def _run_cell_flight_phase(units: pa.Table) -> pa.Table:
    """Sample one cell. The sort order and seed derive from the unit hashes, so task retries are deterministic."""
    units = units.sort_by("unit")
    doc_counts = units["n"].to_numpy().astype(float)
    num_cells = units["cells"][0].as_py()
    balance_matrix = np.stack([doc_counts, doc_counts * units["size"].to_numpy()])
    rng = np.random.default_rng([units["unit"][0].as_py() % 2**64, num_cells])
    probs = run_flight_phase(units["chance"].to_numpy(), balance_matrix, rng)
    if num_cells == 1:
        probs = run_landing_phase(probs, balance_matrix)
    return units.set_column(
        units.column_names.index("chance"), "chance", pa.array(probs)
    )


def _sample_units(units: DataFrame, max_cells: int, cell_size: int) -> DataFrame:
    """Round every unit's ``chance`` to 0 or 1. ``cells`` is the number of cells to split the unit's source into."""
    bucketed = units.withColumn("cell", pmod("unit", "cells"))
    sampled = materialize(
        bucketed.groupBy("source", "cell")
        .applyInArrow(_run_cell_flight_phase, bucketed.schema)
        .drop("cell"),
        "flight",
    )
    if max_cells == 1:
        return sampled
    is_decided = col("chance").isin(0.0, 1.0)
    undecided = sampled.filter(~is_decided).withColumn(
        "cells", ceil(col("cells") * _LANDING_UNITS / cell_size)
    )
    return sampled.filter(is_decided).union(
        _sample_units(
            undecided, math.ceil(max_cells * _LANDING_UNITS / cell_size), cell_size
        )
    )


@dataclass(frozen=True)
class Mixture:
    """Allocates `share` times the total corpus size across sources in proportion to `weights` (source, weight).

    Each target is capped at `most_repeats` times the source's size, and the excess is redistributed by weight.
    Null is a valid source. Sources with size 0 or no positive weight contribute nothing. If a source has several
    weights, the maximum is used. Null and negative sizes count as 0. Empty input produces empty output.

    Rows with the same source, id and text (null-safe) form one sampling unit and get the same number of copies.
    Each source deviates from its target by less than its largest unit. The result, including tie-breaking between
    equal sizes, depends on the seed and the rows, not on row order or partitioning. Texts are never truncated.
    Other columns do not affect sampling, regardless of their names.
    """

    weights: DataFrame
    share: float = 1.0
    most_repeats: int = 3
    seed: int = 0
    source_column: str = "source"
    id_column: str = "doc_id"
    text_column: str = "text"
    cell_size: int = 2000

    def __post_init__(self):
        if self.cell_size < 2 * _LANDING_UNITS:
            raise ValueError(f"a cell must hold at least {2 * _LANDING_UNITS} units")

    def plan(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return (source, unit, id, size, n, source_size, target, copies) per unit, given a `size` such as `word_count`.

        Each of the unit's ``n`` rows is included ``copies`` times. The texts are read once and never shuffled.
        """
        size = greatest(size.cast("bigint"), lit(0)).alias("size")
        grouped = docs.select(*self._keys(), size).groupBy(*_UNIT_KEYS)
        units = materialize(
            grouped.agg(F.max("size").alias("size"), count("*").alias("n")), "units"
        )
        sources = self._sources(units)
        rate = expr("nvl(try_divide(target, source_size), 0)")
        unit_rates = join_lookup(units, sources, ["source"], "unit").withColumns(
            {"whole": floor(rate), "chance": rate % 1}
        )
        sampled = _sample_units(
            unit_rates, sources.select(F.max("cells")).first()[0] or 1, self.cell_size
        )
        return sampled.selectExpr(
            *units.columns, "source_size", "target", "int(whole + chance) AS copies"
        )

    def sample(self, docs: DataFrame, size: Column) -> DataFrame:
        """Return the mixed corpus, with each input row repeated as many times as `plan` specifies."""
        copy_counts = (
            self.plan(docs, size).filter("copies > 0").select(*_UNIT_KEYS, "copies")
        )
        keyed_docs = docs.select(struct("*").alias("row"), *self._keys())
        sampled_docs = join_lookup(
            keyed_docs, copy_counts, _UNIT_KEYS, "spark_partition_id()", "inner"
        )
        return sampled_docs.selectExpr(
            "row", "explode(array_repeat(0, copies))"
        ).select("row.*")

    def _keys(self) -> list[Column]:
        unit_hash = xxhash64(lit(self.seed), self.id_column, self.text_column)
        return [
            col(self.source_column).alias("source"),
            unit_hash.alias("unit"),
            col(self.id_column).alias("id"),
        ]

    def _sources(self, units: DataFrame) -> DataFrame:
        """Return (source, source_size, cells, target) for each source."""
        sizes = units.selectExpr(
            "source", "size * n AS words", "1 AS units", "0D AS weight"
        )
        weights = self.weights.selectExpr(
            "source", "0L", "0", "greatest(nanvl(double(weight), 0D), 0D)"
        )
        aggregates = [
            F.sum("words").alias("source_size"),
            ceil(F.sum("units") / self.cell_size).alias("cells"),
            F.max("weight").alias("weight"),
        ]
        sources = materialize(
            sizes.union(weights).groupBy("source").agg(*aggregates), "source-sizes"
        )
        return _with_targets(sources, self.share, self.most_repeats).drop("weight")

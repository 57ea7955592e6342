"""Mix a corpus to target token shares by iterative proportional fitting (Deming and Stephan, 1940).

Tokens are summed per *cell*, a combination of values such as source, language and topic. Each cell
has a sampling rate. The rates are scaled to match each column's targets in turn (raking) until all
marginals are satisfied. Documents are then sampled at the rate of their cell.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from coterie.llm.documents import unique_column_name
from coterie.operators.skew import hot_keys, salted_join, auto_salted_join
from coterie.operators.tallies import sum_by_key, union_all
from coterie.scratch import discard, materialize, materialize_with_stats

# Either a mapping of values to weights, or an exponent that weights each value by its token count to that power.
MixtureTarget = Mapping[object, float] | float

# Cap the rate, which would otherwise grow without bound in saturated cells whose target is unreachable.
_MAX_SAMPLING_RATE = 1e12


@dataclass(frozen=True)
class Mixture:
    """Samples ``fraction`` of a corpus's tokens to match the distribution of each column in ``targets``.

    Values missing from a weight mapping get no tokens. An exponent of 1 keeps the natural distribution
    and 0 makes it uniform. Values are compared as strings, with null treated as the empty string.

    No document is sampled more than ``max_copies`` times in expectation. A value with too few tokens for its
    share is sampled at that cap, and the shortfall is redistributed proportionally. If the targets of
    several columns conflict, the first column takes precedence. Raking stops after at most ``max_sweeps``
    iterations; use :meth:`report` to see which targets were missed.

    With up to ``local_cells`` cells, raking runs on the driver and the rates are broadcast. Above that,
    raking and rate lookup use joins with salted hot keys. Both paths produce the same rates and sample.
    """

    targets: Mapping[str, MixtureTarget]
    fraction: float = 0.5
    max_copies: float = 1.0
    tokens: str = "n_tokens"
    seed: int = 0
    max_sweeps: int = 100
    tolerance: float = 1e-6
    local_cells: int = 200_000

    def __post_init__(self):
        if not self.targets or self.fraction <= 0 or self.max_copies <= 0:
            raise ValueError(
                "a mixture needs targets, a positive fraction and positive max_copies"
            )
        weights = [
            w
            for t in self.targets.values()
            for w in (t.values() if isinstance(t, Mapping) else [t])
        ]
        if not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("weights and exponents must be finite and not negative")

    def calibrate(self, docs: DataFrame) -> DataFrame:
        """Return ``(cell, tokens, rate)``: each cell's values, token count and expected copies per document."""
        cells = docs.select(
            self._cell().alias("cell"), self._tokens().alias("tokens")
        ).groupBy("cell")
        cells = cells.agg(F.sum("tokens").cast("double").alias("tokens")).filter(
            "tokens > 0"
        )
        cells, stats = materialize_with_stats(cells, tokens="coalesce(sum(tokens), 0)")
        budget = self.fraction * stats["tokens"]
        cell_targets = cells.withColumn("rate", lit(float(self.fraction)))
        for axis, target in enumerate(self.targets.values()):
            cell_targets = cell_targets.withColumn("value", col("cell")[axis])
            target_totals = self._goals(cells, axis, target, budget)
            cell_targets = auto_salted_join(
                cell_targets, target_totals, ["value"], at_most=stats["count"]
            ).drop("value")
        rake = (
            self._rake_arrays
            if stats["count"] <= self.local_cells
            else self._rake_by_joins
        )
        rates = rake(cell_targets).select(
            "cell", "tokens", least("rate", lit(self.max_copies)).alias("rate")
        )
        return materialize(rates)

    def draw(self, docs: DataFrame, rates: DataFrame | None = None) -> DataFrame:
        """Add the sampling ``rate`` and the number of sampled ``copies`` to every row.

        If ``rates`` is omitted, it is calibrated on ``docs``. The random draw depends only on ``doc_id`` and
        the seed, so it is identical across reruns, task retries and rows with the same id, including null.
        Rows with no tokens, or whose cell is missing from ``rates``, get rate 0. Other columns are
        preserved, and empty input produces empty output.
        """
        rates = self.calibrate(docs) if rates is None else rates
        rate_col = unique_column_name(docs, "found")
        keyed_docs = docs.select(self._cell().alias("cell"), struct("*").alias("row"))
        lookup = rates.select("cell", col("rate").alias(rate_col))
        if rates.count() <= self.local_cells:
            joined = keyed_docs.join(broadcast(lookup), "cell", "left")
        else:
            joined = salted_join(
                keyed_docs,
                lookup,
                ["cell"],
                hot_keys(keyed_docs, ["cell"]),
                "left",
                ["row.doc_id"],
            )
        rate = when(self._tokens() > 0, coalesce(rate_col, lit(0.0))).otherwise(0.0)
        uniform = shiftrightunsigned(xxhash64("doc_id", lit(self.seed)), 11) / float(
            2**53
        )
        docs_with_rate = joined.select("row.*", rate_col)
        return docs_with_rate.withColumns(
            {"rate": rate, "copies": ceil(rate - uniform).cast("int")}
        ).drop(rate_col)

    def sample(self, docs: DataFrame, rates: DataFrame | None = None) -> DataFrame:
        """Return the mixed corpus, with each row from :meth:`draw` repeated ``copies`` times."""
        docs_with_copies = self.draw(docs, rates)
        return docs_with_copies.withColumn(
            "copies", explode(array_repeat("copies", col("copies")))
        )

    def report(self, rates: DataFrame, rel_tol: float = 0.01) -> DataFrame:
        """Return ``(column, value, goal, reached, missed)``, comparing target and expected tokens per value.

        ``rates`` comes from :meth:`calibrate`. A target is missed if its relative error exceeds ``rel_tol``.
        """
        budget = self.fraction * (rates.agg(F.sum("tokens")).first()[0] or 0)
        reports = []
        for axis, (name, target) in enumerate(self.targets.items()):
            expected = rates.selectExpr(
                f"cell[{axis}] AS value", "tokens * rate AS reached"
            )
            totals = sum_by_key(
                [
                    self._goals(rates, axis, target, budget).toDF("value", "goal"),
                    expected,
                ],
                ["value"],
            )
            reports.append(totals.select(lit(name).alias("column"), "*"))
        return union_all(reports).withColumn(
            "missed", expr(f"abs(reached - goal) > {rel_tol} * goal")
        )

    def _cell(self) -> Column:
        return array(
            *[coalesce(col(name).cast("string"), lit("")) for name in self.targets]
        )

    def _tokens(self) -> Column:
        return greatest(col(self.tokens).cast("bigint"), lit(0))

    def _goals(
        self, cells: DataFrame, axis: int, target: MixtureTarget, budget: float
    ) -> DataFrame:
        """Return ``(value, goal_<axis>)``, the target token count for each value of a column."""
        values = cells.groupBy(col("cell")[axis].alias("value")).agg(
            F.sum("tokens").alias("tokens")
        )
        if isinstance(target, Mapping):
            map_args = [
                lit(x)
                for k, w in target.items()
                for x in ("" if k is None else str(k), float(w))
            ]
            weight = coalesce(
                create_map(*map_args).cast("map<string, double>")[col("value")],
                lit(0.0),
            )
        else:
            weight = F.pow("tokens", float(target))
        capacity = col("tokens") * self.max_copies
        # Water-filling: raise the tokens per unit of weight until no more values reach capacity.
        scale, prev_active_count = 0.0, None
        while True:
            is_active = capacity > scale * weight
            saturated_tokens, active_weight, active_count = values.select(
                F.sum(when(~is_active, capacity)),
                F.sum(when(is_active, weight)),
                count_if(is_active),
            ).first()
            if active_count == prev_active_count or not active_weight:
                return values.select(
                    "value", least(capacity, scale * weight).alias(f"goal_{axis}")
                )
            scale = max(scale, (budget - (saturated_tokens or 0)) / active_weight)
            prev_active_count = active_count

    def _rake_arrays(self, cells: DataFrame) -> DataFrame:
        table = cells.orderBy("cell").toArrow()
        num_axes = len(self.targets)
        codes = (
            table["cell"]
            .combine_chunks()
            .flatten()
            .dictionary_encode()
            .indices.to_numpy()
        )
        tokens = table["tokens"].to_numpy()
        rate = table["rate"].to_numpy()
        for _ in range(self.max_sweeps):
            prev_rate = np.minimum(rate, self.max_copies)
            for axis in reversed(range(num_axes)):
                value_codes = codes[axis::num_axes]
                target_totals = table[f"goal_{axis}"].to_numpy()
                marginals = np.bincount(
                    value_codes, tokens * np.minimum(rate, self.max_copies)
                )[value_codes]
                rate = np.minimum(
                    rate * target_totals / np.where(marginals > 0, marginals, 1),
                    _MAX_SAMPLING_RATE,
                )
            if (
                np.abs(np.minimum(rate, self.max_copies) - prev_rate).max(initial=0)
                <= self.tolerance
            ):
                break
        rates = table.select(["cell", "tokens"]).append_column(
            "rate", pa.array(rate, pa.float64())
        )
        return cells.sparkSession.createDataFrame(rates)

    def _rake_by_joins(self, cells: DataFrame) -> DataFrame:
        capped_rate = least("rate", lit(self.max_copies))
        scaled_rate = expr(
            f"least(rate * goal / IF(reached > 0, reached, 1), {_MAX_SAMPLING_RATE}D)"
        )
        checkpoint = materialize(cells)
        for _ in range(self.max_sweeps):
            cells = checkpoint.withColumn("before", capped_rate)
            for axis in reversed(range(len(self.targets))):
                cells = cells.withColumns(
                    {"value": col("cell")[axis], "goal": col(f"goal_{axis}")}
                )
                marginals = cells.groupBy("value").agg(
                    F.sum(col("tokens") * capped_rate).alias("reached")
                )
                cells = (
                    auto_salted_join(cells, marginals, ["value"])
                    .withColumn("rate", scaled_rate)
                    .drop("reached")
                )
                prev_checkpoint = checkpoint
                checkpoint = materialize(cells)
                cells = checkpoint
                discard(prev_checkpoint)
            if checkpoint.filter(
                F.abs(capped_rate - col("before")) > self.tolerance
            ).isEmpty():
                break
        return checkpoint

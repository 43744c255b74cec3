"""Mix sources to target weights by weighted fair queueing, using only built-in DataFrame functions.

Each source queues its documents in shuffled order, once per allowed epoch. A queued document's *virtual finish time* is
the cumulative size of its source's queue up to and including it, divided by the source's weight. The mix merges all
queues by finish time and stops at the budget, so every prefix of it also follows the weights. When a source is
exhausted, its share is redistributed to the others.

Running sums are computed over range slices, so neither the size nor the number of sources is limited.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from tillwise.defaults import SEED
from tillwise.llm.columns import pack_columns, unpack_columns
from tillwise.llm.words import word_count
from tillwise.operators.ordering import (
    SLICE,
    add_row_numbers,
    add_running_sums,
    assign_range_slices,
)
from tillwise.operators.skew import spread_join
from tillwise.runtime import write_through


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in ascending source order with nulls last."""
    sources = docs.select(col(source).alias("source")).distinct()
    numbered = add_row_numbers(sources, [asc_nulls_last("source")], "number")
    cycle_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source",
        array(*[lit(float(weight)) for weight in cycle])[cycle_index].alias("weight"),
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan that records which rows are selected, how many times and in what order."""

    _docs: DataFrame  # the packed input columns, ``row``, ``source``, ``size`` and ``draw`` (the shuffle key)
    _sources: DataFrame  # ``source``, ``source_size`` and ``target``
    _picks: DataFrame  # each selected ``row`` and its ``offsets`` in the mix

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: int = 1,
        key: str = "doc_id",
        text: str = "text",
        source: str = "source",
        size: Column | None = None,
        keep: Sequence[str] | None = None,
        seed: int = SEED,
    ) -> "Mixture":
        """Plan a mix of up to ``budget_share`` times the corpus size, selecting each row at most ``max_epochs`` times.

        ``weights`` has the columns ``source`` and ``weight``; weights of duplicate sources are summed. Null is a valid
        source, and sources without a positive weight contribute no rows. A row's ``size`` defaults to its word count,
        and null counts as 0. Zero-size rows are scheduled like any other, and duplicate rows are queued separately.
        The shuffle hashes the ``seed``, key and text, so results are deterministic regardless of input row order.

        The ``keep`` columns (default: all) are materialized once in the shared directory.
        """
        if max_epochs < 1 or budget_share < 0:
            raise ValueError(
                "max_epochs must be at least 1, and budget_share must not be negative."
            )
        size = word_count(text) if size is None else greatest(size.cast("long"), lit(0))
        docs = write_through(
            pack_columns(
                docs,
                keep,
                row=monotonically_increasing_id(),
                source=_null_safe_join_key(source),
                size=size,
                draw=xxhash64(lit(seed), key, text),
            )
        )
        weights = (
            weights.filter("weight > 0")
            .groupBy(_null_safe_join_key("source").alias("source"))
            .agg(F.sum("weight"))
        )
        source_sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = source_sizes.join(weights.toDF("source", "weight"), "source", "left")
        sources = write_through(
            sources.withColumn("capacity", col("source_size") * max_epochs)
        )
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)

        weighted_sources = sources.filter("weight IS NOT NULL")
        allocation = coalesce(
            col("weight") * _solve_size_per_weight(weighted_sources, budget), lit(0.0)
        )
        targets = sources.select(
            "source", "source_size", least(allocation, "capacity").alias("target")
        )
        doc_metadata = docs.select("row", "source", "size", "draw")
        queued = spread_join(
            doc_metadata, weighted_sources.select("source", "weight"), ["source"], "row"
        )
        return cls(
            docs,
            targets,
            _schedule_within_budget(_compute_finish_times(queued, max_epochs), budget),
        )

    def report(self) -> DataFrame:
        """Return all input rows with ``size``, their source's ``source_size`` and ``target``, and size ``taken``."""
        with_offsets = self._docs.join(self._picks, "row", "left")
        rows = spread_join(with_offsets, self._sources, ["source"], "row")
        selected_size = col("size") * coalesce(array_size("offsets"), lit(0))
        return unpack_columns(
            rows,
            **{name: col(name) for name in ("size", "source_size", "target")},
            taken=selected_size
        )

    def documents(self) -> DataFrame:
        """Return the selected input rows unchanged, once per occurrence in the mix."""
        return unpack_columns(self._taken())

    def stream(self) -> DataFrame:
        """Return ``documents`` in mix order, with the cumulative size of the preceding rows as ``mix_offset``."""
        return unpack_columns(
            self._taken().orderBy("offset", "size"), mix_offset=col("offset")
        )

    def _taken(self) -> DataFrame:
        return self._docs.join(self._picks, "row").withColumn(
            "offset", explode("offsets")
        )


def _null_safe_join_key(source: str) -> Column:
    """Wrap the source in a struct so that nulls match in joins."""
    return struct(col(source).alias("name"))


def _solve_size_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for the size per unit of weight that fills the budget, capping each source at capacity (water-filling).

    Sources are exhausted in order of capacity per weight. Treating any prefix of that order as exhausted gives a lower
    bound on the solution, and the correct prefix gives the exact value, so the solution is the maximum.
    """
    order = [col("capacity") / col("weight"), col("source")]
    cumulative = add_running_sums(
        assign_range_slices(sources, order),
        order,
        filled=col("capacity"),
        spent=col("weight"),
    )
    total_weight = sources.agg(F.sum("weight")).first()[0] or 0
    remaining_budget = budget - (col("filled") - col("capacity"))
    remaining_weight = greatest(total_weight - col("spent"), lit(0)) + col("weight")
    return cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0


def _compute_finish_times(docs: DataFrame, max_epochs: int) -> DataFrame:
    """Return one row per document and epoch with its virtual ``finish`` time, reshuffling for each epoch."""
    queued = docs.withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
    queued = queued.withColumn("draw", xxhash64("draw", "epoch"))
    order = ["epoch", "draw", "row"]
    cumulative = add_running_sums(
        assign_range_slices(queued, ["source", *order]),
        order,
        ["source"],
        queued=col("size"),
    )
    return cumulative.withColumn("finish", col("queued") / col("weight")).drop(
        SLICE, "queued", "weight"
    )


def _schedule_within_budget(queued: DataFrame, budget: float) -> DataFrame:
    order = ["finish", "source", "epoch", "draw", "row"]
    scheduled = add_running_sums(
        assign_range_slices(queued, order), order, end=col("size")
    ).filter(col("end") <= budget)
    return scheduled.groupBy("row").agg(
        collect_list(col("end") - col("size")).alias("offsets")
    )

"""Mix sources to target weights using cube-method balanced sampling (Deville and Tillé, 2004).

If a source's target is 1.3 times its size, every document is included once, plus a second time with
probability 0.3. Independent Bernoulli sampling would let a few long documents push the total off
target. Instead, the inclusion probabilities follow a random walk that preserves the source's
expected size and document count, with each step fixing at least one probability at 0 or 1. This
flight phase preserves each document's probability in expectation and leaves at most two undecided,
which the landing phase then rounds.

The flight phase runs on blocks of a few hundred documents, regardless of source size. Undecided
documents are repartitioned into fewer blocks until only one block remains.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tenderlake.llm.documents import (
    annotate,
    document_key,
    materialized,
    replicate_rows,
)
from tenderlake.operators.sequences import with_row_number
from tenderlake.operators.skew import broadcast_or_salted_join
from tenderlake.sources.folders import materialize

BLOCK_DOCUMENTS = 512

_BALANCING_COLUMNS = ("total_size", "rows")
_ROUNDING_TOLERANCE = 1e-9


def word_count() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text counts as 0."""
    return zeroifnull(regexp_count("text", lit(r"\S+")))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Build a `weight` expression that assigns `weights` to sources round-robin, by rank."""
    return lit([float(weight) for weight in weights])[(col("rank") - 1) % len(weights)]


def _balanced_direction(
    probs: np.ndarray, balancing_vars: np.ndarray
) -> np.ndarray | None:
    """Return a step direction that preserves all balancing totals, or None if there is none.

    Projects the basis vector of the first adjustable probability onto the null space of the
    constraints. Probabilities near 0 or 1 absorb little of the correction, so the step usually
    decides that first one.
    """
    std_devs = np.sqrt(probs * (1 - probs))
    scaled = balancing_vars * std_devs[:, None]
    for pivot in range(len(probs)):
        basis = np.zeros(len(probs))
        basis[pivot] = 1
        residual = basis - scaled @ np.linalg.lstsq(scaled, basis)[0]
        if np.linalg.norm(residual) > _ROUNDING_TOLERANCE**0.5:
            return residual * std_devs
    return None


def run_flight_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fix probabilities at 0 or 1, earlier ones first, preserving `probs @ balancing_vars`."""
    probs = probs.copy()
    while True:
        undecided = np.flatnonzero((probs > 0) & (probs < 1))
        current = probs[undecided]
        direction = _balanced_direction(current, balancing_vars[undecided])
        if direction is None:
            return probs
        rate_to_one = direction / (1 - current)
        rate_to_zero = direction / current
        forward = 1 / max(rate_to_one.max(), -rate_to_zero.min())
        backward = 1 / max(rate_to_zero.max(), -rate_to_one.min())
        # The shorter step is more likely, so the expected change is zero.
        step = forward if rng.random() * (forward + backward) < backward else -backward
        updated = current + step * direction
        probs[undecided] = np.where(
            abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
            updated.round(),
            updated,
        )


def run_landing_phase(probs: np.ndarray, balancing_vars: np.ndarray) -> np.ndarray:
    """Round undecided probabilities, minimizing the error in the first total, then in the next."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    rounded = probs.copy()
    rounded[undecided] = min(
        product((0, 1), repeat=len(undecided)),
        key=lambda outcome: tuple(
            abs((outcome - probs[undecided]) @ balancing_vars[undecided])
        ),
    )
    return rounded


def _sample_block(block: pa.Table) -> pa.Table:
    # Decide the largest documents first, while many others remain to balance them.
    block = block.sort_by([("total_size", "descending"), ("draw", "ascending")])
    balancing_vars = np.column_stack(
        [block[name].to_numpy() for name in _BALANCING_COLUMNS]
    ).astype(float)
    rng = np.random.default_rng(block["draw"].to_numpy().view(np.uint32))
    probs = run_flight_phase(block["chance"].to_numpy(), balancing_vars, rng)
    if block["blocks"][0].as_py() == 1:
        probs = run_landing_phase(probs, balancing_vars)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(probs)
    )


def _draw_balanced_sample(
    units: DataFrame, max_blocks: int, block_documents: int, seed: int
) -> DataFrame:
    """Resolve each `chance` to 0 or 1. `blocks` is the initial block count of a unit's source."""
    is_decided = col("chance").isin(0, 1)
    reduction_factor = len(_BALANCING_COLUMNS) / block_documents
    decided = [units.filter(is_decided)]
    for level in count():
        pending = units.filter(~is_decided).withColumn(
            "draw", xxhash64("doc", lit([seed, level]))
        )
        pending = pending.withColumn("block", pmod("draw", "blocks"))
        schema = pending.schema.toNullable()
        sampled = pending.groupBy("rank", "block").applyInArrow(_sample_block, schema)
        units = materialize(sampled.drop("draw", "block"))
        decided.append(units.filter(is_decided))
        if max_blocks <= 1:
            return reduce(DataFrame.unionByName, decided)
        units = units.withColumn("blocks", ceil(col("blocks") * reduction_factor))
        max_blocks = math.ceil(max_blocks * reduction_factor)


def _allocate_budget(sources: DataFrame, budget: float, cap: Column) -> Column:
    """Allocate the budget to sources by weight, redistributing any excess over a source's cap."""
    budget_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= col("weight") * budget_per_weight
        num_capped, allocated, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return least(cap, col("weight") * budget_per_weight)
        budget_per_weight = (budget - allocated) / uncapped_weight
        prev_num_capped = num_capped


@materialized
def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Compute the number of `copies` of each document, for `with_mix_plan` and `apply_mix_plan`.

    `weight` is an expression over `source`, `source_size` and `rank`, the source's 1-based position
    in code point order. Null is a separate source and ranks last. Null or negative weights count
    as 0. The budget is `budget_share` of the total `size`, which defaults to `word_count`. Each
    `target` is capped at `max_epochs` times its source's size, which may leave some budget unused.

    Each source is within half a document of its target, usually one of its shortest. The result is
    deterministic for a given seed, regardless of input partitioning. Rows with the same id, text
    and source all count towards the size and are sampled as one unit. See `tenderlake.llm` for
    other edge cases.
    """
    if block_documents < 4 * len(_BALANCING_COLUMNS):
        raise ValueError(
            f"A block needs at least {4 * len(_BALANCING_COLUMNS)} documents."
        )
    size = zeroifnull(word_count() if size is None else size).cast("bigint")
    units = materialize(
        docs.select(document_key("source"), size.alias("size"))
        .groupBy("doc")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("total_size"))
        # Wrap the source in a struct to make the join key null-safe.
        .withColumn("stratum", struct("doc.source"))
    )
    sources = units.groupBy("stratum").agg(
        F.sum("total_size").alias("source_size"),
        ceil(F.count("*") / block_documents).alias("blocks"),
    )
    sources = materialize(
        sources.selectExpr(
            "*", "stratum.source", "isnull(stratum.source) unnamed", "0 corpus"
        )
    )
    sources = with_row_number(sources, ["corpus"], ["unnamed", "source"], "rank")
    sources = materialize(sources.withColumn("weight", greatest(weight, lit(0.0))))

    total_size, max_blocks = sources.agg(F.sum("source_size"), F.max("blocks")).first()
    target = _allocate_budget(
        sources,
        (total_size or 0) * budget_share,
        col("source_size") * float(max_epochs),
    )
    targets = sources.select(
        "stratum", "rank", "blocks", "source_size", target.alias("target")
    )
    epochs = zeroifnull(try_divide("target", "source_size"))
    units = broadcast_or_salted_join(
        units, targets, ["stratum"], spread_by=["doc"]
    ).drop("stratum")
    units = units.withColumn("chance", epochs % 1)
    return _draw_balanced_sample(units, max_blocks or 1, block_documents, seed).select(
        "doc",
        expr("total_size DIV rows").alias("size"),
        "source_size",
        "target",
        (floor(epochs) + col("chance")).cast("int").alias("copies"),
    )


def with_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's `size`, `source_size`, `target` and `copies` to the rows it was built from."""
    return annotate(docs, plan, key=document_key("source"))


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row, unchanged, as many times as the plan's `copies` specifies."""
    return replicate_rows(docs, plan.filter("copies != 1"), document_key("source"))

"""Temperature-based source mixing, implemented with DataFrame functions only.

A source with a fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``:
1 keeps the natural distribution and 0 weights all sources equally. Each source then fills its
share of a token budget by sampling its documents in blocks that are permuted for each epoch.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    explode,
    expr,
    lit,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from townledger.errors import InputError, check_count
from townledger.llm.corpus import WHITE_SPACE, select_texts, deduplicate_by_doc_id
from townledger.operators.joins import salted_join, join_lookup
from townledger.operators.ordering import with_exclusive_prefix_sum
from townledger.workspace import written

# Maps size in tokens to the number of sources. N tokens allow at most sqrt(2 N) distinct sizes.
SourceSizes = Mapping[int, int]

_BISECTION_STEPS = 50
_DRAW_ORDER = ("epoch", "turn", "doc_id")


@dataclass(frozen=True)
class MixTarget:
    """Entropy, repetition and size constraints for a mix.

    ``entropy`` is the minimum entropy of the weights, as a fraction of that of uniform weights.
    ``max_epochs`` caps how often any source is repeated, and takes precedence if the two conflict.
    ``budget`` is the size of the mix, as a multiple of the corpus token count. At 1, documents are
    dropped or repeated only as needed to match the weights.
    """

    entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1:
            raise InputError(
                f"the target entropy must lie from 0 to 1, not at {self.entropy}"
            )
        if not 0 < self.budget <= self.max_epochs:
            raise InputError(
                "the budget must be positive and no more than the limit on epochs"
            )


def solve_exponent(sizes: SourceSizes, target: MixTarget) -> float:
    """Return the exponent nearest 1 that meets the entropy target, raised to obey ``max_epochs``."""
    num_sources = sum(sizes.values())
    if num_sources < 2:
        return 1.0
    min_size = min(sizes)
    budget = target.budget * _normaliser(sizes, 1)

    def meets_entropy_target(exponent: float) -> bool:
        total = _normaliser(sizes, exponent)
        weights = ((size**exponent / total, count) for size, count in sizes.items())
        entropy = -sum(count * weight * math.log(weight) for weight, count in weights)
        return entropy >= target.entropy * math.log(num_sources)

    def is_within_epoch_limit(exponent: float) -> bool:
        weight = min_size**exponent / _normaliser(sizes, exponent)
        return weight * budget <= target.max_epochs * min_size

    return max(
        _bisect(meets_entropy_target, 0.0, 1.0),
        _bisect(is_within_epoch_limit, 1.0, 0.0),
    )


def build_mix_schedule(
    docs: DataFrame, target: MixTarget = MixTarget(), block_ids: int = 64, seed: int = 0
) -> DataFrame:
    """Return one row for each time a document is sampled into the mix.

    The columns are ``doc_id``, ``source``, ``epoch`` (zero-based), ``block``, ``n_tokens``, the
    source's ``weight``, the ``exponent`` and ``position``, the fraction of the source's budget
    consumed at the document's midpoint. Sorting by position interleaves the sources by weight.

    A block holds a source's documents within ``block_ids`` consecutive ids, and blocks are permuted
    for each epoch. A source meets its budget to within half a document. The token count is the word
    count plus one end-of-document token, so a null or empty text has one. A null ``source`` is
    treated as its own source. Duplicate rows count once, rows with a null id are dropped, and empty
    input gives empty output.
    """
    check_count("the size of a block", block_ids)
    token_count = regexp_count("text", lit(f"[^{WHITE_SPACE}]+")).cast("long") + 1
    doc_sizes = written(
        select_texts(docs, "source")
        .select("doc_id", _source_join_key(), token_count.alias("n_tokens"))
        .distinct()
    )
    draws = (
        salted_join(
            doc_sizes,
            _compute_source_budgets(doc_sizes, target),
            ["origin"],
            ["doc_id"],
        )
        .withColumn("epoch", explode(sequence(lit(0), col("epochs") - 1)))
        .transform(_with_block_order, block_ids, seed)
    )
    schedule = with_exclusive_prefix_sum(
        draws, "n_tokens", "spent", _DRAW_ORDER, within=["origin"]
    )
    position = (col("spent") + col("n_tokens") / 2) / col("budget")
    columns = [
        "doc_id",
        "origin.source",
        "epoch",
        "block",
        "n_tokens",
        "weight",
        "exponent",
    ]
    return schedule.select(*columns, position.alias("position")).where("position < 1")


def mix_documents(
    docs: DataFrame, target: MixTarget = MixTarget(), block_ids: int = 64, seed: int = 0
) -> DataFrame:
    """Return each document, with all its columns, once per draw in ``build_mix_schedule``.

    Each source is sampled in a deterministic order, so its last draw determines the number of
    copies of each document. The texts are therefore joined to one row per source rather than the
    full schedule, which avoids a shuffle as long as those rows can be broadcast. Rows are
    deduplicated, null texts stay null, rows with a null id are dropped, and empty input gives
    empty output.
    """
    draw_key = struct(*_DRAW_ORDER)
    last_draws = written(
        build_mix_schedule(docs, target, block_ids, seed)
        .select("doc_id", _source_join_key(), "epoch")
        .transform(_with_block_order, block_ids, seed)
        .groupBy("origin")
        .agg(F.max(draw_key).alias("last"))
    )
    keyed_docs = deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("long"), _source_join_key(), struct("*").alias("row")
    )
    num_copies = col("epoch") + (draw_key <= col("last")).cast("int")
    return (
        join_lookup(keyed_docs, last_draws, ["origin"], ["doc_id"])
        .withColumn("epoch", col("last.epoch"))
        .transform(_with_block_order, block_ids, seed)
        .select("row", explode(array_repeat(lit(0), num_copies)))
        .select("row.*")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _with_block_order(draws: DataFrame, block_ids: int, seed: int) -> DataFrame:
    """Add each draw's ``block`` and ``turn``, the sort key for a source's blocks in an epoch."""
    with_blocks = draws.withColumn("block", expr(f"doc_id DIV {block_ids}"))
    return with_blocks.withColumn(
        "turn", xxhash64(lit(seed), "origin", "epoch", "block")
    )


def _compute_source_budgets(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's ``weight``, token ``budget`` and number of ``epochs``, rounded up."""
    sources = doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("size"))
    sizes = dict(sorted(sources.groupBy("size").count().collect()))
    exponent = solve_exponent(sizes, target)
    weight = F.pow("size", exponent) / (_normaliser(sizes, exponent) or 1.0)
    budget = weight * (target.budget * _normaliser(sizes, 1))
    return sources.select(
        "origin",
        lit(exponent).alias("exponent"),
        weight.alias("weight"),
        budget.alias("budget"),
        ceil(budget / col("size")).cast("int").alias("epochs"),
    )


def _normaliser(sizes: SourceSizes, exponent: float) -> float:
    return math.fsum(count * size**exponent for size, count in sizes.items())


def _bisect(
    predicate: Callable[[float], bool], feasible: float, desired: float
) -> float:
    """Find the point nearest ``desired`` that satisfies a predicate known to hold at ``feasible``."""
    if predicate(desired):
        return desired
    for _ in range(_BISECTION_STEPS):
        midpoint = (feasible + desired) / 2
        feasible, desired = (
            (midpoint, desired) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible

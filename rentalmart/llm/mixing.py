"""Sample a corpus to target mixture weights with iterative proportional fitting (Deming and Stephan, 1940).

Documents are aggregated into cells, one per combination of source, language, topic or any other dimension being
balanced. The cells' token weights are raked: scaled to each dimension's targets in turn until all are met. Sampling is
without replacement, so a cell's weight is capped at its token count. Each document is then sampled with probability
equal to its cell's weight divided by the cell's token count. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.llm.frames import store, deterministic_uniform, unpack_row, pack_row
from rentalmart.llm.topics import classify_topic
from rentalmart.operators.running import running_sum, with_running_aggregates
from rentalmart.operators.skew import get_group_limit, build_lookup_table
from rentalmart.workspace import short_lived_tables

_ITERATIONS_PER_JOB = 4
# Keeps a cell's scale factor finite when the margins conflict.
_MAX_SCALE_FACTOR = 1e12


@dataclass(frozen=True)
class Margin:
    """A dimension to balance, with the target share of sampled tokens for each of its values.

    If `weights` is given, shares are proportional to the weights and unlisted values get zero. Values are compared as
    strings, and None represents null. Otherwise shares are proportional to each value's token count raised to `power`:
    1 preserves the current distribution, and 0 makes it uniform.
    """

    of: Column | str
    weights: Mapping[str | None, float] | None = None
    power: float = 1.0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in (self.weights or {}).values()):
            raise ValueError("Weights can't be negative.")

    def weight(self, value: Column, token_count: Column) -> Column:
        """Return the unnormalised weight of a value with the given token count."""
        if self.weights is None:
            return F.pow(F.greatest(token_count, F.lit(1)), self.power)
        value_weights = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(value_weights)).cast("array<string>"),
            F.lit(list(value_weights.values())),
        )
        return F.when(value.isNull(), float(self.weights.get(None, 0))).otherwise(
            F.zeroifnull(weight_map[value])
        )


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count as one token per four bytes, rounded up. Null text counts as zero."""
    return F.zeroifnull(F.ceil(F.octet_length(text) / 4))


def calibrate(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_count: Column,
    fraction: float,
    tolerance: float = 1e-3,
    most_sweeps: int = 60,
) -> DataFrame:
    """Return the `tokens` and sampling `probability` of each `cell`, an array with one value per margin.

    The expected sample size is `fraction` of all tokens. A value with too few tokens for its target share is sampled
    in full, and the shortfall is redistributed proportionally. Raking stops when every value is within `tolerance` of
    its target, as a fraction of the sample size. If the margins conflict, it stops after `most_sweeps` iterations and
    the last margin takes precedence. `miss` is the largest such error among the cell's values.
    """
    if not margins or not 0 < fraction <= 1:
        raise ValueError("Mixing needs a margin, and a fraction above 0 and at most 1.")
    spark = docs.sparkSession
    with short_lived_tables(spark):
        doc_tokens = docs.select(
            _cell_key(margins), F.greatest(token_count, F.lit(0)).alias("tokens")
        )
        cells = store(
            doc_tokens.groupBy("cell").agg(
                F.sum("tokens").cast("double").alias("tokens")
            )
        )
        num_cells, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
        token_budget = fraction * (total_tokens or 1.0)
        targets = _compute_token_targets(cells, margins, token_budget)
        for index in range(len(margins)):
            margin_targets = targets.filter(F.col("margin") == index).select(
                "value", F.col("target").alias(f"target_{index}")
            )
            cells = (
                cells.withColumn("value", _margin_key(index))
                .join(margin_targets, "value")
                .drop("value")
            )
        cells = store(cells.withColumn("factor", F.lit(float(fraction))))

        single_partition = num_cells <= get_group_limit(spark)
        for _ in range(0, max(most_sweeps, 1), _ITERATIONS_PER_JOB):
            cells = _rake(cells, len(margins), token_budget, single_partition)
            if (cells.agg(F.max("miss")).first()[0] or 0) <= tolerance:
                break
        probability = F.least("factor", F.lit(1.0)).alias("probability")
        return store(cells.select("cell", "tokens", probability, "miss"), lasting=True)


def sample_mixture(
    docs: DataFrame,
    margins: Sequence[Margin],
    token_count: Column,
    fraction: float,
    key_cols: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Sample documents with the probabilities from `calibrate`, returning all columns plus `probability`.

    The random draw depends only on `key_cols` and the seed, so it is deterministic and duplicate rows are sampled
    together. Null is treated as a regular value in margins and key columns. A null or negative `token_count` counts as
    zero; such documents are sampled like the rest of their cell. An existing `probability` column is replaced, and
    empty input produces an empty result.
    """
    probabilities = calibrate(docs, margins, token_count, fraction).select(
        "cell", "probability"
    )
    with_random = docs.select(
        pack_row(),
        _cell_key(margins),
        deterministic_uniform(F.lit(seed), *key_cols).alias("lot"),
    )
    sampled = with_random.join(probabilities, "cell").filter(
        F.col("lot") < F.col("probability")
    )
    return unpack_row(sampled, probability=F.col("probability"))


def balanced_sample(
    docs: DataFrame, fraction: float = 0.6, power: float = 0.7
) -> DataFrame:
    """Sample `fraction` of the tokens with `sample_mixture`, smoothing topic, language and source shares by `power`."""
    margins = [
        Margin(dimension, power=power)
        for dimension in (classify_topic(F.col("text")), "lang", "source")
    ]
    return sample_mixture(docs, margins, estimated_tokens(F.col("text")), fraction)


def _cell_key(margins: Sequence[Margin]) -> Column:
    columns = (
        F.col(margin.of) if isinstance(margin.of, str) else margin.of
        for margin in margins
    )
    return F.array(*(column.cast("string") for column in columns)).alias("cell")


def _margin_key(index: int) -> Column:
    """Return a cell's value for one margin, wrapped in an array to make a null-safe join key."""
    return F.slice("cell", index + 1, 1)


def _compute_token_targets(
    cells: DataFrame, margins: Sequence[Margin], token_budget: float
) -> DataFrame:
    """Compute the token target for each `value` of each `margin` by water-filling.

    A target is the value's weight times a per-margin level, capped at its available tokens. For each k, assume the
    first k values to hit their cap are sampled in full, and compute the level at which the rest fill the budget. The
    final level is the maximum over all k.
    """
    values = cells.select(F.posexplode("cell").alias("margin", "name"), "tokens")
    values = values.groupBy("margin", "name").agg(F.sum("tokens").alias("tokens"))
    weight = F.array(
        *(margin.weight(F.col("name"), F.col("tokens")) for margin in margins)
    )[F.col("margin")]
    values = store(values.withColumn("weight", weight))

    eligible = values.filter("weight > 0").withColumn(
        "room", F.col("tokens") / F.col("weight")
    )
    totals = build_lookup_table(eligible, ["margin"], F.sum("tokens").alias("total"))
    running_sums = {
        "roomier_tokens": running_sum(F.col("tokens")),
        "roomier_weight": running_sum(F.col("weight")),
    }
    cumulative = with_running_aggregates(
        eligible, ["margin"], [F.desc("room"), "name"], **running_sums
    ).join(F.broadcast(totals), "margin")
    capped_tokens = F.col("total") - F.col("roomier_tokens") - F.col("tokens")
    level = F.max(
        (token_budget - capped_tokens) / (F.col("roomier_weight") + F.col("weight"))
    )
    with_level = values.join(
        F.broadcast(build_lookup_table(cumulative, ["margin"], level.alias("level"))),
        "margin",
        "left",
    )
    target = F.when(
        F.col("weight") > 0, F.least("tokens", F.col("weight") * F.col("level"))
    )
    return store(
        with_level.select(
            "margin", F.array("name").alias("value"), target.alias("target")
        )
    )


def _rake(
    cells: DataFrame, num_margins: int, token_budget: float, single_partition: bool
) -> DataFrame:
    """Run a batch of raking iterations and compute the residual error (`miss`). Excluded values have a null target."""
    cells = cells.coalesce(1) if single_partition else cells
    for index in [*range(num_margins)] * _ITERATIONS_PER_JOB:
        target = F.col(f"target_{index}")
        ratio = (
            F.when(target.isNull(), 0.0)
            .when(F.col("drawn") > 0, target / F.col("drawn"))
            .otherwise(1.0)
        )
        factor = F.least(F.col("factor") * ratio, F.lit(_MAX_SCALE_FACTOR))
        cells = _with_expected_tokens(cells, index, single_partition).withColumn(
            "factor", factor
        )

    cells = cells.withColumn("miss", F.lit(0.0))
    for index in range(num_margins):
        error = F.abs(F.col("drawn") - F.zeroifnull(f"target_{index}")) / token_budget
        cells = _with_expected_tokens(cells, index, single_partition).withColumn(
            "miss", F.greatest("miss", error)
        )
    return store(cells)


def _with_expected_tokens(
    cells: DataFrame, index: int, single_partition: bool
) -> DataFrame:
    """Set `drawn` to the expected number of sampled tokens for the cell's value in the given margin.

    Small inputs stay in one partition, where windows need no shuffle. Large inputs are aggregated before the shuffle.
    """
    expected_tokens = F.sum(F.col("tokens") * F.least("factor", F.lit(1.0)))
    if single_partition:
        return cells.withColumn(
            "drawn", expected_tokens.over(Window.partitionBy(_margin_key(index)))
        )
    keyed = cells.withColumn("value", _margin_key(index)).drop("drawn")
    return store(
        keyed.join(
            build_lookup_table(keyed, ["value"], expected_tokens.alias("drawn")),
            "value",
        ).drop("value")
    )

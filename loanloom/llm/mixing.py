"""Mix sources to target weights using capped water-filling.

The budget is allocated to sources in proportion to their weights. A source that would be read more
than ``max_epochs`` times is clamped to that cap, and its excess is redistributed to the others by
weight, until no source exceeds its cap. Each document then appears once per whole epoch of its
source. For the fractional epoch, documents are sampled in a seeded order as long as doing so brings
the source closer to its target, so the error is at most half the size of one document.

Sources stay in a DataFrame throughout, since they may be as fine-grained as web domains, and the
seeded order of a large source is range-partitioned. Texts are measured once and not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql_text import (
    array_of,
    literal,
    map_lookup,
    named_columns,
    total,
)
from loanloom.llm.corpus import TEXT, checkpoint
from loanloom.operators.ordered import running_totals
from loanloom.operators.skew import join_summary

Weighting = Callable[[DataFrame], DataFrame]

WORD_COUNT = f"regexp_count({TEXT}, {literal(r'[^\x20\x09-\x0D]+')})"
_COPY_COUNT = "whole_epochs + if(draw <= last_draw, 1, 0)"


def weight_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name, using ``default_weight`` for unlisted and null sources."""
    weight_expr = (
        f"coalesce({map_lookup([weights], 'source')}, {literal(default_weight)})"
    )
    return lambda sources: sources.select("*", *named_columns(weight=weight_expr))


def weight_round_robin(*weights: float) -> Weighting:
    """Assign weights round-robin to sources sorted in code-point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = running_totals(sources, ["source IS NULL", "source"], {"rank": "1"})
        index_expr = f"int((rank_running - 1) % {len(weights)})"
        return ranked.select(
            "*",
            *named_columns(weight=f"{array_of(map(literal, weights))}[{index_expr}]"),
        )

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan. ``sources`` has each source's size, weight, target and sampling cutoff."""

    sources: DataFrame
    _docs: DataFrame
    _sizes: DataFrame
    _seed: int

    def accounts(self) -> DataFrame:
        """Return each input row's ``size``, source statistics, ``copies`` and sampled size (``taken``)."""
        return self._with_plan(self._sizes).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "weight",
            "target",
            *named_columns(copies=_COPY_COUNT, taken=f"size * ({_COPY_COUNT})"),
        )

    def corpus(self) -> DataFrame:
        """Return the mixed corpus with all input columns and one row per document copy.

        Copies are numbered from 1 in ``epoch``, which replaces any input column of that name.
        """
        hashed = self._docs.select(
            F.struct("*").alias("doc"),
            *named_columns(**_build_sampling_exprs(self._seed)),
        )
        return (
            self._with_plan(hashed)
            .filter(f"{_COPY_COUNT} > 0")
            .select(
                "doc", *named_columns(epoch=f"explode(sequence(1, int({_COPY_COUNT})))")
            )
            .select(F.col("doc").withField("epoch", F.col("epoch")).alias("doc"))
            .select("doc.*")
        )

    def _with_plan(self, df: DataFrame) -> DataFrame:
        return join_summary(
            df, self.sources, ["source"], nulls_match=True, spread_by=["draw"]
        )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    size_expr: str = WORD_COUNT,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus size; ``size_expr`` is SQL for a row's size.

    Null and empty texts have size 0, and texts are never truncated. Null is treated as a regular
    source. A source with size or weight 0 has target 0 and is excluded. If the budget exceeds the
    combined caps, every weighted source is clamped to its cap. Rows with the same id and text are
    counted separately but sampled together. Empty input yields an empty mix. The mix is
    deterministic for a given seed, regardless of row order or partitioning. Other columns are ignored.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("the budget and the number of epochs cannot be negative")
    doc_sizes = checkpoint(
        docs.select(
            "doc_id",
            *named_columns(
                **_build_sampling_exprs(seed), size=f"bigint(coalesce({size_expr}, 0))"
            ),
        )
    )
    source_sizes = checkpoint(
        doc_sizes.groupBy("source").agg(*named_columns(source_size="sum(size)"))
    )
    sources = checkpoint(
        weighting(source_sizes).select(
            "source",
            "source_size",
            *named_columns(
                weight="double(weight)",
                cap=f"source_size * {literal(float(max_epochs))}",
            ),
        )
    )
    target_per_weight = _solve_target_per_weight(sources, budget_share)
    targets = sources.select(
        "*", *named_columns(target=f"least({literal(target_per_weight)} * weight, cap)")
    ).select(
        "*",
        *named_columns(
            whole_epochs="coalesce(floor(try_divide(target, source_size)), 0)"
        ),
    )
    plan = join_summary(
        targets,
        _compute_sampling_cutoffs(doc_sizes, targets),
        ["source"],
        "left",
        nulls_match=True,
    )
    return MixPlan(checkpoint(plan.drop("cap")), docs, doc_sizes, seed)


def _build_sampling_exprs(seed: int) -> dict[str, str]:
    return {"source": "string(source)", "draw": f"xxhash64({seed}L, doc_id, {TEXT})"}


def _solve_target_per_weight(sources: DataFrame, budget_share: float) -> float:
    """Return the target size per unit of weight.

    Each iteration clamps more sources to their caps and redistributes the remaining budget.
    """
    target_per_weight, n_clamped = 0.0, -1
    while True:
        is_clamped = f"weight > 0 AND {literal(target_per_weight)} * weight >= cap"
        totals = sources.agg(
            *named_columns(
                corpus_size=total("source_size"),
                clamped_size=total("cap", is_clamped),
                free_weight=total("weight", f"NOT ({is_clamped})"),
                n_clamped=f"count_if({is_clamped})",
                n_unusable="count_if(weight IS NULL OR weight < 0 OR isnan(weight))",
            )
        ).first()
        if totals.n_unusable:
            raise ValueError("every source needs a weight of 0 or more")
        if totals.n_clamped <= n_clamped or not totals.free_weight:
            return target_per_weight
        n_clamped = totals.n_clamped
        target_per_weight = (
            budget_share * totals.corpus_size - totals.clamped_size
        ) / totals.free_weight


def _compute_sampling_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``last_draw``, the largest sampled hash, for each source with a fractional epoch."""
    remainders = targets.selectExpr(
        "source", "target - whole_epochs * source_size AS rest"
    )
    candidates = join_summary(
        doc_sizes,
        remainders.filter("rest > 0"),
        ["source"],
        nulls_match=True,
        spread_by=["draw"],
    )
    candidates = checkpoint(
        candidates.groupBy("source", "draw", "rest").agg(
            *named_columns(size="sum(size)")
        )
    )
    return checkpoint(
        running_totals(candidates, ["draw"], {"size": "size"}, ["source"])
        .filter("size_running - size / 2 < rest")
        .groupBy("source")
        .agg(*named_columns(last_draw="max(draw)"))
    )

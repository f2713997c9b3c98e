"""Mix sources to target weights using full epochs, then weighted sampling (Efraimidis and Spirakis, 2006)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import to_columns
from docketry.llm.rows import (
    WORD_PATTERN,
    pack_rows,
    join_decisions,
    build_row_key,
    deterministic_uniform,
    unpack_rows,
    sanitize_utf8,
)
from docketry.operators.joins import lookup
from docketry.operators.ordering import add_running_totals
from docketry.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Default quality weight for corpora without one: the fraction of non-markup bytes, raised to the fourth power.
PROSE_RATIO_EXPR = f"""pow(octet_length(regexp_replace({sanitize_utf8("text")}, '[#*$%&|<>!]+', ''))
    / greatest(octet_length({sanitize_utf8("text")}), 1), 4)"""

# Each cutoff row has a fixed size of about 130 bytes, regardless of the length of the source name.
MAX_BROADCAST_SOURCES = 100_000

_MIN_QUALITY = 1e-100
_STRATUM_EXPR = "xxhash64(CAST(source AS STRING), source IS NULL)"


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source (including null) in ``weights``, falling back to ``default``."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Deal the weights out again and again to the sources in order of code points, null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = add_running_totals(
            sources, [], ["source IS NULL", "source"], {"turn": "1"}
        )
        weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
        return numbered.select(
            *sources.columns,
            weight_array[(F.col("turn") - 1) % len(weights)].alias("weight"),
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    A budget of ``total_share`` times the corpus size is split across sources by weight. Each ``target`` is capped at
    ``max_epochs`` times its ``source_size``, and the excess is redistributed by weight. A source first contributes as
    many full epochs as fit. To fill the remainder, its rows are sorted by an exponential draw divided by ``quality``
    and selected up to the point where their cumulative size is closest to the budget. Documents are never split, so a
    source misses its target by at most half a document. Empty input produces an empty plan.

    Args:
        docs: rows with ``doc_id``, ``text`` and ``source``. Null is treated as a regular source. Duplicate rows sort
            together but are selected individually. The result does not depend on partitioning or extra columns.
        weighting: assigns source weights, e.g. :func:`weights_by_name`. Sources without a positive weight are excluded.
        quality: per-row sampling weight, ``PROSE_RATIO_EXPR`` by default. Rows without a positive one are sampled last.
        size: per-row size, such as a token count. Defaults to the word count. Null counts as 0.

    Returns:
        One row per input row with ``key``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``draw``,
        ``copies`` and ``taken`` (the total size of all copies). Running totals are computed over ranges, so a source
        never has to fit in a single task.
    """
    size = F.expr(f"regexp_count(text, {WORD_PATTERN})") if size is None else size
    doc_sizes = _add_sampling_keys(
        docs,
        quality,
        seed,
        doc_id="doc_id",
        source="CAST(source AS STRING)",
        copy="monotonically_increasing_id()",
        size=F.greatest(size.cast("bigint"), F.lit(0)),
    )
    doc_sizes = materialize(doc_sizes.drop("row"), "mix-sizes")
    sources = doc_sizes.groupBy("stratum", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets = _compute_source_targets(weighting(sources), total_share, max_epochs)

    cumulative_sizes = add_running_totals(
        doc_sizes, ["stratum"], ["draw", "key", "copy"], {"so_far": "size"}
    )
    return lookup(cumulative_sizes, targets, ["stratum"], "left").selectExpr(
        *("key", "doc_id", "source", "size", "source_size", "target", "draw"),
        "epochs + CAST(so_far - size / 2 < target - epochs * source_size AS INT) AS copies",
        "copies * size AS taken",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as the :func:`plan_mix` built from them specifies."""
    copies = plan.filter("copies > 0").selectExpr(
        "explode(array_repeat(key, copies)) AS key"
    )
    return unpack_rows(
        join_decisions(
            pack_rows(docs, key=build_row_key(docs)), materialize(copies, "mix-copies")
        )
    )


def mix_documents(
    docs: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
    max_broadcast_sources: int = MAX_BROADCAST_SOURCES,
) -> DataFrame:
    """Return the same rows as :func:`plan_mix` followed by :func:`apply_mix`, without shuffling the texts.

    Rows are selected in draw order, so each source's plan reduces to a single cutoff. Every row recomputes its draw
    map-side and compares it to the broadcast cutoff, so ``quality`` must depend only on the row. The plan is joined to
    the texts only for duplicate rows that straddle a cutoff, or if the source count exceeds ``max_broadcast_sources``.
    """
    plan = plan_mix(docs, weighting, total_share, max_epochs, quality, size, seed)
    plan = materialize(
        plan.selectExpr("key", "draw", "copies", f"{_STRATUM_EXPR} AS stratum"),
        "mix-plan",
    )
    # Copy counts are non-increasing in draw order, so these aggregates find the rows on either side of the cutoff.
    boundary_aggs = to_columns(
        "max(struct(copies, draw, key)) AS before",
        "min(struct(copies, draw, key)) AS after",
    )
    cutoffs = materialize(plan.groupBy("stratum").agg(*boundary_aggs), "mix-cutoffs")
    splits_duplicates = "before.key = after.key AND before.copies > after.copies"
    source_count, split_count = cutoffs.agg(
        *to_columns("count(*)", f"count_if({splits_duplicates})")
    ).first()
    if source_count > max_broadcast_sources:
        return apply_mix(docs, plan)

    joined_docs, joined_plan = (
        df.join(F.broadcast(cutoffs), "stratum")
        for df in (_add_sampling_keys(docs, quality, seed), plan)
    )
    is_split = f"{splits_duplicates} AND key = before.key"
    copies_expr = (
        "if((draw, key) <= (before.draw, before.key), before.copies, after.copies)"
    )
    mixed = unpack_rows(
        joined_docs.filter(f"NOT ({is_split})").selectExpr(
            "row", f"explode(array_repeat(0, {copies_expr}))"
        )
    )
    return (
        mixed.union(
            apply_mix(
                unpack_rows(joined_docs.filter(is_split)), joined_plan.filter(is_split)
            )
        )
        if split_count
        else mixed
    )


def _add_sampling_keys(
    docs: DataFrame, quality: Column | None, seed: int, **columns: Column | str
) -> DataFrame:
    """Pack the rows and add ``columns``, the row ``key``, the source's ``stratum`` and the weighted ``draw``."""
    quality = (F.expr(PROSE_RATIO_EXPR) if quality is None else quality).cast("double")
    quality = F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY))
    packed = pack_rows(
        docs, key=build_row_key(docs), stratum=_STRATUM_EXPR, quality=quality, **columns
    )
    draw_expr = f"-ln({deterministic_uniform(str(seed), 'key.id', 'key.text')}) / quality AS draw"
    return packed.selectExpr("* EXCEPT (quality)", draw_expr)


def _compute_source_targets(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Compute target sizes by water-filling: each source gets its weight times a common level, up to its cap.

    Sources saturate in order of cap per unit weight. Assuming that all sources before a given one are saturated never
    overestimates the level and is exact for the first unsaturated source, so the level is the maximum of the estimates.
    """
    sources = materialize(
        sources.withColumn("most", F.col("source_size") * max_epochs), "mix-sources"
    )
    budget = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sum_exprs = {"full": "most", "weighed": "CAST(weight AS DECIMAL(28, 15))"}
    running_totals = add_running_totals(
        sources.filter("weight > 0"), [], ["-most / weight", "stratum"], sum_exprs
    )
    level = (
        running_totals.agg(
            F.max(F.try_divide(budget - F.expr("full_total - full"), "weighed"))
        ).first()[0]
        or 0.0
    )
    target = F.least(
        F.col("most").cast("double"), level * F.expr("greatest(weight, 0)")
    )
    return sources.withColumn("target", target).selectExpr(
        "stratum",
        "source_size",
        "target",
        "CAST(target / greatest(source_size, 1) AS INT) AS epochs",
    )

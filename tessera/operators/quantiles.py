"""Exact and approximate grouped quantiles that never hold a whole group in one task.

``percentile`` (exact) keeps every distinct value of a group in one aggregation
buffer, so a feature measured on billions of files would land in a single task.
:func:`exact_quantiles` instead brackets each wanted rank with a
Greenwald-Khanna sketch (``percentile_approx``), whose rank error is at most
``n / accuracy``, and then resolves the exact order statistics from the few
distinct values inside the bracket:

1. one aggregation per group: ``n``, ``min``, ``max`` and sketch quantiles at
   ``p - m`` and ``p + m`` (``m = 3 / accuracy``);
2. one pass over the rows joined to those brackets: each row is emitted once per
   bracket that does not lie below it, values under a bracket collapse into one
   null-valued bucket, and the pass aggregates to ``(group, bracket, value,
   count)`` with map-side combining;
3. a running count over the values of one ``(group, bracket)`` finds the
   values at ranks ``floor(p (n - 1))`` and the next, and the quantile is
   interpolated linearly between them (the ``quantile_cont`` convention).

Groups with at most ``4 * accuracy`` values use one ``[min, max]`` bracket shared
by all probabilities, so the sketch's guarantee is only relied on where it holds
with margin.  Every task handles at most ``max(4 * accuracy, ~6 n / accuracy)`` distinct values of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    names: list[str],
    accuracy: int = DEFAULT_ACCURACY,
    extra: list[Column] | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles per group over non-null values.

    Returns ``keys + [n] + names`` plus any ``extra`` aggregates computed in the
    same grouped pass.  Every group of ``df`` appears; quantiles are null for a
    group without a non-null value.
    """
    if len(probs) != len(names):
        raise ValueError("one name per probability")
    nprob = len(probs)
    margin = 3.0 / accuracy
    small_n = 4 * accuracy
    sketch_probs = [max(p - margin, 0.0) for p in probs] + [min(p + margin, 1.0) for p in probs]

    base = df.withColumn("_v", F.col(value).cast("double"))

    stats = base.groupBy(*keys).agg(
        F.count("_v").alias("n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", sketch_probs, accuracy).alias("_sk"),
        *(extra or []),
    )
    # A small group is resolved from one bracket holding all its values (index 0);
    # a large group gets one sketch bracket per probability (index i).
    small = F.col("n") <= small_n
    extra_names = [c for c in stats.columns if c not in set(keys) | {"n", "_min", "_max", "_sk"}]
    # One table serves both the bracket join and the final result, so the grouped
    # pass above runs once and its shuffle is reused.
    brackets = stats.select(
        *keys,
        "n",
        *extra_names,
        F.when(small, F.array(F.col("_min"))).otherwise(
            F.array(*[F.col("_sk")[i] for i in range(nprob)])
        ).alias("_lo"),
        F.when(small, F.array(F.col("_max"))).otherwise(
            F.array(*[F.col("_sk")[nprob + i] for i in range(nprob)])
        ).alias("_hi"),
    )

    emitted = base.where(F.col("_v").isNotNull()).join(brackets.where(F.col("n") > 0), keys).select(
        *keys,
        "n",
        F.explode(
            F.transform(
                F.filter(F.sequence(F.lit(0), F.size("_hi") - 1), lambda i: F.col("_v") <= F.col("_hi")[i]),
                lambda i: F.struct(
                    i.alias("b"),
                    F.when(F.col("_v") >= F.col("_lo")[i], F.col("_v")).alias("w"),
                ),
            )
        ).alias("_e"),
    )
    buckets = emitted.groupBy(*keys, "n", F.col("_e.b").alias("b"), F.col("_e.w").alias("w")).agg(
        F.count(F.lit(1)).alias("c")
    )

    win = Window.partitionBy(*keys, "b").orderBy(F.col("w").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = buckets.withColumn("cum", F.sum("c").over(win)).withColumn("prev", F.col("cum") - F.col("c"))

    aggs = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("n") - 1)
        k0 = F.floor(h)
        k1 = F.least(k0 + 1, F.col("n") - 1)
        bucket = F.when(F.col("n") <= small_n, F.lit(0)).otherwise(F.lit(i))
        here = F.col("b") == bucket

        def at(k):
            return here & (F.col("prev") <= k) & (k < F.col("cum"))

        aggs.append(F.max(F.when(at(k0), F.col("w"))).alias(f"_a{i}"))
        aggs.append(F.max(F.when(at(k1), F.col("w"))).alias(f"_b{i}"))
        aggs.append(F.max(h - k0).alias(f"_f{i}"))
    per_group = ranked.groupBy(*keys).agg(*aggs)
    quant = per_group.select(
        *keys,
        *[
            (F.col(f"_a{i}") + F.col(f"_f{i}") * (F.col(f"_b{i}") - F.col(f"_a{i}"))).alias(names[i])
            for i in range(nprob)
        ],
    )
    return brackets.join(quant, keys, "left").select(*keys, "n", *names, *extra_names)


def approx_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    names: list[str],
    accuracy: int = 1_000,
) -> DataFrame:
    """Sketch quantiles per group: actual values whose rank error is at most ``n / accuracy``.

    One aggregation with a bounded buffer per group; suitable for any table size.
    """
    base = df.where(F.col(value).isNotNull())
    out = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value).cast("double"), list(probs), accuracy).alias("_q"),
    )
    return out.select(*keys, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])

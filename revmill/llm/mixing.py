"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is its target size divided by its current size. Each document is repeated
a Poisson-distributed number of times with that mean, which handles downsampling and upsampling in
one step. The random draw is a hash of the document, so task retries are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    element_at,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from revmill.functions.values import zero_if_null
from revmill.llm.columns import ROW_STRUCT_COL, pack_row, unpack_row
from revmill.llm.tasks import store
from revmill.operators.joins import size_aware_lookup, null_safe_join

# Truncate the distribution at this many standard deviations from the mean, plus a margin for small
# means. The omitted tail probability is below the resolution of a 53-bit draw.
DEVIATIONS, MARGIN = 9, 20


def compute_temperature_weights(
    documents: DataFrame, exponent: float, size: Column | None = None
) -> DataFrame:
    """Return ``size ** exponent`` as each ``source``'s ``weight``: 1 is proportional, 0 is uniform."""
    sizes = _compute_source_sizes(documents, size)
    return sizes.select("source", F.pow("size", lit(exponent)).alias("weight"))


def compute_sampling_rates(
    documents: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``rate`` (mean copies per document) that gives each ``source`` its target share.

    The mix is ``epochs`` times the total size of its sources. Weights need not sum to 1, and multiple
    weights for one source are summed. Sources without a positive weight or size are excluded.
    """
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    target_weights = valid_weights.groupBy("source").agg(F.sum(weight).alias("weight"))
    sources, totals = store(
        null_safe_join(
            _compute_source_sizes(documents, size), target_weights, ["source"], "inner"
        ),
        "sources",
        size=F.sum("size"),
        weight=F.sum("weight"),
    )
    size_per_weight = (
        epochs * totals["size"] / totals["weight"] if totals["rows"] else 0.0
    )
    rate = col("weight") * size_per_weight / col("size")
    return sources.select("source", rate.alias("rate"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to match the target source weights, and shuffle them globally.

    ``weights`` has the columns ``source`` and ``weight``; see ``compute_sampling_rates``. Shares are
    measured by ``size``, which defaults to bytes of text. Each output row has a zero-based ``copy``
    index and a random ``shuffle_key`` used to partition and sort the rows. These two overwrite input
    columns of the same name; all other columns pass through.

    A null source is treated like any other. A null or negative size counts as 0, and such a
    document is still sampled at its source's rate. Rows with the same ``doc_id`` and ``text`` get
    the same number of copies. The result is empty if either input is empty.
    """
    rates = compute_sampling_rates(documents, weights, size=size, epochs=epochs)
    join_key = struct("source").alias("key")
    doc_hash = xxhash64(lit(seed), "doc_id", "text").alias("draw")
    hashed = documents.select(pack_row(), join_key, doc_hash)
    cdfs = _build_poisson_cdfs(rates.select(join_key, "rate"))
    with_cdfs = size_aware_lookup(
        hashed, cdfs, "key", "inner", probe=documents.select(join_key)
    )

    uniform = shiftrightunsigned("draw", 11) / float(1 << 53)
    n_copies = col("fewest") + F.size(
        F.filter("cumulative", lambda probability: probability <= uniform)
    )
    with_counts = with_cdfs.select(ROW_STRUCT_COL, "draw", n_copies.alias("copies"))
    copy_indices = when(col("copies") > 0, sequence(lit(0), col("copies") - 1))
    copies = with_counts.select(
        ROW_STRUCT_COL, "draw", explode(copy_indices).alias("copy")
    )
    keyed = unpack_row(copies, copy=col("copy"), shuffle_key=xxhash64("draw", "copy"))
    return keyed.repartition("shuffle_key").sortWithinPartitions("shuffle_key")


def _compute_source_sizes(documents: DataFrame, size: Column | None) -> DataFrame:
    doc_size = greatest(
        zero_if_null(octet_length("text") if size is None else size), lit(0)
    )
    sizes = documents.groupBy("source").agg(
        F.sum(doc_size).cast("double").alias("size")
    )
    return sizes.filter("size > 0")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a truncated Poisson CDF (``cumulative``) per key, starting at ``fewest`` copies.

    Probabilities are accumulated relative to the first term and normalized at the end, because the
    factor ``exp(-rate)`` would underflow for rates above about 700.
    """
    rate = col("rate")
    half_width = DEVIATIONS * sqrt("rate")
    min_copies = greatest(floor(rate - half_width), lit(0))

    def accumulate_mass(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * rate / count
        sums = array_append(acc["sums"], element_at(acc["sums"], -1) + mass)
        return struct(mass.alias("mass"), sums.alias("sums"))

    cdf = aggregate(
        sequence(min_copies + 1, ceil(rate + half_width) + MARGIN),
        struct(lit(1.0).alias("mass"), array(lit(1.0)).alias("sums")),
        accumulate_mass,
        lambda acc: transform(acc["sums"], lambda x: x / element_at(acc["sums"], -1)),
    )
    return rates.select("key", min_copies.alias("fewest"), cdf.alias("cumulative"))

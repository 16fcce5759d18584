"""Mix sources to target weights, interleaved so that any contiguous range of the mix approximates those weights.

Each source's documents are shuffled and split into blocks of equal token count. The van der Corput sequence, mapped
through the cumulative weights, assigns a source to each slot, and a source's n-th slot holds its n-th block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    get,
    getbit,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from wakeline.functions.columns import Operand, as_column, explode_cell_range
from wakeline.llm.expressions import (
    with_pushdown_barrier,
    nested_literal,
    create_literal_table,
    count_below,
    document_key,
    indices,
    pack_row,
    unpack_row,
    join_packed_rows,
)
from wakeline.llm.offsets import with_offset
from wakeline.sources.scratch import materialize

# One row per source is collected and broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 250_000

Source = str | None
Weights = Mapping[Source, float]


def word_count(text: Operand) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(as_column(text), lit(r"[^\x20\x09-\x0D]+")), lit(0))


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Weights,
    budget: Fraction | int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, cap each source at ``max_epochs`` times its size, and redistribute the excess.

    Sources without a positive weight get a target of 0. If all others are capped, the remaining budget is unused.
    """
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget * positive_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def build_schedule(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Return one row per ``slot`` (consecutive from 0) with its ``stream`` index and its ``block`` rank in that stream.

    The first 2^k van der Corput points, scaled by 2^k, are the bit-reversal permutation of the integers below 2^k.
    Each stream is assigned an interval as long as its quota, so it gets exactly that many evenly spread slots. Points
    beyond the last interval are skipped. Ranks are computed from each point's bits, avoiding a sort or shuffle.
    """
    bounds = [0, *accumulate(quotas)]
    num_bits = max(bounds[-1] - 1, 1).bit_length()
    point, stream = col("point"), col("stream")

    def count_earlier_points(upper_bound: Column) -> Column:
        # An earlier point matches this one below some bit that only this one has set. Such points are evenly spaced.
        def count_differing_at(bit: int) -> Column:
            return shiftright(
                upper_bound - point.bitwiseAND((1 << bit) - 1) + ((2 << bit) - 1),
                bit + 1,
            )

        return sum(
            getbit(point, lit(bit)) * count_differing_at(bit) for bit in range(num_bits)
        )

    bit_reversed_id = sum(
        shiftleft(getbit("id", lit(bit)).cast("bigint"), num_bits - 1 - bit)
        for bit in range(num_bits)
    )
    low, high = (
        get(nested_literal(bounds, "array<bigint>"), i) for i in (stream, stream + 1)
    )
    return (
        spark.range(1 << num_bits)
        .withColumn("point", with_pushdown_barrier(bit_reversed_id))
        .filter(point < bounds[-1])
        .withColumn("stream", with_pushdown_barrier(count_below(bounds, point + 1) - 1))
        .withColumn(
            "block",
            with_pushdown_barrier(
                count_earlier_points(high) - count_earlier_points(low)
            ),
        )
        .select(count_earlier_points(lit(bounds[-1])).alias("slot"), "stream", "block")
    )


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Planning shuffles only ids and sizes; texts are shuffled only by ``documents``."""

    _keyed: DataFrame
    _sized: DataFrame
    _spans: DataFrame

    def spans(self) -> DataFrame:
        """Return the document spans that fill each ``slot``.

        A span starts at ``position`` in the slot and holds ``tokens`` tokens of a document, from ``first_token`` on.
        Every slot is full except the last one of each source.
        """
        doc_id = col("key.id").alias("doc_id")
        return self._spans.select(
            "slot", "position", doc_id, "source", "epoch", "first_token", "tokens"
        )

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and its tokens ``taken`` in all epochs."""
        tokens_taken_df = self._spans.groupBy("entry").agg(
            F.sum("tokens").alias("taken")
        )
        usage_df = self._sized.join(tokens_taken_df, "entry", "left").fillna(
            {"taken": 0}
        )
        return usage_df.select(
            col("key.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the full input rows, once per epoch they are sampled in, sorted by start position in the schedule.

        The document that crosses a source's target is included only if at least half of its tokens are sampled.
        """
        epoch_usage_df = self._spans.groupBy("entry", "epoch", "key", "size").agg(
            F.sum("tokens").alias("taken"),
            F.min(struct("slot", "position")).alias("start"),
        )
        starts_df = epoch_usage_df.filter(2 * col("taken") >= col("size")).select(
            "key", "start.*"
        )
        return unpack_row(
            join_packed_rows(starts_df, self._keyed).orderBy("slot", "position")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    size: Operand | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the total token count, in which every source meets its target exactly.

    ``weights`` maps sources to weights, or is a callable that builds that mapping from the sources in code point
    order. Null is a separate source, sorted last. ``size`` gives a document's token count and defaults to its word
    count. Documents with no tokens, such as null and empty texts, are never sampled, and long documents span multiple
    blocks. A source is reshuffled and repeated only once it is exhausted, for at most ``max_epochs`` epochs. Every row
    counts as a document, including duplicates and rows with a null id. The mix is deterministic for a given ``seed``
    regardless of partitioning, and empty input gives an empty mix. Other columns are ignored, whatever their names,
    and passed through unchanged to ``MixPlan.documents``.
    """
    if min(max_epochs, block_tokens) < 1 or budget_share < 0:
        raise ValueError(
            "max_epochs and block_tokens must be positive, and budget_share not negative"
        )
    spark = docs.sparkSession
    token_count = greatest(
        as_column(word_count(text) if size is None else size), lit(0)
    ).cast("bigint")
    keyed_df = pack_row(
        docs,
        key=document_key(doc_id, text, source),
        source=col(source).cast("string"),
        size=token_count,
    )
    entries_df = materialize(
        keyed_df.select(
            "key", "source", "size", monotonically_increasing_id().alias("entry")
        )
    )

    sizes = dict(entries_df.groupBy("source").agg(F.sum("size")).take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"{source} has more than {MAX_SOURCES} distinct values")
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    budget = Fraction(budget_share) * sum(sizes.values())
    targets = compute_source_targets(
        sizes,
        weights(source_names) if callable(weights) else weights,
        budget,
        max_epochs,
    )
    streams = [
        dict(
            name=name,
            stream=index,
            source_size=sizes[name],
            target=float(targets[name]),
            quota=round(targets[name]),
        )
        for index, name in enumerate(source_names)
    ]
    streams_df = create_literal_table(
        spark,
        streams,
        "name string, stream int, source_size bigint, target double, quota bigint",
    )
    sized_df = entries_df.join(
        broadcast(streams_df), col("source").eqNullSafe(col("name"))
    ).drop("name")

    schedule_df = build_schedule(
        spark, [-(-stream["quota"] // block_tokens) for stream in streams]
    )
    spans_df = _build_shuffled_blocks(sized_df, block_tokens, seed).join(
        schedule_df, ["stream", "block"]
    )
    return MixPlan(keyed_df.select("key", "row"), sized_df, spans_df)


def _build_shuffled_blocks(
    sized_df: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents, reshuffled per epoch, up to its quota and split them into blocks."""
    epochs = indices(ceil(try_divide("quota", "source_size")).cast("int"))
    epoch_docs_df = (
        sized_df.filter(col("size") > 0)
        .withColumn("epoch", explode(epochs))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    )
    start = col("start")
    stop = col("stop")
    block_start = col("block") * block_tokens
    span_start = greatest(start, block_start)
    return (
        with_offset(
            epoch_docs_df, ["stream", "epoch"], ["draw", "size", "entry"], col("size")
        )
        .withColumn("start", col("epoch") * col("source_size") + col("offset"))
        .withColumn("stop", least(start + col("size"), "quota"))
        .filter(start < stop)
        .withColumn("block", explode_cell_range(start, stop - 1, block_tokens))
        .withColumns(
            {
                "position": span_start - block_start,
                "first_token": span_start - start,
                "tokens": least(stop, block_start + block_tokens) - span_start,
            }
        )
    )

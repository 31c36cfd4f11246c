"""Mix sources to target weights in fixed-size blocks of words, using only built-in Spark functions.

Each source's documents are concatenated and split into equal-length blocks. For every output shard, the number of slots
per source is sampled. A source's slots, numbered across shards, are mapped to its blocks by a pseudorandom permutation
that changes every epoch, and the resulting block index is the join key. No block repeats until every block of its
source has been used. Only word counts are shuffled until the text is requested.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shoplore.llm.frames import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    broadcast_if_small,
    row_key,
)
from shoplore.operators.ranking import with_exclusive_prefix_sum
from shoplore.runtime import materialize, task_count

Weights = Mapping[str | None, float] | Sequence[float]

MAX_BROADCAST_SOURCES = 100_000

_SHUFFLE_ROUNDS = 32
_TICKETS_PER_ROW = 4096


@dataclass(frozen=True)
class CorpusMix:
    """A corpus mixed to its target weights.

    `spans` has one row per document span in each output block: the block's `shard` and `slot`, the span's `offset` in
    the block, the source's `epoch`, and the span's `first_word` and `n_words` in the document. `packed` has one row per
    document. Both identify a document by `key` and `start`, its word offset within its source.
    """

    docs: DataFrame
    packed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size` and words `taken`, plus its `source`, `source_size` and `target`."""
        words_used = self.spans.groupBy("key", "start").agg(
            F.sum("n_words").alias("taken")
        )
        joined = self.packed.join(words_used, ["key", "start"], "left")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return the training sequences: `shard`, `slot`, `source` and `words`."""
        doc_spans = self._with_documents(
            ["key"], ["shard", "slot", "offset", "first_word", "n_words"], ["source"]
        )
        spans_with_words = _map_span_matches(
            WORD_PATTERN, lambda span, words: span.withField("words", words)
        )
        exploded = doc_spans.select("source", inline(spans_with_words))
        sorted_spans = array_sort(collect_list(struct("offset", "words")))
        return exploded.groupBy("shard", "slot", "source").agg(
            flatten(sorted_spans["words"]).alias("words")
        )

    def documents(self, *columns: str) -> DataFrame:
        """Return each document's `doc_id`, `text` and extra `columns`, once per epoch in which it is sampled.

        A fully sampled document keeps its original text. Otherwise the sampled spans are concatenated in order.
        """
        doc_spans = self._with_documents(
            ["key", "start", "epoch", "size"], ["first_word", "n_words"], columns
        )
        span_texts = _map_span_matches(
            f"{WORD_PATTERN}{WHITESPACE_PATTERN}*",
            lambda span, words: array_join(words, ""),
        )
        text = when(col("taken") == col("size"), col("text")).otherwise(
            array_join(span_texts, "")
        )
        return doc_spans.select("doc_id", text.alias("text"), *columns)

    def _with_documents(
        self, group_keys: list[str], span_fields: list[str], columns: Sequence[str]
    ) -> DataFrame:
        spans = array_sort(collect_list(struct(*span_fields))).alias("spans")
        grouped_spans = self.spans.groupBy(*group_keys).agg(
            spans, F.sum("n_words").alias("taken")
        )
        docs = self.docs.select(
            row_key("source").alias("key"), "doc_id", "text", *columns
        )
        return docs.dropDuplicates(["key"]).join(grouped_spans, "key")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    volume: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 1024,
    blocks_per_shard: int = 256,
    seed: int = 0,
    max_broadcast: int = MAX_BROADCAST_SOURCES,
) -> CorpusMix:
    """Resample `docs` (`doc_id`, `text`, `source`) to `volume` times their word count, allocated by `weights`.

    `weights` is either a mapping from source to weight (default 0) or a sequence cycled over the sources in code point
    order, nulls last. Each source is capped at `max_epochs` times its word count, and any shortfall is redistributed to
    the others by weight. Targets are met to the word, so the last block of an epoch may be partial. The result depends
    on the rows and the seed, not on row order or partitioning. Sources are counted, and nothing is broadcast if there
    are more than `max_broadcast`.

    Words are delimited by ASCII whitespace. Null and empty texts have no words and are never sampled, null is treated
    as its own source, and long texts span multiple blocks. Duplicate rows and rows with a null id are treated like any
    other. Empty input yields an empty mix, and other columns are ignored.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    doc_sizes = materialize(
        docs.select(
            row_key("source").alias("key"), "doc_id", "source", word_count.alias("size")
        )
    )
    sources = materialize(
        _with_tickets(
            _with_targets(doc_sizes, weights, volume, max_epochs), block_words
        )
    )
    source_count, slot_count = sources.agg(
        count("*"), zeroifnull(F.sum("tickets"))
    ).first()
    lookup = broadcast_if_small(
        sources.withColumnRenamed("source", "name"), source_count, max_broadcast
    )
    few_sources = source_count <= max_broadcast

    ranked = doc_sizes.join(lookup, expr("source <=> name")).withColumn(
        "rank", _packing_order(seed)
    )
    packed = with_exclusive_prefix_sum(
        ranked, "rank", "size", "start", groups=["number"], few_groups=few_sources
    )
    shard_counts = _shard_counts(sources, slot_count, blocks_per_shard, seed)
    slots = _with_blocks(
        _assign_slots(shard_counts, seed, few_sources).join(lookup, "number"),
        block_words,
        seed,
    )

    block_start = col("block") * block_words
    span_start = greatest("start", block_start)
    span_end = least(col("start") + col("size"), block_start + col("room"))
    block_index = expr(
        f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words})) AS block"
    )
    doc_blocks = packed.filter("size > 0").select(
        "key", "doc_id", "number", "start", "size", block_index
    )
    bounds = {
        "offset": span_start - block_start,
        "first_word": span_start - col("start"),
        "n_words": span_end - span_start,
    }
    spans = (
        slots.join(doc_blocks, ["number", "block"])
        .withColumns(bounds)
        .filter("n_words > 0")
    )
    return CorpusMix(docs, packed, spans.drop("room"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of 0 .. `size` - 1, seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and supports any size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return when(
            xxhash64(key, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _with_targets(
    doc_sizes: DataFrame, weights: Weights, volume: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target word count.

    The unpartitioned windows here and in `_with_tickets` process only one row per source.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn(
        "number", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        weight = lit([float(value) for value in weights])[col("number") % len(weights)]
    sources = sources.withColumns(
        {"weight": weight, "cap": col("source_size") * float(max_epochs)}
    )

    # Water-filling: sources reach their caps in order of cap / weight. The remaining words per unit of weight increase
    # as long as the preceding sources are actually capped, so the maximum of these levels is the final allocation level.
    cap_window = Window.orderBy(try_divide("cap", "weight").asc_nulls_last(), "number")
    preceding = cap_window.rowsBetween(Window.unboundedPreceding, -1)
    all_sources = Window.partitionBy()
    allocated = zeroifnull(F.sum("cap").over(preceding))
    remaining_weight = F.sum("weight").over(all_sources) - zeroifnull(
        F.sum("weight").over(preceding)
    )
    level = when(
        col("weight") > 0,
        (F.sum("source_size").over(all_sources) * float(volume) - allocated)
        / remaining_weight,
    )
    target = least("cap", col("weight") * zeroifnull(F.max("level").over(all_sources)))
    return sources.withColumn("level", level).select(
        "source", "number", "source_size", target.alias("target")
    )


def _with_tickets(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word `quota` and its range of tickets: sequential ids, one per output slot it fills."""
    quota = expr("bigint(round(target))")
    sources = sources.withColumns(
        {"quota": quota, "blocks": _block_count("source_size", block_words)}
    )
    slot_count = expr("quota div source_size") * col("blocks") + _block_count(
        "quota % source_size", block_words
    )
    sources = sources.withColumn(
        "tickets", when(col("source_size") > 0, slot_count).otherwise(0)
    )
    return sources.withColumn(
        "first_ticket", F.sum("tickets").over(Window.orderBy("number")) - col("tickets")
    )


def _block_count(word_count_expr: str, block_words: int) -> Column:
    return expr(f"({word_count_expr} + {block_words - 1}) div {block_words}")


def _packing_order(seed: int) -> Column:
    return struct(xxhash64(lit(seed), "key").alias("draw"), "key")


def _shard_counts(
    sources: DataFrame, slot_count: int, blocks_per_shard: int, seed: int
) -> DataFrame:
    """Sample the slot count per source and shard from a multinomial distribution conditioned on the source totals.

    Independent draws would miss the targets due to sampling noise and could push a capped source over its cap. Randomly
    permuting the tickets over the slots is equivalent to rejection sampling until the totals match.
    """
    range_start = expr(
        f"explode(sequence(first_ticket, first_ticket + tickets - 1, {_TICKETS_PER_ROW})) AS first"
    )
    ranges = sources.filter("tickets > 0").select(
        "number", expr("first_ticket + tickets AS stop"), range_start
    )
    ticket_id = expr(
        f"explode(sequence(first, least(first + {_TICKETS_PER_ROW}, stop) - 1)) AS ticket"
    )
    tickets = ranges.repartition(task_count(sources.sparkSession), "first").select(
        "number", ticket_id
    )
    position = permute_index(
        col("ticket"), lit(max(slot_count, 1)).cast("long"), lit(seed)
    )
    shard = expr(f"place div {blocks_per_shard} AS shard")
    return tickets.withColumn("place", position).groupBy("number", shard).count()


def _assign_slots(shard_counts: DataFrame, seed: int, few_sources: bool) -> DataFrame:
    """Return one row per slot, with its source and its sequence number within that source (`draw`)."""
    offsets = with_exclusive_prefix_sum(
        shard_counts,
        "shard",
        "count",
        "first",
        groups=["number"],
        few_groups=few_sources,
    )
    offsets = offsets.repartition(task_count(shard_counts.sparkSession), "shard")
    draws = offsets.selectExpr(
        "shard", "number", "explode(sequence(first, first + count - 1)) AS draw"
    )
    slot_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "number", "draw"), "number", "draw"
    )
    return draws.withColumn("slot", row_number().over(slot_window) - 1)


def _with_blocks(slots: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each slot a `block` and a word limit (`room`) based on the source quota. A partial block stays last."""
    slots = slots.withColumns(
        {"epoch": expr("draw div blocks"), "place": expr("draw % blocks")}
    )
    full_blocks = expr(f"source_size div {block_words}")
    position = col("place")
    block = when(
        position < full_blocks,
        permute_index(position, full_blocks, xxhash64(lit(seed), "number", "epoch")),
    ).otherwise(position)
    # Make the join key non-nullable, or Spark would re-evaluate the permutation for its null check.
    block = zeroifnull(block)
    capacity = expr(
        f"least({block_words}, quota - epoch * source_size - place * {block_words})"
    )
    return slots.select(
        "shard", "slot", "number", "epoch", block.alias("block"), capacity.alias("room")
    )


def _map_span_matches(
    pattern: str, combine: Callable[[Column, Column], Column]
) -> Column:
    """Apply `combine` to each span in `spans` and its slice of `pattern` matches, scanning the text only once."""

    def map_spans(matches: Column) -> Column:
        return transform(
            "spans",
            lambda span: combine(
                span, F.slice(matches, span.first_word + 1, span.n_words)
            ),
        )

    return transform(array(regexp_extract_all("text", lit(pattern), 0)), map_spans)[0]

"""Weighted mixing of sources into fixed-length token blocks. Runs entirely in the JVM.

1. Each source's documents are concatenated and split into blocks with a fixed token count.
2. Each output shard samples its slot count per source. The samples are multinomial, conditioned on
   the source totals, so individual shards vary while the overall mix meets its targets.
3. A source's slots, in shard order, follow a pseudorandom permutation of its blocks that changes
   every epoch. Blocks are sampled without replacement within an epoch.
4. Slots are joined to blocks on source and block index.

Tokens are words. Blocks reference document spans, so text is not shuffled until it is requested.
Offsets come from range sorts and permutations are computed per row, so no step collects a whole
source in one place.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from smeltery.functions import number_array
from smeltery.llm.corpus import (
    SPACE,
    WORD,
    with_row_key,
    dedup_by_key,
    row_key,
    with_text,
)
from smeltery.operators.joins import skew_join
from smeltery.operators.ordering import assign_sequential_keys, rank_with_running_total
from smeltery.sources.scratch import materialize, materialize_with_metrics

_SHUFFLE_ROUNDS = 24
_TICKETS_PER_ROW = 4096


@dataclass(frozen=True)
class Mix:
    """The sampling plan for a data mix.

    Attributes:
        sources: each ``source`` with its ``source_size``, ``weight`` and ``target``.
        documents: each input row's ``number``, ``key``, ``source``, ``size`` and its source's
            ``source_size`` and ``target``.
        spans: the contents of each ``shard`` and ``slot``. A span is ``length`` tokens of document
            ``number`` from token offset ``start``, at block offset ``place``, sampled in ``epoch``.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with the sampled token count, including repeats, as ``taken``."""
        token_counts = self.spans.groupBy("number").agg(F.sum("length").alias("taken"))
        return self.documents.join(token_counts, "number", "left").fillna(0, "taken")


def cyclic_weights(documents: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = documents.select(col("source").cast("string")).distinct()
    numbered = assign_sequential_keys(sources, [asc_nulls_last("source")], "number")
    weight = number_array(weight_cycle, "double")[
        ((col("number") - 1) % len(weight_cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_passes: int = 2,
    block_tokens: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``volume`` times the total token count, allocated to sources by ``weight``.

    Each source is capped at ``max_passes`` times its size, and the excess is redistributed to the
    others. Targets are rounded to whole tokens, so the last block of an epoch may be partial. The
    result is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a regular source. Sources missing from ``weights`` get zero weight, and
    duplicate entries are summed. Null or blank text has no tokens. Each row is a separate document
    regardless of its id, and other columns are ignored.
    """
    token_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    doc_sizes = materialize(
        documents.select(
            row_key("source").alias("key"),
            col("source").cast("string"),
            token_count.alias("size"),
        )
    )
    doc_offsets = rank_with_running_total(
        doc_sizes, ["source", "key"], "size"
    ).selectExpr(
        "rank AS number", "key", "source", "size", "running_total - size AS offset"
    )
    doc_offsets = materialize(doc_offsets)
    source_stats = doc_offsets.groupBy("source").agg(
        F.min("number").alias("source_id"),
        F.min("offset").alias("source_offset"),
        F.sum("size").alias("source_size"),
    )
    source_weights = weights.groupBy(col("source").alias("named")).agg(
        F.sum("weight").alias("weight")
    )
    weighted_sources = source_stats.join(
        source_weights, expr("source <=> named"), "left"
    ).drop("named")
    weighted_sources = weighted_sources.withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = materialize(
        _with_targets(materialize(weighted_sources), volume, max_passes)
    )

    enriched_docs = skew_join(
        doc_offsets, sources, "source", "source", "inner", nulls_match=True
    )
    # Prevent a broadcast join: Spark's size estimate does not account for exploding into slots.
    slots = _assign_blocks_to_slots(sources, block_tokens, shard_blocks, seed).hint(
        "merge"
    )
    spans = (
        slots.join(_pack_blocks(enriched_docs, block_tokens), ["source_id", "block"])
        .withColumn("length", least("length", col("wanted") - col("place")))
        .filter("length > 0")
        .select(
            "shard",
            "slot",
            "source",
            "epoch",
            "place",
            "number",
            "key",
            "start",
            "length",
        )
    )
    return Mix(
        sources.select("source", "source_size", "weight", "target"),
        enriched_docs.select(
            "number", "key", "source", "size", "source_size", "target"
        ),
        spans,
    )


def build_mixed_blocks(documents: DataFrame, mix: Mix) -> DataFrame:
    """Return the ``source`` and ``tokens`` of each ``shard`` and ``slot``, ready to write by shard.

    Slot numbers are unique across the mix. Sort a shard by a hash of ``slot`` to interleave sources.
    """
    spans = collect_list(struct("shard", "slot", "source", "place", "start", "length"))
    sampled_docs = _join_documents(
        mix.spans.groupBy("key", "number").agg(spans.alias("spans")), documents
    )
    tokenized = sampled_docs.select(
        "spans", regexp_extract_all("row.text", lit(WORD), 0).alias("words")
    )
    token_spans = transform(
        "spans", lambda span: span.withField("tokens", _slice_span("words", span))
    )
    sorted_spans = sort_array(collect_list(struct("place", "tokens")))
    blocks = tokenized.select(inline(token_spans)).groupBy("shard", "slot", "source")
    return blocks.agg(flatten(sorted_spans["tokens"]).alias("tokens"))


def build_mixed_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """Return the mix with the columns of ``documents``, one row per sampled document and epoch.

    Fully sampled documents keep their original text. Partially sampled documents contain only the
    sampled words, each with its trailing whitespace.
    """
    epoch_spans = mix.spans.groupBy("number", "epoch").agg(
        sort_array(collect_list(struct("start", "length"))).alias("spans"),
        F.sum("length").alias("taken"),
    )
    sampled_docs = _join_documents(epoch_spans.join(mix.documents, "number"), documents)
    words_with_whitespace = regexp_extract_all("row.text", lit(f"{WORD}{SPACE}*"), 0)
    tokenized = sampled_docs.withColumn(
        "words", when(col("taken") < col("size"), words_with_whitespace)
    )
    partial_text = array_join(
        flatten(transform("spans", lambda span: _slice_span("words", span))), ""
    )
    return with_text(
        tokenized, when(isnull("words"), col("row.text")).otherwise(partial_text)
    )


def permute_index(index: Column, size: Column, *key: Column) -> Column:
    """Map an ``index`` in ``[0, size)`` through the pseudorandom permutation seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size. Each
    round pairs indices around a pivot, and a hash determines whether each pair is swapped.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(round_number, *key), size) - position, size)
        return when(
            xxhash64(greatest(position, partner), round_number, *key) < 0, partner
        ).otherwise(position)

    rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
    return aggregate(rounds, index.cast("long"), swap_or_not)


def _with_targets(sources: DataFrame, volume: float, max_passes: int) -> DataFrame:
    """Allocate token targets by weight, redistributing the excess until no source exceeds its cap."""
    cap = col("source_size") * float(max_passes)
    weight = col("weight")
    is_capped, prev_capped_count = lit(False), -1
    while True:
        remaining_tokens, uncapped_weight, capped_count = sources.agg(
            F.sum("source_size") * volume - F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if not uncapped_weight:
            return sources.withColumn("target", when(is_capped, cap).otherwise(0.0))
        allocation = weight * remaining_tokens / uncapped_weight
        if capped_count <= prev_capped_count:
            return sources.withColumn("target", least(allocation, cap))
        is_capped = allocation > cap
        prev_capped_count = capped_count


def _pack_blocks(documents: DataFrame, block_tokens: int) -> DataFrame:
    """Return the document spans that make up each ``block`` of each source."""
    doc_offsets = documents.filter("size > 0").withColumn(
        "first", expr("offset - source_offset")
    )
    block_range_sql = (
        f"sequence(first DIV {block_tokens}, (first + size - 1) DIV {block_tokens})"
    )
    block_offset_in_doc = col("block") * block_tokens - col("first")
    start = greatest(block_offset_in_doc, lit(0))
    return doc_offsets.withColumn("block", explode(expr(block_range_sql))).select(
        "source_id",
        "source",
        "block",
        greatest(-block_offset_in_doc, lit(0)).alias("place"),
        "number",
        "key",
        start.alias("start"),
        (least(block_offset_in_doc + block_tokens, "size") - start).alias("length"),
    )


def _assign_blocks_to_slots(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a ``block`` to each slot, with the source's remaining token quota as ``wanted``."""
    quotas = sources.selectExpr(
        "source_id",
        "source_size",
        "bigint(round(target)) AS quota",
        f"(source_size + {block_tokens - 1}) DIV {block_tokens} AS blocks",
    ).filter("quota > 0")
    remainder_blocks_sql = (
        f"(quota % source_size + {block_tokens - 1}) DIV {block_tokens}"
    )
    quotas = quotas.withColumn(
        "slots", expr(f"(quota DIV source_size) * blocks + {remainder_blocks_sql}")
    )
    quotas, totals = materialize_with_metrics(
        _with_first_slot(quotas, ["source_id"], "source_slot"), slots=F.sum("slots")
    )

    slot_counts = _sample_slot_counts(quotas, totals["slots"] or 1, shard_blocks, seed)
    slot_counts = _with_first_slot(slot_counts, ["source_id", "shard"], "first_slot")
    slot_offset_sql = "(slot - source_slot)"
    slots = (
        _repartition_for_explode(
            slot_counts.join(quotas.drop("slots"), "source_id"), "first_slot"
        )
        .withColumn(
            "slot", expr("explode(sequence(first_slot, first_slot + slots - 1))")
        )
        .withColumns(
            {
                "epoch": expr(f"{slot_offset_sql} DIV blocks"),
                "index": expr(f"{slot_offset_sql} % blocks"),
            }
        )
    )
    # Keep the partial block last in each epoch so a slot's token offset follows from its index.
    index = col("index")
    num_full_blocks = expr(f"source_size DIV {block_tokens}")
    permuted_index = permute_index(
        index, num_full_blocks, lit(seed), col("source_id"), col("epoch")
    )
    return slots.select(
        "shard",
        "slot",
        "source_id",
        "epoch",
        when(index < num_full_blocks, permuted_index).otherwise(index).alias("block"),
        expr(f"quota - epoch * source_size - index * {block_tokens}").alias("wanted"),
    )


def _sample_slot_counts(
    quotas: DataFrame, total_slots: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Sample the number of ``slots`` allocated to each source in each ``shard``.

    Samples without replacement: every block a source contributes gets a global index (``ticket``).
    The indices are permuted, and each shard takes the next ``shard_blocks`` of them.
    """
    last_slot_sql = "source_slot + slots - 1"
    chunks = quotas.selectExpr(
        "*",
        f"explode(sequence(source_slot, {last_slot_sql}, {_TICKETS_PER_ROW})) AS bundle",
    )
    tickets = _repartition_for_explode(chunks, "bundle").selectExpr(
        "source_id",
        f"explode(sequence(bundle, least(bundle + {_TICKETS_PER_ROW - 1}, {last_slot_sql}))) AS ticket",
    )
    permuted = tickets.withColumn(
        "turn", permute_index(col("ticket"), lit(total_slots), lit(seed))
    )
    shards = permuted.groupBy(
        "source_id", expr(f"turn DIV {shard_blocks}").alias("shard")
    )
    return shards.agg(count("*").alias("slots"))


def _repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame before an explode so that no task expands a whole source."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def _with_first_slot(df: DataFrame, order_by: list[str], output_col: str) -> DataFrame:
    totals = rank_with_running_total(df, order_by, "slots")
    return totals.select(
        *df.columns, (col("running_total") - col("slots")).alias(output_col)
    )


def _join_documents(spans: DataFrame, documents: DataFrame) -> DataFrame:
    return dedup_by_key(with_row_key(documents, "source").repartition("key")).join(
        spans, "key"
    )


def _slice_span(words_col: str, span: Column) -> Column:
    return F.slice(
        words_col, (span["start"] + 1).cast("int"), span["length"].cast("int")
    )

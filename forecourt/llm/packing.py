"""Pack documents into training sequences that each contain the sources in their target proportions.

Each source is a queue of tokens, with its documents in seeded random order. Deficit round-robin interleaves the queues,
and the resulting stream is split into windows. The tokens served from a queue, and hence its deficit, depend only on
the number of turns. A task can therefore resume the schedule at any document with the deficits carried over from all
earlier windows, and the result is independent of partitioning.

The cost of a turn is linear in the number of queues, so sources are grouped into a hierarchy of pools in which each
pool's output is a queue of its parent. Each document is joined only to the totals of its own pool and that pool's
ancestors, so neither the driver nor a task ever holds a row for every source.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import map_lookup, alias_columns
from forecourt.llm.shuffles import get_shuffle_partitions
from forecourt.llm.tokenization import Vocabulary, release_tokenizers
from forecourt.llm.words import (
    counts_to_offsets,
    offsets_to_run_ids,
    ranges,
    run_starts,
)
from forecourt.llm.workers import ColumnBatch, map_slices
from forecourt.operators.heavy_hitters import HeavyHitters
from forecourt.operators.joins import skew_join
from forecourt.operators.ordering import with_row_numbers
from forecourt.sources.folders import staged

MOST_QUEUES = 64

_TOKENIZE_BATCH_BYTES = 1 << 20
_RANGES_PER_PARTITION = 8

# Maps a leaf pool's id to the per-queue token totals of every pool on the path from the root to that pool.
Lineages = Mapping[int, list[list[int]]]


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A deficit round-robin schedule for queues whose token counts are `totals`.

    Each cycle distributes `window` tokens of credit among the non-empty queues in proportion to `weights`.
    On its turn, a queue sends as many packets of `packet` tokens as its credit covers and carries the remainder forward
    as its deficit. Its last packet may be shorter.
    """

    totals: np.ndarray
    weights: np.ndarray
    window: int
    packet: int

    def served(self, cycles: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has sent after `cycles`: its cumulative credit minus its deficit."""
        credit = (
            np.interp(cycles * self.window, *self._credit_curve, right=np.inf)
            * self.weights[queues]
        )
        packets = np.minimum(credit, self.totals[queues]) // self.packet
        return np.where(
            credit >= self.totals[queues],
            self.totals[queues],
            packets.astype(np.int64) * self.packet,
        )

    def cycle_of(self, packet_ids: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Return the 1-based cycle in which each queue sends the given packet."""
        ends = np.minimum((packet_ids + 1) * self.packet, self.totals[queues])
        total_credit = np.interp(ends / self.weights[queues], *self._credit_curve[::-1])
        estimate = np.ceil(total_credit / self.window).astype(np.int64)
        return (
            estimate
            + (self.served(estimate, queues) < ends)
            - (self.served(estimate - 1, queues) >= ends)
        )

    def turns(
        self, cycles: np.ndarray, queues: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each turn's start and end offsets in its queue, and its start offset in the output stream."""
        stream_starts = sum(
            self.served(cycles - (other >= queues), other)
            for other in np.arange(len(self.totals))
        )
        return (
            self.served(cycles - 1, queues),
            self.served(cycles, queues),
            stream_starts,
        )

    @cached_property
    def _credit_curve(self) -> tuple[np.ndarray, np.ndarray]:
        """Total credit and credit per unit weight, at the start and at each point where a queue is exhausted."""
        credit_per_weight = np.unique(np.append(0, self.totals / self.weights))
        return (
            np.minimum(credit_per_weight[:, None] * self.weights, self.totals).sum(
                axis=1
            ),
            credit_per_weight,
        )


@dataclass(frozen=True)
class _Level:
    """One level of the schedule. `firsts` holds each queue's first source index; `pools` maps queues to child levels."""

    schedule: DeficitRoundRobin
    firsts: np.ndarray
    pools: Mapping[int, "_Level"]

    def send(
        self, sources: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split token ranges at turn boundaries. Return each part's input row and stream start and end, in order."""
        rows = np.arange(len(sources))
        queues = np.searchsorted(self.firsts, sources, "right") - 1
        if (is_pooled := np.isin(queues, list(self.pools))).any():
            segments = [(rows[~is_pooled], starts[~is_pooled], ends[~is_pooled])]
            for pool in np.unique(queues[is_pooled]):
                pool_rows = np.flatnonzero(queues == pool)
                local_rows, *bounds = self.pools[pool].send(
                    sources[pool_rows] - self.firsts[pool],
                    starts[pool_rows],
                    ends[pool_rows],
                )
                segments.append((pool_rows[local_rows], *bounds))
            combined = np.concatenate(segments, axis=1)
            rows, starts, ends = combined[:, np.argsort(combined[0], kind="stable")]
            queues = queues[rows]

        range_idx, packet_ids = _overlapping_cells(starts, ends, self.schedule.packet)
        cycles = self.schedule.cycle_of(packet_ids, queues[range_idx])
        turns = run_starts(range_idx, cycles)
        range_idx = range_idx[turns]
        turn_starts, turn_ends, stream_starts = self.schedule.turns(
            cycles[turns], queues[range_idx]
        )
        shift = stream_starts - turn_starts
        return (
            rows[range_idx],
            np.maximum(turn_starts, starts[range_idx]) + shift,
            np.minimum(turn_ends, ends[range_idx]) + shift,
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    window: int = 4096,
    mixture: Mapping[str | None, float] | None = None,
    packet: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Every sequence but the last is full.

    The columns are ``doc_id``, ``source``, ``doc_tokens``, ``start`` (the piece's token offset in the document),
    ``length``, ``sequence_id``, ``offset`` (in the sequence) and ``token_ids`` (little-endian unsigned 32-bit).

    Every token of every row is packed exactly once: when a source is exhausted, its share goes to the others. A null or
    empty text yields only `end_id`. Duplicate rows and rows with a null ``doc_id`` are packed like any other, and extra
    columns are ignored.

    Args:
        docs: Documents with ``doc_id``, ``text`` and ``source`` columns.
        vocabulary: The tokenizer.
        end_id: The end-of-document token id.
        window: The sequence length in tokens.
        mixture: A positive weight for each source. Unlisted sources and the null source share one queue, weighted by
            the None key (default: the smallest weight). Within that queue, each keeps its proportion and its own
            deficit. Without a mixture, sources are weighted by their share of the corpus.
        packet: The number of tokens a queue sends at a time. Each window is within a few packets of its target for
            every source; larger packets split the documents of rare sources less often.
        seed: The random seed for the document order.
    """
    if mixture and min(mixture.values()) <= 0:
        raise ValueError(
            "Every weight must be positive; filter out the sources that should not be packed"
        )
    stored_as = np.min_scalar_type(max(vocabulary.size - 1, end_id))
    input_df = docs.select(F.col("doc_id").cast("long"), "source", "text")
    hashed = input_df.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    )
    schema = "doc_id long, source string, draw long, doc_tokens long, ids binary"
    encode = partial(_encode_batch, vocabulary, end_id, stored_as)
    encoded = staged(map_slices(hashed, encode, schema, limit=_TOKENIZE_BATCH_BYTES))

    named_sources = sorted(name for name in mixture or () if name is not None)
    queued, lineages = _assign_queues(encoded, named_sources)
    mixing = None
    if mixture:
        tokens_by_queue = dict(
            queued.groupBy(F.least("queue", F.lit(len(named_sources))))
            .sum("doc_tokens")
            .collect()
        )
        totals = np.array(
            [tokens_by_queue.get(queue, 0) for queue in range(len(named_sources) + 1)]
        )
        weights = np.array(
            [
                mixture.get(name, min(mixture.values()))
                for name in (*named_sources, None)
            ],
            float,
        )
        mixing = DeficitRoundRobin(totals, weights, window, packet)

    find_hot_keys = partial(HeavyHitters.of, queued)
    joined = skew_join(
        _with_token_offsets(queued),
        lineages,
        "pool",
        spread_by="draw",
        frequent=find_hot_keys,
    )
    levels_for = partial(_build_schedule_levels, mixing, window, packet, MOST_QUEUES)
    piece_schema = (
        "start long, length long, sequence_id long, offset long, token_ids binary"
    )
    schema = f"doc_id long, source string, doc_tokens long, {piece_schema}"
    return map_slices(joined, partial(_cut, levels_for, stored_as), schema, "ids")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``token_ids``."""
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "token_ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return grouped.withColumns(
        {"piece_offsets": F.col("pieces.offset"), "token_ids": token_ids}
    ).drop("pieces")


def _encode_batch(
    vocabulary: Vocabulary, end_id: int, stored_as: np.dtype, batch: pa.RecordBatch
) -> ColumnBatch:
    ids, offsets = vocabulary.encode(batch["text"])
    lengths = np.diff(offsets) + 1
    terminated_ids = _to_binary_array(
        np.insert(ids.astype(stored_as), offsets[1:], end_id), lengths
    )
    return {
        **{name: batch[name] for name in ("doc_id", "source", "draw")},
        "doc_tokens": lengths,
        "ids": terminated_ids,
    }


def _assign_queues(
    encoded: DataFrame, named_sources: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their source's ``queue`` and ``pool``, and the lineages from `_build_lineages`.

    Named sources come first and belong to no pool. The rest follow in descending order of token count.
    """
    named_queue = map_lookup(
        "source", {name: queue for queue, name in enumerate(named_sources)}, "bigint"
    )
    keyed = encoded.withColumn("key", F.to_json(F.struct("source")))
    source_sizes = staged(
        keyed.filter(named_queue.isNull())
        .groupBy("key")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    ranks = staged(
        with_row_numbers(source_sizes, [F.desc("tokens"), "key"]).withColumn(
            "place", F.col("place") - 1
        )
    )
    ranked_docs = skew_join(keyed, ranks.drop("tokens"), "key", spread_by="draw")
    queue_cols = {
        "queue": F.coalesce(named_queue, F.col("place") + len(named_sources)),
        "pool": _pool_of("place"),
    }
    return ranked_docs.withColumns(queue_cols).drop("key", "place"), staged(
        _build_lineages(ranks, ranks.count())
    )


def _build_lineages(queues: DataFrame, count: int) -> DataFrame:
    """Build ``pool`` and ``lineage`` rows (see `Lineages`) from `count` queues with ``place`` and ``tokens`` columns."""
    totals = F.sort_array(F.collect_list(F.struct("place", "tokens")))["tokens"]
    pools = queues.groupBy(_pool_of("place").alias("pool")).agg(
        *alias_columns(tokens=F.sum("tokens"), totals=totals)
    )
    if count <= MOST_QUEUES:
        return pools.select("pool", F.array("totals").alias("lineage"))
    parents = _build_lineages(
        pools.selectExpr("pool AS place", "tokens"), -(-count // MOST_QUEUES)
    )
    joined = pools.withColumn("parent", _pool_of("pool")).join(
        parents.withColumnRenamed("pool", "parent"), "parent"
    )
    return joined.select(
        "pool", F.array_append("lineage", F.col("totals")).alias("lineage")
    )


def _pool_of(index_col: str) -> Column:
    return F.expr(f"{index_col} DIV {MOST_QUEUES}")


def _build_schedule_levels(
    mixing: DeficitRoundRobin | None,
    window: int,
    packet: int,
    pool_size: int,
    lineages: Lineages,
) -> _Level:
    """Build only the part of the schedule hierarchy needed by the named sources and the pools in `lineages`."""

    def build_pool(lineages: Lineages, token_budget: float) -> _Level:
        """Build a level whose queues share `token_budget` tokens per window in proportion to their totals."""
        level_totals, *lower_levels = next(iter(lineages.values()))
        totals = np.array(level_totals)
        sources_per_queue = pool_size ** len(lower_levels)
        by_queue = defaultdict(dict)
        for pool_id, lineage in lineages.items() if lower_levels else ():
            queue, local_id = divmod(pool_id, sources_per_queue // pool_size)
            by_queue[queue][local_id] = lineage[1:]
        pools = {
            queue: build_pool(children, token_budget * totals[queue] / totals.sum())
            for queue, children in by_queue.items()
        }
        schedule = DeficitRoundRobin(
            totals, totals.astype(float), max(1, round(token_budget)), packet
        )
        return _Level(schedule, np.arange(len(totals)) * sources_per_queue, pools)

    if not mixing:
        return build_pool(lineages, window)
    queues = np.arange(len(mixing.totals))
    pooled_share = mixing.weights[-1] / mixing.weights.sum()
    return _Level(
        mixing,
        queues,
        {queues[-1]: build_pool(lineages, window * pooled_share)} if lineages else {},
    )


def _with_token_offsets(queued: DataFrame) -> DataFrame:
    """Add ``position``, each document's token offset in its queue.

    Queues are bucketed by ranges of ``draw`` so that a large source is spread over all tasks. Each bucket's offset is
    the cumulative token count of the preceding buckets.
    """
    num_buckets = _RANGES_PER_PARTITION * get_shuffle_partitions(queued)
    queued = queued.withColumn(
        "stretch", F.floor(F.col("draw") / 2.0**63 * num_buckets)
    )
    preceding_buckets = (
        Window.partitionBy("queue")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = Window.partitionBy("queue", "stretch").orderBy("draw", "source")
    preceding_docs = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    subtotals = queued.groupBy("queue", "stretch").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    bucket_offsets = subtotals.select(
        "queue", "stretch", F.sum("tokens").over(preceding_buckets).alias("carried")
    )
    position = F.zeroifnull("carried") + F.zeroifnull(
        F.sum("doc_tokens").over(preceding_docs)
    )
    return queued.join(bucket_offsets, ["queue", "stretch"]).withColumn(
        "position", position
    )


def _cut(
    levels_for: Callable[[Lineages], _Level], stored_as: np.dtype, batch: pa.RecordBatch
) -> ColumnBatch:
    """Split each document into pieces at its queue's turn boundaries and at window boundaries."""
    release_tokenizers()
    queues, starts, lengths = (
        batch[name].to_numpy() for name in ("queue", "position", "doc_tokens")
    )
    pools, first_rows = np.unique(
        batch["pool"].fill_null(-1).to_numpy(), return_index=True
    )
    root = levels_for(
        {
            pool: batch["lineage"][row].as_py()
            for pool, row in zip(pools, first_rows)
            if pool >= 0
        }
    )
    schedule = root.schedule
    doc_idx, stream_starts, stream_ends = root.send(queues, starts, starts + lengths)
    turns, windows = _overlapping_cells(stream_starts, stream_ends, schedule.window)
    piece_starts = np.maximum(stream_starts[turns], windows * schedule.window)
    piece_lengths = (
        np.minimum(stream_ends[turns], (windows + 1) * schedule.window) - piece_starts
    )

    ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), stored_as)
    return {
        **{
            name: batch[name].take(doc_idx[turns])
            for name in ("doc_id", "source", "doc_tokens")
        },
        "start": counts_to_offsets(piece_lengths)[:-1]
        - counts_to_offsets(lengths)[doc_idx[turns]],
        "length": piece_lengths,
        "sequence_id": windows,
        "offset": piece_starts % schedule.window,
        "token_ids": _to_binary_array(ids.astype("<u4"), piece_lengths),
    }


def _overlapping_cells(
    starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of range index and cell index, for every cell of size `width` that a range overlaps."""
    counts = (ends - 1) // width - starts // width + 1
    return offsets_to_run_ids(counts_to_offsets(counts)), ranges(
        starts // width, counts
    )


def _to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split `values` into consecutive runs of length `counts` and return them as an Arrow binary array."""
    offsets = (counts_to_offsets(counts) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )

"""Size-bounded stratified sampling of labelled texts for classifier training."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.text_windows import hash_windows
from forecourt.llm.words import mix64
from forecourt.llm.workers import ColumnBatch, map_slices
from forecourt.sources.folders import staged

MAX_CLASSES = 1000

_SKETCH_BANDS = 16
_HASHES_PER_BAND = 4
_NEAR_DUPLICATE_THRESHOLD = 0.7


@dataclass(frozen=True)
class LabelledSample:
    """Labelled texts, staged in shared storage.

    Attributes:
        classes: The distinct labels in ascending order.
        rows: ``text``; ``target``, the label's index in `classes`; ``weight``, the number of labelled documents
            that the row represents; and ``draw``, a non-negative hash of the text for splitting and shuffling.
        size: The number of rows.
    """

    classes: list
    rows: DataFrame
    size: int


def stratified_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int
) -> LabelledSample:
    """Sample at most `most_rows` labelled texts, keeping rare classes in full and downsampling common ones.

    Ids are sampled from `labels` first, so only the sampled ids are broadcast and only their texts are shuffled.
    Sampling uses a hash of ``doc_id`` and is independent of partitioning. Rows with a null id, label or text are
    dropped, and identical texts with the same label are deduplicated.
    """
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    counts = dict(
        sorted(valid_labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} distinct values")

    classes = F.lit(list(counts)).cast(
        f"array<{valid_labels.schema['label'].dataType.simpleString()}>"
    )
    target = (F.array_position(classes, F.col("label")) - 1).cast("int")
    quota = _per_class_quota(list(counts.values()), most_rows)
    weights = F.lit([max(1.0, count / quota) for count in counts.values()]).cast(
        "array<double>"
    )
    sampling_key = (
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52) * F.col("weight")
    )
    sampled_ids = (
        valid_labels.select(
            "doc_id", target.alias("target"), weights[target].alias("weight")
        )
        .filter(sampling_key < 1)
        .orderBy(sampling_key, "doc_id", "target")
        .limit(most_rows)
    )
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_ids), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    sample_df = staged(
        texts.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    )
    return LabelledSample(list(counts), sample_df, sample_df.count())


def compute_duplicate_weights(examples: DataFrame) -> dict[tuple[int, int], float]:
    """Return `LabelledSample` row weights keyed by ``(target, draw)``. Near duplicates in a class share a weight of 1."""
    rows = sorted(
        map_slices(
            examples, _minhash_sketches, "target int, draw long, sketch binary"
        ).collect()
    )
    sketches = [
        np.frombuffer(row.sketch, np.uint64).reshape(_SKETCH_BANDS, _HASHES_PER_BAND)
        for row in rows
    ]
    parents = list(range(len(rows)))

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for band in range(_SKETCH_BANDS):
        first_by_bucket = {}
        for idx, (row, sketch) in enumerate(zip(rows, sketches)):
            first = first_by_bucket.setdefault(
                (row.target, sketch[band].tobytes()), idx
            )
            if (
                find_root(first) != find_root(idx)
                and np.mean(sketch == sketches[first]) >= _NEAR_DUPLICATE_THRESHOLD
            ):
                parents[find_root(idx)] = find_root(first)
    cluster_sizes = Counter(map(find_root, range(len(rows))))
    return {
        (row.target, row.draw): 1 / cluster_sizes[find_root(idx)]
        for idx, row in enumerate(rows)
    }


def _minhash_sketches(batch: pa.RecordBatch) -> ColumnBatch:
    """Compute a MinHash sketch of each text's three-word shingles."""
    seeds = mix64(
        np.arange(1, _SKETCH_BANDS * _HASHES_PER_BAND + 1, dtype=np.uint64)
    ) | np.uint64(1)
    sketches = []
    words, hashes = hash_windows(batch["text"], 3)
    for shingles in np.split(mix64(hashes), words.offsets[1:-1]):
        blocks = np.array_split(shingles, 1 + len(shingles) // 4096)
        block_minima = [
            np.outer(seeds, block).min(axis=1, initial=np.iinfo(np.uint64).max)
            for block in blocks
        ]
        sketches.append(np.min(block_minima, axis=0).tobytes())
    return {"target": batch["target"], "draw": batch["draw"], "sketch": sketches}


def _per_class_quota(counts: list[int], row_budget: int) -> float:
    """Return the maximum rows per class, redistributing the unused share of smaller classes to larger ones."""
    for num_allocated, count in enumerate(sorted(counts)):
        quota = row_budget / (len(counts) - num_allocated)
        if count >= quota:
            return quota
        row_budget -= count
    return max(counts, default=1)

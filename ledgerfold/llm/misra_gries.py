"""Find heavy-hitter candidates in a large stream using mergeable Misra-Gries summaries.

A summary with k counters underestimates any key's count by at most mass / (k + 1), where mass is the total count,
regardless of merge order (Agarwal et al., "Mergeable Summaries", 2012). Keys are hash-partitioned, and each partition
gets more than mass / threshold counters. There are therefore no false negatives, and a task keeps only about
1 / threshold of its input in memory.

A key consists of a partition ID and a 32-bit fingerprint. Collisions sum counts, so they only cause false positives.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.arrays import lexical_argsort, is_run_start, scale_hashes

COUNTERS_PER_PARTITION = 1 << 21
FINGERPRINT_BITS = 32
MAX_SIEVE_WORDS = 1 << 22

# Each row holds either a task's total count (`mass`) for a partition or a summary.
_SUMMARY_SCHEMA = "partition int, mass long, fingerprints array<int>, counts array<int>"


@dataclass(frozen=True)
class Summary:
    """A Misra-Gries summary. Any key's count, tracked or not, is underestimated by at most `error`."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    @classmethod
    def merged(cls, summaries: Sequence["Summary"], capacity: int) -> "Summary":
        """Sum the counters by key, then decrement all of them until at most `capacity` remain."""
        keys = np.concatenate([summary.keys for summary in summaries])
        order = lexical_argsort([keys])
        starts = np.flatnonzero(is_run_start(keys[order]))
        counts = np.add.reduceat(
            np.concatenate([summary.counts for summary in summaries])[order], starts
        )
        decrement = int(np.sort(counts)[-capacity - 1]) if len(counts) > capacity else 0
        retained = np.flatnonzero(counts > decrement)
        return cls(
            keys[order[starts[retained]]],
            counts[retained] - decrement,
            decrement + sum(s.error for s in summaries),
        )

    @classmethod
    def of_stream(cls, summaries: Iterable["Summary"], capacity: int) -> "Summary":
        """Merge a stream of summaries using O(`capacity`) memory."""
        pending = [cls(np.zeros(0, np.uint32), np.zeros(0, np.int64))]
        pending_size = 0
        for summary in summaries:
            pending.append(summary)
            pending_size += len(summary.keys)
            if pending_size > capacity:
                pending = [cls.merged(pending, capacity)]
                pending_size = 0
        return cls.merged(pending, capacity)

    def may_reach(self, threshold: int) -> np.ndarray:
        return self.keys[self.counts + self.error >= threshold]


@dataclass(frozen=True)
class HeavyHitters:
    """Finds hashes that occur at least `threshold` times, using `partitions` hash partitions."""

    threshold: int
    partitions: int

    @classmethod
    def for_mass(cls, spark: SparkSession, threshold: int, mass: int) -> "HeavyHitters":
        """Create an instance with enough partitions to keep summaries small for a stream of up to `mass` hashes."""
        min_partitions = -(-mass // (threshold * COUNTERS_PER_PARTITION))
        return cls(
            threshold,
            max(min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))),
        )

    def keys_of(self, hashes: np.ndarray) -> np.ndarray:
        return scale_hashes(hashes, self.partitions) << FINGERPRINT_BITS | hashes & (
            (1 << FINGERPRINT_BITS) - 1
        )

    def survivors(
        self, df: DataFrame, hash_fn: Callable[[Iterator], Iterable[np.ndarray]]
    ) -> DataFrame:
        """Return the `key` of every frequent hash, plus some false positives.

        `hash_fn` maps Arrow batches to blocks of hashes.
        """
        summaries = df.mapInArrow(
            lambda batches: self._summarize(hash_fn(batches)), _SUMMARY_SCHEMA
        )
        partitioned = summaries.repartitionById(self.partitions, "partition")
        return partitioned.sortWithinPartitions(
            "partition", F.isnull("mass")
        ).mapInArrow(self._merge, "key long")

    def _summarize(self, blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Yield a summary per block and partition, then each partition's total mass.

        Counts are capped at the threshold, which is enough to qualify, so hot keys barely inflate the mass.
        """
        masses = Counter()
        for hashes in filter(len, blocks):
            keys = np.sort(self.keys_of(hashes))
            starts = np.flatnonzero(is_run_start(keys))
            keys, counts = keys[starts], np.minimum(
                np.diff(starts, append=len(keys)), self.threshold
            )
            partition_starts = np.flatnonzero(is_run_start(keys >> FINGERPRINT_BITS))
            partitions = (keys[partition_starts] >> FINGERPRINT_BITS).tolist()
            masses.update(
                dict(
                    zip(partitions, np.add.reduceat(counts, partition_starts).tolist())
                )
            )
            to_lists = partial(
                pa.ListArray.from_arrays,
                np.append(partition_starts, len(keys)).astype(np.int32),
            )
            yield _rows(
                partitions,
                fingerprints=to_lists(keys.astype(np.int32)),
                counts=to_lists(counts.astype(np.int32)),
            )
        yield _rows(list(masses), mass=pa.array(masses.values(), pa.int64()))

    def _merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (partition, has_mass), group in groupby(
            rows, lambda row: (row[0].as_py(), row[1].is_valid)
        ):
            if has_mass:
                capacity = (
                    sum(mass.as_py() for mass in map(itemgetter(1), group))
                    // self.threshold
                    + 1
                )
                continue
            summaries = (
                Summary(
                    fingerprints.values.to_numpy().view(np.uint32),
                    counts.values.to_numpy(),
                )
                for _, _, fingerprints, counts in group
            )
            candidates = Summary.of_stream(summaries, capacity).may_reach(
                self.threshold
            )
            yield pa.record_batch(
                {"key": partition << FINGERPRINT_BITS | candidates.astype(np.int64)}
            )


def _rows(partitions: list[int], **columns: pa.Array) -> pa.RecordBatch:
    types = {
        "mass": pa.int64(),
        "fingerprints": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
    null_columns = {
        name: pa.nulls(len(partitions), dtype) for name, dtype in types.items()
    }
    return pa.record_batch(
        {"partition": pa.array(partitions, pa.int32())} | null_columns | columns
    )


def build_bloom_filter(candidates: DataFrame) -> np.ndarray:
    """Build a Bloom filter of at most `MAX_SIEVE_WORDS` words for `might_contain`.

    Too many keys raise the false positive rate but never cause false negatives.
    """
    n_words = min(candidates.count() // 2 + 1, MAX_SIEVE_WORDS)
    bit_mask = F.expr(
        "shiftleft(1L, int(key & 63)) | shiftleft(1L, int(shiftright(key, 6) & 63))"
    )
    nonzero_words = (
        candidates.groupBy(F.shiftright("key", 12) % n_words)
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bloom_filter


def might_contain(bloom_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
    words = bloom_filter[(keys >> 12) % len(bloom_filter)]
    return (words >> (keys & 63) & words >> (keys >> 6 & 63) & 1).astype(bool)

"""Assign rows to exact-size splits by a random key, without sorting or shuffling the rows.

Each split is a range of the random key, with cutoffs found by radix selection. The first
aggregation counts each label's keys by their leading bits. Each later pass examines more bits, but
only in buckets that contain a split boundary. A trillion rows take five such passes, and each reads
just two narrow columns.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.operators.checks import DataQualityError

Quotas = Mapping[Hashable, Sequence[int]]

# Number of low-order key bits ignored by each successive pass.
_RADIX_SHIFTS = (54, 42, 30, 18, 6, 0)


class _Bucket(NamedTuple):
    """A radix bucket: the rows of one label whose random key satisfies ``key >> shift == prefix``."""

    prefix: int
    shift: int
    rows_before: int


@dataclass(frozen=True)
class SplitBoundaries:
    """Per-label split ``sizes`` and the key ``cutoffs`` where each split after the first starts."""

    label: Column
    number: Column
    sizes: Quotas
    cutoffs: Quotas

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        label: Column,
        random_key: Column,
        compute_sizes: Callable[[Mapping[Hashable, int]], Quotas],
    ) -> SplitBoundaries:
        """Compute each label's split boundaries over a 64-bit ``random_key``.

        ``rows`` must be materialized and have few distinct labels; null counts as a label.
        ``compute_sizes`` maps per-label row counts to per-label split sizes.
        """
        counts = _count_buckets(rows, label, random_key, _RADIX_SHIFTS[0])
        totals = {
            label_value: sum(count for _, count in buckets)
            for label_value, buckets in counts.items()
        }
        sizes = compute_sizes(totals)
        boundaries = {
            (label_value, rank): _find_bucket_by_rank(
                rank, counts[label_value], _RADIX_SHIFTS[0], 0
            )
            for label_value, split_sizes in sizes.items()
            for rank in accumulate(split_sizes)
            if rank < totals[label_value]
        }
        for shift in _RADIX_SHIFTS[1:]:
            if not (
                unresolved := {
                    key: bucket
                    for key, bucket in boundaries.items()
                    if bucket.rows_before < key[1]
                }
            ):
                break
            bucket_filters = (
                label.eqNullSafe(label_value)
                & (F.shiftright(random_key, bucket.shift) == bucket.prefix)
                for (label_value, _), bucket in unresolved.items()
            )
            counts = _count_buckets(
                rows.where(reduce(or_, bucket_filters)), label, random_key, shift
            )
            for (label_value, rank), bucket in unresolved.items():
                sub_buckets = [
                    pair
                    for pair in counts[label_value]
                    if pair[0] >> (bucket.shift - shift) == bucket.prefix
                ]
                boundaries[label_value, rank] = _find_bucket_by_rank(
                    rank, sub_buckets, shift, bucket.rows_before
                )
        if any(bucket.rows_before < rank for (_, rank), bucket in boundaries.items()):
            raise DataQualityError(
                "a cut falls between rows that drew the same; try another seed"
            )

        def get_cutoffs(label_value: Hashable) -> list[int]:
            buckets = (
                boundaries[label_value, rank]
                for rank in accumulate(sizes[label_value])
                if rank < totals[label_value]
            )
            return [bucket.prefix << bucket.shift for bucket in buckets]

        return cls(
            label,
            random_key,
            sizes,
            {label_value: get_cutoffs(label_value) for label_value in sizes},
        )

    def pile(self) -> Column:
        """Return each row's 0-based split index."""

        def count_cutoffs_reached(label_value: Hashable) -> Column:
            return sum(
                (
                    (self.number >= cutoff).cast("int")
                    for cutoff in self.cutoffs[label_value]
                ),
                F.lit(0),
            )

        return self._by_label(count_cutoffs_reached).cast("int")

    def rows(self, split_indices: Iterable[int]) -> Column:
        """Return the combined size of the given splits for each row's label."""
        row_count = self._by_label(
            lambda label_value: F.lit(
                sum(self.sizes[label_value][index] for index in split_indices)
            )
        )
        return row_count.cast("bigint")

    def _by_label(self, build_expr: Callable[[Hashable], Column]) -> Column:
        cases = (
            F.when(self.label.eqNullSafe(label_value), build_expr(label_value))
            for label_value in self.sizes
        )
        return F.coalesce(*cases, F.lit(None))


def _count_buckets(
    rows: DataFrame, label: Column, random_key: Column, shift: int
) -> dict[Hashable, list[tuple[int, int]]]:
    """Return each label's non-empty buckets as (prefix, row count) pairs, sorted by prefix."""
    bucket_rows = rows.groupBy(label, F.shiftright(random_key, shift)).count().collect()
    counts = defaultdict(list)
    for label_value, prefix, count in sorted(bucket_rows, key=lambda row: row[1]):
        counts[label_value].append((prefix, count))
    return counts


def _find_bucket_by_rank(
    rank: int, counts: Sequence[tuple[int, int]], shift: int, rows_before: int
) -> _Bucket:
    """Return the bucket containing the row at the 0-based ``rank``."""
    offsets = list(accumulate((count for _, count in counts), initial=rows_before))
    index = bisect_right(offsets, rank) - 1
    return _Bucket(counts[index][0], shift, offsets[index])

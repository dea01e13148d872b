"""Bin completion (Korf, 2003): branch-and-bound bin packing that fills one bin at a time.

Bins and completions are represented as lists of sizes, since equal-sized items are interchangeable.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import islice

Bins = list[list[int]]


def pack_by_bin_completion(
    sizes: Sequence[int], capacity: int, max_fillings: float
) -> Bins:
    """Pack `sizes`, each between 1 and `capacity`, into the fewest bins the search can find.

    Best-fit decreasing provides the initial incumbent. The search opens a bin with the largest
    remaining item and tries its undominated completions, fullest first. It backtracks once the
    accumulated waste rules out improving on the incumbent. The result is optimal unless the search
    needs more than `max_fillings` completions, in which case the best packing so far is returned.
    """
    best = pack_best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    remaining = sorted(sizes)
    bins = []
    resume_offsets = []
    waste = 0
    offset = 0
    while len(best) > lower_bound:
        waste_budget = (len(best) - 1) * capacity - total_size - waste
        next_bin = None
        if not remaining:
            best = list(bins)
        elif waste_budget >= 0:
            free_space = capacity - remaining[-1]
            candidates = remaining[:-1]
            max_fillings -= offset + 1
            for completion in islice(
                generate_completions(candidates, free_space, waste_budget), offset, None
            ):
                offset += 1
                if max_fillings < 0 or not is_dominated(
                    completion, candidates, free_space
                ):
                    next_bin = [remaining[-1], *completion]
                    break
                max_fillings -= 1
        if max_fillings < 0 or not (next_bin or bins):
            break
        if next_bin:
            bins.append(next_bin)
            resume_offsets.append(offset)
            waste = waste + capacity - sum(next_bin)
            offset = 0
            for size in next_bin:
                del remaining[bisect_left(remaining, size)]
        else:
            removed_bin = bins.pop()
            waste = waste - capacity + sum(removed_bin)
            offset = resume_offsets.pop()
            for size in removed_bin:
                insort(remaining, size)
    return best


def pack_best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Place each item, largest first, in the fullest bin that can hold it."""
    bins, open_bins = [], []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(open_bins, (size, 0))
        free_space, bin_index = (
            open_bins.pop(position)
            if position < len(open_bins)
            else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_index))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from total size plus unavoidable waste by large items."""
    sorted_sizes = sorted(sizes)
    waste = small_total = small_index = 0
    for size in reversed(sorted_sizes[bisect_right(sorted_sizes, capacity // 2) :]):
        free_space = capacity - size
        while sorted_sizes[small_index] <= free_space:
            small_total += sorted_sizes[small_index]
            small_index += 1
        waste += max(free_space - small_total, 0)
        small_total = max(small_total - free_space, 0)
    return -(-(sum(sizes) + waste) // capacity)


def generate_completions(
    sorted_sizes: list[int], free_space: int, max_waste: int
) -> Iterator[list[int]]:
    """Yield item subsets that leave at most `max_waste` of `free_space` unused, fullest first.

    Ties are ordered by smallest item, descending, which saves small items for later bins. A single
    item that fills the space exactly dominates every other completion.
    """
    descending = sorted_sizes[: bisect_right(sorted_sizes, free_space)][::-1]
    if descending[:1] == [free_space]:
        yield [free_space]
        return
    # Subset-sum bitsets: bit s of reachable[n] is set if a subset of the n largest items sums to s.
    reachable, sum_mask = [1], (2 << free_space) - 1

    def generate_subsets(target: int, count: int) -> Iterator[list[int]]:
        """Yield subsets of the `count` largest items that sum to `target`, grouping equal sizes."""
        if not target:
            yield []
            return
        run_start = 0
        for index, size in enumerate(islice(descending, count)):
            if index + 1 == len(reachable):
                reachable.append((reachable[-1] | reachable[-1] << size) & sum_mask)
            run_start = run_start if size == descending[run_start] else index
            copies = index - run_start + 1
            remainder = target - copies * size
            if remainder >= 0 and reachable[run_start] >> remainder & 1:
                yield from (
                    subset + [size] * copies
                    for subset in generate_subsets(remainder, run_start)
                )

    yield from generate_subsets(free_space, len(descending))
    for target in range(free_space - 1, max(free_space - max_waste, 0) - 1, -1):
        if reachable[-1] >> target & 1:
            yield from generate_subsets(target, len(descending))


def is_dominated(
    completion: list[int], sorted_sizes: list[int], free_space: int
) -> bool:
    """Return whether an excluded item could be added, or replace included items with no extra waste."""
    slack = free_space - sum(completion)
    single_sizes, multi_item_sums = set(), set()
    for size in completion:
        multi_item_sums |= {
            size + subtotal for subtotal in single_sizes | multi_item_sums
        }
        single_sizes.add(size)
    size_ranges = [(subtotal + 1, subtotal + slack) for subtotal in single_sizes | {0}]
    size_ranges += [(subtotal, subtotal + slack) for subtotal in multi_item_sums]
    included = sorted(completion)
    return any(
        _count(sorted_sizes, low, high) > _count(included, low, high)
        for low, high in size_ranges
    )


def _count(sorted_sizes: list[int], low: int, high: int) -> int:
    return bisect_right(sorted_sizes, high) - bisect_left(sorted_sizes, low)

"""Bin completion for one shard's items (Korf, "A new algorithm for optimal bin packing", 2002).

Best-fit decreasing provides the initial incumbent. The branch-and-bound search then completes one
bin at a time around the largest remaining item, trying only undominated completions. A branch is
pruned once its waste rules out a packing with one bin fewer than the incumbent.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

Bins = list[list[int]]

# Completions are generated in rounds of at most this many steps and sorted by waste in each round.
_STEPS_PER_ROUND = 400


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Assign each item, largest first, to the fullest bin it fits in."""
    bins, residuals = [], []
    for size in sorted(sizes, reverse=True):
        idx = bisect_left(residuals, (size, 0))
        if idx == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_idx = residuals.pop(idx)
        bins[bin_idx].append(size)
        insort(residuals, (residual - size, bin_idx))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the waste left even if small items are split."""
    sorted_sizes = sorted(sizes)
    small_idx = 0
    large_idx = len(sorted_sizes) - 1
    carry = 0
    waste = 0
    while small_idx <= large_idx and 2 * sorted_sizes[large_idx] > capacity:
        residual = capacity - sorted_sizes[large_idx]
        while sorted_sizes[small_idx] <= residual:
            carry += sorted_sizes[small_idx]
            small_idx += 1
        waste += max(residual - carry, 0)
        carry = max(carry - residual, 0)
        large_idx -= 1
    return -(-(sum(sorted_sizes) + waste) // capacity)


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Return the best packing found in `max_steps`, which is optimal if the search ends sooner."""
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self._capacity = capacity
        self._steps_left = max_steps
        self._left = sorted(sizes)
        self._left_total = sum(sizes)
        self._closed: Bins = []
        self._incumbent = best_fit_decreasing(sizes, capacity)

    def run(self) -> Bins:
        lower_bound = bin_count_lower_bound(self._left, self._capacity)
        stack, deepest_partial = [self._fillings()], []
        while stack and len(self._incumbent) > lower_bound:
            completion = next(stack[-1], None)
            if completion is None:
                if len(self._closed) > len(deepest_partial):
                    deepest_partial = list(self._closed)
                    self._offer(
                        deepest_partial
                        + best_fit_decreasing(self._left, self._capacity)
                    )
                    self._steps_left -= len(self._left)
                stack.pop()
                if stack:
                    self._reopen()
            else:
                self._close(completion)
                if not self._left:
                    self._offer(list(self._closed))
                stack.append(self._fillings())
        return self._incumbent

    def _offer(self, bins: Bins) -> None:
        self._incumbent = min(self._incumbent, bins, key=len)

    def _close(self, completion: list[int]) -> None:
        self._closed.append(completion)
        self._left_total -= sum(completion)
        for size in completion:
            del self._left[bisect_right(self._left, size) - 1]

    def _reopen(self) -> None:
        completion = self._closed.pop()
        self._left_total += sum(completion)
        for size in completion:
            insort(self._left, size)

    def _affordable_waste(self) -> int:
        """Return the maximum waste across the remaining bins that still beats the incumbent."""
        n_bins = len(self._incumbent) - 1 - len(self._closed)
        return n_bins * self._capacity - self._left_total

    def _fillings(self) -> Iterator[list[int]]:
        """Yield undominated completions for the largest remaining item within the waste budget.

        Within each round, completions with less waste come first.
        """
        if not self._left:
            return
        largest = self._left[-1]
        for candidates in self._rounds(self._capacity - largest):
            for waste, subset in sorted(candidates, key=lambda candidate: candidate[0]):
                if self._steps_left <= 0 or waste > self._affordable_waste():
                    break
                if not self._is_dominated(subset, waste):
                    yield [largest, *subset]

    def _rounds(self, residual: int) -> Iterator[list[tuple[int, list[int]]]]:
        """Yield rounds of (waste, subset) pairs for subsets that no smaller item can extend.

        An exact fit ends the round early.
        """
        remaining = self._left
        indices = []
        candidates = []
        end, was_extended = len(remaining) - 1, True
        while self._steps_left > 0 and (max_waste := self._affordable_waste()) >= 0:
            for _ in range(_STEPS_PER_ROUND):
                self._steps_left -= 1
                n_fitting = bisect_right(remaining, residual, 0, end)
                if (
                    n_fitting
                    and n_fitting * remaining[n_fitting - 1] >= residual - max_waste
                ):
                    end, was_extended = n_fitting - 1, True
                    indices.append(end)
                    residual -= remaining[end]
                    continue
                is_full = was_extended and residual == 0
                if was_extended and residual <= max_waste:
                    candidates.append((residual, [remaining[idx] for idx in indices]))
                if not indices:
                    yield candidates
                    return
                size = remaining[indices.pop()]
                residual += size
                end = bisect_left(remaining, size)
                was_extended = False
                if is_full:
                    break
            yield candidates
            candidates = []

    def _is_dominated(self, subset: list[int], waste: int) -> bool:
        """Check whether an excluded item could be added to the bin or replace some of its items."""
        included, end = subset[::-1], len(self._left) - 1

        def has_excluded_in_range(low: int, high: int) -> bool:
            self._steps_left -= 1
            n_items = bisect_right(self._left, high, 0, end) - bisect_left(
                self._left, low, 0, end
            )
            return n_items > bisect_right(included, high) - bisect_left(included, low)

        if any(has_excluded_in_range(size + 1, size + waste) for size in {0, *subset}):
            return True
        # Subset-sum bitsets: bit s is set if one item has size s, or if multiple items sum to s.
        single_item_sums = multi_item_sums = 0
        for size in subset:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        while multi_item_sums:
            subset_sum = multi_item_sums.bit_length() - 1
            if has_excluded_in_range(subset_sum, subset_sum + waste):
                return True
            multi_item_sums ^= 1 << subset_sum
        return False

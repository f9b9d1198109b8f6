"""Bin packing by bin completion (Korf, 2002), starting from a best-fit decreasing solution.

The search completes one bin at a time, starting with the largest remaining item. It tries only
undominated completions, fullest first, and prunes a branch once the waste so far plus a lower
bound on the remaining waste rules out using fewer bins. Items of equal size are interchangeable,
so they are tracked as counts per size. Sets of sizes or sums are stored as integer bitsets.
"""

from collections.abc import Iterator, Sequence

import numpy as np

BinContents = tuple[int, ...]


def pack_best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[BinContents]:
    """Pack items in decreasing size order, placing each in the fullest bin that fits it."""
    bins_by_free_space: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := free_space_mask >> size:
            free_space = size + (feasible_mask & -feasible_mask).bit_length() - 1
            items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, items = capacity, []
        items.append(size)
        bins_by_free_space[free_space - size].append(items)
        free_space_mask |= 1 << (free_space - size)
    return [tuple(items) for bins in bins_by_free_space for items in bins]


def pack_with_bin_completion(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[BinContents]:
    """Pack items of sizes 1 to `capacity` into the fewest bins found in `max_steps` search steps.

    Packs every item and never uses more bins than `pack_best_fit_decreasing`. The result is
    optimal if the search finishes before exhausting its step budget.
    """
    return _BinCompletionSearch(sizes, capacity, max_steps).run()


class _BinCompletionSearch:
    """Depth-first branch-and-bound search.

    While a completion generator is suspended, the items it last yielded stay removed from the
    remaining items.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self._capacity = capacity
        self._total = sum(sizes)
        self._steps = max_steps
        self._stock = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
        self._in_stock = sum(1 << size for size in set(sizes))
        self._best = pack_best_fit_decreasing(sizes, capacity)

    def run(self) -> list[BinContents]:
        lower_bound = -(-(self._total + self._unavoidable_waste()) // self._capacity)
        path: list[BinContents] = []
        stack = [(self._fillings(0), 0)]
        while stack and len(self._best) > lower_bound and self._steps > 0:
            completions, total_waste = stack[-1]
            del path[len(stack) - 1 :]
            if (completion := next(completions, None)) is None:
                stack.pop()
                continue
            path.append(completion)
            total_waste += self._capacity - sum(completion)
            if self._in_stock:
                stack.append((self._fillings(total_waste), total_waste))
            elif len(path) < len(self._best):
                self._best = list(path)
        return self._best

    def _spare(self, total_waste: int) -> int:
        """Return the waste budget left for a packing with one bin fewer than the best so far."""
        return (len(self._best) - 1) * self._capacity - self._total - total_waste

    def _unavoidable_waste(self) -> int:
        """Return a lower bound on waste: unfillable space in bins with items over half capacity."""
        gaps = np.arange((self._capacity + 1) // 2)
        unfilled = gaps * (self._stock[::-1][: len(gaps)] - self._stock[: len(gaps)])
        return int(unfilled.cumsum().max())

    def _fillings(self, total_waste: int) -> Iterator[BinContents]:
        """Yield undominated completions for the largest remaining item, within the waste budget."""
        largest = self._in_stock.bit_length() - 1
        free_space = self._capacity - largest
        self._move(largest, -1)
        if self._in_stock >> free_space & 1:
            # A single item that fits exactly dominates every other completion.
            self._move(free_space, -1)
            yield largest, free_space
            self._move(free_space, 1)
        elif self._unavoidable_waste() <= self._spare(total_waste):
            reachable = self._reachable_sums(free_space)
            for waste in range(free_space + 1):
                if waste > self._spare(total_waste):
                    break
                for subset in self._subsets(free_space - waste, free_space, reachable):
                    if not self._is_dominated(subset, waste):
                        yield largest, *subset
        self._move(largest, 1)

    def _reachable_sums(self, max_sum: int) -> list[int]:
        """Return, per size, a bitset of subset sums up to `max_sum` using items up to that size."""
        sums = 1
        limit_mask = (2 << max_sum) - 1
        sums_by_size = [1]
        for size, count in enumerate(self._stock[1 : max_sum + 1].tolist(), 1):
            for _ in range(count):
                if sums == (sums := sums | sums << size & limit_mask):
                    break
            sums_by_size.append(sums)
        return sums_by_size

    def _subsets(
        self, target: int, max_size: int, reachable: list[int]
    ) -> Iterator[BinContents]:
        """Yield subsets that sum to `target` using items up to `max_size`, largest items first."""
        if target == 0:
            yield ()
            return
        sizes = self._in_stock & ((2 << min(max_size, target)) - 1)
        while sizes and self._steps > 0:
            size = sizes.bit_length() - 1
            if not reachable[size] >> target & 1:
                return
            sizes ^= 1 << size
            for count in range(min(int(self._stock[size]), target // size), 0, -1):
                if reachable[size - 1] >> (target - count * size) & 1:
                    self._move(size, -count)
                    for smaller_items in self._subsets(
                        target - count * size, size - 1, reachable
                    ):
                        yield (size,) * count + smaller_items
                    self._move(size, count)

    def _is_dominated(self, items: BinContents, waste: int) -> bool:
        """Check if a remaining item could be added, replace a smaller item, or replace several."""
        item_sizes, multi_item_sums = 0, 0
        for size in items:
            item_sizes, multi_item_sums = (
                item_sizes | 1 << size,
                multi_item_sums | (item_sizes | multi_item_sums) << size,
            )
        subset_sums = 1 | item_sizes | multi_item_sums
        return bool(multi_item_sums & self._in_stock) or any(
            subset_sums << delta & self._in_stock for delta in range(1, waste + 1)
        )

    def _move(self, size: int, count: int) -> None:
        """Adjust the remaining items of `size` by `count`. A removal costs one search step."""
        self._steps -= count < 0
        self._stock[size] += count
        if self._stock[size] in (0, count):
            self._in_stock ^= 1 << size

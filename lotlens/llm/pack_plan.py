"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

Lengths are quantized into cells, at most a few hundred per window, so planning time and memory are independent of the
number of pieces.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

# (piece lengths packed into one window, number of windows that use this combination)
Pattern = tuple[tuple[int, ...], int]

_TOLERANCE = 1e-10


def enumerate_exact_packings(
    capacity: int, depth: int, max_length: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield all combinations of at most ``depth`` lengths that sum to ``capacity``, each in descending order."""
    for first in range(
        min(capacity, max_length or capacity), (capacity - 1) // depth, -1
    ):
        if first == capacity:
            yield (first,)
        else:
            yield from (
                (first, *rest)
                for rest in enumerate_exact_packings(capacity - first, depth - 1, first)
            )


def solve_repeat_counts(packings: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Find the non-negative repeat counts that best fit the histogram, using the Lawson-Hanson active set method.

    ``packings`` has one zero-padded combination per row. Residuals are weighted by length, since short pieces are easy
    to place afterwards. There are no more nonzero counts than lengths, so the rounding error is small.
    """
    weights = np.arange(len(histogram)) / len(histogram)
    scale = max(histogram.max(), 1)
    target = weights * histogram / scale
    selected = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    columns = np.zeros((len(histogram), 0))
    residual, error = target, np.inf
    while residual @ residual < error:
        error = residual @ residual
        gains = sum((weights * residual)[lengths] for lengths in packings.T)
        gains[selected] = 0
        best = gains.argmax()
        if gains[best] <= _TOLERANCE:
            break
        selected = np.append(selected, best)
        repeats = np.append(repeats, 0.0)
        columns = np.column_stack(
            [columns, weights * np.bincount(packings[best], minlength=len(histogram))]
        )
        while (solution := _least_squares(columns, target)).min(initial=1) <= 0:
            # Step towards the unconstrained solution until a count reaches 0, then drop that combination.
            step_sizes = np.where(
                solution <= 0,
                repeats / np.maximum(repeats - solution, _TOLERANCE**2),
                np.inf,
            )
            keep_mask = np.arange(len(selected)) != step_sizes.argmin()
            repeats = (repeats + step_sizes.min() * (solution - repeats))[keep_mask]
            selected = selected[keep_mask]
            columns = columns[:, keep_mask]
        repeats, residual = solution, target - columns @ solution
    return np.bincount(selected, repeats * scale, len(packings))


def _least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    gram = columns.T @ columns
    return np.linalg.solve(gram + 1e-13 * np.eye(len(gram)), columns.T @ target)


def pack_greedily(histogram: np.ndarray) -> list[Pattern]:
    """Run best-fit decreasing bin packing, placing pieces of equal length in bulk."""
    window = len(histogram) - 1
    by_free_space: dict[int, list[Pattern]] = defaultdict(list)
    for length in range(window, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                (space for space in range(length, window) if by_free_space[space]),
                window,
            )
            lengths, n_windows = (
                by_free_space[free_space].pop()
                if free_space < window
                else ((), remaining)
            )
            per_window = min(free_space // length, remaining)
            n_filled = min(n_windows, remaining // per_window)
            by_free_space[free_space - per_window * length].append(
                (lengths + (length,) * per_window, n_filled)
            )
            if lengths and n_filled < n_windows:
                by_free_space[free_space].append((lengths, n_windows - n_filled))
            remaining -= per_window * n_filled
    return [
        pattern for space in sorted(by_free_space) for pattern in by_free_space[space]
    ]


def plan_windows(histogram: np.ndarray, depth: int) -> list[Pattern]:
    """Return patterns with exactly one slot per piece. ``histogram[k]`` counts pieces of k cells, up to a window."""
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    patterns: list[Pattern] = [((window,), int(remaining[window]))]
    remaining[window] = 0
    packings = list(enumerate_exact_packings(window, depth))
    repeats = solve_repeat_counts(
        np.array(
            [packing + (0,) * (depth - len(packing)) for packing in packings], order="F"
        ),
        remaining,
    )
    for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths, per_window = np.unique(packings[i], return_counts=True)
        n_windows = min(
            round(repeats[i]), int((remaining[lengths] // per_window).min())
        )
        remaining[lengths] -= n_windows * per_window
        patterns.append((packings[i], n_windows))
    return [pattern for pattern in patterns + pack_greedily(remaining) if pattern[1]]

"""Plan sequence packing from the length histogram alone (Krell et al., 2021).

A *pattern* lists the lengths of the chunks packed into one sequence. Planning cost depends on the
sequence capacity, not on the corpus size.
"""

from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]

# Stop fitting once every pattern's total residual is below this count; rounding error is larger.
_PIECE_COUNT_TOLERANCE = 0.5

_ROWS_IN_CACHE = 32


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return patterns and repeat counts that pack every chunk exactly once.

    ``histogram[n]`` is the number of chunks of length ``n``, up to the capacity. Repeat counts of
    the patterns that fill a sequence exactly are fitted to it, rounded down and capped by the
    available chunks. The remainder is packed with best-fit decreasing.
    """
    remaining = histogram.astype(np.int64)
    patterns = enumerate_full_patterns(np.flatnonzero(histogram), len(histogram) - 1)
    selected, repeats = fit_repeats(patterns, histogram.astype(np.float64))
    plan: Counter[Pattern] = Counter()
    for index in np.argsort(-repeats, kind="stable"):
        pattern = tuple(int(length) for length in patterns[selected[index]] if length)
        available = (
            remaining[length] // uses for length, uses in Counter(pattern).items()
        )
        if count := int(min(np.floor(repeats[index] + 1e-6), *available)):
            plan[pattern] = count
            np.subtract.at(remaining, list(pattern), count)
    return plan + best_fit_decreasing(remaining)


def enumerate_full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """List all ways to sum up to three ``lengths`` to ``capacity``, longest first, zero-padded."""
    choices = np.r_[0, lengths]
    shortest, middle = (choices[index] for index in np.triu_indices(len(choices)))
    longest = capacity - middle - shortest
    is_valid = (longest >= middle) & np.isin(longest, lengths)
    return np.column_stack([longest, middle, shortest])[is_valid]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pattern indices and repeat counts fitted by Lawson-Hanson non-negative least squares.

    The active set holds no more patterns than there are lengths, which keeps rounding loss small.
    """
    active = _ActiveSet(patterns, histogram)
    repeats = np.zeros(0)
    columns = np.ascontiguousarray(patterns.T)
    for _ in range(min(3 * len(patterns), 10 * len(histogram))):
        residual = histogram - active.pieces_used(repeats)
        gain = residual[columns[0]] + residual[columns[1]] + residual[columns[2]]
        if gain[best := int(gain.argmax())] < _PIECE_COUNT_TOLERANCE or not active.add(
            best
        ):
            break
        repeats = np.r_[repeats, 0]
        while (unconstrained := active.least_squares).min() < 0:
            steps = np.full(len(unconstrained), np.inf)
            np.divide(
                repeats, repeats - unconstrained, out=steps, where=unconstrained < 0
            )
            blocking_idx = int(steps.argmin())
            repeats = _swap_remove(
                repeats + steps.min() * (unconstrained - repeats), blocking_idx
            )
            active.remove(blocking_idx)
        repeats = unconstrained
    return active.members, repeats


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack chunks in bulk, longest first, into the fullest sequences that have enough space."""
    capacity = len(histogram) - 1
    bins_by_space: defaultdict[int, Counter[Pattern]] = defaultdict(Counter)
    for length in map(int, np.flatnonzero(histogram)[::-1]):
        remaining, space = int(histogram[length]), length
        while remaining:
            while space < capacity and not bins_by_space[space]:
                space += 1
            pattern, num_bins = (
                bins_by_space[space].popitem() if space < capacity else ((), remaining)
            )
            per_bin = min(space // length, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            bins_by_space[space - per_bin * length][
                pattern + (length,) * per_bin
            ] += num_filled
            if pattern and num_filled < num_bins:
                bins_by_space[space][pattern] = num_bins - num_filled
            remaining -= num_filled * per_bin
    return Counter(
        {pattern: n for group in bins_by_space.values() for pattern, n in group.items()}
    )


class _ActiveSet:
    """The active patterns and their ``least_squares`` repeat counts, which may be negative.

    Maintains a matrix ``T`` such that ``T'T`` is the inverse of their Gram matrix. Adding or
    removing a pattern adds or removes a row of ``T`` and shifts the solution by a multiple of it.
    """

    def __init__(self, patterns: np.ndarray, histogram: np.ndarray):
        self._patterns = patterns
        self._histogram = histogram
        self._demand = histogram[patterns].sum(axis=1)
        self._space = np.zeros((len(histogram), len(histogram)))
        self.members = np.zeros(0, int)
        self.least_squares = np.zeros(0)

    def pieces_used(self, repeats: np.ndarray) -> np.ndarray:
        lengths = self._patterns[self.members].ravel()
        return np.r_[
            0, np.bincount(lengths, np.repeat(repeats, 3), len(self._histogram))[1:]
        ]

    def add(self, member: int) -> bool:
        """Add a pattern, or return False if it is a linear combination of the active patterns."""
        size = len(self.members)
        factor = self._space[:size, :size]
        column = np.r_[
            0.0, np.bincount(self._patterns[member], None, len(self._histogram))[1:]
        ]
        overlaps = column[self._patterns[self.members]].sum(axis=1)
        projection = factor[:, overlaps > 0] @ overlaps[overlaps > 0]
        if (residual_sq_norm := column @ column - projection @ projection) < 1e-9:
            return False
        row = np.r_[-projection @ factor, 1] / np.sqrt(residual_sq_norm)
        self._space[size, : size + 1], self._space[:size, size] = row, 0
        self.members = np.r_[self.members, member]
        self.least_squares = np.r_[self.least_squares, 0] + row * (
            row @ self._demand[self.members]
        )
        return True

    def remove(self, index: int) -> None:
        """Isolate the pattern in the last row with a Householder reflection, then drop both."""
        factor = self._space[: len(self.members), : len(self.members)]
        reflector = factor[:, index].copy()
        reflector[-1] += np.copysign(np.linalg.norm(reflector), reflector[-1])
        scaled_projection = 2 / (reflector @ reflector) * (reflector @ factor)
        for start in range(np.flatnonzero(reflector)[0], len(factor), _ROWS_IN_CACHE):
            rows = slice(start, start + _ROWS_IN_CACHE)
            factor[rows] -= reflector[rows, None] * scaled_projection
        delta = factor[-1] * (factor[-1] @ self._demand[self.members])
        self.least_squares = _swap_remove(self.least_squares - delta, index)
        self.members = _swap_remove(self.members, index)
        factor[:, index] = factor[:, -1]


def _swap_remove(values: np.ndarray, index: int) -> np.ndarray:
    """Overwrite ``values[index]`` in place with the last value and return the shortened view."""
    values[index] = values[-1]
    return values[:-1]

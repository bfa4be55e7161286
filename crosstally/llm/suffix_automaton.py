"""A generalised suffix automaton (Blumer et al., 1985) over all substrings of a set of items.

Each state represents the substrings that share the same end positions in the items. They are all
suffixes of the longest one, and the state's suffix link points to the next shorter suffixes.
Scanning a text therefore yields the longest match ending at each token in amortised constant time.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

_ROOT = 0
_NONE = -1


class SuffixAutomaton:
    """Matches item windows in texts. Item i's windows are its n-grams of ``widths[i]`` tokens.

    Tokens are non-negative integers; a negative token never matches. The automaton has fewer than
    two states per item token, stored in flat arrays that are cheap to serialise for tasks.
    """

    def __init__(self, items: Sequence[Sequence[int]], widths: Sequence[int]) -> None:
        builder = _Builder()
        for item in items:
            builder.add(item)
        self._lengths = builder.lengths
        self._links = builder.links
        self._move_bounds, self._tokens, self._targets = _flatten_pairs(
            m.items() for m in builder.moves
        )
        windows = builder.windows(items, widths)
        windows_by_state = (
            windows.get(state, ()) for state in range(len(self._lengths))
        )
        self._window_bounds, self._widths, self._items = _flatten_pairs(
            windows_by_state
        )
        self._nearest_window = array("i", [_ROOT]) * len(self._lengths)
        for state in sorted(
            range(1, len(self._lengths)), key=self._lengths.__getitem__
        ):
            inherited = self._nearest_window[self._links[state]]
            self._nearest_window[state] = state if state in windows else inherited

    def find(self, tokens: Iterable[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Return the disjoint spans covered by matching windows, and the matched item indices."""
        spans, longest_by_state = [], {}
        for stop, state, match_length in self._longest_matches(tokens):
            start = stop
            while state := self._nearest_window[state]:
                if window_indices := self._fitting(state, match_length):
                    start = min(start, stop - self._widths[window_indices[-1]])
                    longest_by_state[state] = max(
                        match_length, longest_by_state.get(state, 0)
                    )
                state = self._links[state]
            if start < stop:
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, stop))
        windows = (
            window
            for state_match in longest_by_state.items()
            for window in self._fitting(*state_match)
        )
        return spans, {self._items[window] for window in windows}

    def _fitting(self, state: int, match_length: int) -> range:
        """Return the indices of the state's windows that are no longer than the match."""
        start = self._window_bounds[state]
        stop = self._window_bounds[state + 1]
        return range(start, bisect_left(self._widths, match_length + 1, start, stop))

    def _longest_matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(stop, state, length)`` for each longest match that may end with a window."""
        bounds = self._move_bounds
        labels = self._tokens
        targets = self._targets
        links = self._links
        lengths = self._lengths
        nearest_window = self._nearest_window
        state, match_length = _ROOT, 0
        for stop, token in enumerate(tokens, 1):
            while True:
                end = bounds[state + 1]
                transition = bisect_left(labels, token, bounds[state], end)
                if transition < end and labels[transition] == token:
                    state = targets[transition]
                    match_length = match_length + 1
                    break
                if state == _ROOT:
                    break
                state = links[state]
                match_length = lengths[state]
            if nearest_window[state]:
                yield stop, state, match_length


class _Builder:
    """Builds the automaton online, restarting from the root for each item."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.lengths = array("i", [0])
        self.links = array("i", [_NONE])

    def add(self, item: Sequence[int]) -> None:
        last = _ROOT
        for token in item:
            has_transition = token in self.moves[last]
            last = (
                self._exact_target(last, token)
                if has_transition
                else self._extend(last, token)
            )

    def windows(
        self, items: Sequence[Sequence[int]], widths: Sequence[int]
    ) -> dict[int, list[tuple[int, int]]]:
        """Map each state that contains windows to their ``(width, item index)`` pairs."""
        windows_by_state = {}
        for item_index, (item, width) in enumerate(zip(items, widths, strict=True)):
            state, window = _ROOT, (width, item_index)
            for prefix_length, token in enumerate(item, 1):
                state = self.moves[state][token]
                while self.lengths[self.links[state]] >= width:
                    state = self.links[state]
                if (
                    prefix_length >= width
                    and window not in windows_by_state.setdefault(state, [])[-1:]
                ):
                    windows_by_state[state].append(window)
        return windows_by_state

    def _extend(self, state: int, token: int) -> int:
        new_state = self._new_state(self.lengths[state] + 1, _ROOT, {})
        while state != _NONE and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state != _NONE:
            self.links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Find or clone the state whose longest substring is that of ``state`` plus ``token``."""
        target = self.moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(length, self.links[target], dict(self.moves[target]))
        self.links[target] = clone
        while state != _NONE and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _new_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.lengths.append(length)
        self.links.append(suffix_link)
        return len(self.moves) - 1


def _flatten_pairs(
    rows: Iterable[Iterable[tuple[int, int]]],
) -> tuple[array, array, array]:
    """Sort each row of pairs and flatten to row bounds, first elements and second elements."""
    sizes = array("i")
    first_values = array("i")
    second_values = array("i")
    for pairs in map(sorted, rows):
        sizes.append(len(pairs))
        for first, second in pairs:
            first_values.append(first)
            second_values.append(second)
    return array("i", accumulate(sizes, initial=0)), first_values, second_values

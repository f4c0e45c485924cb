"""A generalised suffix automaton (Blumer et al. 1987) over the words of benchmark items, stored in flat arrays."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain


def _build_automaton(
    items: Iterable[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build the automaton word by word. Return each state's transitions, suffix link and longest substring length."""
    transitions, link, max_len = [{}], [-1], [0]

    def add_state(outgoing: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(outgoing)
        link.append(suffix_link)
        max_len.append(length)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning it if necessary."""
        target = transitions[state][word]
        if max_len[target] == max_len[state] + 1:
            return target
        clone = link[target] = add_state(
            dict(transitions[target]), link[target], max_len[state] + 1
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        return clone

    for item in items:
        last = 0
        for word in item:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, 0, max_len[last] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = get_or_clone_target(state, word)
    return transitions, link, max_len


class SuffixAutomaton:
    """Matches any substring of the items and maps each window to the items that contain it.

    A window is ``window`` consecutive words of an item, or an entire shorter item. It is identified by its state id.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        transitions, link, max_len = _build_automaton(items)
        self.window = window
        self.shortest_window = min([window, *(len(item) for item in items if item)])
        self.link = array("i", link)
        self.longest = array("i", max_len)
        self.first_move = array("i", accumulate(map(len, transitions), initial=0))
        self.move_words = array("i", chain.from_iterable(map(sorted, transitions)))
        self.move_targets = array(
            "i",
            (outgoing[word] for outgoing in transitions for word in sorted(outgoing)),
        )

        # Per state: the state ids of its ``window``-word suffix and its longest short-item suffix; 0 if there is none.
        self.full_window = array("i", [0]) * len(link)
        self.short_item = array("i", [0]) * len(link)
        states_by_length = sorted(range(1, len(link)), key=max_len.__getitem__)
        for state in states_by_length:
            self.full_window[state] = self.full_window[link[state]] or (
                state if max_len[state] >= window else 0
            )
        window_item_pairs = set()
        for item_index, item in enumerate(items):
            states = [state for state, _ in self.matches(item)]
            window_item_pairs.update(
                (self.full_window[state], item_index) for state in states[window - 1 :]
            )
            if 0 < len(item) < window:
                self.short_item[states[-1]] = states[-1]
                window_item_pairs.add((states[-1], item_index))
        for state in states_by_length:
            self.short_item[state] = (
                self.short_item[state] or self.short_item[link[state]]
            )
        sorted_pairs = sorted(window_item_pairs)
        self.owned, self.owners = (
            array("i", (pair[field] for pair in sorted_pairs)) for field in (0, 1)
        )

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest item substring ending at each word."""
        offsets = self.first_move
        labels = self.move_words
        targets = self.move_targets
        state = length = 0
        for word in words:
            while True:
                end = offsets[state + 1]
                index = bisect_left(labels, word, offsets[state], end)
                if index < end and labels[index] == word:
                    state, length = targets[index], length + 1
                    break
                if not state:
                    break
                state = self.link[state]
                length = self.longest[state]
            yield state, length

    def occurrences(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, window state) per window occurrence. Full windows report the start of the entire match."""
        window, short_item = self.window, self.short_item
        for end, (state, length) in enumerate(self.matches(words), 1):
            if length >= window:
                yield end - length, end, self.full_window[state]
            short_state = short_item[state]
            while short_state:
                if self.longest[short_state] <= length:
                    yield end - self.longest[short_state], end, short_state
                short_state = short_item[self.link[short_state]]

    def items_with(self, window: int) -> Sequence[int]:
        """Return the indices of the items that contain the window with the given state id."""
        return self.owners[
            bisect_left(self.owned, window) : bisect_left(self.owned, window + 1)
        ]

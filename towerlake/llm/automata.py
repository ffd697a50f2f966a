"""Probabilistic automata inferred from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994)."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import accumulate
from math import log, sqrt

import numpy as np

_END_SYMBOL = 256
_ALPHABET_SIZE = 257
_VECTORISE_THRESHOLD = 32


@dataclass(eq=False, slots=True)
class _State:
    """A state's visit count, outgoing symbol counts (including end of string) and transitions by symbol."""

    visits: int = 0
    symbols: Counter = field(default_factory=Counter)
    children: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Transition and log2 probability tables, indexed by state and byte. Column 256 is the end-of-string symbol.

    State 0 is the start state. A byte unseen in a state gets a small smoothed probability and leads to a sink state
    (the last row) in which all bytes are equally likely.
    """

    targets: np.ndarray
    bits: np.ndarray

    @classmethod
    def infer(
        cls, examples: Iterable[bytes], significance: float = 1e-4
    ) -> "Automaton":
        """Build a prefix tree from the examples and merge states that are indistinguishable under Hoeffding's test.

        Candidates are processed most visited first. Each is merged into the first compatible red (finalised) state,
        or promoted to red if there is none. A lower ``significance`` merges more states.
        """
        red_states = [_build_prefix_tree(examples)]
        margin = sqrt(log(2 / significance) / 2)
        while edge := _next_frontier_edge(red_states):
            parent, symbol = edge
            candidate = parent.children[symbol]
            merge_target = next(
                (
                    state
                    for state in red_states
                    if _are_compatible(state, candidate, margin)
                ),
                None,
            )
            if merge_target is None:
                red_states.append(candidate)
            else:
                parent.children[symbol] = merge_target
                _merge_subtree(merge_target, candidate)
        return cls._tabulate(red_states)

    @classmethod
    def _tabulate(cls, states: list[_State]) -> "Automaton":
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        targets = np.full((len(states) + 1, _ALPHABET_SIZE), len(states), np.int32)
        counts = np.full(targets.shape, 1 / _ALPHABET_SIZE)
        for state, state_id in state_ids.items():
            counts[state_id, list(state.symbols)] += list(state.symbols.values())
            targets[state_id, list(state.children)] = [
                state_ids[child] for child in state.children.values()
            ]
        return cls(targets, np.log2(counts / counts.sum(axis=1, keepdims=True)))

    def log2_likelihoods(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log2 likelihood of each string ``data[start : start + length]``, vectorised across strings.

        Once only a few long strings remain, vectorisation costs more than it saves, so they are finished one by one.
        """
        states = np.zeros(len(starts), np.int32)
        log_probs = np.zeros(len(starts))
        active, step = np.flatnonzero(lengths), 0
        while len(active) > _VECTORISE_THRESHOLD:
            table_index = states[active], data[starts[active] + step]
            log_probs[active] += self.bits[table_index]
            states[active] = self.targets[table_index]
            step += 1
            active = active[lengths[active] > step]
        for i in active:
            suffix = data[starts[i] + step : starts[i] + lengths[i]]
            path = np.fromiter(
                accumulate(suffix.tobytes(), self.targets.item, initial=states[i]),
                np.int32,
            )
            log_probs[i] += self.bits[path[:-1], suffix].sum()
            states[i] = path[-1]
        return log_probs + self.bits[states, _END_SYMBOL]


def _build_prefix_tree(examples: Iterable[bytes]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in (*example, _END_SYMBOL):
            state.visits += 1
            state.symbols[symbol] += 1
            if symbol != _END_SYMBOL:
                state = state.children.get(symbol) or state.children.setdefault(
                    symbol, _State()
                )
    return root


def _next_frontier_edge(red_states: list[_State]) -> tuple[_State, int] | None:
    """Return the edge from a red state to the most visited non-red state, or None if there is none."""
    red_set = set(red_states)
    edges = (
        (state, symbol)
        for state in red_states
        for symbol, child in state.children.items()
        if child not in red_set
    )
    return max(edges, key=lambda edge: edge[0].children[edge[1]].visits, default=None)


def _are_compatible(red_state: _State, subtree: _State, margin: float) -> bool:
    stack = [(red_state, subtree)]
    while stack:
        left, right = stack.pop()
        tolerance = margin * (1 / sqrt(left.visits) + 1 / sqrt(right.visits))
        if tolerance >= 1:
            continue
        freqs = (
            (left.symbols[s] / left.visits, right.symbols[s] / right.visits)
            for s in left.symbols | right.symbols
        )
        if any(
            abs(left_freq - right_freq) > tolerance for left_freq, right_freq in freqs
        ):
            return False
        stack += [
            (left.children[s], child)
            for s, child in right.children.items()
            if s in left.children
        ]
    return True


def _merge_subtree(red_state: _State, subtree: _State) -> None:
    """Merge a subtree into a red state in place, summing counts along shared transitions and attaching new ones."""
    stack = [(red_state, subtree)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.symbols.update(source.symbols)
        for symbol, child in source.children.items():
            if symbol in target.children:
                stack.append((target.children[symbol], child))
            else:
                target.children[symbol] = child

"""Probabilistic automata inferred from example strings by state merging (Carrasco and Oncina, 1994).

Most characters in a credential are random, so a plain prefix tree would consist of single-example paths, on
which statistical tests have no power. A character therefore gets its own literal edge only where it is
overrepresented, as in a fixed prefix. All other characters share one edge and are counted by character class.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence, Set
from dataclasses import dataclass, field

_CLASSES = (
    string.digits,
    "abcdef",
    "ABCDEF",
    string.ascii_lowercase[6:],
    string.ascii_uppercase[6:],
    "+/_-.=",
)
_CLASS_OF = {char: char_class for char_class in _CLASSES for char in char_class}
# The end-of-string symbol, and the label of the edge shared by non-literal characters.
_END, _SHARED = "", "shared"
# Thresholds for a literal edge: count, fraction of the state's visits, and lift over a uniform draw from the class.
_MIN_LITERAL_COUNT = 8
_MIN_LITERAL_SHARE = 0.1
_MIN_LITERAL_LIFT = 4
_SMOOTHING = 0.1


@dataclass(frozen=True)
class Automaton:
    """A transition table of (log probability, next state) by state and symbol, plus each state's literal characters."""

    moves: Sequence[Mapping[str, tuple[float, int]]]
    literals: Sequence[Set[str]]

    @classmethod
    def inferred(cls, examples: Iterable[str], significance: float = 0.01) -> Automaton:
        """Build a prefix tree from the examples and merge states whose suffixes a Hoeffding test cannot distinguish.

        Uses red-blue state merging, starting with the most visited blue (fringe) state. It is merged into the
        compatible red (confirmed) state with the highest evidence score, or promoted to red if there is none.
        Examples containing characters other than letters, digits and ``+/_-.=`` are skipped.
        """
        red = {
            _prefix_tree(
                [
                    example
                    for example in sorted(examples)
                    if set(example) <= _CLASS_OF.keys()
                ]
            ): 0
        }
        conflict_cache: dict[_State, dict[_State, _State]] = {}
        while fringe := [
            (s, edge)
            for s in red
            for edge, child in s.children.items()
            if child not in red
        ]:
            parent, edge = max(
                fringe, key=lambda entry: entry[0].children[entry[1]].visits
            )
            state = parent.children[edge]
            cached = conflict_cache.pop(state, {})
            conflicts = {
                other: cached.get(other) or _find_conflict(other, state, significance)
                for other in red
            }
            if merge_candidates := [
                other for other, conflict in conflicts.items() if conflict is None
            ]:
                parent.children[edge] = max(
                    merge_candidates, key=lambda other: _evidence(other, state)
                )
                _merge_subtree(parent.children[edge], state)
                conflict_cache.clear()
            else:
                red[state] = len(red)
                conflict_cache |= _propagate_conflicts(state, conflicts)
        symbols = (*_CLASS_OF, _END)
        transition_table = [
            {symbol: (s.log_chance(symbol), red[s.after(symbol)]) for symbol in symbols}
            for s in red
        ]
        return cls(transition_table, [s.counts.keys() & _CLASS_OF.keys() for s in red])

    def transitions(self, text: str) -> Iterator[tuple[int, str]]:
        """Yield each (state, symbol) pair visited while reading ``text``. All characters must be in the alphabet."""
        state = 0
        for symbol in (*text, _END):
            yield state, symbol
            state = self.moves[state][symbol][1]

    def recounted(self, counts: Iterable[tuple[int, str, int]]) -> Automaton:
        """Return a copy with the same topology and probabilities re-estimated from (state, symbol, count) rows."""
        states = [_State(0) for _ in self.moves]
        for state_id, symbol, n in counts:
            outcome = (
                symbol
                if symbol == _END or symbol in self.literals[state_id]
                else _CLASS_OF[symbol]
            )
            states[state_id].visits += n
            states[state_id].counts[outcome] += n
        transition_table = [
            {
                symbol: (state.log_chance(symbol), target)
                for symbol, (_, target) in edges.items()
            }
            for state, edges in zip(states, self.moves)
        ]
        return Automaton(transition_table, self.literals)

    def log_likelihood(self, text: str) -> float:
        """Return the log probability of generating exactly this string."""
        total, state = 0.0, 0
        for symbol in (*text, _END):
            log_prob, state = self.moves[state].get(symbol, (-math.inf, state))
            total += log_prob
        return total


@dataclass(eq=False, slots=True)
class _State:
    """An automaton state. ``counts`` tracks next symbols by literal character, character class or end of string."""

    visits: int
    counts: Counter[str] = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)

    def share(self, outcome: str) -> float:
        return (self.counts[outcome] + _SMOOTHING) / (
            self.visits + _SMOOTHING * (len(_CLASSES) + 1)
        )

    def log_chance(self, symbol: str) -> float:
        if symbol == _END:
            return math.log(self.share(_END))
        char_class = _CLASS_OF[symbol]
        return math.log(
            self.counts[symbol] / max(self.visits, 1)
            + self.share(char_class) / len(char_class)
        )

    def after(self, symbol: str) -> _State:
        return self.children.get(symbol) or self.children.get(_SHARED, self)


def _prefix_tree(examples: list[str]) -> _State:
    root = _State(len(examples))
    stack = [(root, examples, 0)]
    while stack:
        state, state_examples, depth = stack.pop()
        remaining = [example for example in state_examples if len(example) > depth]
        char_counts = Counter(example[depth] for example in remaining)
        class_counts = Counter(_CLASS_OF[example[depth]] for example in remaining)
        branches = defaultdict(list)
        for example in remaining:
            char = example[depth]
            n, char_class = char_counts[char], _CLASS_OF[char]
            expected = class_counts[char_class] / len(char_class)
            is_literal = n >= max(
                _MIN_LITERAL_COUNT,
                _MIN_LITERAL_SHARE * state.visits,
                _MIN_LITERAL_LIFT * expected,
            )
            state.counts[char if is_literal else char_class] += 1
            branches[char if is_literal else _SHARED].append(example)
        state.counts[_END] = len(state_examples) - len(remaining)
        for edge, child_examples in branches.items():
            state.children[edge] = _State(len(child_examples))
            stack.append((state.children[edge], child_examples, depth + 1))
    return root


def _paired_states(
    state: _State, subtree: _State, min_visits: float = 0
) -> Iterator[tuple[_State, _State]]:
    """Yield pairs of states reached by the same path, pruning subtree states with fewer than ``min_visits`` visits."""
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        if source.visits >= min_visits:
            yield target, source
            stack += [
                (target.children[edge], child)
                for edge, child in source.children.items()
                if edge in target.children
            ]


def _find_conflict(
    state: _State, subtree: _State, significance: float
) -> _State | None:
    """Return a subtree state that fails the Hoeffding test against its counterpart, or None if all are compatible."""
    log_term = math.log(2 / significance) / 2
    for target, source in _paired_states(state, subtree, min_visits=log_term):
        bound = math.sqrt(log_term / target.visits) + math.sqrt(
            log_term / source.visits
        )
        outcomes = target.counts.keys() | source.counts.keys()
        if any(
            abs(target.counts[o] / target.visits - source.counts[o] / source.visits)
            > bound
            for o in outcomes
        ):
            return source
    return None


def _propagate_conflicts(
    state: _State, conflicts: Mapping[_State, _State]
) -> dict[_State, dict[_State, _State]]:
    """Pass descendant conflicts to a state's single child, to avoid traversing a long key again at every state."""
    if len(state.children) != 1:
        return {}
    ((edge, child),) = state.children.items()
    return {
        child: {
            other.children[edge]: conflict
            for other, conflict in conflicts.items()
            if conflict is not state
        }
    }


def _evidence(state: _State, subtree: _State) -> float:
    """Return the log-likelihood ratio of the subtree's strings under ``state`` versus a uniform class distribution."""
    return sum(
        n * math.log(target.share(outcome) * (len(_CLASSES) + 1))
        for target, source in _paired_states(state, subtree)
        for outcome, n in source.counts.items()
    )


def _merge_subtree(state: _State, subtree: _State) -> None:
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.counts.update(source.counts)
        for edge, child in source.children.items():
            if target.children.setdefault(edge, child) is not child:
                stack.append((target.children[edge], child))

"""Deterministic weighted finite-state transducers, whose weights multiply along a path."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import NamedTuple


class Transducer(NamedTuple):
    """A start state and ``step(state, symbol)``, which returns ``(next_state, output, weight)``."""

    start: Hashable
    step: Callable[[Hashable, str], tuple[Hashable, str, float]]


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers, feeding each output to the next. Each state is a tuple of their states."""

    def step(states: tuple, symbol: str) -> tuple[tuple, str, float]:
        next_states, weight = [], 1.0
        for transducer, state in zip(transducers, states, strict=True):
            next_state, symbol, arc_weight = transducer.step(state, symbol)
            next_states.append(next_state)
            weight *= arc_weight
        return tuple(next_states), symbol, weight

    return Transducer(tuple(transducer.start for transducer in transducers), step)


class ArcTable:
    """A transition table with integer state ids, whose arcs are computed lazily and cached.

    A symbol costs one lookup regardless of how many transducers were composed, and the many state
    combinations that no input reaches are never built.
    """

    def __init__(self, transducer: Transducer):
        self.step = transducer.step
        self.states = [transducer.start]
        self.numbers = {transducer.start: 0}
        self.arcs: list[dict[str, tuple[int, str, float]]] = [{}]

    def _add_arc(self, state_id: int, symbol: str) -> tuple[int, str, float]:
        next_state, output, weight = self.step(self.states[state_id], symbol)
        if next_state not in self.numbers:
            self.numbers[next_state] = len(self.states)
            self.states.append(next_state)
            self.arcs.append({})
        return self.arcs[state_id].setdefault(
            symbol, (self.numbers[next_state], output, weight)
        )

    def segments(
        self, symbols: Iterable[str], terminators: frozenset[str]
    ) -> Iterator[tuple[int, int, str, float]]:
        """Yield ``(start, inclusive_end, output, weight)`` at each output in ``terminators``."""
        state_id, start, weight = 0, 0, 1.0
        for position, symbol in enumerate(symbols):
            state_id, output, arc_weight = self.arcs[state_id].get(
                symbol
            ) or self._add_arc(state_id, symbol)
            weight *= arc_weight
            if output in terminators:
                yield start, position, output, weight
                start, weight = position + 1, 1.0

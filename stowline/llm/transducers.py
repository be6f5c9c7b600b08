"""Deterministic weighted finite-state transducers and their composition (Mohri, 1997).

Arcs store weight names rather than values. A path's weight is the sum of the named values, so the same
composed transducer can be used both for scoring and for extracting the feature counts used in training.
"""

from collections.abc import Callable, Hashable, Iterable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition with its next state, output symbol and the names of the weights it adds."""

    state: Hashable
    output: int
    weights: tuple[str, ...] = ()


class Transducer(NamedTuple):
    """A start state and a transition function from (state, symbol) to an arc. Every state is final."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers so that the output of `first` is the input to `second`."""

    def transition(states: tuple, symbol: int) -> Arc:
        first_arc = first.arc(states[0], symbol)
        second_arc = second.arc(states[1], first_arc.output)
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weights + second_arc.weights,
        )

    return Transducer((first.start, second.start), transition)


def tabulate(transducer: Transducer, symbols: int) -> list[list[Arc]]:
    """Build the transition table of all reachable states, indexed by state ID and symbol. The start state is 0."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    for state in states:
        arcs = [transducer.arc(state, symbol) for symbol in range(symbols)]
        for arc in arcs:
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
        table.append([arc._replace(state=state_ids[arc.state]) for arc in arcs])
    return table


def path_weights(table: Sequence[Sequence[Arc]], symbols: Iterable[int]) -> list[str]:
    """Return the weight names along the path that consumes `symbols`."""
    state, names = 0, []
    for symbol in symbols:
        state, _, weights = table[state][symbol]
        names += weights
    return names

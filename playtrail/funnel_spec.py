"""Funnel definition: ordered steps, and cancel events that roll back progress.

A player's *depth* is the current number of completed steps. It starts at 0, and events are applied
in order:

* an event code of the next step increments it;
* a cancel code resets it to ``to`` if ``to < depth <= upto``;
* any other event leaves it unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Cancel:
    """Cancel rule: event ``code`` resets the depth to ``to`` if ``to < depth <= upto``."""

    code: int
    to: int
    upto: int


@dataclass(frozen=True)
class FunnelSpec:
    """Ordered funnel steps, each defined by the event codes that complete it, and cancel rules."""

    steps: tuple[tuple[int, ...], ...]
    cancels: tuple[Cancel, ...] = ()

    def __post_init__(self) -> None:
        if not self.steps or not all(self.steps):
            raise ValueError("a funnel needs at least one step, and every step a code")
        if len(set(self.codes)) < len(self.codes):
            raise ValueError("an event code can have only one role in a funnel")
        for cancel in self.cancels:
            if not 0 <= cancel.to < cancel.upto < self.n_steps:
                raise ValueError(f"{cancel} breaks 0 <= to < upto < {self.n_steps}")

    @property
    def n_steps(self) -> int:
        return len(self.steps)

    @property
    def codes(self) -> list[int]:
        """All event codes that can change the depth."""
        return [code for code, _, _ in self.rules]

    @property
    def rules(self) -> list[tuple[int, int, int | None]]:
        """The funnel as ``(logtype, step_index, cancel_to)`` rows.

        ``step_index`` is the zero-based step that a code completes, or the maximum depth at which a
        cancel applies. ``cancel_to`` is ``None`` for a step.
        """
        steps = [
            (code, index, None)
            for index, codes in enumerate(self.steps)
            for code in codes
        ]
        return steps + [
            (cancel.code, cancel.upto, cancel.to) for cancel in self.cancels
        ]

    def next_depth(self, depth: int, code: int) -> int:
        """Return the depth after applying one event."""
        if depth < self.n_steps and code in self.steps[depth]:
            return depth + 1
        for cancel in self.cancels:
            if cancel.code == code and cancel.to < depth <= cancel.upto:
                return cancel.to
        return depth

    def without_cancels(self) -> FunnelSpec:
        """Return a funnel with the same steps and no cancel rules."""
        return FunnelSpec(self.steps)

    def first_steps(self, n_steps: int) -> FunnelSpec:
        """Return this funnel truncated to ``n_steps`` steps, with cancel rules clipped to fit."""
        clipped = (Cancel(c.code, c.to, min(c.upto, n_steps - 1)) for c in self.cancels)
        return FunnelSpec(
            self.steps[:n_steps], tuple(c for c in clipped if c.to < c.upto)
        )

    def preceded_by(self, codes: Iterable[int]) -> FunnelSpec:
        """Return this funnel with a prepended step that no cancel rule rolls back."""
        cancels = tuple(Cancel(c.code, c.to + 1, c.upto + 1) for c in self.cancels)
        return FunnelSpec((tuple(codes), *self.steps), cancels)


# Funnel for one match, from lobby entry to the game result. Code 6 resets the player to the lobby
# step unless the match is already over.
MATCH_FLOW = FunnelSpec(
    steps=((1,), (2, 3), (4, 5), (8,), (9,)),
    cancels=(Cancel(code=6, to=1, upto=4),),
)

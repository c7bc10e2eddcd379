"""Fuzzy matching of words against a lexicon."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

# An entry ending in this wildcard is a stem: it matches every word with that prefix.
STEM_WILDCARD = "*"
_MAX_CACHED_TRANSITIONS = 300_000


def max_edit_distance(entry: str) -> int:
    """Return the edits allowed for an entry: 0 for short words and stems, which would overmatch."""
    if entry.endswith(STEM_WILDCARD) or len(entry) < 5:
        return 0
    return 1 if len(entry) < 10 else 2


@dataclass(eq=False, repr=False, slots=True)
class _TrieNode:
    children: dict[str, _TrieNode] = field(default_factory=dict)
    entry: str | None = None
    # Maximum edit distance allowed by any entry at or below this node.
    budget: int = 0
    # If a stem ends here, the absorbing node for words that match the prefix exactly.
    stem: _TrieNode | None = None


@dataclass(eq=False, repr=False, slots=True)
class _AutomatonState:
    edits: dict[_TrieNode, int]
    accepted: tuple[tuple[str, int], ...]
    moves: dict[str, _AutomatonState] = field(default_factory=dict)


class LexiconMatcher:
    """Fuzzy matcher that intersects a Levenshtein automaton with the trie of a lexicon.

    Each state maps the trie nodes reachable from the input so far to their minimum edit counts.
    States and transitions are built lazily and cached, so matching costs one lookup per character
    regardless of lexicon size, and most words are rejected after a few characters.
    """

    def __init__(self, entries: Iterable[str]):
        self._root = _TrieNode()
        for entry in entries:
            path = [self._root]
            for char in entry.removesuffix(STEM_WILDCARD):
                path.append(path[-1].children.setdefault(char, _TrieNode()))
            for node in path:
                node.budget = max(node.budget, max_edit_distance(entry))
            if entry.endswith(STEM_WILDCARD):
                path[-1].stem = stem = _TrieNode(entry=entry)
                stem.stem = stem
            else:
                path[-1].entry = entry
        self._forget()

    def match(self, word: str) -> tuple[tuple[str, int], ...]:
        """Return the entries that match ``word``, each with its Levenshtein distance."""
        if self._n_moves > _MAX_CACHED_TRANSITIONS:
            self._forget()
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.edits:
                break
        return state.accepted

    def _forget(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._n_moves = 0
        self._start = self._state([(self._root, 0)])

    def _move(self, state: _AutomatonState, char: str) -> _AutomatonState:
        frontier = []
        for node, edits in state.edits.items():
            if node.stem and not edits:
                frontier.append((node.stem, 0))
            if char in node.children:
                frontier.append((node.children[char], edits))
            if edits < node.budget:
                # Treat the character as an insertion or a substitution.
                frontier += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
        self._n_moves += 1
        state.moves[char] = self._state(frontier)
        return state.moves[char]

    def _state(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Get or create the state for the epsilon closure of ``frontier``."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.budget + 1):
                min_edits[node] = edits
                if node.stem and not edits:
                    frontier.append((node.stem, 0))
                if edits < node.budget:
                    frontier += [(child, edits + 1) for child in node.children.values()]
        key = frozenset(min_edits.items())
        if key not in self._states:
            candidates = [
                (node.entry, edits) for node, edits in min_edits.items() if node.entry
            ]
            accepted = sorted(
                match for match in candidates if match[1] <= max_edit_distance(match[0])
            )
            self._states[key] = _AutomatonState(min_edits, tuple(accepted))
        return self._states[key]

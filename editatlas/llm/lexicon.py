"""Fuzzy matching of words against a lexicon."""

from __future__ import annotations

from dataclasses import dataclass

MAX_STATES = 200_000

# Trie edge label that matches any letter. It follows a stem and leads to a node with a self-loop.
_WILDCARD = ""


@dataclass(frozen=True)
class Term:
    """A lowercase word, or a stem that matches any longer word with that prefix."""

    text: str
    weight: float = 1.0
    is_stem: bool = False

    @property
    def edit_budget(self) -> int:
        """Maximum edit distance: 1 for 4-7 letters, 2 for 8 or more, 0 for shorter words and stems."""
        return 0 if self.is_stem else min(len(self.text) // 4, 2)


@dataclass(frozen=True)
class Lexicon:
    """Terms to match, plus an allowlist of benign words that would be false positives."""

    terms: tuple[Term, ...] = ()
    benign: frozenset[str] = frozenset()


class _AutomatonState:
    """The trie nodes reachable from the input consumed so far, each with its edit distance."""

    __slots__ = ("distances", "match", "moves")

    def __init__(self, distances: tuple, match: tuple[int, int] | None):
        self.distances = distances
        self.match = match
        self.moves = {}


class LexiconMatcher:
    """Fuzzy matcher that intersects the Levenshtein automata of all terms with the term trie.

    The product automaton is determinized lazily, so matching costs one lookup per letter regardless
    of the number of terms, and exits early once no term can match within its edit budget.
    """

    def __init__(self, lexicon: Lexicon, max_states: int = MAX_STATES):
        self.terms = sorted(lexicon.terms, key=lambda t: (-t.weight, t.is_stem, t.text))
        self._benign = lexicon.benign
        self._max_states = max_states
        self._children: list[dict[str, int]] = [{}]
        self._endings: list[list[int]] = [[]]
        self._slack = [max((term.edit_budget for term in self.terms), default=0)]
        for term_index, term in enumerate(self.terms):
            self._insert(term_index, term)
        self._forget_states()

    def match(self, word: str) -> tuple[int, int] | None:
        """Return ``(edit distance, index in terms)`` for the closest matching term, or ``None``.

        Ties are broken by highest weight.
        """
        if len(self._states) > self._max_states:
            self._forget_states()
        state = self._start
        for letter in word:
            state = state.moves.get(letter) or self._move(state, letter)
            if not state.distances:
                return None
        return None if word in self._benign else state.match

    def _insert(self, term_index: int, term: Term) -> None:
        node = 0
        for letter in [*term.text, _WILDCARD] if term.is_stem else term.text:
            node = self._children[node].setdefault(letter, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._endings.append([])
                self._slack.append(0)
            self._slack[node] = max(self._slack[node], term.edit_budget)
        self._endings[node].append(term_index)
        if term.is_stem:
            self._children[node][_WILDCARD] = node

    def _forget_states(self) -> None:
        self._states: dict[tuple, _AutomatonState] = {}
        self._pairs: dict[tuple[int, int], tuple[int, int]] = {}
        self._start = self._state([(0, 0)])

    def _move(self, state: _AutomatonState, letter: str) -> _AutomatonState:
        """Compute and cache the transition on ``letter`` via insertion, match or substitution."""
        frontier = []
        for node, edits in state.distances:
            frontier.append((node, edits + 1))
            for label, child in self._children[node].items():
                frontier.append((child, edits + (label not in (letter, _WILDCARD))))
        state.moves[letter] = self._state(frontier)
        return state.moves[letter]

    def _state(self, frontier: list[tuple[int, int]]) -> _AutomatonState:
        """Get or create the state for ``frontier``, expanding deletions and pruning over-budget nodes."""
        distances: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            max_edits = self._slack[node]
            if edits < distances.get(node, max_edits + 1):
                distances[node] = edits
                if edits < max_edits:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]
        key = tuple(
            self._pairs.setdefault(pair, pair) for pair in sorted(distances.items())
        )
        if key not in self._states:
            matches = (
                (edits, term_index)
                for node, edits in key
                for term_index in self._endings[node]
                if edits <= self.terms[term_index].edit_budget
            )
            self._states[key] = _AutomatonState(key, min(matches, default=None))
        return self._states[key]

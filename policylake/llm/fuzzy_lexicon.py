"""Fuzzy matching of words against a lexicon by Levenshtein distance."""

from collections.abc import Sequence

MAX_EDITS = 2

_MAX_STATES = 50_000
_DEAD, _START = 0, 1

# Maps each trie node to its minimum edit distance from the input consumed so far.
_EditsByNode = dict[int, int]


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance: 0 up to 4 characters, 1 up to 8, otherwise 2.

    Short terms get a lower limit because they would produce too many false positives.
    """
    return min((len(term) - 1) // 4, MAX_EDITS)


class FuzzyMatcher:
    """An automaton that intersects a trie of terms with the Levenshtein automaton.

    Each state is a set of trie nodes with their edit distances. States are built lazily and cached,
    so once the cache is warm, matching costs one lookup per character regardless of lexicon size.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        self._children: list[dict[str, int]] = [{}]
        # Maximum edit distance allowed by any term in each node's subtree.
        self._slack = [MAX_EDITS]
        self._endings: dict[int, tuple[int, int]] = {}
        for term_index, term in enumerate(terms):
            node = 0
            for character in term:
                node = self._children[node].setdefault(character, len(self._children))
                if node == len(self._children):
                    self._children.append({})
                    self._slack.append(0)
                self._slack[node] = max(self._slack[node], allowed_edits(term))
            self._endings.setdefault(node, (term_index, allowed_edits(term)))
        self._forget_states()

    def nearest(self, word: str) -> tuple[int, int] | None:
        """Return the edit distance and index of the closest term within its edit limit, or None.

        Ties are broken by the lowest term index.
        """
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state, transitions = _START, self._moves
        for character in word:
            next_state = transitions[state].get(character)
            if next_state is None:
                next_state = transitions[state][character] = self._state(
                    self._read(state, character)
                )
            if next_state == _DEAD:
                return None
            state = next_state
        return self._matches[state]

    def _forget_states(self) -> None:
        self._numbers: dict[tuple, int] = {}
        self._states: list[tuple[tuple[int, ...], bytes]] = []
        self._moves: list[dict[str, int]] = []
        self._matches: list[tuple[int, int] | None] = []
        start: _EditsByNode = {}
        self._reach(start, 0, 0)
        self._state({})
        self._state(start)

    def _reach(self, edits_by_node: _EditsByNode, node: int, edits: int) -> None:
        """Add a node and the descendants reachable by deletions (its epsilon closure)."""
        if edits <= self._slack[node] and edits < edits_by_node.get(
            node, MAX_EDITS + 1
        ):
            edits_by_node[node] = edits
            if edits < self._slack[node]:
                for child in self._children[node].values():
                    self._reach(edits_by_node, child, edits + 1)

    def _read(self, state: int, character: str) -> _EditsByNode:
        edits_by_node: _EditsByNode = {}
        for node, edits in zip(*self._states[state]):
            self._reach(edits_by_node, node, edits + 1)
            for expected, child in self._children[node].items():
                self._reach(edits_by_node, child, edits + (expected != character))
        return edits_by_node

    def _state(self, edits_by_node: _EditsByNode) -> int:
        nodes = tuple(sorted(edits_by_node))
        state = nodes, bytes(map(edits_by_node.get, nodes))
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._moves.append({})
            terminals = (
                (edits_by_node[node], *self._endings[node])
                for node in nodes
                if node in self._endings
            )
            matches = (
                (edits, term_index)
                for edits, term_index, max_edits in terminals
                if edits <= max_edits
            )
            self._matches.append(min(matches, default=None))
        return self._numbers[state]

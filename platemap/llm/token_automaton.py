"""Compile templates with optional and wildcard regions into a single word-level automaton.

This is a position automaton (Glushkov, 1961): each template word is a state, entered by reading
that word, so there are no epsilon transitions. All active states advance together, and matching
never backtracks.
"""

import re
from collections import deque
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

_MARKUP = re.compile(rb"<\w+:\d+>|[\[\]()|]|[0-9a-z\x80-\xff]+")
_CLOSING_BRACKETS = {b"[": b"]", b"(": b")"}
_START_STATE = 0
_ANY_WORD = -1


class TokenAutomaton:
    """Matches ``templates`` against sequences of word ids from the ``words`` vocabulary.

    Out-of-vocabulary words have the id ``len(words)``.
    """

    def __init__(self, templates: Iterable[str]) -> None:
        self.words: dict[bytes, int] = {}
        self._moves: list[dict[int, list[int]]] = [{}]
        self._accepting: dict[int, int] = {}
        for template_id, template in enumerate(templates):
            tokens = deque(_MARKUP.findall(template.encode().lower()))
            end_states = self._add_choice(tokens, {_START_STATE})
            if tokens or _START_STATE in end_states:
                raise ValueError(
                    f"unbalanced, or without mandatory wording: {template!r}"
                )
            self._accepting |= dict.fromkeys(end_states, template_id)

    def possible_starts(self, word_ids: np.ndarray, lookahead: int = 3) -> np.ndarray:
        """Return the positions where a match could start, given the next ``lookahead`` words."""
        padded = np.append(word_ids, np.full(lookahead, len(self.words)))
        positions, states, accepted_starts = (
            np.arange(len(word_ids)),
            {_START_STATE},
            [],
        )
        for step in range(lookahead):
            transitions = [
                transition
                for state in states
                for transition in self._moves[state].items()
            ]
            accepting_transitions = [
                transition
                for transition in transitions
                if self._accepting.keys() & transition[1]
            ]
            next_word_ids = padded[positions + step]
            accepted_starts.append(
                positions[self._readable(accepting_transitions)[next_word_ids]]
            )
            positions = positions[self._readable(transitions)[next_word_ids]]
            states = {target for _, targets in transitions for target in targets}
        return np.unique(np.concatenate([positions, *accepted_starts]))

    def matches(
        self, word_ids: Sequence[int], starts: Iterable[int]
    ) -> Iterator[tuple[int, ...]]:
        """Yield ``(template_id, start, end)`` for the longest match from each of ``starts``.

        ``starts`` must be ascending. If matches from two starts reach the same state, only the
        earlier one continues.
        """
        starts = deque(starts)
        active_states = {}
        match_ends = {}
        position = 0
        while position < len(word_ids) and (active_states or starts):
            if starts and (not active_states or starts[0] == position):
                position = active_states[_START_STATE] = starts.popleft()
            word_id, next_states = word_ids[position], {}
            for state, start in active_states.items():
                transitions = self._moves[state]
                for target in (
                    *transitions.get(word_id, ()),
                    *transitions.get(_ANY_WORD, ()),
                ):
                    next_states.setdefault(target, start)
            active_states = next_states
            position = position + 1
            for state in active_states.keys() & self._accepting.keys():
                match_ends[active_states[state], self._accepting[state]] = position
        return (
            (template_id, start, end)
            for (start, template_id), end in sorted(match_ends.items())
        )

    def _readable(self, transitions: list[tuple[int, list[int]]]) -> np.ndarray:
        """Return a mask of the word ids that match at least one of the ``transitions``."""
        labels = [word_id for word_id, _ in transitions]
        return np.isin(np.arange(len(self.words) + 1), labels) | (_ANY_WORD in labels)

    def _add_choice(self, tokens: deque[bytes], source_states: set[int]) -> set[int]:
        """Compile the alternatives up to a closing bracket and return their end states."""
        end_states, current_states = set(), source_states
        while tokens and tokens[0] not in _CLOSING_BRACKETS.values():
            token = tokens.popleft()
            if token == b"|":
                end_states = end_states | current_states
                current_states = source_states
            elif token in _CLOSING_BRACKETS:
                group_end_states = self._add_choice(tokens, current_states)
                if not tokens or tokens.popleft() != _CLOSING_BRACKETS[token]:
                    raise ValueError(f"a template leaves {token.decode()!r} open")
                current_states = (
                    group_end_states | current_states
                    if token == b"["
                    else group_end_states
                )
            elif token.startswith(b"<"):
                wildcard_states = current_states
                current_states = set()
                for _ in range(int(token[:-1].partition(b":")[2])):
                    wildcard_states = self._add_state(_ANY_WORD, wildcard_states)
                    current_states |= wildcard_states
            else:
                current_states = self._add_state(
                    self.words.setdefault(token, len(self.words)), current_states
                )
        return end_states | current_states

    def _add_state(self, word_id: int, source_states: set[int]) -> set[int]:
        for source in source_states:
            self._moves[source].setdefault(word_id, []).append(len(self._moves))
        self._moves.append({})
        return {len(self._moves) - 1}

r"""Split text into the pre-tokens that byte-level BPE encodes separately, without a regular expression.

The pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is mapped to a symbol that encodes the pattern's lookahead, so a small finite-state machine
can find the matches. Each symbol defines a state transition function. Function composition is associative,
so a vectorized prefix scan computes the state at every character at once.
"""

import numpy as np

from kerbstone.llm.kernels.characters import (
    LETTER,
    NUMBER,
    SPACE,
    CharacterClasses,
    decode_utf8,
)
from kerbstone.llm.kernels.ragged import Ragged

# Symbols in addition to the four character classes. The first two are whitespace followed by non-whitespace.
LEADING_BLANK, LAST_SPACE, SHORT_CONTRACTION, LONG_CONTRACTION = range(4, 8)
SYMBOLS = 8
# States. The last two track how many letters remain in a contraction.
(
    BETWEEN,
    IN_OTHERS,
    IN_LETTERS,
    IN_NUMBERS,
    IN_SPACES,
    AFTER_BLANK,
    ONE_LEFT,
    TWO_LEFT,
) = range(8)
STATES = 8

CONTRACTIONS = {
    SHORT_CONTRACTION: ("s", "t", "m", "d"),
    LONG_CONTRACTION: ("re", "ve", "ll"),
}


def transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether the character starts a new pre-token."""
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (BETWEEN if state == ONE_LEFT else ONE_LEFT), False
    if symbol in CONTRACTIONS and state not in (IN_OTHERS, AFTER_BLANK):
        return (ONE_LEFT if symbol == SHORT_CONTRACTION else TWO_LEFT), True
    if symbol in (LEADING_BLANK, LAST_SPACE):
        return (AFTER_BLANK if symbol == LEADING_BLANK else BETWEEN), True
    if symbol == SPACE:
        return IN_SPACES, state != IN_SPACES
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS}.get(symbol, IN_OTHERS)
    return next_state, state not in (next_state, AFTER_BLANK)


class Pretokenizer:
    def __init__(self):
        self._classes = CharacterClasses()
        # The first character of each text uses a second set of symbols that ignore the previous state.
        transitions = [
            [transition(state, symbol) for state in range(STATES)]
            for symbol in range(SYMBOLS)
        ]
        transitions += [
            [transition(BETWEEN, symbol)] * STATES for symbol in range(SYMBOLS)
        ]
        self._begins = np.array(
            [[is_start for _, is_start in row] for row in transitions]
        )

        state_maps = [tuple(state for state, _ in row) for row in transitions]
        functions = _composition_closure(state_maps)
        self._action = np.array(
            [functions.index(state_map) for state_map in state_maps], np.uint16
        )
        self._composed = np.array(
            [[functions.index(_compose(f, g)) for g in functions] for f in functions],
            np.uint16,
        )
        self._constants = sum(len(set(function)) == 1 for function in functions)
        self._outcome = np.array(
            [function[BETWEEN] for function in functions], np.uint8
        )

    def split(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return all pre-tokens in order, sharing the input buffer, and the index of each text's first pre-token."""
        characters, byte_starts = decode_utf8(texts)
        symbols = self._symbols(characters)
        prev_states = np.roll(self._states(symbols), 1)
        is_start = self._begins.take(symbols * np.uint8(STATES) + prev_states)
        bounds = np.append(byte_starts[is_start], len(texts.values))
        return Ragged(texts.values, bounds), np.searchsorted(bounds, texts.bounds)

    def _symbols(self, characters: Ragged) -> np.ndarray:
        code_points, bounds = characters
        symbols = self._classes.of(code_points)
        text_starts = bounds[:-1][characters.lengths > 0]

        is_space = symbols == SPACE
        next_is_space_or_end = np.roll(is_space, -1)
        next_is_space_or_end[text_starts - 1] = True
        last_space_idx = np.flatnonzero(is_space & ~next_is_space_or_end)
        symbols[last_space_idx] = np.where(
            code_points[last_space_idx] == ord(" "), LEADING_BLANK, LAST_SPACE
        )

        quote_idx = np.flatnonzero(code_points == ord("'"))
        remaining_chars = (
            bounds[np.searchsorted(bounds, quote_idx, "right")] - quote_idx - 1
        )
        lookahead = [
            code_points.take(quote_idx + distance, mode="clip") for distance in (1, 2)
        ]
        for symbol, suffixes in CONTRACTIONS.items():
            for suffix in suffixes:
                is_match = np.all(
                    [chars == ord(letter) for chars, letter in zip(lookahead, suffix)],
                    axis=0,
                )
                symbols[quote_idx[is_match & (remaining_chars >= len(suffix))]] = symbol

        symbols[text_starts] += SYMBOLS
        return symbols

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each character, using a prefix scan that doubles its stride on each pass.

        The scan stops once every prefix is a constant function, since earlier input cannot change the result.
        """
        prefixes, stride = self._action.take(symbols), 1
        while prefixes.max(initial=0) >= self._constants:
            pairs = (
                prefixes[:-stride] * np.uint16(len(self._composed)) + prefixes[stride:]
            )
            prefixes[stride:] = self._composed.take(pairs)
            stride *= 2
        return self._outcome.take(prefixes)


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _composition_closure(state_maps: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Return the closure of ``state_maps`` under composition, with constant functions first."""
    closure = set(state_maps)
    while (
        new_functions := {
            _compose(function, state_map)
            for function in closure
            for state_map in state_maps
        }
        - closure
    ):
        closure |= new_functions
    return sorted(closure, key=lambda function: (len(set(function)), function))

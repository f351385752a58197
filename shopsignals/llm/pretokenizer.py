r"""Splits text into the pieces that byte-level BPE merges separately, without using a regex.

The pieces are the matches of this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class, which also encodes the limited lookahead that the pattern needs.
Each class defines a transition function of a finite-state machine. Function composition is
associative, so a prefix scan computes the state at every character in a few vectorized passes.
"""

import sys
import unicodedata

import numpy as np

# Character classes. These four values are also the states for a run of that class.
LETTER, NUMBER, SYMBOL, SPACE = range(4)
# A space before a word, other whitespace before a word, and the apostrophes of 's and of 'll.
LEADING_BLANK, LAST_SPACE, SHORT_QUOTE, LONG_QUOTE = range(4, 8)
# Additional states: after a leading space, between pieces, and one or two contraction letters left.
LED, CLOSED, ONE_TO_GO, TWO_TO_GO = range(4, 8)
_CLASSES = _STATES = range(8)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Unicode's White_Space property covers the separator categories and these control characters.
_SPACE_CONTROLS = "\t\n\x0b\x0c\r\x85"
# Letters and numbers added in Unicode 16, which unicodedata lacks before Python 3.14.
_RECENT_UNICODE_RANGES = {
    LETTER: "1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 "
    "11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D "
    "16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0",
    NUMBER: "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}


def _step(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a ``char_class`` character, and whether it starts a new piece."""
    if state in (ONE_TO_GO, TWO_TO_GO):
        return (CLOSED if state == ONE_TO_GO else ONE_TO_GO), False
    if char_class in (SHORT_QUOTE, LONG_QUOTE):
        if state in (SYMBOL, LED):
            return SYMBOL, False
        return (ONE_TO_GO if char_class == SHORT_QUOTE else TWO_TO_GO), True
    if char_class in (LEADING_BLANK, LAST_SPACE):
        return (LED if char_class == LEADING_BLANK else CLOSED), True
    return char_class, state not in (char_class, LED)


def character_classes() -> np.ndarray:
    """Build a lookup table from code point to ``LETTER``, ``NUMBER``, ``SPACE`` or ``SYMBOL``."""
    by_category = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    classes = np.fromiter(
        (by_category.get(name[0], SYMBOL) for name in categories), np.uint8
    )
    classes[list(map(ord, _SPACE_CONTROLS))] = SPACE
    for char_class, spans in _RECENT_UNICODE_RANGES.items():
        for first, _, last in (span.partition("-") for span in spans.split()):
            classes[int(first, 16) : int(last or first, 16) + 1] = char_class
    return classes


class Pretokenizer:
    """Splits text using precomputed character class, transition and composition tables."""

    def __init__(self):
        self._classes = character_classes()
        self._cuts = np.array(
            [
                [_step(state, char_class)[1] for char_class in _CLASSES]
                for state in _STATES
            ]
        )
        inner = [
            tuple(_step(state, char_class)[0] for state in _STATES)
            for char_class in _CLASSES
        ]
        # The first character of a text resets the state, so many texts can share one scan.
        initial = [(transition[CLOSED],) * len(_STATES) for transition in inner]

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        transitions = list(dict.fromkeys(inner + initial))
        for transition in transitions:
            transitions += {
                compose(transition, other) for other in inner + initial
            } - set(transitions)
        transition_ids = {
            transition: index for index, transition in enumerate(transitions)
        }
        self._inner = np.array(
            [transition_ids[transition] for transition in inner], np.int32
        )
        self._opening = np.array(
            [transition_ids[transition] for transition in initial], np.int32
        )
        self._then = np.int32(
            [[transition_ids[compose(a, b)] for b in transitions] for a in transitions]
        )
        self._outcome = np.array(
            [transition[CLOSED] for transition in transitions], np.uint8
        )

    def piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return each piece's byte offset in the UTF-8 ``data``, followed by ``len(data)``."""
        if not len(data):
            return np.zeros(1, np.int64)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        is_text_start = np.zeros(len(code_points) + 1, bool)
        is_text_start[np.searchsorted(byte_offsets, text_offsets)] = True
        classes = self._classify(code_points, is_text_start)

        is_boundary = is_text_start[:-1].copy()
        transitions = self._inner.take(classes)
        transitions[is_boundary] = self._opening[classes[is_boundary]]
        states = self._outcome.take(self._scan(transitions))
        is_boundary[1:] |= self._cuts.take(states[:-1] * len(_CLASSES) + classes[1:])
        return np.append(byte_offsets[np.flatnonzero(is_boundary)], len(data))

    def _classify(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        classes = self._classes.take(code_points)
        is_space = classes == SPACE
        before_word = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
        )
        classes[before_word] = np.where(
            code_points[before_word] == ord(" "), LEADING_BLANK, LAST_SPACE
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            classes[matches] = SHORT_QUOTE if len(suffix) == 1 else LONG_QUOTE
        return classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Compose every prefix: recursively scan adjacent pairs, then fill in the even indices."""
        if len(transitions) < 2:
            return transitions
        width = len(self._then)
        prefixes = transitions.copy()
        prefixes[1::2] = self._scan(
            self._then.take(transitions[:-1:2] * width + transitions[1::2])
        )
        prefixes[2::2] = self._then.take(prefixes[1:-1:2] * width + transitions[2::2])
        return prefixes

"""Multi-pattern glob matching with a bit-parallel automaton (Baeza-Yates and Gonnet).

Each pattern has one bit for its start state and one for each character it must consume. The bits of
all patterns are packed into 64-bit words, and one Shift-And step per input character advances them
all. A star adds a self-loop to the preceding state. Matching never backtracks and takes time linear
in the text length for any set of patterns.
"""

import re
from collections.abc import Sequence

import numpy as np

_GLOB_TOKEN = re.compile(r"\*\*|\\.|.", re.DOTALL)
_WORD_BITS = 64
_STATE_WORDS = 1 << 18


def escape(text: str) -> str:
    """Escape glob metacharacters so that the text matches literally."""
    return re.sub(r"[*?\\]", r"\\\g<0>", text)


class GlobSet:
    """A compiled set of glob patterns, each matched against the entire text.

    ``?`` matches one character and ``*`` any sequence of characters, both excluding ``/``. ``**``
    matches any sequence including ``/``, and a backslash escapes the next character.
    """

    def __init__(self, patterns: Sequence[str]):
        # Characters that appear in no pattern are equivalent and share the last row of each table.
        alphabet = sorted({"/", *"".join(patterns)})
        char_to_row = {char: index for index, char in enumerate(alphabet)}
        token_lists = [_GLOB_TOKEN.findall(pattern) for pattern in patterns]
        state_counts = [
            1 + sum(token not in ("*", "**") for token in tokens)
            for tokens in token_lists
        ]
        num_words = sum(state_counts) // _WORD_BITS + 1

        self._alphabet = np.array([*map(ord, alphabet)], np.uint32)
        self._last_bits = np.cumsum(state_counts, dtype=np.int64) - 1
        self._starts, self._ends = np.zeros((2, num_words), np.uint64)
        self._enters, self._stays = np.zeros(
            (2, len(alphabet) + 1, num_words), np.uint64
        )
        not_slash = np.arange(len(alphabet) + 1) != char_to_row["/"]
        for tokens, num_states, last_bit in zip(
            token_lists, state_counts, self._last_bits.tolist()
        ):
            bit = last_bit - num_states + 1
            _set_bit(self._starts, ..., bit)
            _set_bit(self._ends, ..., last_bit)
            for token in tokens:
                if token in ("*", "**"):
                    _set_bit(self._stays, not_slash if token == "*" else ..., bit)
                else:
                    bit += 1
                    _set_bit(
                        self._enters,
                        not_slash if token == "?" else char_to_row[token[-1]],
                        bit,
                    )

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        matches = np.full(len(texts), -1)
        order = np.argsort([-len(text) for text in texts], kind="stable")
        batch_size = max(_STATE_WORDS // len(self._starts), 1)
        for start in range(0, len(texts), batch_size):
            indices = order[start : start + batch_size]
            matches[indices] = self._first_accepted(
                self._run([texts[i] for i in indices])
            )
        return matches

    def _run(self, texts: list[str]) -> np.ndarray:
        """Scan texts in lockstep and return the final states. Input must be sorted longest first."""
        lengths = np.array([len(text) for text in texts])
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        rows = np.searchsorted(self._alphabet, code_points)
        rows[self._alphabet.take(rows, mode="clip") != code_points] = len(
            self._alphabet
        )

        offsets = np.cumsum(lengths) - lengths
        states = np.tile(self._starts, (len(texts), 1))
        for step, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:num_active]
            char_rows = rows[offsets[:num_active] + step]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> (_WORD_BITS - 1)
            state &= self._stays[char_rows]
            state |= shifted & self._enters[char_rows]
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._ends
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(accepted)), word_index]
        lowest_set_bit = word_index * _WORD_BITS + np.bitwise_count(~bits & (bits - 1))
        return np.where(bits != 0, np.searchsorted(self._last_bits, lowest_set_bit), -1)


def _set_bit(masks: np.ndarray, rows, bit: int) -> None:
    masks[rows, bit // _WORD_BITS] |= np.uint64(1 << bit % _WORD_BITS)

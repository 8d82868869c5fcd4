"""Greedy longest-match parsing of texts against a reference text (Ziv and Merhav, 1993)."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tidemark.llm.arrays import to_byte_buffer
from tidemark.llm.suffix_automaton import SuffixAutomaton

# The start-of-text marker never occurs in a reference, and the empty-slot marker is invalid UTF-8.
_OPENING, _FREE, _SPACE = 0x00, 0xFF, 0x20

_LANE_BYTES = 1000
_RUN_UP_BYTES = 96


class NormalizedTexts(NamedTuple):
    """Texts as lowercase UTF-8 words, with a single space before, between and after the words.

    Each text is prefixed with a marker byte that no phrase can span. ``openings`` holds the offsets
    of these markers.
    """

    data: np.ndarray
    openings: np.ndarray
    has_letter: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> NormalizedTexts:
        """Normalize a non-empty array of texts, keeping letters and combining marks."""
        lowered = pc.utf8_lower(texts.cast(pa.string()))
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise("  ", lowered, " ", "")
        )
        non_ascii = np.flatnonzero(data > 127)
        categories = _major_unicode_categories(data[non_ascii])
        keep_mask = data - ord("a") < 26
        keep_mask[non_ascii] = categories == ord("L")
        has_letter = np.logical_or.reduceat(keep_mask, offsets[:-1])
        keep_mask[non_ascii] |= categories == ord("M")
        normalized = (data - _SPACE) * keep_mask + _SPACE
        normalized[offsets[:-1]] = _OPENING
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = keep_mask[offsets[:-1] + 1] = True
        data = np.compress(keep_mask, normalized)
        return cls(data, np.flatnonzero(data == _OPENING), has_letter)

    def lengths(self) -> np.ndarray:
        """Return the length of each text in bytes."""
        return np.diff(self.openings, append=len(self.data)) - 1


def _major_unicode_categories(non_ascii_bytes: np.ndarray) -> np.ndarray:
    """Return the first letter of each non-ASCII character's Unicode category, once per byte."""
    code_points = np.frombuffer(
        non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    counts = np.bincount(code_points)
    categories = np.zeros(len(counts), np.uint8)
    for code_point in np.flatnonzero(counts):
        categories[code_point] = ord(unicodedata.category(chr(code_point))[0])
    return np.repeat(
        categories[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    )


#: An automaton transition: its slot in the transition table, input byte and target state.
MOVE = np.dtype([("slot", "<i4"), ("byte", "u1"), ("target", "<i4")])


def build_suffix_automaton(passages: Iterable[bytes]) -> bytes:
    """Build the suffix automaton of the passages and serialize its transitions.

    There are at most three transitions per input byte, plus 256 from the initial state. All states
    share one table: a state is identified by its base offset, and its transition on a byte is at
    ``base + byte``. Each state gets the next base offset at which all the slots it needs are free.
    """
    states = SuffixAutomaton.of(enumerate(passages)).moves
    # A byte that occurs in no passage is a one-byte phrase and leads to a dead state.
    states[0] = dict.fromkeys(range(256), len(states)) | states[0]
    states.append({})
    bases, base, occupied_mask = [], 0, 0
    for transitions in states:
        transitions.pop(None, None)
        required_mask = sum(1 << byte for byte in transitions)
        while occupied_mask & required_mask:
            base, occupied_mask = base + 1, occupied_mask >> 1
        bases.append(base)
        base, occupied_mask = base + 1, (occupied_mask | required_mask) >> 1
    table = [
        (base + byte, byte, bases[target])
        for base, transitions in zip(bases, states)
        for byte, target in transitions.items()
    ]
    return np.array(table, MOVE).tobytes()


class ByteLanes:
    """A batch of normalized texts split into equal-length lanes for vectorized parsing.

    Row ``i`` of ``steps`` holds byte ``i`` of every lane. Each lane starts with a warm-up prefix
    that overlaps the end of the previous lane.
    """

    def __init__(self, normalized: NormalizedTexts):
        self.letters = normalized
        pad_width = (_RUN_UP_BYTES, -len(normalized.data) % _LANE_BYTES)
        padded = np.pad(normalized.data, pad_width, constant_values=_OPENING)
        self.rows = sliding_window_view(padded, _RUN_UP_BYTES + _LANE_BYTES)[
            ::_LANE_BYTES
        ]
        self.steps = np.ascontiguousarray(self.rows.T)


class PhraseParser:
    """Counts phrases using an automaton from :func:`build_suffix_automaton`."""

    def __init__(self, automaton: bytes):
        transitions = np.frombuffer(automaton, MOVE)
        self._stuck = int(transitions["target"].max())
        self._bytes = np.full(self._stuck + 256, _FREE, np.uint8)
        self._targets = np.zeros(len(self._bytes), np.int32)
        self._bytes[transitions["slot"]], self._targets[transitions["slot"]] = (
            transitions["byte"],
            transitions["target"],
        )

    def phrases(self, lanes: ByteLanes) -> np.ndarray:
        """Count the phrases in each full text, greedily taking the longest match in any passage.

        Two parses of a text agree from their first shared phrase boundary, so the warm-up almost
        always ends in the previous lane's final state. Lanes where it does not are parsed again.
        """
        match_mask = np.empty(lanes.steps.shape, bool)
        dead_states = np.full(len(lanes.rows), self._stuck, np.int32)
        start_states = self._advance(
            dead_states, lanes.steps[:_RUN_UP_BYTES], match_mask
        )
        match_mask = match_mask[_RUN_UP_BYTES:]
        end_states = self._advance(
            start_states, lanes.steps[_RUN_UP_BYTES:], match_mask
        ).tolist()
        for lane, state in enumerate(start_states.tolist()):
            if lane and state != end_states[lane - 1]:
                data = lanes.rows[lane, _RUN_UP_BYTES:].tobytes()
                end_states[lane], match_mask[:, lane] = self._advance_one(
                    end_states[lane - 1], data
                )
        is_phrase_start = ~match_mask.T.ravel()[: len(lanes.letters.data)]
        return (
            np.add.reduceat(is_phrase_start, lanes.letters.openings, dtype=np.int32) - 1
        )

    def _advance(
        self, states: np.ndarray, steps: np.ndarray, match_mask: np.ndarray
    ) -> np.ndarray:
        # On a mismatch, states * matches is 0, so the next phrase starts from the initial state.
        for data, matches in zip(steps, match_mask):
            np.equal(self._bytes.take(states + data), data, out=matches)
            states = self._targets.take(states * matches + data)
        return states

    def _advance_one(self, state: int, data: bytes) -> tuple[int, list[bool]]:
        slot_bytes = self._bytes.data
        targets = self._targets.data
        match_mask = []
        for byte in data:
            match_mask.append(is_match := slot_bytes[state + byte] == byte)
            state = targets[state * is_match + byte]
        return state, match_mask

"""Compiles a SentencePiece BPE vocabulary into a deterministic transducer that counts tokens.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, when
concatenated, encodes back to the same pair (Berglund, Martens and van der Merwe, "Constructing a
BPE Tokenization DFA", CIAA 2024). A nondeterministic automaton over piece boundaries therefore only
needs to track the previous piece and the current partial piece. Each state here is the set of all
active hypotheses, each with a token count relative to the encoding of the text so far. A transition
emits the change in that encoding's length, which is zero or negative when a character completes a
merge.

The full transducer has many millions of states, but a corpus visits few of them. Transitions are
therefore compiled lazily and cached in a table that supports vectorized lookups.
"""

from __future__ import annotations

import sys
from itertools import pairwise

import numpy as np
import sentencepiece

START_STATE = 0
# Symbols 0 to 4 represent characters that never merge; the symbol value is their token count.
NOTHING = 0
_LONE_SYMBOLS = 5

_SPACE = "▁"
_STATES_KEPT = 1 << 18
# A table entry packs the next state in the high bits and the count delta plus bias in the low byte.
_BIAS = 128
# With this many active ranges or fewer, a scalar loop is faster than vectorized operations.
_FEW_RUNS = 16

# (previous piece, partial piece, token count before the partial piece relative to the total)
_Hypothesis = tuple[str, str, int]
_INITIAL_HYPOTHESES: tuple[_Hypothesis, ...] = (("", "", 0),)


class CountingTransducer:
    """Token counter built from pieces and merge scores. Unknown characters fall back to bytes."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._prefixes = {
            piece[:end]: piece[:end] for piece in scores for end in range(len(piece))
        }
        self._neighbours = {pair for piece in scores for pair in pairwise(piece)}
        alphabet = sorted({char for pair in self._neighbours for char in pair})
        if not scores.keys() >= set(alphabet):
            raise ValueError("every character of a piece must be a piece itself")
        self._letters = [""] * _LONE_SYMBOLS + alphabet
        self._states: list[tuple[_Hypothesis, ...]] = []

    @classmethod
    def from_model(
        cls, model: sentencepiece.SentencePieceProcessor
    ) -> CountingTransducer:
        """Build a transducer from a model, skipping special pieces as they never match text."""
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = (
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        )
        return cls({model.id_to_piece(i): model.get_score(i) for i in piece_ids})

    def begin(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prepare new input and return its symbols and the boundaries that no piece can span.

        From such a boundary on, every state emits the same counts as ``START_STATE``. The
        transition table is cleared here if it exceeds its size limit, so state IDs from before
        this call must not be reused.
        """
        if not self._states:
            self._tabulate_alphabet()
        if not 0 < len(self._states) <= _STATES_KEPT:
            self._clear()
        symbols = self._symbol_of.take(code_points)
        pair_ids = symbols[:-1] * len(self._letters) + symbols[1:]
        return symbols, np.flatnonzero(
            np.append(True, self._never_joined.take(pair_ids))
        )

    def run(
        self,
        symbols: np.ndarray,
        states: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process a batch of symbol ranges and return each one's final state and emitted count."""
        order = np.argsort(starts - ends)
        states = states[order]
        positions = starts[order]
        ends = ends[order]
        negated_lengths = positions - ends
        counts = np.zeros(len(order), np.int64)
        steps = 0
        while (num_active := np.searchsorted(negated_lengths, -steps)) > _FEW_RUNS:
            entries = self._look_up(
                symbols.take(positions[:num_active]), states[:num_active]
            )
            states[:num_active] = entries >> 8
            counts[:num_active] += (entries & 0xFF) - _BIAS
            positions[:num_active] += 1
            steps += 1
        for i in range(num_active):
            state, count = int(states[i]), 0
            for symbol in symbols[positions[i] : ends[i]].tolist():
                entry = self._entry(symbol, state)
                state = entry >> 8
                count = count + (entry & 0xFF) - _BIAS
            states[i], counts[i] = state, counts[i] + count
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def _look_up(self, symbols: np.ndarray, states: np.ndarray) -> np.ndarray:
        entries = self._table[symbols, states]
        if not entries.all():
            missing = np.flatnonzero(entries == 0)
            compiled = map(
                self._entry, symbols[missing].tolist(), states[missing].tolist()
            )
            entries[missing] = list(compiled)
        return entries

    def _entry(self, symbol: int, state: int) -> int:
        if entry := self._table.item(symbol, state):
            return entry
        hypotheses, delta = _INITIAL_HYPOTHESES, symbol
        if symbol >= _LONE_SYMBOLS:
            hypotheses, delta = self._advance(
                self._states[state], self._letters[symbol]
            )
        entry = self._number(hypotheses) << 8 | delta + _BIAS
        self._table[symbol, state] = entry
        return entry

    def _advance(
        self, hypotheses: tuple[_Hypothesis, ...], char: str
    ) -> tuple[tuple[_Hypothesis, ...], int]:
        """Extend each partial piece. Exactly one can end here, and it starts a new hypothesis."""
        if (hypotheses[-1][0][-1:], char) not in self._neighbours:
            hypotheses = _INITIAL_HYPOTHESES
        for previous, prefix, count in hypotheses:
            piece = prefix + char
            if piece in self._scores and self._may_follow(previous, piece):
                break
        delta = count + 1
        extended = (
            (previous, self._prefixes[prefix + char], count - delta)
            for previous, prefix, count in hypotheses
            if prefix + char in self._prefixes
        )
        return (*extended, (sys.intern(piece), "", 0)), delta

    def _may_follow(self, previous: str, piece: str) -> bool:
        if (previous, piece) not in self._follows:
            expected = [previous, piece] if previous else [piece]
            self._follows[previous, piece] = self._merge(previous + piece) == expected
        return self._follows[previous, piece]

    def _merge(self, text: str) -> list[str]:
        """Apply BPE by repeatedly merging the highest-scoring adjacent pair, leftmost on ties."""
        pieces = list(text)
        while scores := [self._scores.get(a + b, -np.inf) for a, b in pairwise(pieces)]:
            if (best_score := max(scores)) == -np.inf:
                break
            i = scores.index(best_score)
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
        return pieces

    def _number(self, hypotheses: tuple[_Hypothesis, ...]) -> int:
        state_id = self._numbers.setdefault(hypotheses, len(self._states))
        if state_id == len(self._states):
            self._states.append(hypotheses)
        if state_id == self._table.shape[1]:
            # Copy only the rows in use so that no physical memory is allocated for the rest.
            resized_table = np.zeros((len(self._letters), 2 * state_id), np.int32)
            for symbol in np.flatnonzero(self._table.any(axis=1)):
                resized_table[symbol, :state_id] = self._table[symbol]
            self._table = resized_table
        return state_id

    def _clear(self) -> None:
        self._states, self._numbers = [_INITIAL_HYPOTHESES], {
            _INITIAL_HYPOTHESES: START_STATE
        }
        self._follows: dict[tuple[str, str], bool] = {}
        self._table = np.zeros((len(self._letters), 1 << 12), np.int32)

    def _tabulate_alphabet(self) -> None:
        utf8_lengths = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], np.arange(0x110000), side="right"
        )
        self._symbol_of = utf8_lengths.astype(np.int32)
        self._symbol_of[[ord(piece) for piece in self._scores if len(piece) == 1]] = 1
        for symbol in range(_LONE_SYMBOLS, len(self._letters)):
            self._symbol_of[ord(self._letters[symbol])] = symbol
        self._symbol_of[ord(" ")] = self._symbol_of[ord(_SPACE)]
        self._never_joined = np.array(
            [
                (a, b) not in self._neighbours
                for a in self._letters
                for b in self._letters
            ]
        )

"""Byte-level BPE as a finite-state transducer, with a streaming token decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
encoding of its own bytes (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization
DFA", 2024). This yields a nondeterministic transducer that consumes a token byte by byte and may
complete it if it is compatible with the previous token. The transducer is determinized lazily by
subset construction, and emits a token as soon as all remaining hypotheses agree on it. No merge
can then cross that token boundary, so a state represents only the bytes after it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Mapping, Sequence
from math import inf
from os.path import commonprefix

import numpy as np

# A candidate tokenization: completed tokens not yet emitted, followed by a partial token.
Hypothesis = tuple[bytes, ...]

# Maximum number of cached transitions before the determinized states are cleared and rebuilt.
MAX_TRANSITIONS = 400_000
_FEW = 4
_END = 256
_SYMBOLS = 257


class Transducer:
    """Encodes pieces of text using the merge `ranks`, which must include every single byte.

    The lookahead consists of the bytes on which hypotheses still disagree. A hypothesis is pruned
    once its partial token is not a prefix of any token, so the number of hypotheses is bounded by
    the byte length of the longest token.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary must have a token for every byte")
        self._ranks = ranks
        self._completions: dict[bytes, list[bytes]] = {}
        for token in ranks:
            for size in range(1, len(token) + 1):
                self._completions.setdefault(token[:size], []).append(token)
        # Intern token prefixes so that all states share the same bytes objects.
        self._beginnings = {prefix: prefix for prefix in self._completions}
        self._max_transitions = max_transitions
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece as packed 32-bit ids. A piece in the vocabulary maps to its own id."""
        if piece in self._ranks:
            return self._ids([piece])
        state, output = 0, []
        for symbol in (*piece, _END):
            state, emitted = self._arcs.get(state + symbol) or self._determinise(
                state, symbol
            )
            output.append(emitted)
        return b"".join(output)

    def _forget(self) -> None:
        self._states: list[tuple[Hypothesis, ...]] = []
        self._numbers: dict[tuple[Hypothesis, ...], int] = {}
        self._arcs: dict[int, tuple[int, bytes]] = {}
        self._neighbours: dict[Hypothesis, bool] = {}
        self._number(())

    def _number(self, hypotheses: tuple[Hypothesis, ...]) -> int:
        """Get or assign a state id, spaced so that `state + symbol` is a unique transition key."""
        if hypotheses not in self._numbers:
            self._numbers[hypotheses] = len(self._states) * _SYMBOLS
            self._states.append(hypotheses)
        return self._numbers[hypotheses]

    def _determinise(self, state: int, symbol: int) -> tuple[int, bytes]:
        """Compute and cache one transition, returning the next state and the emitted ids."""
        hypotheses = self._states[state // _SYMBOLS]
        if len(self._arcs) >= self._max_transitions:
            self._forget()
            state = self._number(hypotheses)
        # The input so far has a unique encoding, so exactly one hypothesis can end its token here.
        completed = next((hyp for hyp in hypotheses if self._stay_apart(hyp[-2:])), ())
        if symbol == _END:
            arc = 0, self._ids(completed)
        else:
            byte = self._beginnings[bytes([symbol])]
            active = [
                (*hyp[:-1], self._beginnings.get(hyp[-1] + byte)) for hyp in hypotheses
            ]
            active = [*filter(self._may_close, active), (*completed, byte)]
            shared_prefix = commonprefix([hyp[:-1] for hyp in active])
            remaining = tuple(hyp[len(shared_prefix) :] for hyp in active)
            arc = self._number(remaining), self._ids(shared_prefix)
        self._arcs[state + symbol] = arc
        return arc

    def _may_close(self, hypothesis: Hypothesis) -> bool:
        """Check that the partial token has completions; if few, one must fit the previous token."""
        tokens = self._completions.get(hypothesis[-1], ())
        previous = hypothesis[-2:-1]
        return len(tokens) > _FEW or any(
            self._stay_apart((*previous, token)) for token in tokens
        )

    def _stay_apart(self, tokens: Hypothesis) -> bool:
        """Check whether one or two tokens are the BPE encoding of their concatenated bytes."""
        if tokens[-1] not in self._ranks:
            return False
        if tokens not in self._neighbours:
            self._neighbours[tokens] = self._merge(b"".join(tokens)) == list(tokens)
        return self._neighbours[tokens]

    def _merge(self, data: bytes) -> list[bytes]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no merges remain."""
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [get_rank(data[i : i + 2], inf) for i in range(len(data) - 1)]
        while (min_rank := min(ranks, default=inf)) < inf:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], inf)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], inf)
        return parts

    def _ids(self, tokens: Iterable[bytes]) -> bytes:
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()


# UTF-8 state table: maps each lead byte to the valid range of each of its continuation bytes.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_EXPECTED_CONTINUATIONS = {
    **dict.fromkeys(range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    **dict.fromkeys(range(0xE1, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    **dict.fromkeys(
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    0xE0: (range(0xA0, 0xC0), _CONTINUATION_BYTES),
    0xED: (range(0x80, 0xA0), _CONTINUATION_BYTES),
    0xF0: (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    0xF4: (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES),
}


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering the bytes of an incomplete character.

    Invalid UTF-8 bytes become U+FFFD, exactly as if the whole stream were decoded at once. Ids
    missing from `ranks` also become U+FFFD.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        # Offset ids by one, so that out-of-range ids clip to the first or last (sentinel) entry.
        self._tokens = np.empty(max(ranks.values()) + 3, object)
        self._tokens.fill("\N{REPLACEMENT CHARACTER}".encode())
        for token, rank in ranks.items():
            self._tokens[rank + 1] = token
        self._held = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Decode the next ids and return the characters they complete."""
        tokens = self._tokens.take(np.asarray(ids, np.int64) + 1, mode="clip")
        data = self._held + b"".join(tokens.tolist())
        # Any lead byte resets the state machine, so only the last three bytes affect its state.
        expected, n_pending = (), 0
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = _EXPECTED_CONTINUATIONS.get(byte, ())
                n_pending = 1
        n_complete = len(data) - (n_pending if expected else 0)
        self._held = data[n_complete:]
        return data[:n_complete].decode("utf-8", "replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next stream."""
        pending, self._held = self._held, b""
        return pending.decode("utf-8", "replace")

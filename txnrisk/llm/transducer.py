"""Compiles a BPE vocabulary into a deterministic transducer from bytes to token counts.

A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding
of its own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A state
therefore only needs to track the candidate tokens at the current position and the token count
preceding each. There are finitely many such states. A transition emits the token count common to
all hypotheses.

Few of the possible states ever occur, so transitions are compiled on first use, as in a regex
engine's lazy DFA. Later uses cost a single table lookup.
"""

from codecs import utf_8_decode
from collections.abc import Mapping
from functools import cache
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np

from txnrisk.llm.arrays import concat_ranges

# End-of-text sentinel, never valid in UTF-8. It flushes pending tokens and resets to START.
END = 0xFF
# States are row offsets in the transition table. START precedes a text; BOUNDARY is between tokens.
START, BOUNDARY = 256, 512

_SPACE = "▁"
_ANY_TOKEN = -1


class _MergeStage(NamedTuple):
    """One stage of merging a token: its first and last symbols, max rank so far and next rank."""

    first: str
    last: str
    worst_so_far: float
    next_rank: float


class _TokenHypothesis(NamedTuple):
    """A possible partial token ``prefix``, preceded by ``owed`` tokens not yet emitted.

    ``tokens`` is a bitmask of the valid candidates among the sorted tokens with that prefix.
    """

    prefix: str
    tokens: int
    owed: int


class Vocabulary:
    """The tokens reachable through BPE merges, and the valid successors of each.

    The adjacent pair whose concatenation has the lowest rank merges first. Ties go to the leftmost.
    """

    def __init__(self, ranks: Mapping[str, float]):
        self._ranks = ranks
        histories = {token: self._history(token) for token in {*ranks, *"".join(ranks)}}
        self.tokens = sorted(
            token for token, history in histories.items() if history[-1].first == token
        )
        self.spans: dict[str, range] = {}
        for token_idx, token in enumerate(self.tokens):
            for length in range(len(token) + 1):
                span = self.spans.get(token[:length], [token_idx])
                self.spans[token[:length]] = range(span[0], token_idx + 1)
        stages = sorted(
            (
                self.spans[stage.first].start,
                token_idx,
                stage.worst_so_far,
                stage.next_rank,
            )
            for token_idx, token in enumerate(self.tokens)
            for stage in histories[token]
        )
        first_symbols, token_indices, self._worst_so_far, self._next_rank = np.array(
            stages
        ).T.copy()
        self._owners = token_indices.astype(np.int64)
        self._moments_by_first = np.searchsorted(
            first_symbols, np.arange(len(self.tokens) + 1)
        )
        self.followers = cache(self._find_followers)
        self._partners = cache(self._find_partners)

    def __contains__(self, text: str) -> bool:
        return text in self.spans and self.tokens[self.spans[text].start] == text

    def cost(self, token: str) -> int:
        """Return the number of ids that encode a token: one, or one per byte with byte fallback."""
        return 1 if token in self._ranks else len(token.encode())

    def _find_followers(self, token: str) -> int:
        """Return a bitmask of the tokens that can follow ``token`` with no cross-boundary merge."""
        merge_mask = np.zeros(len(self.tokens), bool)
        for stage in self._history(token):
            merge_mask[self._joined_at(stage)] = True
        return ~int.from_bytes(
            np.packbits(merge_mask, bitorder="little").tobytes(), "little"
        )

    def _history(self, token: str) -> list[_MergeStage]:
        symbols, max_rank, stages = list(token), -inf, []
        while max_rank < inf:
            pair_ranks = [
                self._ranks.get(left + right, inf) for left, right in pairwise(symbols)
            ]
            rank = min(pair_ranks, default=inf)
            stages.append(_MergeStage(symbols[0], symbols[-1], max_rank, rank))
            if rank < inf:
                idx = pair_ranks.index(rank)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            max_rank = max(max_rank, rank)
        return stages

    def _joined_at(self, left: _MergeStage) -> np.ndarray:
        """Return the right-hand tokens whose first symbol merges across the boundary at this stage."""
        first_symbols, ranks = self._partners(left.last)
        first_symbols = first_symbols[ranks < left.next_rank]
        ranks = ranks[ranks < left.next_rank]
        starts = self._moments_by_first[first_symbols]
        counts = self._moments_by_first[first_symbols + 1] - starts
        stage_indices = concat_ranges(starts, counts)
        max_rank = self._worst_so_far[stage_indices]
        next_rank = self._next_rank[stage_indices]
        # Merges on both sides interleave by running max rank, which determines if two stages overlap.
        overlaps = (left.worst_so_far <= np.maximum(max_rank, next_rank)) & (
            max_rank < max(left.worst_so_far, left.next_rank)
        )
        return self._owners[
            stage_indices[overlaps & (np.repeat(ranks, counts) <= next_rank)]
        ]

    def _find_partners(self, token: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and merge ranks of the right-hand tokens that merge with ``token``."""
        suffixes = [
            self.tokens[token_idx][len(token) :] for token_idx in self.spans[token]
        ]
        suffixes = [suffix for suffix in suffixes if suffix in self]
        token_indices = np.array(
            [self.spans[suffix].start for suffix in suffixes], np.int64
        )
        return token_indices, np.array(
            [self._ranks[token + suffix] for suffix in suffixes]
        )


class Transducer:
    """Counts tokens as SentencePiece does, prepending a space to every non-empty text."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.clear()

    def __len__(self) -> int:
        return len(self._states)

    def clear(self) -> None:
        """Discard the compiled transitions and all states except START and BOUNDARY."""
        boundary = ((_TokenHypothesis("", _ANY_TOKEN, 0),), b"")
        # A state holds its hypotheses (shortest prefix last) and the bytes of an incomplete character.
        # The first row is reserved so that an entry of 0 can mean "not compiled".
        self._states = [boundary] * 3
        self._offsets = {boundary: BOUNDARY}
        self._table = np.zeros(256 * len(self._states), np.uint32)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one input byte. Return the next states and emitted token counts."""
        indices = states | symbols
        entries = self._table.take(indices)
        if not entries.all():
            for idx in set(indices[entries == 0].tolist()):
                entry = self._compile(idx & ~0xFF, idx & 0xFF)
                self._table[idx] = entry
            entries = self._table.take(indices)
        emitted = entries & 0xFF
        return entries - emitted, emitted

    def _compile(self, state: int, byte: int) -> int:
        """Compute a transition table entry: the next state's offset plus the emitted token count."""
        hypotheses, buffer = self._states[state // 256]
        if byte == END:
            return START + hypotheses[-1].owed
        buffer += bytes([byte])
        text, consumed = utf_8_decode(buffer, "ignore")
        for character in (" " + text if state == START else text).replace(" ", _SPACE):
            hypotheses = self._advance(hypotheses, character)
        emitted = min(hypothesis.owed for hypothesis in hypotheses)
        hypotheses = tuple(
            _TokenHypothesis(prefix, mask, pending - emitted)
            for prefix, mask, pending in hypotheses
        )
        return self._offset_of((hypotheses, buffer[consumed:])) + emitted

    def _advance(
        self, hypotheses: tuple[_TokenHypothesis, ...], character: str
    ) -> tuple[_TokenHypothesis, ...]:
        vocabulary = self._vocabulary
        active = []
        # Unless out of vocabulary, the character completes exactly one token valid at its position.
        completed = _TokenHypothesis(
            "", _ANY_TOKEN, hypotheses[-1].owed + vocabulary.cost(character)
        )
        for prefix, mask, pending in hypotheses:
            extended = prefix + character
            span = vocabulary.spans.get(extended)
            if span is None:
                continue
            mask = (
                mask >> (span.start - vocabulary.spans[prefix].start)
                & (1 << len(span)) - 1
            )
            if mask & 1 and extended in vocabulary:
                completed = _TokenHypothesis(
                    "",
                    vocabulary.followers(extended),
                    pending + vocabulary.cost(extended),
                )
                mask -= 1
            if mask:
                active.append(_TokenHypothesis(extended, mask, pending))
        return *active, completed

    def _offset_of(self, state: tuple) -> int:
        offset = self._offsets.setdefault(state, 256 * len(self._states))
        if offset == 256 * len(self._states):
            self._states.append(state)
            if offset == len(self._table):
                self._table.resize(
                    offset + 256 * (len(self._states) // 4), refcheck=False
                )
        return offset

"""A SentencePiece vocabulary and the segmentation lattice for a batch of words."""

from __future__ import annotations

import functools
import itertools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from postlens.llm.ragged import RaggedArray, lengths_to_offsets

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "
_FALLBACK_PENALTY = 10.0
# Random walks use the top 31 bits of a linear congruential generator with Knuth's multiplier.
_DRAWS = 2**31
_LCG_MULTIPLIER = 6364136223846793005
# UTF-8 never uses this byte, so no piece can match across it.
_WORD_END = 0xFF
# UTF-8 character length indexed by leading byte; 0 for bytes that cannot start a character.
_UTF8_CHAR_LENGTHS = np.repeat([1, 0, 2, 3, 4, 0], [128, 64, 32, 16, 8, 8]).astype(
    np.uint8
)


class PieceVocabulary:
    """The surface forms and log-probabilities of a model's pieces, with a byte-level trie.

    Unigram model scores are used unchanged. BPE model scores are only ranks, so BPE pieces are
    assigned probabilities by Zipf's law, in id order.
    """

    def __init__(self, model: bytes) -> None:
        processor = self._library = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        surface_forms = [self._spelling(piece) for piece in ids]
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        if any(re.search(b"[^ ] ", surface_forms[piece]) for piece in normal_ids):
            raise ValueError("models whose pieces reach across words are not supported")
        spans_lines = any(b"\n" in surface_forms[piece] for piece in normal_ids)
        self.separators = b" " if spans_lines else b" \n"

        scores = np.array([processor.get_score(piece) for piece in normal_ids])
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(scores) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        self.scores = np.full(len(ids), scores.min() - _FALLBACK_PENALTY)
        self.scores[normal_ids] = scores
        self.byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        self.has_bytes = processor.is_byte(int(self.byte_pieces[0]))
        self._spellings = pa.array(surface_forms, pa.large_binary())
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        self.trie, self.piece_at = _build_trie(
            {piece: surface_forms[piece] for piece in normal_ids}
        )

    def _spelling(self, piece: int) -> bytes:
        name = self._library.id_to_piece(piece)
        if self._library.is_byte(piece):
            return bytes.fromhex(name[3:5])
        if self._library.is_unknown(piece):
            return _UNKNOWN_TEXT.encode()
        return (
            b""
            if self._library.is_control(piece)
            else name.replace(_SPACE_MARK, " ").encode()
        )

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Apply the model's text normalisation and replace its space markers with plain spaces."""
        normalised = map(self._library.normalize, texts.to_pylist())
        return pa.array(
            [text.replace(_SPACE_MARK, " ") for text in normalised], pa.large_string()
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        parts = RaggedArray.of_bytes(self._spellings.take(ids.values))
        decoded = RaggedArray(parts.values, parts.offsets[ids.offsets]).to_binary()
        if not self._adds_space:
            return decoded
        stripped = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)


def _build_trie(surface_forms: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the transition table, indexed by state and byte, and each state's piece id.

    State 1 is the root and state 0 is the dead state.
    """
    transitions: dict[tuple[int, int], int] = {}
    terminal_states = []
    for surface_form in surface_forms.values():
        state = 1
        for byte in surface_form:
            state = transitions.setdefault((state, byte), len(transitions) + 2)
        terminal_states.append(state)
    trie = np.zeros(
        (len(transitions) + 2, 256), np.min_scalar_type(len(transitions) + 2)
    )
    trie[tuple(zip(*transitions))] = list(transitions.values())
    piece_by_state = np.full(len(trie), -1, np.int32)
    piece_by_state[terminal_states] = list(surface_forms)
    return trie, piece_by_state


@functools.lru_cache(maxsize=1)
def load_pieces(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


class Lattice:
    """A segmentation lattice with a node per distinct word suffix and an edge per prefix piece.

    Words with a common suffix share nodes, which are ordered by length; node 0 is the empty suffix.
    The outgoing edges of node ``n`` run from ``first_edge[n]`` up to ``first_edge[n + 1]``. A path's
    weight is the product of its piece probabilities raised to the power ``alpha``. ``log_chance``
    is the log-probability of taking an edge from its source node, and ``log_other`` is the
    log-probability of taking any other edge from that node.
    """

    def __init__(
        self, vocabulary: PieceVocabulary, words: pa.Array, alpha: float
    ) -> None:
        self._word_nodes, heads, tails, level_offsets = _build_suffix_nodes(
            RaggedArray.of_bytes(words)
        )
        matches = _match_pieces(vocabulary, heads, tails)
        degrees = np.bincount(np.concatenate([nodes for nodes, _, _ in matches]))
        self.first_edge = lengths_to_offsets(degrees)
        self.target, self.piece = np.empty((2, self.first_edge[-1]), np.int32)
        next_slot = self.first_edge.copy()
        for nodes, targets, piece_ids in reversed(matches):
            edges = next_slot.take(nodes)
            self.target[edges], self.piece[edges], next_slot[nodes] = (
                targets,
                piece_ids,
                edges + 1,
            )

        self.log_chance = (alpha * vocabulary.scores).take(self.piece)
        self._normalise(degrees, level_offsets)
        probs = np.exp(self.log_chance)
        self.log_other = np.log((1 - probs).clip(np.finfo(float).eps))
        self.log_other[self.first_edge[:-1][degrees == 1]] = -np.inf
        self._moves = self._move_table(probs, degrees)

    def _normalise(self, degrees: np.ndarray, level_offsets: np.ndarray) -> None:
        """Convert edge log-weights to transition log-probabilities with the backward algorithm."""
        log_beta = np.zeros(len(degrees))
        for low, high in itertools.pairwise(level_offsets[1:]):
            edges = slice(self.first_edge[low], self.first_edge[high])
            starts = self.first_edge[low:high] - edges.start
            log_weights = self.log_chance[edges] + log_beta.take(self.target[edges])
            log_max = np.maximum.reduceat(log_weights, starts)
            scaled_weights = np.exp(log_weights - np.repeat(log_max, degrees[low:high]))
            log_beta[low:high] = log_max + np.log(
                np.add.reduceat(scaled_weights, starts)
            )
            self.log_chance[edges] = log_weights - np.repeat(
                log_beta[low:high], degrees[low:high]
            )

    def _move_table(self, probs: np.ndarray, degrees: np.ndarray) -> np.ndarray:
        """Pack each edge's inclusive CDF threshold and its target's first edge into one integer.

        Random walks have poor cache locality, so each step should cost only one memory access.
        """
        cumulative = lengths_to_offsets((probs * _DRAWS).astype(np.int64))
        thresholds = (
            cumulative[1:]
            - np.repeat(cumulative.take(self.first_edge[:-1]), degrees)
            - 1
        )
        thresholds[self.first_edge[1:] - 1] = _DRAWS - 1
        return thresholds << 32 | self.first_edge.take(self.target)

    def edges_from(self, node: int) -> list[int]:
        return (
            list(range(self.first_edge[node], self.first_edge[node + 1]))
            if node
            else []
        )

    def alternatives(self, edge: int) -> list[int]:
        """Return the other edges with the same source node."""
        node = self.first_edge.searchsorted(edge, "right") - 1
        return [other for other in self.edges_from(node) if other != edge]

    def draw_paths(self, words: np.ndarray, seeds: np.ndarray) -> RaggedArray:
        """Sample one edge path per word, determined only by the word and its seed."""
        active, edges = np.arange(len(words)), self.first_edge.take(
            self._word_nodes.take(words)
        )
        lengths = np.zeros(len(words), np.int64)
        steps = []
        while len(active):
            seeds = seeds * _LCG_MULTIPLIER + 1
            draws = (seeds >> 33 << 32).view(np.int64)
            transitions = self._moves.take(edges)
            pending = np.flatnonzero(draws > transitions)
            while len(pending):
                edges[pending] = candidate_edges = edges.take(pending) + 1
                transitions[pending] = candidate_transitions = self._moves.take(
                    candidate_edges
                )
                pending = pending.compress(draws.take(pending) > candidate_transitions)
            steps.append((active, edges))
            lengths[active] = len(steps)
            next_edges = transitions & 0xFFFFFFFF
            unfinished = np.flatnonzero(next_edges > 0)
            active, edges, seeds = (
                array.take(unfinished) for array in (active, next_edges, seeds)
            )
        offsets = lengths_to_offsets(lengths)
        paths = np.empty(offsets[-1], np.int64)
        for step, (word_indices, edges) in enumerate(steps):
            paths[offsets.take(word_indices) + step] = edges
        return RaggedArray(paths, offsets)


def _build_suffix_nodes(words: RaggedArray) -> tuple[np.ndarray, ...]:
    """Return each word's node, each node's first byte and tail node, and node offsets by length."""
    nodes = np.zeros(len(words), np.int64)
    levels, n_nodes = [np.array([_WORD_END])], 1
    active = np.arange(len(words))
    lengths = words.lengths
    while len(active := active.compress(lengths.take(active) >= len(levels))):
        heads = words.values.take(words.offsets.take(active + 1) - len(levels))
        level, indices = np.unique(nodes.take(active) << 8 | heads, return_inverse=True)
        nodes[active] = n_nodes + indices
        levels.append(level)
        n_nodes += len(level)
    tails, heads = np.divmod(np.concatenate(levels), 256)
    return (
        nodes,
        heads.astype(np.uint8),
        tails,
        lengths_to_offsets(list(map(len, levels))),
    )


def _match_pieces(
    vocabulary: PieceVocabulary, heads: np.ndarray, tails: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Return prefix matches as ``(nodes, targets, piece_ids)`` groups, shortest pieces first.

    A node appears at most once per group. A character with no piece of its own uses byte fallback
    if available, or the unknown piece otherwise. Node 0 also gets a fallback edge, so that edge 0
    can serve as the end-of-word sentinel.
    """
    char_lengths = _UTF8_CHAR_LENGTHS.take(heads)
    nodes = targets = np.flatnonzero(char_lengths)
    states = np.ones(len(nodes), np.int64)
    needs_fallback = np.ones(len(heads), bool)
    matches = []
    while len(nodes):
        states = vocabulary.trie.take(states << 8 | heads.take(targets))
        active = np.flatnonzero(states > 0)
        nodes = nodes.take(active)
        targets = tails.take(targets.take(active))
        states = states.take(active).astype(np.int64)
        piece_ids = vocabulary.piece_at.take(states)
        terminal = np.flatnonzero(piece_ids >= 0)
        matched_nodes = nodes.take(terminal)
        matches.append(
            (matched_nodes, targets.take(terminal), piece_ids.take(terminal))
        )
        needs_fallback[
            matched_nodes.compress(char_lengths.take(matched_nodes) == len(matches))
        ] = False
    nodes = np.flatnonzero(needs_fallback)
    targets = tails.take(nodes)
    while (
        not vocabulary.has_bytes
        and (is_continuation := (char_lengths[targets] == 0) & (targets > 0)).any()
    ):
        targets[is_continuation] = tails[targets[is_continuation]]
    return [(nodes, targets, vocabulary.byte_pieces.take(heads.take(nodes))), *matches]

"""Segmentation lattices with forward Viterbi scoring and backward A* search."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from orderstar.llm.batches import lengths_to_offsets

# Used as an index, this sentinel selects the last score, which is negative infinity.
NO_PIECE = -1
# This byte never occurs in UTF-8, so no piece can span it.
SEPARATOR = b"\xff"


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece model stored as arrays, indexed by piece id unless noted."""

    surfaces: pa.Array
    scores: np.ndarray
    is_character: np.ndarray
    # Byte trie of the pieces: the key 256 * node + byte is stored at position child_node - 1.
    transitions: pd.Index
    piece_of_node: np.ndarray
    piece_of_byte: np.ndarray
    # Entry 256 * a + b is true if any piece contains byte a followed by byte b.
    joins: np.ndarray
    unknown_id: int
    leading_space: bytes


class Lattice:
    """Concatenated lattices for a batch of byte strings. Node i is the position after byte i.

    ``pieces[n - 1, i]`` is the n-byte piece that ends at node i, and ``forward[i]`` is the score
    of the best path to node i from the start of its string.
    """

    def __init__(self, vocabulary: Vocabulary, strings: pa.Array):
        self.scores = vocabulary.scores
        lengths = pc.binary_length(strings).to_numpy()
        self.origins = lengths_to_offsets(lengths + 1)[:-1]
        self.ends = self.origins + lengths
        joined = SEPARATOR.join([b"", *strings.to_numpy(zero_copy_only=False), b""])
        self.pieces = _match_pieces_by_end(vocabulary, np.frombuffer(joined, np.uint8))
        self.lengths = np.arange(1, len(self.pieces) + 1)[:, None]

        self.forward = np.zeros(len(joined))
        order = np.argsort(lengths)
        origins_by_length = self.origins[order]
        steps = np.arange(1, lengths.max(initial=0) + 1)
        for step, num_finished in zip(
            steps.tolist(), np.searchsorted(lengths[order], steps).tolist()
        ):
            nodes = origins_by_length[num_finished:] + step
            self.forward[nodes] = self._arrivals(nodes, step).max(axis=0)

    def _arrivals(self, nodes: np.ndarray, max_length: int) -> np.ndarray:
        """Return the best path score at each node, for each length of the last piece."""
        last_pieces = self.pieces[:max_length].take(nodes, axis=1)
        return (
            self.forward[nodes - self.lengths[:max_length]] + self.scores[last_pieces]
        )

    def best_paths(self) -> tuple[pa.LargeListArray, np.ndarray]:
        """Return each string's best piece ids and the score margin over its second-best path.

        Ties go to the path whose last pieces are longest.
        """
        best_pieces = np.full(len(self.forward), NO_PIECE, np.int32)
        margins = np.full(len(self.ends), np.inf)
        string_ids = np.arange(len(self.ends))
        nodes = self.ends
        max_length = len(self.pieces)
        while len(nodes):
            path_scores = self._arrivals(nodes, max_length)
            lengths = max_length - path_scores[::-1].argmax(axis=0)
            best_pieces[nodes] = self.pieces[lengths - 1, nodes]
            path_scores[lengths - 1, np.arange(len(nodes))] = -np.inf
            margins[string_ids] = np.minimum(
                margins[string_ids], self.forward[nodes] - path_scores.max(axis=0)
            )
            unfinished = nodes - lengths > self.origins[string_ids]
            string_ids = string_ids[unfinished]
            nodes = (nodes - lengths)[unfinished]
        path_nodes = np.flatnonzero(best_pieces != NO_PIECE)
        offsets = np.append(np.searchsorted(path_nodes, self.origins), len(path_nodes))
        return pa.LargeListArray.from_arrays(offsets, best_pieces[path_nodes]), margins

    def ranked_paths(
        self, string_ids: np.ndarray
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the loss and per-string ids of every path through the given strings, best first.

        A* search extends paths backwards from the end. The forward score is an exact heuristic for
        the rest of a path, so complete paths are popped in order with no wasted expansions.
        Priorities are stored as losses relative to the best path, which keeps ties exact.
        """
        origins = self.origins[string_ids].tolist()
        ends = self.ends[string_ids].tolist()
        forward = memoryview(self.forward)
        scores = memoryview(self.scores)
        tiebreaker = count()
        heap = [(0.0, len(ends) - 1, ends[-1], next(tiebreaker), None)]
        while heap:
            loss, string_idx, node, _, path = heappop(heap)
            if node == origins[string_idx]:
                if string_idx == 0:
                    ids = [[] for _ in ends]
                    while path:
                        string_idx, piece, path = path
                        ids[string_idx].append(piece)
                    yield loss, ids
                    continue
                string_idx, node = string_idx - 1, ends[string_idx - 1]
            for length, piece in enumerate(self.pieces[:, node].tolist(), 1):
                if piece != NO_PIECE:
                    edge_loss = forward[node] - (forward[node - length] + scores[piece])
                    new_path = (string_idx, piece, path)
                    heappush(
                        heap,
                        (
                            loss + edge_loss,
                            string_idx,
                            node - length,
                            next(tiebreaker),
                            new_path,
                        ),
                    )


def _match_pieces_by_end(vocabulary: Vocabulary, data: np.ndarray) -> np.ndarray:
    """Walk the trie from all offsets at once, using byte fallback for characters with no piece."""
    id_type = np.min_scalar_type(-len(vocabulary.scores))
    rows, is_covered = [], np.zeros(len(data), bool)
    ends = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    while len(ends):
        nodes = vocabulary.transitions.get_indexer(nodes * 256 + data[ends]) + 1
        active = np.flatnonzero(nodes)
        ends, nodes = ends[active], nodes[active]
        matches = vocabulary.piece_of_node[nodes]
        rows.append(np.full(len(data), NO_PIECE, id_type))
        rows[-1][ends] = matches
        is_covered[
            ends[vocabulary.is_character[matches]] - np.arange(len(rows))[:, None]
        ] = True
        ends = ends + 1
    rows[0][~is_covered] = vocabulary.piece_of_byte[data[~is_covered]]
    return np.stack(rows)

"""SentencePiece encoding and decoding, with n-best segmentation of each full text.

A piece cannot span two bytes that are never adjacent in the vocabulary. Texts are split at those
boundaries into fragments, mostly words, and each distinct fragment in a batch is segmented once.
A text's n best segmentations can differ from the best one only in the n - 1 fragments with the
smallest score margins, so the search is restricted to those and is still exact.
"""

from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderstar.llm.batches import map_texts, lengths_to_offsets
from orderstar.llm.corpus import select_texts
from orderstar.llm.piece_lattice import NO_PIECE, Lattice, Vocabulary

# SentencePiece's whitespace marker, and the decoded form of the unknown piece.
SPACE_MARK, UNKNOWN_SURFACE = "\u2581", " \u2047 "
# Byte-fallback pieces score this much below the rarest normal piece.
BYTE_PENALTY = 10.0
ENCODED_SCHEMA = """
    ids array<int>,
    score double,
    alternatives array<struct<
        score: double, edits: array<struct<start: int, replaced: int, ids: array<int>>>
    >>,
    round_trip boolean
"""


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a SentencePiece model. Executors do not need access to the file.

    A unigram model's scores are log probabilities and are used unchanged. A BPE model has only
    ranks, which cannot be meaningfully summed, so Zipf's law converts them to log probabilities.
    """
    model = SentencePieceProcessor(model_file=model_file)
    vocab_size = model.get_piece_size()
    surfaces, normal_pieces = [b""] * vocab_size, []
    piece_of_byte = np.full(256, model.unk_id())
    for piece in range(vocab_size):
        if model.is_byte(piece):
            surfaces[piece] = bytes.fromhex(model.id_to_piece(piece)[3:5])
            piece_of_byte[surfaces[piece][0]] = piece
        elif model.is_unknown(piece):
            surfaces[piece] = UNKNOWN_SURFACE.encode()
        elif not model.is_control(piece) and not model.is_unused(piece):
            surfaces[piece] = model.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            normal_pieces.append(piece)

    normal_scores = np.array([model.get_score(piece) for piece in normal_pieces])
    if (normal_scores == normal_scores.round()).all():
        frequencies = 1 / np.arange(1, len(normal_pieces) + 1)
        normal_scores = np.log(frequencies / frequencies.sum())
    scores = np.append(np.full(vocab_size, normal_scores.min() - BYTE_PENALTY), -np.inf)
    scores[normal_pieces] = normal_scores

    transitions, piece_of_node = {}, {}
    has_byte_pair = np.zeros(256**2, bool)
    is_character = np.zeros(vocab_size + 1, bool)
    for piece in normal_pieces:
        node = 0
        for byte in surfaces[piece]:
            node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
        piece_of_node[node] = piece
        is_character[piece] = len(surfaces[piece].decode()) == 1
    has_byte_pair[
        [256 * a + b for piece in normal_pieces for a, b in pairwise(surfaces[piece])]
    ] = True
    starts_with_space = model.encode("a", out_type=str)[0].startswith(SPACE_MARK)
    return Vocabulary(
        surfaces=pa.array(surfaces, pa.large_binary()),
        scores=scores,
        is_character=is_character,
        transitions=pd.Index(list(transitions)),
        piece_of_node=np.array(
            [piece_of_node.get(n, NO_PIECE) for n in range(len(transitions) + 1)]
        ),
        piece_of_byte=piece_of_byte,
        joins=has_byte_pair,
        unknown_id=model.unk_id(),
        leading_space=b" " * starts_with_space,
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4
) -> DataFrame:
    """Encode each row, returning ``doc_id``, the best ``ids``, their ``score`` and alternatives.

    ``alternatives`` holds up to ``n_best - 1`` more segmentations in rank order, each as a score
    and edits to the best ids; ``explode_segmentations`` expands them. ``round_trip`` is true if the
    ids decode to the original text. Texts are not normalised, so with byte fallback they always do.

    A null or empty text has no ids, a score of 0 and no alternatives. Tie-breaking depends only on
    the text. Rows are encoded independently, regardless of ``doc_id``, and no shuffle is needed.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    return map_texts(
        select_texts(docs),
        lambda texts: _encode(texts, vocabulary, n_best),
        ENCODED_SCHEMA,
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return one ``doc_id, rank, score, ids`` row per segmentation, with ranks starting at 1."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit.start + edit.replaced + 1, F.size(ids))
        return F.concat(F.slice(ids, 1, edit.start), edit.ids, suffix)

    choices = F.posexplode(F.concat(F.array(F.lit(None)), "alternatives")).alias(
        "place", "choice"
    )
    return encoded.select("doc_id", "ids", "score", choices).select(
        "doc_id",
        (F.col("place") + 1).alias("rank"),
        F.coalesce("choice.score", "score").alias("score"),
        F.coalesce(
            F.aggregate(F.reverse("choice.edits"), "ids", apply_edit), "ids"
        ).alias("ids"),
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into the ``text`` column.

    A null array decodes to an empty string, and control pieces are skipped. Null or
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 as replacement characters.
    """

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        decoded_bytes = _decode(ids, vocabulary).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in decoded_bytes], pa.string()
        )

    return encoded.withColumn("text", decode_ids("ids"))


def _encode(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> list:
    text_bytes = texts.cast(pa.large_binary())
    fragments, fragment_offsets = _split_fragments(text_bytes, vocabulary)
    fragment_ids = fragments.indices.to_numpy()
    lattice = Lattice(vocabulary, fragments.dictionary)
    paths, margins = lattice.best_paths()
    fragment_paths = paths.take(fragment_ids)
    piece_offsets = fragment_paths.offsets.to_numpy()
    ids = pa.ListArray.from_arrays(
        piece_offsets[fragment_offsets], fragment_paths.values
    )
    fragment_scores = lattice.forward[lattice.ends][fragment_ids]
    margins = margins[fragment_ids]

    scores, alternatives = [], []
    for start, end in pairwise(fragment_offsets.tolist()):
        scores.append(fragment_scores[start:end].sum())
        alternatives.append([])
        candidates = start + np.sort(
            np.argsort(margins[start:end], kind="stable")[: n_best - 1]
        )
        if not len(candidates):
            continue
        positions = (piece_offsets[candidates] - piece_offsets[start]).tolist()
        (_, best_path), *other_paths = islice(
            lattice.ranked_paths(fragment_ids[candidates]), n_best
        )
        for loss, path in other_paths:
            changes = zip(positions, best_path, path)
            edits = [
                (position, len(old), new)
                for position, old, new in changes
                if new != old
            ]
            alternatives[-1].append((scores[-1] - loss, edits))
    return [ids, scores, alternatives, pc.equal(_decode(ids, vocabulary), text_bytes)]


def _split_fragments(
    text_bytes: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the fragments of all texts in order, and the offset of each text's first fragment."""
    prefixed = [
        text and vocabulary.leading_space + text for text in text_bytes.to_pylist()
    ]
    text_starts = lengths_to_offsets(np.array([len(text) for text in prefixed]))
    data = np.frombuffer(b"".join(prefixed), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joins[data[:-1].astype(np.uint16) * 256 + data[1:]]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    fragments = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return fragments.dictionary_encode(), np.searchsorted(boundaries, text_starts)


def _decode(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of ids to bytes, removing the leading space added during encoding."""
    pieces = ids.flatten().fill_null(NO_PIECE).to_numpy()
    in_vocabulary = (pieces >= 0) & (pieces < len(vocabulary.surfaces))
    surfaces = vocabulary.surfaces.take(
        np.where(in_vocabulary, pieces, vocabulary.unknown_id)
    )
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    separator = pa.scalar(b"", pa.large_binary())
    decoded_bytes = pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, surfaces), separator
    ).to_pylist()
    return pa.array(
        [text.removeprefix(vocabulary.leading_space) for text in decoded_bytes],
        separator.type,
    )

"""Tests that n-best segmentations have the highest scores and all decode to the original text."""

from collections import defaultdict
from heapq import nlargest

import pytest
from sentencepiece import SentencePieceProcessor

from orderstar.llm.piece_encoding import (
    explode_segmentations,
    decode_documents,
    encode_documents,
    load_vocabulary,
)
from orderstar.llm.queries import get_piece_model_path
from tests.llm.corpora import documents, generate_text
from tests.support import collect_rows, collect_sorted_rows

N_BEST = 12
TEXTS = [
    "a",
    "Hello world",
    "the the the the",
    "  two  spaces\r\n\ttabs      ",
    "naïve Привет 你好 ① 🦩 \x00",
    "<s> <0x41> \u2581marked",
    "a" * 300,
    *(generate_text(n, 40) for n in range(10)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_piece_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_piece_model_path())


@pytest.fixture(scope="module")
def ranked(spark, vocabulary):
    encoded_df = encode_documents(
        documents(spark, enumerate(TEXTS)), vocabulary, N_BEST
    )
    segmentations_by_text = defaultdict(list)
    for row in (
        decode_documents(explode_segmentations(encoded_df), vocabulary)
        .orderBy("rank")
        .collect()
    ):
        segmentations_by_text[TEXTS[row.doc_id]].append(row)
    return segmentations_by_text


def test_scores_match_reference_n_best_viterbi(ranked, vocabulary, library):
    normal_piece_ids = range(library.piece_to_id("<0xFF>") + 1, len(library))
    piece_scores = {
        library.id_to_piece(n).replace("\u2581", " "): vocabulary.scores[n]
        for n in normal_piece_ids
    }
    byte_score = vocabulary.scores[library.piece_to_id("<0x00>")]
    for text in TEXTS:
        prefixed_text, best_scores = f" {text}", [[0.0]]
        for end, char in enumerate(prefixed_text, 1):
            edge_scores = {
                start: piece_scores.get(prefixed_text[start:end])
                for start in range(end)
            }
            edge_scores[end - 1] = piece_scores.get(
                char, byte_score * len(char.encode())
            )
            path_scores = (
                acc + score
                for start, score in edge_scores.items()
                if score
                for acc in best_scores[start]
            )
            best_scores.append(nlargest(N_BEST, path_scores))
        assert [row.score for row in ranked[text]] == pytest.approx(
            best_scores[-1], rel=1e-12
        )


def test_segmentations_are_distinct_correctly_scored_and_lossless(
    ranked, vocabulary, library
):
    for text, rows in ranked.items():
        assert len({tuple(row.ids) for row in rows}) == len(rows)
        for row in rows:
            assert row.text == library.decode(row.ids) == text
            assert row.score == pytest.approx(vocabulary.scores[row.ids].sum())
    assert ranked["Hello world"][0].ids == library.encode("Hello world")
    assert len(ranked["a"]) == 2


def test_encoding_is_independent_of_other_rows_in_batch(spark, vocabulary, ranked):
    docs_df = documents(spark, [(1, TEXTS[2])])
    segmentations_df = explode_segmentations(
        encode_documents(docs_df, vocabulary, N_BEST)
    )
    assert collect_sorted_rows(segmentations_df, "rank", "ids") == [
        (row.rank, row.ids) for row in ranked[TEXTS[2]]
    ]


def test_unigram_n_best_matches_sentencepiece(spark, vocabulary, tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model = model_pb2.ModelProto()
    model.ParseFromString(
        SentencePieceProcessor(get_piece_model_path()).serialized_model_proto()
    )
    model.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(model.SerializeToString())
    text = "Segmentation lattices are unbelievably naïve ①"
    encoded_df = encode_documents(
        documents(spark, [(1, text)]), load_vocabulary(str(model_path)), 8
    )
    expected = SentencePieceProcessor(str(model_path)).nbest_encode(text, nbest_size=8)
    assert [
        ids
        for _, ids in collect_sorted_rows(
            explode_segmentations(encoded_df), "rank", "ids"
        )
    ] == expected


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 400_000)),
        (4, "ab" * 20_000),
        *[(None, "again")] * 2,
    ]
    encoded_df = encode_documents(documents(spark, rows), vocabulary)
    summary_df = encoded_df.selectExpr(
        "doc_id", "size(ids) > 0", "size(alternatives)", "round_trip"
    )
    assert collect_sorted_rows(summary_df) == [
        *[(None, True, 3, True)] * 2,
        *[
            (1, False, 0, True),
            (2, False, 0, True),
            (3, True, 3, True),
            (4, True, 3, True),
        ],
    ]
    null_only_df = encode_documents(documents(spark, rows[:1]), vocabulary)
    assert collect_rows(null_only_df) == [(1, [], 0, [], True)]
    assert encode_documents(documents(spark, []), vocabulary, n_best=1).collect() == []


def test_decodes_null_special_and_invalid_token_ids(spark, vocabulary, library):
    hello_id = library.piece_to_id("\u2581Hello")
    partial_utf8_id = library.piece_to_id("<0xC3>")
    id_lists = [
        None,
        [library.bos_id(), hello_id, library.eos_id()],
        [hello_id, None, -4, partial_utf8_id],
    ]
    encoded_df = spark.createDataFrame(enumerate(id_lists), "n int, ids array<int>")
    decoded_rows = collect_sorted_rows(
        decode_documents(encoded_df, vocabulary), "n", "text"
    )
    assert decoded_rows == [(0, ""), (1, "Hello"), (2, "Hello \u2047  \u2047 \ufffd")]

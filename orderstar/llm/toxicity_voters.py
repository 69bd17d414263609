"""Cheap, noisy labelling functions (LFs) for toxicity. This module contains offensive words."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderstar.llm.batches import map_texts, lengths_to_offsets, split_words

NON_WORD_PATTERN = r"[^\pL\pM\pN\s]+"


@dataclass(frozen=True)
class LabellingFunction:
    """A rule that votes if a text contains ``at_least`` of its words or matches its pattern.

    It abstains otherwise. ``belief`` is the prior probability that a matching text is toxic, which
    training data can override. Words must be lowercase. Patterns use RE2 syntax and are matched
    against the raw text.
    """

    name: str
    belief: float
    words: frozenset[str] = frozenset()
    pattern: str | None = None
    at_least: int = 1


def make_lexicon_lf(name: str, prior: float, words: str) -> LabellingFunction:
    return LabellingFunction(name, prior, frozenset(words.split()))


DEFAULT_LABELLING_FUNCTIONS = (
    make_lexicon_lf(
        "stupidity",
        0.9,
        "cretin dimwit dumbass idiot idiots imbecile moron morons stupid",
    ),
    make_lexicon_lf(
        "mockery", 0.8, "buffoon clown clowns creep freak jerk loser losers scumbag"
    ),
    make_lexicon_lf(
        "contempt",
        0.8,
        "despicable disgusting pathetic repulsive revolting vile worthless",
    ),
    make_lexicon_lf(
        "dehumanising", 0.8, "filth garbage parasites scum subhuman trash vermin"
    ),
    make_lexicon_lf(
        "profanity",
        0.9,
        "asshole bastard bitch bullshit dickhead fuck fucker fucking shit",
    ),
    make_lexicon_lf(
        "german_abuse",
        0.9,
        "abschaum arschloch drecksau dummkopf scheiße trottel vollidiot",
    ),
    make_lexicon_lf(
        "french_abuse",
        0.9,
        "abruti connard connasse crétin imbécile merde ordure salaud",
    ),
    make_lexicon_lf(
        "spanish_abuse", 0.9, "cabrón escoria estúpido gilipollas idiota imbécil mierda"
    ),
    LabellingFunction(
        "personal_attack",
        0.9,
        pattern=r"(?i)\byou(?:'re| are)(?: an?| so| such an?)? (?:disgrace|dumb|joke|ugly|useless)",
    ),
    LabellingFunction(
        "threat",
        0.9,
        pattern=r"(?i)\b(?:(?:'ll|will|gonna) (?:hurt|kill) you|kill yourself|hope you die)\b",
    ),
    LabellingFunction(
        "dismissal",
        0.8,
        pattern=r"(?i)\b(?:go to hell|nobody likes you|screw you|shut up)\b",
    ),
    LabellingFunction(
        "masked_swearing",
        0.8,
        pattern=r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|id10t)",
    ),
    LabellingFunction("shouting", 0.3, pattern=r"(?:[A-Z]{3,}!* ){4}|!{4}"),
    LabellingFunction(
        "courtesy", 0.02, pattern=r"(?i)\b(?:kind regards|much appreciated|thank you)\b"
    ),
    LabellingFunction(
        "formality",
        0.02,
        pattern=r"(?i)\b(?:all rights reserved|et al|licensed under)\b",
    ),
)


def with_words(df: DataFrame, lfs: Sequence[LabellingFunction] = ()) -> DataFrame:
    """Replace ``text`` with its ``votes`` (see ``with_features``) and its distinct ``words``."""

    def extract_votes_and_words(batch: pa.Array) -> list[pa.Array]:
        text_idx, words = _tokenize(batch)
        encoded = words.dictionary_encode()
        codes = _distinct_per_text(text_idx, encoded.indices.to_numpy(), len(batch))
        distinct = pa.ListArray.from_arrays(
            codes.offsets, encoded.dictionary.take(codes.values)
        )
        return [_apply_labelling_functions(batch, text_idx, words, lfs), distinct]

    return map_texts(
        df, extract_votes_and_words, "votes array<int>, words array<string>"
    )


def with_features(
    df: DataFrame, lfs: Sequence[LabellingFunction], vocabulary: Sequence[str] = ()
) -> DataFrame:
    """Replace ``text`` with ``votes`` and ``terms``: sorted LF and vocabulary indices."""
    known_words = list(set(vocabulary).union(*(lf.words for lf in lfs)))

    def extract_features(batch: pa.Array) -> list[pa.Array]:
        text_idx, words = _tokenize(batch)
        is_known = pc.is_in(words, pa.array(known_words, words.type)).to_numpy(
            zero_copy_only=False
        )
        text_idx = text_idx[is_known]
        words = words.filter(is_known)
        return [
            _apply_labelling_functions(batch, text_idx, words, lfs),
            _find_word_indices(text_idx, words, vocabulary, len(batch)),
        ]

    return map_texts(df, extract_features, "votes array<int>, terms array<int>")


def _apply_labelling_functions(
    batch: pa.Array,
    text_idx: np.ndarray,
    words: pa.Array,
    lfs: Sequence[LabellingFunction],
) -> pa.Array:
    votes = np.zeros((len(batch), len(lfs)), bool)
    for index, lf in enumerate(lfs):
        if lf.pattern:
            votes[:, index] = pc.match_substring_regex(batch, lf.pattern)
        else:
            match_counts = _find_word_indices(
                text_idx, words, lf.words, len(batch)
            ).value_lengths()
            votes[:, index] = match_counts.to_numpy() >= lf.at_least
    return _distinct_per_text(*np.nonzero(votes), len(batch))


def _find_word_indices(
    text_idx: np.ndarray, words: pa.Array, vocabulary: Iterable[str], num_texts: int
) -> pa.ListArray:
    """Return the indices of the ``vocabulary`` words that occur in each text."""
    word_idx = (
        pc.index_in(words, pa.array(list(vocabulary), words.type))
        .fill_null(-1)
        .to_numpy()
    )
    return _distinct_per_text(
        text_idx[word_idx >= 0], word_idx[word_idx >= 0], num_texts
    )


def _tokenize(batch: pa.Array) -> tuple[np.ndarray, pa.Array]:
    return split_words(pc.replace_substring_regex(batch, NON_WORD_PATTERN, " "))


def _distinct_per_text(
    text_idx: np.ndarray, values: np.ndarray, num_texts: int
) -> pa.ListArray:
    pairs = np.sort(text_idx << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    offsets = lengths_to_offsets(np.bincount(pairs >> 32, minlength=num_texts))
    return pa.ListArray.from_arrays(offsets, pairs.astype(np.int32))

"""Credential detection using known patterns and character-level randomness.

Two first-order character Markov models are trained on labelled tokens, one on random strings and
one on ordinary words and identifiers. A long token is flagged if it is much more likely under the
random model. This detects keys with no known format without flagging long identifiers.

All logic uses DataFrame expressions, and scanning requires no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.corpus import array_literal, in_sample, select_texts

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
MIN_ASSIGNED_LENGTH = 6
# Listed in tie-break order for spans with the same start offset.
RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
ALPHABET = "".join(CHARACTER_CLASSES)
TOKEN_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"
# Weight of the character-class estimate in each smoothed transition probability.
BACKOFF = 0.2
# Common identifier components, used to augment corpora that contain little code.
NAME_PARTS = """
    abstract access account adapter address application array async backup base bean buffer builder
    cache callback check child class client column command compute config connection context count
    create cursor customer data default delete display document download empty engine error event
    exception execute export factory field file filter find format function get global group handler
    header helper http image index input instance item java job json key layout length library limit
    list load local lock logger manager map max memory message method module name network next node
    null number object offset option order output package parse path pointer pool process property
    provider proxy public query queue read record request resource response result row save search
    server service session set settings size source state status stream string system table test
    text thread timeout type update user util value version view window worker write
""".split()


@dataclass(frozen=True)
class MarkovModels:
    """Lookup table of log(P(b | a, random) / P(b | a, ordinary)) at 128 * a + b, for ASCII a, b."""

    log_ratios: list[float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score an ASCII token in nats: positive if it looks random, negative if ordinary."""
        table = array_literal(self.log_ratios, "double")

        def add_transition(state: Column, character: Column) -> Column:
            code = F.ascii(character)
            total = state.total + F.get(table, state.previous * 128 + code)
            return F.struct(code.alias("previous"), total.alias("total"))

        initial = F.struct(F.lit(0).alias("previous"), F.lit(0.0).alias("total"))
        return F.aggregate(
            F.split(token, ""), initial, add_transition, lambda state: state.total
        )


def build_training_tokens(
    docs: DataFrame, max_documents: int = 200, seed: int = 0
) -> DataFrame:
    """Generate synthetic ``token, is_random`` training rows for a corpus with no labelled secrets.

    Ordinary tokens combine words from ``max_documents`` documents and common identifier components
    using standard naming conventions. Random tokens are digests of those word pairs in common key
    encodings, so no real secret leaks into a model.
    """
    sample = select_texts(docs).filter(
        in_sample(select_texts(docs), "doc_id", max_documents, seed)
    )
    parts = F.transform(
        array_literal(NAME_PARTS, "string"),
        lambda part: F.struct(
            F.xxhash64("doc_id", part).alias("draw"), part.alias("part")
        ),
    )
    doc_words = F.regexp_extract_all("text", F.lit(r"\b[a-z]{2,20}\b"), 0)
    words = sample.select(
        "doc_id", F.array_union(doc_words, F.sort_array(parts).part).alias("words")
    )
    pairs = words.select("doc_id", F.inline(_adjacent_pairs(F.col("words")))).filter(
        "b IS NOT NULL"
    )

    a = F.col("a")
    b = F.col("b")
    pair_hash = F.xxhash64(F.lit(seed), "doc_id", "a", "b")
    styles = [
        F.concat(a, b),
        F.concat(a, _capitalise(b)),
        F.concat(_capitalise(a), _capitalise(b)),
        _ascii_upper(F.concat_ws("_", a, b)),
        *[F.concat_ws(separator, a, b) for separator in "_-/"],
        F.concat(a, F.pmod(pair_hash, 97)),
        F.concat_ws("_", a, F.pmod(pair_hash, 99_991), b),
        F.concat_ws("-", a, F.pmod(pair_hash, 9_973), F.pmod(pair_hash, 89)),
    ]
    digest = F.sha1(pair_hash.cast("string"))
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 24)
    alphanumeric = F.translate(base64, "+/", "")
    encodings = [
        F.substring(digest, 1, 24),
        _ascii_upper(F.substring(digest, 1, 24)),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        _ascii_upper(alphanumeric),
        F.translate(alphanumeric, ascii_uppercase, ascii_lowercase),
    ]

    def pick_token(variants: list[Column], is_random: bool) -> Column:
        token = F.elt((F.pmod(pair_hash, len(variants)) + 1).cast("int"), *variants)
        return F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))

    return pairs.select(
        F.inline(F.array(pick_token(styles, False), pick_token(encodings, True)))
    )


def train_models(samples: DataFrame) -> MarkovModels:
    """Fit the Markov models from transition counts in ``token, is_random`` rows, skipping nulls.

    If either class is missing, the two models are identical and flag nothing.
    """
    codes = F.transform(F.split("token", ""), lambda character: F.ascii(character))
    transitions = (
        samples.filter("is_random IS NOT NULL")
        .select("is_random", codes.alias("codes"))
        .select("is_random", F.inline(_adjacent_pairs(F.col("codes"))))
        .filter("a < 128 AND b < 128")
    )
    counts = {True: {}, False: {}}
    for is_random, a, b, count in (
        transitions.groupBy("is_random", "a", "b").count().collect()
    ):
        counts[is_random][chr(a), chr(b)] = count

    log_ratios = [0.0] * 128**2
    if all(counts.values()):
        for a in ALPHABET:
            p_random = _transition_probabilities(counts[True], a)
            p_ordinary = _transition_probabilities(counts[False], a)
            for b in ALPHABET:
                log_ratios[128 * ord(a) + ord(b)] = round(
                    log(p_random[b] / p_ordinary[b]), 4
                )
    return MarkovModels(log_ratios)


def scan_secrets(
    docs: DataFrame,
    models: MarkovModels,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` (``start, end, kind``) for each input row.

    Offsets are zero-based code points, and ends are exclusive. The kinds are ``assign`` (a name
    such as password with its value), ``access`` (an access key id), ``hex``, and ``random`` (a
    token of at least ``min_length`` characters with a log-likelihood ratio of at least
    ``min_log_ratio``). Only spans of different kinds can overlap. Spans are sorted by start, then
    by kind in the order above.

    Null or empty text produces no spans. Rows are scanned independently, regardless of their ids.
    """

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def is_random(match: Column) -> Column:
        return models.log_likelihood_ratio(match) >= min_log_ratio

    detectors = {
        "assign": (ASSIGNMENT_PATTERN, has_long_value),
        "access": (ACCESS_KEY_PATTERN, None),
        "hex": (HEX_STRING_PATTERN, None),
        MODEL_KIND: (
            f"(?<!{TOKEN_CHARACTER_PATTERN}){TOKEN_CHARACTER_PATTERN}{{{min_length},}}",
            is_random,
        ),
    }
    matches = {
        kind: F.regexp_extract_all("text", F.lit(pattern), 0)
        for kind, (pattern, _) in detectors.items()
    }
    detections = [
        _match_spans(kind, order, *detectors[kind])
        for order, kind in enumerate(detectors)
    ]
    spans = F.transform(
        F.sort_array(F.concat(*detections)), lambda span: span.dropFields("order")
    )
    return (
        select_texts(docs).withColumns(matches).select("doc_id", spans.alias("spans"))
    )


def _match_spans(
    kind: str, order: int, pattern: str, predicate: Callable | None
) -> Column:
    """Return spans for the matches in column ``kind`` that satisfy the optional ``predicate``.

    Offsets are prefix sums of the match and gap lengths.
    """
    matches = F.col(kind)
    gaps = F.slice(F.split("text", pattern), 1, F.size(matches))
    strides = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )

    def build_span(match: Column, end: Column) -> Column:
        start = (end - F.length(match)).alias("start")
        span = F.struct(
            start,
            F.lit(order).alias("order"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
        )
        return F.when(predicate(match), span) if predicate else span

    spans = F.zip_with(matches, _prefix_sums(strides, F.size(matches)), build_span)
    return F.when(F.size(matches) > 0, F.array_compact(spans)).otherwise(F.array())


def _prefix_sums(values: Column, length: Column) -> Column:
    """Compute prefix sums with a doubling scan, since appending one at a time is quadratic."""

    def add_lagged(sums: Column, lag: Column) -> Column:
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - lag), F.lit(0))
        )

    lags = F.filter(
        array_literal([1 << bit for bit in range(31)], "int"), lambda n: n < length
    )
    return F.aggregate(lags, values, add_lagged)


def _transition_probabilities(
    counts: dict[tuple[str, str], int], a: str
) -> dict[str, float]:
    """Return P(b | a) for every b, smoothed towards uniform within each character class."""
    total = sum(counts.get((a, b), 0) + 1 for b in ALPHABET)
    probs = {}
    for chars in CHARACTER_CLASSES:
        class_counts = [counts.get((a, b), 0) + 1 for b in chars]
        for b, count in zip(chars, class_counts):
            probs[b] = (
                (1 - BACKOFF) * count + BACKOFF * sum(class_counts) / len(chars)
            ) / total
    return probs


def _adjacent_pairs(items: Column) -> Column:
    """Pair each item ``a`` with its successor ``b``, which is null for the last item."""
    successors = F.slice(items, 2, F.size(items))
    return F.zip_with(
        items, successors, lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    )


def _ascii_upper(word: Column) -> Column:
    return F.translate(word, ascii_lowercase, ascii_uppercase)


def _capitalise(word: Column) -> Column:
    return F.concat(_ascii_upper(F.left(word, F.lit(1))), F.substr(word, F.lit(2)))

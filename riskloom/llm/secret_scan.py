"""Detect credentials with regex patterns and a randomness score, using only Spark built-in functions.

Two first-order character-level Markov models are trained on labelled samples, one on random strings and
one on ordinary identifiers. A long token is flagged as a secret if it is much more likely under the first.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import literal_array, text_column, uniform_hash
from riskloom.llm.spans import Detector, bind, find_spans, placeholder, replace_spans

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT, 2)) >= 12,
    ),
    Detector("access", "AKIA[A-Z0-9]{14,}", clue="AKIA"),
    Detector("hex", "[0-9a-f]{16,}"),
)

# State 0 represents the start of a string, or any character outside these classes.
_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
_ALPHABET = "".join(_CHAR_CLASSES)
_STATE_TO_CLASS = [
    0,
    *(class_id for class_id, chars in enumerate(_CHAR_CLASSES, 1) for _ in chars),
]
_NUM_STATES = len(_STATE_TO_CLASS)
_CLASS_SMOOTHING_WEIGHT = 0.3

# Common source code words, so the training samples include realistic identifiers even for a prose-only corpus.
_CODE_WORDS = (
    "abstract account add application array buffer build cache check class client config connection context count "
    "create data default delete error event exception factory file find format function get handler index input item "
    "java json key length list load manager max message method model name number object open output parse path "
    "public query read request response result server service set size string table test time type update user "
    "value version view window with write"
)


def _transitions(value: Column) -> Column:
    """Return each character's transition index, ``previous_state * _NUM_STATES + current_state``."""
    states = F.transform(
        F.split(value, ""), lambda character: F.instr(F.lit(_ALPHABET), character)
    )
    return bind(
        states,
        lambda s: F.transform(
            s,
            lambda state, i: F.coalesce(F.get(s, i - 1), F.lit(0)) * _NUM_STATES
            + state,
        ),
    )


def _transition_probabilities(counts: Mapping[int, int]) -> list[float]:
    """Compute smoothed probabilities for all transitions.

    Estimates are interpolated with a Markov chain over character classes, so an unseen pair of lowercase
    letters remains likely while a digit-to-uppercase transition does not.
    """
    state_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    class_sizes = Counter(_STATE_TO_CLASS)
    for transition, count in counts.items():
        src, dst = divmod(transition, _NUM_STATES)
        state_totals[src] += count
        class_totals[_STATE_TO_CLASS[src]] += count
        class_counts[_STATE_TO_CLASS[src], _STATE_TO_CLASS[dst]] += count

    def estimate_probability(src: int, dst: int) -> float:
        src_class = _STATE_TO_CLASS[src]
        dst_class = _STATE_TO_CLASS[dst]
        p_class = (
            (class_counts[src_class, dst_class] + 1)
            / (class_totals[src_class] + len(class_sizes))
            / class_sizes[dst_class]
        )
        p_char = (counts.get(src * _NUM_STATES + dst, 0) + _NUM_STATES * p_class) / (
            state_totals[src] + _NUM_STATES
        )
        return (
            _CLASS_SMOOTHING_WEIGHT * p_class + (1 - _CLASS_SMOOTHING_WEIGHT) * p_char
        )

    return [
        estimate_probability(src, dst)
        for src in range(_NUM_STATES)
        for dst in range(_NUM_STATES)
    ]


@dataclass(frozen=True)
class RandomnessModel:
    """Natural log-likelihood ratios of each character transition, for random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Fit the model on ``value`` and ``is_secret``, skipping rows with a null label or a null or empty value.

        If either class has no samples, all log ratios are 0.
        """
        labelled_df = samples.filter(
            F.col("is_secret").isNotNull() & (F.length("value") > 0)
        )
        transitions_df = labelled_df.select(
            "is_secret", F.explode(_transitions(F.col("value"))).alias("step")
        )
        counts = {True: {}, False: {}}
        for is_secret, transition, count in (
            transitions_df.groupBy("is_secret", "step").count().collect()
        ):
            counts[is_secret][transition] = count
        if not all(counts.values()):
            return cls((0.0,) * _NUM_STATES**2)
        probability_pairs = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
        )
        return cls(
            tuple(
                round(math.log(p_random / p_identifier), 3)
                for p_random, p_identifier in probability_pairs
            )
        )

    def log_ratio(self, value: Column) -> Column:
        """Return the string's total log-likelihood ratio. Positive values suggest a random string."""
        ratio_lookup = literal_array(self.log_ratios, "double")
        return F.aggregate(
            _transitions(value),
            F.lit(0.0),
            lambda acc, transition: acc + ratio_lookup[transition],
        )


def bootstrap_samples(
    docs: DataFrame, max_documents: int = 200, random_strings: int = 1000
) -> DataFrame:
    """Generate synthetic training samples for an unlabelled corpus.

    Negatives are words from up to ``max_documents`` hash-sampled texts, joined using common identifier naming
    conventions. Positives are ``random_strings`` digests, each rendered in the encodings commonly used for keys.
    """
    spark = docs.sparkSession
    texts_df = docs.select(text_column().alias("text"))
    candidates_df = texts_df.filter(
        uniform_hash("text") <= 2 * max_documents / max(docs.count(), 1)
    ).distinct()
    sampled_df = (
        candidates_df.orderBy(uniform_hash("text"))
        .limit(max_documents)
        .repartition("text")
    )
    corpus_df = sampled_df.union(
        spark.range(1, numPartitions=1).select(F.lit(_CODE_WORDS))
    )

    def build_identifiers(words: Column) -> Column:
        def format_identifier(index: Column) -> Column:
            phrase = F.lower(F.array_join(F.slice(words, index * 3 + 1, 3), " "))
            styles = (
                F.replace(F.initcap(phrase), F.lit(" ")),
                F.translate(phrase, " ", "_"),
                F.upper(F.translate(phrase, " ", "_")),
                F.replace(phrase, F.lit(" ")),
                F.translate(phrase, " ", "/"),
                F.concat_ws(
                    "-",
                    F.translate(phrase, " ", "-"),
                    F.pmod(F.hash(phrase), F.lit(10_000)),
                ),
                F.concat(
                    F.replace(F.initcap(phrase), F.lit(" ")),
                    F.pmod(F.hash(phrase), F.lit(100)),
                ),
            )
            return F.elt(index % len(styles) + 1, *styles)

        return F.transform(
            F.sequence(F.lit(0), (F.size(words) / 3).cast("int")), format_identifier
        )

    words = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)([A-Za-z]{2,24})[.,;:!?]?(?!\S)"), 1
    )
    negatives_df = corpus_df.select(
        F.explode(bind(words, build_identifiers)).alias("value"),
        F.lit(False).alias("is_secret"),
    )

    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 42)
    base62 = F.translate(F.reverse(base64), "+/", "")
    encodings = F.array(
        F.substring(digest, 1, 32),
        F.upper(F.substring(digest, 33, 32)),
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.upper(base62),
        F.lower(base62),
    )
    return negatives_df.union(
        spark.range(random_strings, numPartitions=1).select(
            F.explode(encodings), F.lit(True)
        )
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
    min_log_ratio_per_character: float = 0.3,
) -> DataFrame:
    """Add the ``spans`` of detected secrets, and a ``redacted_text`` column with each replaced by a placeholder.

    Spans include ``SECRET_DETECTORS`` matches and, as kind ``random``, tokens of at least ``min_length`` characters
    whose log-likelihood ratio meets both thresholds. Spans of different kinds may overlap. Null or empty
    text yields no spans and an empty redacted text. Rows are scanned independently, without a shuffle.
    """

    def is_likely_random(token: Column) -> Column:
        threshold = F.greatest(
            F.lit(min_log_ratio), F.length(token) * min_log_ratio_per_character
        )
        return model.log_ratio(F.rtrim(token, F.lit("="))) >= threshold

    detectors = (
        *SECRET_DETECTORS,
        Detector(
            "random", f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}", is_likely_random
        ),
    )
    scanned_df = docs.withColumn("spans", find_spans(text_column(), detectors))
    return scanned_df.withColumn(
        "redacted_text", replace_spans(text_column(), F.col("spans"), placeholder)
    )

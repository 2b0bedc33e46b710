"""Sanitising personal data, and the terms that give it away (Sánchez and Batet, 2016), in built-in functions.

Protected entities are the addresses and numbers that ``IDENTIFIERS`` find, and any phrases the caller
names. A term's *disclosure* of an entity is their pointwise mutual information as a share of the entity's
information content: 0 if they are independent, 1 if the term never occurs without the entity.
Probabilities are shares of lines, and a line counts once for each different text that holds it. So copies of
a text are no further evidence, but a signature under different texts is.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import (
    document_key,
    prefilter_by_keys,
    materialize,
    text_column,
    temp_column_name,
)
from riskloom.llm.spans import (
    SPANS_SCHEMA,
    Detector,
    bind,
    find_spans,
    placeholder,
    replace_spans,
    with_excerpts,
)

GENERALISATION_THRESHOLD = 0.95
_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM_DETECTOR = Detector("term", f"{_TERM_CHARACTER}+")
_TERM_AT_EDGE = rf"\A{_TERM_CHARACTER}++|(?<!{_TERM_CHARACTER}){_TERM_CHARACTER}++\z"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda part: part.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    def weigh(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def passes_luhn(digits: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weigh),
            F.lit(0),
            lambda a, b: a + b,
        )
        return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(
            False
        )

    return bind(_extract_digits(match), passes_luhn)


# Look-behinds and possessive repeats change no match; they keep long runs from costing quadratic time or deep stacks.
PII_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
        clue="+",
    ),
)


def _build_detectors(protected: Sequence[str]) -> tuple[Detector, ...]:
    phrases = "|".join(
        map(re.escape, sorted(filter(None, protected), key=len, reverse=True))
    )
    named = Detector(
        "protected", f"(?iu)(?<!{_TERM_CHARACTER})(?:{phrases})(?!{_TERM_CHARACTER})"
    )
    return (*PII_DETECTORS, named) if phrases else PII_DETECTORS


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TERM_DETECTOR.pattern), 0)


def _extract_lowercase_terms(text: Column) -> Column:
    return F.transform(_extract_terms(text), lambda term: F.lower(term))


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """The different lines of each different text."""
    texts = (
        docs.select(text_column().alias("text"))
        .distinct()
        .withColumn("text_id", F.monotonically_increasing_id())
    )
    lines = texts.select(
        "text_id", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")
    )
    return lines.filter("trim(line) != ''").withColumn(
        "line_id", F.monotonically_increasing_id()
    )


def _find_mentions(lines: DataFrame, protected: Sequence[str]) -> DataFrame:
    """A row per line and entity. ``own_terms`` says how often each term lies wholly inside its mentions there."""

    def describe(span: Column, excerpt) -> Column:
        is_number = span["kind"].isin("card", "phone")
        # The line is padded, so the excerpt has one more character on each side, which shows where terms run on.
        framed = excerpt(span["start"], span["end"] + 2)
        return F.struct(
            span["kind"].alias("kind"),
            F.when(is_number, _extract_digits(span["value"]))
            .otherwise(F.lower(span["value"]))
            .alias("entity"),
            _extract_terms(F.regexp_replace(framed, _TERM_AT_EDGE, "")).alias("terms"),
        )

    def describe_all(spans: Column) -> Column:
        padded = F.concat(F.lit(" "), "line", F.lit(" "))
        described = with_excerpts(
            padded,
            lambda excerpt: F.transform(spans, lambda span: describe(span, excerpt)),
        )
        return F.when(F.size(spans) > 0, described)

    key = "line_id", "kind", "entity"
    found = lines.select(
        "line_id",
        F.inline(
            bind(find_spans(F.col("line"), _build_detectors(protected)), describe_all)
        ),
    )
    parts = (
        found.withColumn("term", F.explode_outer("terms"))
        .groupBy(*key, F.lower("term").alias("term"))
        .count()
    )
    entries = F.collect_list(
        F.when(F.col("term").isNotNull(), F.struct("term", "count"))
    )
    return parts.groupBy(*key).agg(F.map_from_entries(entries).alias("own_terms"))


def _find_cooccurring_terms(
    mentions: DataFrame, lines: DataFrame, fewest_lines: int, most_lines: int
) -> DataFrame:
    """The ``uses`` of each term in each line with a mention, if its ``term_lines`` in all ``lines`` are in range."""
    wanted = mentions.select("line_id")
    term = F.col("term")
    mentioning = materialize(
        prefilter_by_keys(lines, F.col("line_id"), wanted).join(
            wanted, "line_id", "left_semi"
        )
    )
    hashed = mentioning.withColumn("wording", F.xxhash64("line"))
    beside = hashed.select(
        "line_id",
        "text_id",
        "wording",
        F.explode(_extract_lowercase_terms(F.col("line"))).alias("term"),
    )
    used = lines.select(
        F.explode(F.array_distinct(_extract_lowercase_terms(F.col("line")))).alias(
            "term"
        )
    )
    counted = (
        prefilter_by_keys(used, term, beside.select("term"))
        .groupBy("term")
        .agg(F.count("*").alias("term_lines"))
    )
    terms = materialize(
        counted.filter(F.col("term_lines").between(fewest_lines, most_lines))
    )
    uses = (
        prefilter_by_keys(beside, term, terms.select("term"))
        .groupBy(*beside.columns)
        .agg(F.count("*").alias("uses"))
    )
    return materialize(materialize(uses).join(terms, "term"))


def measure_disclosure(
    docs: DataFrame,
    protected: Sequence[str] = (),
    *,
    min_support: int = 3,
    min_disclosure: float | None = None,
) -> DataFrame:
    """How much each ``term`` discloses of each ``entity`` of some ``kind``, counted over the whole corpus.

    ``term_lines``, ``entity_lines`` and ``together`` count the lines that hold the term, the entity and both,
    however far apart. A pair is chance unless the term stands outside the entity's own mentions in
    ``min_support`` different texts, or in as many differently worded lines. An entity that is in every line
    carries no information, and its ``disclosure`` is 0. Case is ignored.

    With ``min_disclosure``, exactly the pairs that reach it are returned. That saves most of the work,
    since a term that is in too many lines to reach it is never paired with the entity.
    """
    lines = materialize(_distinct_lines(docs))
    line_count = lines.count()
    information = F.log(F.lit(float(line_count)) / F.col("entity_lines"))
    most_lines = F.lit(line_count)
    if min_disclosure is not None:
        # A term in more lines than this falls short even if it is in every line of the entity.
        most_lines = F.ceil(
            F.col("entity_lines") * F.exp((1 - min_disclosure) * information)
        )

    mentions = materialize(_find_mentions(lines, protected))
    counted = mentions.groupBy("kind", "entity").agg(F.count("*").alias("entity_lines"))
    entities = materialize(
        counted.filter(F.col("entity_lines") >= min_support).withColumn(
            "most_lines", most_lines
        )
    )
    recurring = materialize(mentions.join(entities, ["kind", "entity"]))
    terms = _find_cooccurring_terms(
        recurring, lines, min_support, entities.agg(F.max("most_lines")).first()[0] or 0
    )

    meetings = recurring.join(terms, "line_id").filter(
        F.col("term_lines") <= F.col("most_lines")
    )
    outside = F.col("uses") > F.coalesce(
        F.try_element_at("own_terms", F.col("term")), F.lit(0)
    )
    support = F.greatest(
        *(
            F.count_distinct(F.when(outside, F.col(name)))
            for name in ("text_id", "wording")
        )
    )
    pairs = meetings.groupBy(
        "term", "kind", "entity", "entity_lines", "term_lines"
    ).agg(F.count("*").alias("together"), support.alias("support"))
    mutual_information = information + F.log(F.col("together") / F.col("term_lines"))
    disclosure = F.coalesce(F.try_divide(mutual_information, information), F.lit(0.0))
    measured = (
        pairs.filter(F.col("support") >= min_support)
        .drop("support")
        .withColumn("disclosure", disclosure)
    )
    return materialize(
        measured
        if min_disclosure is None
        else measured.filter(F.col("disclosure") >= min_disclosure)
    )


def choose_replacements(
    disclosures: DataFrame,
    generalise_from: float = GENERALISATION_THRESHOLD,
    remove_from: float = 0.99,
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """The ``replacement`` for each ``term`` whose highest disclosure reaches ``generalise_from``.

    It is the term's ``broader`` one in ``taxonomy``, if that doesn't reach the threshold itself; of several,
    the first by code point. Failing that, a term is removed from ``remove_from`` on, and below it is
    generalised to ``[number]`` or ``[word]``.
    """
    risky = disclosures.groupBy("term").agg(F.max("disclosure").alias("disclosure"))
    risky = materialize(risky.filter(F.col("disclosure") >= generalise_from))
    fallback = (
        F.when(F.col("disclosure") >= remove_from, "")
        .when(F.col("term").rlike(r"^\p{N}+$"), "[number]")
        .otherwise("[word]")
    )
    if taxonomy is None:
        return risky.select("term", fallback.alias("replacement"))
    options = taxonomy.select(F.lower("term").alias("term"), "broader")
    safe = options.join(
        risky.select(F.col("term").alias("unsafe")),
        F.lower("broader") == F.col("unsafe"),
        "left_anti",
    )
    chosen = risky.join(
        safe.groupBy("term").agg(F.min("broader").alias("broader")), "term", "left"
    )
    return materialize(
        chosen.select("term", F.coalesce("broader", fallback).alias("replacement"))
    )


def sanitise(
    docs: DataFrame, replacements: DataFrame, protected: Sequence[str] = ()
) -> DataFrame:
    """``docs`` with the ``spans`` of entities and of disclosing terms, and the ``sanitised_text`` without them.

    Entities become their kind in brackets. Terms are replaced wherever they occur, since they disclose
    even where the entity is absent; their spans have the kind ``term`` and the replacement as value.
    A null or empty text has no spans and an empty sanitised text. Repeated rows get equal results.
    """
    key = temp_column_name()
    edits = temp_column_name()
    detectors = _build_detectors(protected)
    text = text_column()
    keyed = docs.withColumn(key, document_key())
    terms = keyed.select(
        key, F.posexplode(_extract_terms(text)).alias("place", "term")
    ).withColumn("term", F.lower("term"))
    found = prefilter_by_keys(terms, F.col("term"), replacements.select("term")).join(
        replacements, "term"
    )
    by_document = materialize(
        found.groupBy(key).agg(
            F.collect_set(F.struct("place", "replacement")).alias(edits)
        )
    )

    def edited(located: Column) -> Column:
        return F.transform(
            edits,
            lambda edit: located[edit["place"]].withField("value", edit["replacement"]),
        )

    def replacement(span: Column) -> Column:
        return F.when(span["kind"] == _TERM_DETECTOR.kind, span["value"]).otherwise(
            placeholder(span)
        )

    term_spans = F.when(
        F.col(edits).isNotNull(),
        bind(_TERM_DETECTOR.spans(text, len(detectors)), edited),
    )
    spans = F.sort_array(
        F.concat(
            find_spans(text, detectors),
            term_spans.otherwise(F.array().cast(SPANS_SCHEMA)),
        )
    )
    marked = (
        keyed.join(by_document, key, "left").withColumn("spans", spans).drop(key, edits)
    )
    return marked.withColumn(
        "sanitised_text", replace_spans(text, F.col("spans"), replacement)
    )

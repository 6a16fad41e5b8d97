"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

Redacting an address is not enough if the name next to it is unique in the corpus. Every identifier is therefore
treated as a protected entity, and a term's disclosure risk is estimated from corpus statistics: the pointwise mutual
information of term and entity, divided by the entity's information content. A term above the threshold is generalised
to its stem (its first few letters), or fully redacted if the stem also exceeds the threshold.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline

from gradewright.frames import aggregate
from gradewright.functions.sql import literal
from gradewright.llm.arrays import distinct, split_text_batches
from gradewright.llm.documents import KEY, select_keyed_text, workspace
from gradewright.llm.identifiers import PREFILTER_PATTERN, Identifier, find_identifiers
from gradewright.llm.symbols import ALPHANUMERIC, Words, lower_ascii
from gradewright.operators.skew import lookup_join
from gradewright.sources.scratch import stage

TERM = "term"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"
_STEM_LETTERS = 3
_STEM = f"left(term, {_STEM_LETTERS}) || '*'"


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.8,
    context_words: int = 10,
    min_support: int = 1,
) -> DataFrame:
    """Redact personal data, returning each row's ``doc_id``, detected ``spans`` and ``sanitised`` text.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``replacement``. Identifier
    spans come first, in ``find_identifiers`` order, followed by the spans of kind ``term`` sorted by start.

    A term co-occurs with an entity in a row if it is within ``context_words`` of it. If they co-occur in at least
    ``min_support`` rows and the disclosure exceeds ``max_disclosure``, every occurrence of the term in those rows is
    replaced. Texts without an identifier are unchanged, null texts become empty, and duplicate rows are counted
    separately. See ``documents`` for id edge cases.

    Most entities occur in only one row, so a ``min_support`` above 1 leaves their context terms unredacted. Given ``n``
    rows, any term found in fewer than ``n ** (1 - max_disclosure)`` discloses such an entity, even if it is not a name.
    """
    texts = select_keyed_text(docs)
    with workspace(docs.sparkSession) as materialize:
        candidates = texts.filter(col("text").rlike(PREFILTER_PATTERN))
        contexts = stage(
            candidates.select(
                *KEY, inline(_extract_contexts(col("text"), context_words))
            )
        )
        sensitive_pairs = compute_disclosures(texts, contexts).filter(
            f"together >= {min_support} AND disclosure > {literal(float(max_disclosure))}"
        )
        replacements = stage(
            _build_replacements(
                contexts, stage(sensitive_pairs.select("entity", "term"))
            )
        )
        affected_docs = lookup_join(
            candidates, replacements, KEY, "inner"
        ).dropDuplicates(KEY)
        spans = materialize(
            affected_docs.select(
                *KEY,
                arrow_udf(_find_spans, _SPANS_TYPE)("text", "replacements").alias(
                    "spans"
                ),
            )
        )
    annotated = lookup_join(texts, spans, KEY).selectExpr(
        "doc_id", "text", "coalesce(spans, array()) AS spans"
    )
    return annotated.select(
        "doc_id",
        "spans",
        arrow_udf(_redact_texts, "string")("text", "spans").alias("sanitised"),
    )


def compute_disclosures(texts: DataFrame, contexts: DataFrame) -> DataFrame:
    """Compute the co-occurrence row count (``together``) and ``disclosure`` per ``entity`` and nearby ``term`` or stem.

    ``contexts`` holds the ``terms`` near an ``entity`` in one row of ``texts``. The disclosure is 1 for a term that
    never occurs without the entity, and null for an entity that occurs in every row and so has no information content.
    """
    n_texts = literal(float(texts.count()))
    with_stems = f"array_union(terms, transform(terms, term -> {_STEM}))"
    context_terms = contexts.selectExpr("entity", f"explode({with_stems}) AS term")
    pair_counts = stage(
        aggregate(context_terms, ["entity", "term"], together="count(*)")
    )
    entity_counts = stage(aggregate(contexts, ["entity"], with_entity="count(*)"))
    partial_counts = texts.select("text").mapInArrow(
        _count_terms, "term string, n long"
    )
    all_term_counts = aggregate(partial_counts, ["term"], with_term="sum(n)")
    term_counts = stage(
        all_term_counts.join(
            pair_counts.select("term").distinct().hint("merge"), "term"
        )
    )
    pair_stats = lookup_join(
        lookup_join(pair_counts, entity_counts, ["entity"]),
        term_counts,
        ["term"],
        census=pair_counts,
    )
    mutual_information = f"ln(together * {n_texts} / with_entity / with_term)"
    disclosure = (
        f"try_divide({mutual_information}, ln({n_texts} / with_entity)) AS disclosure"
    )
    return pair_stats.selectExpr("entity", "term", "together", disclosure)


def _build_replacements(contexts: DataFrame, sensitive_pairs: DataFrame) -> DataFrame:
    """Build the list of (term, replacement) pairs for each document that contains an identifier."""
    context_terms = contexts.selectExpr(
        *KEY, "entity", "explode_outer(terms) AS term"
    ).selectExpr("*", f"{_STEM} AS stem")
    terms = sensitive_pairs.selectExpr("entity", "term", "true AS term_reveals")
    stems = sensitive_pairs.selectExpr("entity", "term AS stem", "true AS stem_reveals")
    flagged = lookup_join(
        lookup_join(context_terms, terms, ["entity", "term"]),
        stems,
        ["entity", "stem"],
        census=context_terms,
    )
    can_generalise = f"char_length(term) > {_STEM_LETTERS} AND count(stem_reveals) = 0"
    term_replacements = aggregate(
        flagged,
        [*KEY, "term"],
        reveals="any(term_reveals)",
        replacement=f"IF({can_generalise}, {_STEM}, '[TERM]')",
    )
    return aggregate(
        term_replacements,
        KEY,
        replacements="collect_list(struct(term, replacement)) FILTER (WHERE reveals)",
    )


def _find_non_identifier_terms(
    text: str, identifiers: list[Identifier]
) -> list[re.Match]:
    """Return the terms in a text that are not part of an identifier."""
    in_identifier = np.zeros(len(text), bool)
    for identifier in identifiers:
        in_identifier[identifier.start : identifier.end] = True
    code_points = np.frombuffer(lower_ascii(text).encode("utf-32-le"), np.uint32)
    return list(
        re.finditer(
            ALPHANUMERIC,
            np.where(in_identifier, ord(" "), code_points)
            .tobytes()
            .decode("utf-32-le"),
        )
    )


def _extract_contexts(text: Column, context_words: int) -> Column:
    """Extract each entity in a text with the distinct terms within ``context_words`` of any of its mentions."""

    def find_contexts(value: str) -> list[tuple[str, list[str]]]:
        identifiers = find_identifiers(value)
        terms = _find_non_identifier_terms(value, identifiers) if identifiers else []
        terms_by_entity = {identifier.entity: set() for identifier in identifiers}
        for identifier in identifiers:
            idx = bisect_left(terms, identifier.start, key=re.Match.start)
            terms_by_entity[identifier.entity].update(
                term[0]
                for term in terms[max(idx - context_words, 0) : idx + context_words]
            )
        return [
            (entity, sorted(context_terms))
            for entity, context_terms in terms_by_entity.items()
        ]

    @arrow_udf("array<struct<entity: string, terms: array<string>>>")
    def entity_contexts(texts: pa.Array) -> pa.Array:
        context_type = pa.struct(
            {"entity": pa.string(), "terms": pa.list_(pa.string())}
        )
        return pa.array(
            [find_contexts(value.as_py()) for value in texts], pa.list_(context_type)
        )

    return entity_contexts(text)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the per-batch document frequency of each term and stem."""
    for batch in split_text_batches(batches, 8 << 20):
        words = Words.terms(batch["text"])
        terms = words.vocabulary.view(pa.string())
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, _STEM_LETTERS), "*", ""
        )
        stems = stems.dictionary_encode()
        row_keys = np.repeat(np.arange(len(batch)) << 32, np.diff(words.offsets))
        for vocabulary, codes in (
            (terms, words.codes),
            (stems.dictionary, stems.indices.to_numpy()[words.codes]),
        ):
            yield pa.record_batch(
                {
                    "term": vocabulary,
                    "n": np.bincount(distinct(row_keys | codes) & 0xFFFFFFFF),
                }
            )


def _find_spans(texts: pa.Array, replacements: pa.Array) -> pa.Array:
    def find_text_spans(text: str, replacement_map: dict[str, str]) -> list[tuple]:
        identifiers = find_identifiers(text)
        spans = [
            (kind, start, end, f"[{kind.upper()}]")
            for kind, start, end, _ in identifiers
        ]
        terms = _find_non_identifier_terms(text, identifiers) if replacement_map else []
        return spans + [
            (TERM, *term.span(), replacement_map[term[0]])
            for term in terms
            if term[0] in replacement_map
        ]

    spans_per_text = [
        find_text_spans(
            text.as_py(),
            {entry["term"]: entry["replacement"] for entry in entries.as_py()},
        )
        for text, entries in zip(texts, replacements)
    ]
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "replacement": pa.string(),
        }
    )
    return pa.array(spans_per_text, pa.list_(span_type))


def _redact_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact(text: str, text_spans: list[dict]) -> str:
        """Apply the span replacements. Overlapping spans are merged and use the first span's replacement."""
        parts, cursor = [], 0
        for span in sorted(text_spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], span["replacement"]]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    return pa.array(
        [
            redact(text.as_py(), text_spans.as_py())
            for text, text_spans in zip(texts, spans)
        ],
        pa.string(),
    )

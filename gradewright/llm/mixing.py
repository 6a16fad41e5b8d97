"""Mix corpus sources to target weights using capped water-filling.

A word budget is allocated in proportion to source weights. A source whose allocation exceeds the epoch limit is
capped, and the excess is redistributed by weight until no allocation exceeds its cap. Each document is then repeated
once per full epoch of its source, and a seeded sample of documents fills the remaining fractional epoch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gradewright.frames import aggregate
from gradewright.functions.sql import literal, lookup_by_index
from gradewright.llm.documents import (
    KEY,
    select_keyed_text,
    select_keyed_rows,
    workspace,
)
from gradewright.llm.symbols import NON_WHITESPACE
from gradewright.operators.ranking import with_ranks
from gradewright.operators.skew import null_safe_join, lookup_join
from gradewright.sources.scratch import stage

# Each source is hashed into buckets of about this many documents, so no single task has to sort a whole source.
_DOCUMENTS_PER_BUCKET = 100

_SOURCE = "string(source) AS source"
_DOCUMENT_SOURCE_KEY = [*KEY, "source"]


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Stage and return each row's ``doc_id``, ``source`` and ``size`` in whitespace-delimited words (0 if null)."""
    doc_sizes = select_keyed_text(docs, _SOURCE).selectExpr(
        "*", f"bigint(regexp_count(text, {literal(NON_WHITESPACE)})) AS size"
    )
    return stage(doc_sizes.drop("text"))


def assign_cyclic_weights(
    doc_sizes: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = doc_sizes.select("source").distinct()
    rank_input = stage(
        sources.selectExpr(
            "source",
            "0 AS corpus",
            "struct(source IS NULL, source) AS value",
            "1L AS n",
        )
    )
    weight = lookup_by_index(
        map(float, weight_cycle), f"int(below % {len(weight_cycle)})"
    )
    return with_ranks(rank_input, ["corpus"]).selectExpr(
        "source", f"{weight} AS weight"
    )


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Return the ``source_size``, ``n_rows`` and ``target`` word count for each ``source``.

    The targets sum to ``budget`` times the corpus size, or to the total of the caps if that is smaller.
    """
    source_sizes = aggregate(
        doc_sizes, ["source"], source_size="sum(size)", n_rows="count(*)"
    )
    weighted = null_safe_join(
        source_sizes,
        aggregate(weights, ["source"], weight="sum(double(weight))"),
        ["source"],
        "left",
    )
    cap = f"source_size * {literal(float(max_epochs))}"
    sources = stage(
        weighted.selectExpr(
            *source_sizes.columns, "greatest(weight, 0D) AS weight", f"{cap} AS cap"
        )
    )
    # The water level is the allocation per unit of weight. It never decreases, so a capped source stays capped.
    level, n_capped = 0.0, None
    while True:
        is_capped = f"cap < weight * {literal(level)}"
        state = aggregate(
            sources,
            n_capped=f"count_if({is_capped})",
            open_words=f"sum(source_size * {literal(float(budget))} - IF({is_capped}, cap, 0))",
            open_weight=f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if state.n_capped == n_capped or not state.open_weight:
            return sources.selectExpr(
                *source_sizes.columns,
                f"least(cap, weight * {literal(level)}) AS target",
            )
        level = max(level, state.open_words / state.open_weight)
        n_capped = state.n_capped


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add the source's ``source_size`` and ``target``, and a ``copies`` count, to each ``compute_document_sizes`` row.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are excluded. Null is treated
    as a regular source. Documents are never split, and a source deviates from its target by at most half a document.
    Duplicate rows of a document are all counted and get the same number of copies. Rows without words are included in
    full epochs only. The plan is deterministic for a given seed and input, regardless of row order or partitioning.
    """
    with workspace(doc_sizes.sparkSession) as persist_result:
        targets = compute_source_targets(
            doc_sizes, weights, budget, max_epochs
        ).selectExpr(
            "*", "coalesce(floor(try_divide(target, source_size)), 0) AS epochs"
        )
        extra_copies = stage(
            _sample_fractional_epochs(doc_sizes, targets, seed)
        ).selectExpr("*", "1 AS extra")
        joined = null_safe_join(
            lookup_join(doc_sizes, targets, ["source"]),
            extra_copies.hint("merge"),
            _DOCUMENT_SOURCE_KEY,
            "left",
        )
        return persist_result(
            joined.selectExpr(
                *doc_sizes.columns,
                "source_size",
                "target",
                "epochs + coalesce(extra, 0) AS copies",
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its ``copies`` count in ``plan``, dropping rows with no copies."""
    copy_counts = (
        plan.filter("copies > 0").select(*_DOCUMENT_SOURCE_KEY, "copies").distinct()
    )
    selected = null_safe_join(
        select_keyed_rows(docs, _SOURCE),
        stage(copy_counts).hint("merge"),
        _DOCUMENT_SOURCE_KEY,
    )
    return selected.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def _sample_fractional_epochs(
    doc_sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Sample documents to fill each source's fractional epoch.

    Whole buckets are selected while they fit the remaining budget. From the first bucket that overflows, documents are
    selected first-fit in seeded hash order, then the smallest remaining one is added if it gets closer to the target.
    """
    documents = aggregate(
        doc_sizes.filter("size > 0"), _DOCUMENT_SOURCE_KEY, words="sum(size)"
    )
    hashed = lookup_join(documents, targets, ["source"], census=doc_sizes).selectExpr(
        "*",
        f"xxhash64({seed}L, {', '.join(KEY)}) AS draw",
        "target - epochs * source_size AS wanted",
    )
    bucketed = hashed.filter("wanted > 0").selectExpr(
        "*", f"pmod(draw, ceil(n_rows / {_DOCUMENTS_PER_BUCKET})) AS value"
    )
    sorted_docs = f"sort_array(collect_list(struct(draw, {', '.join(KEY)}, words)))"
    buckets = stage(
        aggregate(
            bucketed,
            ["source", "value"],
            n="sum(words)",
            wanted="max(wanted)",
            lot=sorted_docs,
        )
    )
    capacities = with_ranks(buckets.drop("lot"), ["source"]).selectExpr(
        "source", "value", "wanted - below AS room"
    )
    eligible_buckets = null_safe_join(
        buckets, capacities.filter("room > 0").hint("merge"), ["source", "value"]
    )
    first_fit = """aggregate(
        lot,
        struct(room AS room, slice(lot, 1, 0) AS taken),
        (so_far, next) -> IF(
            next.words > so_far.room,
            so_far,
            struct(so_far.room - next.words AS room, array_append(so_far.taken, next) AS taken)))"""
    packed = eligible_buckets.selectExpr(
        "*", f"IF(n <= room, struct(0D AS room, lot AS taken), {first_fit}) AS fit"
    )
    remaining_docs = "transform(array_except(lot, fit.taken), other -> struct(other.words AS words, other AS document))"
    selected_docs = "IF(smallest.words < 2 * fit.room, array_append(fit.taken, smallest.document), fit.taken)"
    with_smallest = packed.selectExpr(
        "source",
        "fit",
        f"IF(fit.room > 0, array_min({remaining_docs}), NULL) AS smallest",
    )
    return with_smallest.selectExpr("source", f"inline({selected_docs})").select(
        _DOCUMENT_SOURCE_KEY
    )

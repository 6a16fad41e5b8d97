"""SQL expressions for document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (k consecutive bytes) is an anchor if its first or last s-mer has the minimum hash among its s-mers.
Selection depends only on the k-mer itself, so a passage has the same anchors in every text that contains it. Any
``k - s`` consecutive k-mers include at least one anchor, and anchor density is about ``2 / (k - s + 1)``.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from gradewright.frames import aggregate
from gradewright.functions.sql import all_of, array_of, literal, quote
from gradewright.llm.documents import select_keyed_text
from gradewright.operators.skew import null_safe_join

K, S = 32, 8

# Matches any run of ASCII whitespace except a single space. Other characters fail fast on the first check.
_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"

# Number of k-mers per chunk. Scanning in overlapping chunks avoids building per-byte arrays over a long text.
_CHUNK_SIZE = 1 << 14


def fingerprint(text: str, k: int = K, s: int = S) -> str:
    """Return SQL for a text's ordered anchors: structs of zero-based byte ``position`` and 32-bit k-mer ``hash``.

    Whitespace is normalized to single spaces before UTF-8 encoding, so line breaks and indentation are ignored.
    If s-mers tie for the minimum, one at either end is enough. A text too short to contain an anchor is treated as a
    single anchor, and a null or blank text has none. Identical texts have identical fingerprints.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and smaller than k")
    absolute_starts = (
        f"transform({_closed_syncmer_starts('piece', k, s)}, start -> origin + start)"
    )
    chunk_starts = _let(
        "piece", f"substring(data, origin + 1, {_CHUNK_SIZE + k - 1})", absolute_starts
    )
    starts = f"flatten(transform(sequence(0, length(data) - {k}, {_CHUNK_SIZE}), origin -> {chunk_starts}))"
    kmers = f"transform(found, start -> struct(start AS position, hash(substring(data, start + 1, {k})) AS hash))"
    fallback = "filter(array(struct(0 AS position, hash(data) AS hash)), anchor -> length(data) > 0)"
    anchors = _let(
        "found",
        f"IF(length(data) < {k}, array(), {starts})",
        f"IF(size(found) > 0, {kmers}, {fallback})",
    )
    normalized = f"trim(regexp_replace(coalesce(string({text}), ''), {literal(_WHITESPACE_PATTERN)}, ' '))"
    return _let("data", f"binary({normalized})", anchors)


def format_fingerprint(anchors: str) -> str:
    """Return SQL that formats a fingerprint as hexadecimal ``delta:hash`` pairs, with delta-encoded positions."""
    delta = f"anchor.position - coalesce(get({anchors}, place - 1).position, 0)"
    formatted = f"concat(hex({delta}), ':', hex(anchor.hash & {0xFFFFFFFF}L))"
    return (
        f"lower(array_join(transform({anchors}, (anchor, place) -> {formatted}), ' '))"
    )


def likeness(left: str, right: str) -> str:
    """Return SQL for the Dice similarity (0 to 1) of two fingerprints, over their anchors and anchor bigrams.

    A bigram is two adjacent anchors and the distance between them, so anchors only count fully if their relative
    positions also match. Identical fingerprints, including two empty ones, have similarity 1.
    """
    return _let(
        "ours",
        _features(left),
        _let("theirs", _features(right), _dice_coefficient("ours", "theirs")),
    )


def fingerprint_documents(docs: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """Fingerprint each row independently and return its ``doc_id`` and ``anchors``."""
    return select_keyed_text(docs).selectExpr(
        "doc_id", f"{fingerprint('text', k, s)} AS anchors"
    )


def compare_texts(
    docs: DataFrame,
    other_columns: Sequence[str],
    k: int = K,
    s: int = S,
    known: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_columns``, such as revisions or suspected sources.

    Returns the input columns, nested under ``row`` to avoid name collisions, and the ``anchors`` of ``text``. The
    ``others`` struct has one field per compared column, containing its ``anchors`` and its ``likeness`` to ``text``.
    Null texts are treated as empty, and rows are processed independently.

    To avoid rescanning a text, pass ``known``, which maps text columns to precomputed ``fingerprint`` columns.
    These must have been computed with the same ``k`` and ``s``.
    """

    def get_anchors_expr(name: str) -> str:
        return (
            quote(known[name])
            if known and name in known
            else fingerprint(quote(name), k, s)
        )

    aliases = {name: f"anchors_{i}" for i, name in enumerate(other_columns)}
    fingerprints_df = docs.selectExpr(
        "struct(*) AS row",
        f"{get_anchors_expr('text')} AS anchors",
        *(f"{get_anchors_expr(name)} AS {alias}" for name, alias in aliases.items()),
    )
    # Project the features as columns so they are computed once per text and Spark can codegen the set operations.
    features_df = fingerprints_df.selectExpr(
        "*",
        *(
            f"{_features(alias)} AS {alias}_set"
            for alias in ("anchors", *aliases.values())
        ),
    )
    comparison_exprs = (
        f"struct({alias} AS anchors, {_dice_coefficient('anchors_set', f'{alias}_set')} AS likeness) AS {quote(name)}"
        for name, alias in aliases.items()
    )
    return features_df.selectExpr(
        "row", "anchors", f"struct({', '.join(comparison_exprs)}) AS others"
    )


def find_shared_passages(pairs: DataFrame, k: int = K, s: int = S) -> DataFrame:
    """Find the passages shared by the ``left`` and ``right`` fingerprints of each ``pair_id``.

    The n-th occurrence of a hash on the left is joined to its n-th occurrence on the right. Contiguous matches with
    the same shift form a passage: ``left_start``, ``right_start``, ``n_bytes`` and ``n_anchors``. Each reported
    boundary is less than ``k - s`` bytes inside the true boundary. Pairs with no matches are omitted.
    """

    def rank_occurrences(side: str) -> DataFrame:
        anchors_df = pairs.selectExpr("pair_id", f"inline(`{side}`)").distinct()
        row_number_expr = (
            "row_number() OVER (PARTITION BY pair_id, hash ORDER BY position) AS number"
        )
        return anchors_df.selectExpr(
            "pair_id", "hash", row_number_expr, f"position AS {side}_start"
        )

    matches_df = null_safe_join(
        rank_occurrences("left"),
        rank_occurrences("right"),
        ["pair_id", "hash", "number"],
    )
    over_clause = "OVER (PARTITION BY pair_id, shift ORDER BY left_start)"
    chains_df = (
        matches_df.selectExpr("*", "right_start - left_start AS shift")
        .selectExpr(
            "*", f"left_start - lag(left_start) {over_clause} > {k - s} AS after_gap"
        )
        .selectExpr("*", f"count_if(after_gap) {over_clause} AS chain")
    )
    return aggregate(
        chains_df,
        ["pair_id", "shift", "chain"],
        left_start="min(left_start)",
        right_start="min(right_start)",
        n_bytes=f"max(left_start) - min(left_start) + {k}",
        n_anchors="count(*)",
    ).drop("shift", "chain")


def _features(anchors: str) -> str:
    prev_anchor = f"{anchors}[place]"
    bigram_hash = f"xxhash64({prev_anchor}.hash, anchor.hash, anchor.position - {prev_anchor}.position)"
    bigrams = f"transform(slice({anchors}, 2, size({anchors})), (anchor, place) -> {bigram_hash})"
    return f"array_union(cast({anchors}.hash AS array<bigint>), {bigrams})"


def _dice_coefficient(left: str, right: str) -> str:
    return f"coalesce(try_divide(2 * size(array_intersect({left}, {right})), size({left}) + size({right})), 1D)"


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _closed_syncmer_starts(data: str, k: int, s: int) -> str:
    """Return SQL for the sorted, zero-based start offsets of the closed syncmers in ``data`` (at least ``k`` bytes).

    The s-mers are hashed in blocks. K-mers that start in the same block end in the same later block and contain all
    blocks in between, whose minimum is an upper bound for a qualifying first or last s-mer. Only blocks with an s-mer
    within the bound are searched, and that s-mer is only compared with the rest of its k-mer if the minima of the
    two outer blocks are inconclusive.
    """
    span = k - s
    width = max(
        (size for size in range(1, span // 3 + 1) if span % size == 0), default=1
    )
    block_span = span // width
    block_starts = f"sequence(1, length({data}) - {s - 1}, {width})"
    smers = array_of(f"hash(substring(run, {i + 1}, {s}))" for i in range(width))
    blocks = f"transform(transform({block_starts}, head -> substring({data}, head, {width + s - 1})), run -> {smers})"
    n_start_blocks = f"size(minima) - {block_span}"
    inner_minima = [
        f"slice(minima, {step + 1}, {n_start_blocks})" for step in range(1, block_span)
    ]
    bounds = (
        reduce(_pairwise_least, inner_minima)
        if inner_minima
        else f"array_repeat({2**31 - 1}, {n_start_blocks})"
    )
    first, last = "n", f"n + {block_span}"
    slice_args = {first: f"at + 1, {width}", last: "1, at + 1"}
    is_min = all_of(
        f"smer <= minima[{idx}] OR smer <= array_min(slice(blocks[{idx}], {args}))"
        for idx, args in slice_args.items()
    )

    def build_starts_expr(idx: str) -> str:
        candidates = f"transform(blocks[{idx}], (smer, at) -> IF(smer <= bound AND {is_min}, n * {width} + at, -1))"
        candidates_by_block = f"transform(bounds, (bound, n) -> IF(minima[{idx}] <= bound, {candidates}, array()))"
        return f"array_remove(flatten({candidates_by_block}), -1)"

    merged_starts = f"sort_array(array_union({build_starts_expr(first)}, {build_starts_expr(last)}))"
    minima = "transform(blocks, block -> array_min(block))"
    starts = _let(
        "blocks", blocks, _let("minima", minima, _let("bounds", bounds, merged_starts))
    )
    return f"filter({starts}, start -> start <= length({data}) - {k})"


def _pairwise_least(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (one, other) -> least(one, other))"

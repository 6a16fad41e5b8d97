"""Near-duplicate clustering using a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each tree node routes a set to one child per sampled MinHash token. Nodes sample 1 / threshold tokens on average, so a
similar pair is expected to collide in at least one child, while dissimilar sets are separated. A node's members are
compared by brute force once it is small, or once they are so similar that splitting would only add work. Independent
trees raise recall to the target. Sketches filter the candidate pairs, and every edge is verified on the full sets.

Only clusters are needed, not all pairs, which keeps large duplicate groups cheap. Identical word sequences share one
vertex. Vertices in many large nodes are pre-clustered in random batches, and vertices already in the same connected
component are never compared again.
"""

import math
import random
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame

from gradewright.frames import aggregate, with_expressions
from gradewright.functions.sql import array_of, literal
from gradewright.llm.components import EDGE_SCHEMA, connected_components
from gradewright.llm.documents import (
    KEY,
    KEY_SCHEMA,
    select_keyed_text,
    select_keyed_rows,
    exclude_documents,
    workspace,
)
from gradewright.llm.shingles import N_TOKENS, SIGNATURE_SCHEMA, JaccardSimilarity
from gradewright.operators.skew import lookup_join
from gradewright.session import rows_per_task
from gradewright.sources.scratch import stage

# Tree depth assumed when choosing the number of trees. Most pairs are compared at depth 1, where recall is far higher.
_PLANNED_DEPTH = 4

# A child is not split further if it retains more than (this value * threshold) of its parent's pairs.
_DENSITY_THRESHOLD = 0.9

# Texts are compared in blocks of this total weight. Each text has weight 1, plus 1 per _SHINGLES_PER_WEIGHT shingles.
_TEXT_BLOCK = 100
_SHINGLES_PER_WEIGHT = 5000

_DOCUMENT_COLUMNS = f"{', '.join(KEY)}, doc_id"


@dataclass(frozen=True)
class ForestConfig:
    """Forest parameters. A node is small if at most ``leaf_size`` members are outside its largest component."""

    threshold: float
    recall: float
    leaf_size: int
    seed: int

    def n_trees(self) -> int:
        """Return the number of trees needed to reach ``recall`` at the planned depth for a pair at the threshold."""
        integer_part, fraction = divmod(1 / self.threshold, 1)
        collision_prob = 1.0
        for _ in range(_PLANNED_DEPTH):
            miss_prob = 1 - self.threshold * collision_prob
            collision_prob = 1 - miss_prob**integer_part * (
                1 - fraction + fraction * miss_prob
            )
        return (
            math.ceil(math.log(1 - self.recall) / math.log(1 - collision_prob))
            if collision_prob < 1
            else 1
        )

    def first_tokens(self) -> list[int]:
        """Sample the tokens for all tree roots, without replacement."""
        n_required = math.ceil(self.n_trees() / self.threshold)
        if n_required > N_TOKENS:
            raise ValueError(
                f"a recall of {self.recall} is out of reach at a threshold of {self.threshold}"
            )
        return random.Random(self.seed).sample(range(N_TOKENS), n_required)

    def next_tokens(self) -> str:
        """Build SQL that samples tokens for a ``node`` from those not yet used on its ``path``."""
        unused = (
            f"filter(sequence(0, {N_TOKENS - 1}), token -> bit_get(path, token) = 0)"
        )
        shuffled = f"sort_array(transform({unused}, token -> struct(xxhash64(node, token) AS draw, token AS token)))"
        sample_size = (
            f"int({literal(1 / self.threshold)} + pmod(xxhash64(node), 1024) / 1024)"
        )
        return f"slice({shuffled}.token, 1, {sample_size})"

    def is_leaf(self) -> str:
        """Build a SQL predicate on node stats that is true if the members should be compared rather than split."""
        is_dense = (
            f"pairs > {literal(_DENSITY_THRESHOLD * self.threshold)} * parent_pairs"
        )
        return f"(outside <= {self.leaf_size} OR {is_dense} OR bit_count(path) = {N_TOKENS})"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    recall: float = 0.9999,
    leaf_size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest ID in its cluster) and ``kept`` flag.

    Each text becomes a set of shingles of ``shingle_size`` words, with A-Z lowercased; a shorter text is one shingle.
    Two sets share an edge if their Jaccard similarity is at least ``threshold``, and clusters are the connected
    components. There are no false positives, and an edge exactly at the threshold is found with probability ``recall``.
    A text that is null or has no words is a singleton cluster. The earliest document in each cluster is kept; see
    ``documents`` for ID edge cases.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    similarity = JaccardSimilarity(
        shingle_size, Fraction(threshold).limit_denominator(10_000)
    )
    forest = ForestConfig(threshold, recall, leaf_size, seed)
    texts = select_keyed_text(docs)
    with workspace(docs.sparkSession) as persist_result:
        signatures = stage(
            texts.mapInArrow(
                partial(similarity.sign, seed),
                f"doc_id long, {KEY_SCHEMA}, {SIGNATURE_SCHEMA}",
            )
        )
        similarity_join = _SimilaritySelfJoin(
            texts, stage(_build_vertices(signatures)), similarity, forest
        )
        return persist_result(similarity_join.classes(signatures))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate by keeping one row for the earliest document in each ``cluster_near_duplicates`` cluster.

    If that document has multiple rows, the one that sorts first when cast to a string is kept.
    """
    doc_stats = aggregate(
        cluster_near_duplicates(docs, **options),
        KEY,
        kept="any(kept)",
        n_rows="count(*)",
    )
    duplicates = stage(doc_stats.filter("NOT kept OR n_rows > 1"))
    if (repeated_keys := duplicates.filter("kept").select(KEY)).isEmpty():
        return exclude_documents(docs, duplicates)
    deduplicated = aggregate(
        lookup_join(select_keyed_rows(docs), repeated_keys, KEY, "semi"),
        KEY,
        row="min_by(row, string(row))",
    )
    return exclude_documents(docs, duplicates).union(deduplicated.select("row.*"))


def _build_vertices(signatures: DataFrame) -> DataFrame:
    """Assign a ``vertex`` ID to each distinct word sequence, with the signature and key of its earliest document."""
    earliest = f"min(struct({_DOCUMENT_COLUMNS}, n_shingles, tokens, sketch))"
    return aggregate(
        signatures.filter("n_shingles > 0"), ["words_digest"], earliest=earliest
    ).selectExpr(
        "words_digest",
        "earliest.*",
        f"1 + earliest.n_shingles DIV {_SHINGLES_PER_WEIGHT} AS weight",
        "monotonically_increasing_id() AS vertex",
    )


class _SimilaritySelfJoin:
    """Similarity self-join that clusters the ``vertices`` built from ``texts``."""

    def __init__(
        self,
        texts: DataFrame,
        vertices: DataFrame,
        similarity: JaccardSimilarity,
        forest: ForestConfig,
    ):
        spark = vertices.sparkSession
        self._texts = texts
        self._sets = vertices
        self._similarity = similarity
        self._forest = forest
        self._n_files = max(
            math.ceil(vertices.count() / rows_per_task(spark)),
            spark.sparkContext.defaultParallelism,
        )

    def classes(self, signatures: DataFrame) -> DataFrame:
        """Return the cluster assignment for each row of ``signatures``."""
        nodes = aggregate(
            self._first_level(self._sets), ["node"], size="sum(weight)", n="count(*)"
        )
        shared_nodes = self._stage(nodes.filter("n > 1"))
        preclusters = connected_components(
            self._confirmed_links(self._crowd_tiles(shared_nodes))
        )
        members = self._first_level(
            _with_components(self._sets, preclusters), "component"
        )
        candidates = self._screen(
            self._leaves(
                members.join(shared_nodes.select("node").hint("merge"), "node")
            ),
            preclusters,
        )
        edges = self._confirmed_links(_assign_tiles(candidates, _TEXT_BLOCK))
        components = connected_components(
            edges.unionByName(preclusters.withColumnRenamed("component", "other"))
        )
        clustered = _with_components(self._sets, components)
        representatives = self._stage(
            aggregate(
                clustered, ["component"], leader=f"min(struct({_DOCUMENT_COLUMNS}))"
            )
        )
        assignments = self._stage(
            clustered.join(representatives.hint("merge"), "component").select(
                "words_digest", "leader"
            )
        )
        return signatures.join(
            assignments.hint("merge"), "words_digest", "left"
        ).selectExpr(
            "doc_id",
            *KEY,
            "n_shingles",
            "IF(leader IS NULL, doc_id, leader.doc_id) AS component_id",
            f"leader IS NULL OR leader <=> struct({_DOCUMENT_COLUMNS}) AS kept",
        )

    def _first_level(self, vertices: DataFrame, *extra_cols: str) -> DataFrame:
        """Assign vertices to the depth-1 nodes of all trees."""
        exploded = vertices.selectExpr(
            "*", f"explode({array_of(map(str, self._forest.first_tokens()))}) AS token"
        )
        return exploded.selectExpr(
            "xxhash64(token, tokens[token]) AS node",
            "vertex",
            "weight",
            *extra_cols,
            "1L << token AS path",
            "double('inf') AS parent_pairs",
        )

    def _crowd_tiles(self, nodes: DataFrame) -> DataFrame:
        """Assign a vertex to a random batch in two of its large nodes if at least a third of its nodes are large.

        Near duplicates are linked within a batch, and their second batches connect the whole cluster, however large.
        """
        shuffled_nodes = (
            "sort_array(collect_list(struct(xxhash64(vertex, node), node))).node"
        )
        large_nodes = nodes.filter(f"size > {self._forest.leaf_size}")
        members = lookup_join(
            self._first_level(self._sets), large_nodes, ["node"], "semi"
        )
        nodes_by_vertex = aggregate(members, ["vertex", "weight"], nodes=shuffled_nodes)
        hot_vertices = nodes_by_vertex.filter(
            f"3 * size(nodes) >= {len(self._forest.first_tokens())}"
        )
        sampled = self._stage(
            hot_vertices.selectExpr(
                "vertex", "weight", "explode(slice(nodes, 1, 2)) AS node"
            )
        )
        batch_counts = self._stage(
            aggregate(
                sampled, ["node"], n_batches=f"ceil(sum(weight) / {_TEXT_BLOCK // 2})"
            )
        )
        tile = "xxhash64(node, pmod(xxhash64(node, vertex), n_batches)) AS tile"
        return lookup_join(sampled, batch_counts, ["node"]).selectExpr(tile, "vertex")

    def _leaves(self, members: DataFrame) -> DataFrame:
        """Expand all trees breadth-first and return the leaf members with their node stats."""
        levels, is_leaf = [], self._forest.is_leaf()
        while True:
            members = self._stage(members)
            nodes = self._stage(_compute_node_stats(members, "path", "parent_pairs"))
            members = members.select("node", "vertex", "weight", "component")
            levels.append((members, nodes))
            if (internal_nodes := nodes.filter(f"NOT {is_leaf}")).isEmpty():
                members, nodes = (reduce(DataFrame.union, dfs) for dfs in zip(*levels))
                return members.join(nodes.filter(is_leaf).hint("merge"), "node")
            split_tokens = internal_nodes.selectExpr(
                "node", "path", "pairs", f"{self._forest.next_tokens()} AS chosen"
            )
            members_to_split = self._with_signature(
                lookup_join(members, split_tokens, ["node"], "inner"), "tokens"
            )
            members = members_to_split.selectExpr(
                "*", "explode(chosen) AS token"
            ).selectExpr(
                "xxhash64(node, token, tokens[token]) AS node",
                "vertex",
                "weight",
                "component",
                "path | (1L << token) AS path",
                "pairs AS parent_pairs",
            )

    def _screen(self, leaves: DataFrame, preclusters: DataFrame) -> DataFrame:
        """Compare leaf members by sketch and return the candidate groups as new nodes with their stats."""
        sketches = _partition_by_tile(
            self._with_signature(
                _assign_tiles(leaves, self._forest.leaf_size), "sketch"
            )
        )
        find_candidates = partial(
            self._similarity.screen, (1 - self._forest.recall) / 10
        )
        groups = self._stage(
            sketches.mapInArrow(find_candidates, "node long, vertex long").distinct()
        )
        # Different trees find nearly the same group, sometimes missing its smallest vertex and so with a different ID.
        canonical_ids = self._stage(
            aggregate(groups, ["vertex"], name="min(node)").withColumnRenamed(
                "vertex", "node"
            )
        )
        merged = (
            lookup_join(groups, canonical_ids, ["node"])
            .selectExpr("name AS node", "vertex")
            .distinct()
        )
        members = self._stage(
            _with_components(self._with_signature(merged, "weight"), preclusters)
        )
        return lookup_join(
            members, self._stage(_compute_node_stats(members)), ["node"], "inner"
        )

    def _confirmed_links(self, tiles: DataFrame) -> DataFrame:
        """Return edges connecting the similar vertices in each tile, verified on the full shingle sets."""
        tiles = tiles.select("tile", "vertex")
        if tiles.isEmpty():
            return tiles.selectExpr("vertex", "vertex AS other").limit(0)
        vertex_keys = self._stage(
            self._with_signature(tiles.select("vertex").distinct(), *KEY)
        )
        vertex_texts = (
            lookup_join(self._texts, vertex_keys, KEY, "inner")
            .select("vertex", "text")
            .distinct()
        )
        return _partition_by_tile(
            tiles.join(vertex_texts.hint("merge"), "vertex")
        ).mapInArrow(self._similarity.confirm, EDGE_SCHEMA)

    def _with_signature(self, members: DataFrame, *columns: str) -> DataFrame:
        return members.join(
            self._sets.select("vertex", *columns).hint("merge"), "vertex"
        )

    def _stage(self, df: DataFrame) -> DataFrame:
        """Repartition and stage narrow rows. Shuffle partitions are sized for full texts and would yield tiny files."""
        return stage(df.repartition(self._n_files))


def _with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    return with_expressions(
        lookup_join(members, components, ["vertex"]),
        {"component": "coalesce(component, vertex)"},
    )


def _compute_node_stats(members: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute stats for nodes that span multiple components.

    Returns the largest component (``core``), the weight ``inside`` and ``outside`` it, and the ``pairs`` to compare.
    """
    group_cols = ["node", *extra_cols]
    components = aggregate(members, [*group_cols, "component"], weight="sum(weight)")
    nodes = aggregate(
        components,
        group_cols,
        core="max(struct(weight, component)).component",
        inside="max(weight)",
        outside="sum(weight) - max(weight)",
    )
    return nodes.filter("outside > 0").selectExpr(
        "*", "outside * (inside + outside / 2) AS pairs"
    )


def _assign_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign node members to tiles of two blocks each. ``members`` must include the node stats.

    Any two members of a node share a tile unless both are in its largest component. A small node is a single tile.
    """
    with_block_counts = members.selectExpr(
        "*",
        f"ceil(outside / {block_weight}) AS n_outer",
        f"ceil(inside / {block_weight}) AS n_core",
    )
    vertex_hash = "xxhash64(vertex)"
    blocks = with_block_counts.selectExpr(
        "*",
        f"IF(component = core, n_outer + pmod({vertex_hash}, n_core), pmod({vertex_hash}, n_outer)) AS block",
    )
    partner_blocks = "array_remove(sequence(0, n_outer + IF(component = core, 0, n_core) - 1), block)"
    return blocks.selectExpr("*", f"explode({partner_blocks}) AS partner").selectExpr(
        "xxhash64(node, least(block, partner), greatest(block, partner)) AS tile",
        "vertex",
        "component",
    )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return members.repartition("tile").sortWithinPartitions("tile", "vertex")

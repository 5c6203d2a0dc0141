"""Near-duplicate detection using SuperMinHash signatures, LSH banding, exact verification and union-find.

1. Documents with the same shingle set collapse into one *node*, so exact duplicates add no further work.
2. Nodes whose signatures match in a band share a bucket. Each bucket's most central node is its *pivot*. Buckets
   with the same pivot form a *candidate cluster*, so a text is shuffled a few times rather than once per band.
3. Clusters are verified in *tiles* of bounded size, each including the pivot. A tile compares its members' full
   shingle sets and returns a spanning forest rather than all pairs. Almost every cluster fits in one tile.
4. A larger cluster that still spans several components may have undetected edges between tiles. Its nodes are
   rebucketed by their rarest shingles, at least one of which near-duplicates must share (Xiao et al., "Efficient
   similarity joins for near duplicate detection", 2008). Unconnected candidates are then compared exhaustively.

Large near-duplicate groups and widely quoted passages therefore both take linear work, and no candidate is dropped.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmill.graph.links import hubs
from riskmill.llm.batches import to_list_array, split_batches, slices_by_text_bytes
from riskmill.llm.documents import document_key, to_keyed_rows
from riskmill.llm.superminhash import (
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from riskmill.llm.union_find import find_roots, label_components
from riskmill.operators.skew import HotKeys, skew_join, get_shuffle_partitions
from riskmill.sinks.scratch import MaterializedTable, ScratchSpace

# A tile is a pair of blocks. These limits bound the average number of nodes and shingles per block.
BLOCK_NODES = 200
BLOCK_SHINGLES = 400_000
_MATRIX_CELLS = 1 << 22


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in a connected component of near-duplicates, and the document with that id
    is kept. Every edge is verified on the full shingle sets. A text that is null or has no words matches nothing.
    Duplicate rows get the same result. A null id identifies a component only if it has no other id, and is then kept.
    Other columns are ignored, and empty input returns no rows.
    """
    grouped = _assign_canonical_documents(documents, similarity).withColumn(
        "component_id", F.col("keeper.doc_id")
    )
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per near-duplicate group, with all columns, even if rows or ids are duplicated."""
    canonical_keys = (
        _assign_canonical_documents(documents, similarity)
        .filter("key = keeper.key")
        .select("key")
        .distinct()
    )
    key_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    )
    deduplicated = (
        to_keyed_rows(documents)
        .withColumn("copy", F.row_number().over(key_window))
        .filter("copy = 1")
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def _assign_canonical_documents(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each document's ``doc_id``, ``key`` and ``n_shingles``, with its canonical document's id and key in ``keeper``."""
    scratch = ScratchSpace(documents.sparkSession, "near-duplicates")
    keyed = documents.select(F.col("doc_id").cast("long"), document_key(), "text")
    doc_ref = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key")
    sketches = scratch.save(_compute_sketches(keyed, similarity))
    aggregations = (
        F.min(doc_ref).alias("first"),
        F.first("buckets").alias("buckets"),
        F.count("*").alias("copies"),
    )
    distinct_sets = (
        sketches.rows.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(*aggregations)
    )
    with_node_ids = distinct_sets.withColumn("node", F.monotonically_increasing_id())
    nodes = scratch.save(with_node_ids, copies=F.coalesce(F.max("copies"), F.lit(0)))
    labels = _label_nodes(
        nodes,
        keyed,
        hubs(sketches.rows, "key", nodes.totals["copies"]),
        similarity,
        scratch,
    )
    scratch.keep_only(sketches, nodes, labels)

    labelled = labels.rows.join(nodes.rows.select("node", "first"), "node")
    canonical_docs = scratch.save(
        labelled.groupBy("label").agg(F.min("first").alias("keeper"))
    ).rows
    by_node = skew_join(
        labels.rows,
        canonical_docs,
        ["label"],
        busy=hubs(labels.rows, "label", labels.count),
    )
    by_fingerprint = nodes.rows.join(by_node, "node", "left").selectExpr(
        "fingerprint", "coalesce(keeper, first) AS keeper"
    )
    return skew_join(sketches.rows, by_fingerprint, ["fingerprint"], "left").withColumn(
        "keeper", F.coalesce("keeper", doc_ref)
    )


def _compute_sketches(keyed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
            columns = {
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "buckets": to_list_array(
                    similarity.buckets(
                        compute_signatures(shingle_sets, similarity.slots)
                    )
                ),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "key": batch["key"], **columns}
            )

    return keyed.mapInArrow(
        sketch_partition,
        "doc_id long, key string, n_shingles long, fingerprint binary, buckets array<long>",
    )


def _label_nodes(
    nodes: MaterializedTable,
    keyed: DataFrame,
    hot_keys: HotKeys,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> MaterializedTable:
    """Return a (node, label) row for every node that has a near-duplicate."""
    bands = nodes.rows.selectExpr(
        "node",
        "node AS label",
        "n_shingles",
        "explode(buckets) AS bucket",
        "true AS anchor",
    )
    clusters = _build_candidate_clusters(bands, nodes.count, scratch)
    candidate_keys = nodes.rows.selectExpr("node", "first.key").join(
        clusters.rows.select("node").distinct(), "node"
    )
    candidate_docs = skew_join(
        keyed.select("key", "text"), candidate_keys, ["key"], busy=hot_keys
    )
    texts = scratch.save(
        candidate_docs.dropDuplicates(["key"]).select("node", "text")
    ).rows
    labels = label_components(
        _verify(clusters, texts, similarity, scratch, exhaustive=False), scratch
    )
    if clusters.totals["blocks"] <= 2:
        return labels

    unresolved = scratch.save(
        _compute_shingles(
            _find_unresolved_nodes(clusters, labels).join(texts, "node"), similarity
        )
    )
    if not unresolved.count:
        return labels
    clusters = _build_candidate_clusters(
        _build_prefix_filter_buckets(unresolved, similarity.percent, scratch),
        unresolved.count,
        scratch,
    )
    if not clusters.count:
        return labels
    return label_components(
        labels.rows.union(
            _verify(clusters, texts, similarity, scratch, exhaustive=True)
        ),
        scratch,
    )


def _build_candidate_clusters(
    members: DataFrame, node_count: int, scratch: ScratchSpace
) -> MaterializedTable:
    """Group buckets with an ``anchor`` and multiple labels into clusters, then hash-partition each into blocks.

    Nodes that share the pivot's label are assigned to ``inner`` blocks, numbered down from -1.
    The rest are assigned to ``outer`` blocks, numbered up from 0.
    """
    is_candidate = F.expr("min(label) != max(label) AND bool_or(anchor)").alias("mixed")
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), is_candidate)
        .filter("mixed")
        .drop("mixed")
    )
    hot_keys = hubs(members, "bucket", node_count)
    centrality = F.sum("size").over(Window.partitionBy("node"))
    candidates = scratch.save(
        skew_join(members, buckets, ["bucket"], busy=hot_keys).withColumn(
            "centrality", centrality
        )
    ).rows

    # Materialize aggregates before joining them back. Spark cannot split a skewed join that is fused with its aggregate.
    pivots = scratch.save(
        candidates.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node", "label")).alias("best")
        )
    )
    with_pivots = skew_join(candidates, pivots.rows, ["bucket"], busy=hot_keys)
    memberships = with_pivots.selectExpr(
        "best.node AS pivot",
        "node",
        "label",
        "n_shingles",
        "label = best.label AS settled",
    )
    clusters = scratch.save(memberships.distinct())

    node_cost = f"least(greatest(n_shingles, {BLOCK_SHINGLES // BLOCK_NODES}), {BLOCK_SHINGLES})"
    block_counts = clusters.rows.groupBy("pivot").agg(
        F.expr(
            f"ceil(sum({node_cost}) FILTER (WHERE settled) / {BLOCK_SHINGLES}) AS inner"
        ),
        F.expr(
            f"ceil(sum({node_cost}) FILTER (WHERE NOT settled) / {BLOCK_SHINGLES}) AS outer"
        ),
    )
    with_counts = skew_join(
        clusters.rows,
        scratch.save(block_counts).rows,
        ["pivot"],
        busy=hubs(clusters.rows, "pivot", clusters.count),
    )
    block = F.expr(
        "if(settled, -1 - pmod(xxhash64(pivot, node), inner), pmod(xxhash64(pivot, node), outer))"
    )
    max_blocks = F.expr("coalesce(max(inner + outer), 0)")
    return scratch.save(with_counts.withColumn("block", block), blocks=max_blocks)


def _verify(
    circles: MaterializedTable,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
    exhaustive: bool,
) -> DataFrame:
    """Return verified edges between labels. Compare all outer-inner block pairs and, if ``exhaustive``, all outer-outer pairs."""
    last_partner = "outer - 1" if exhaustive else "-1"
    partners = f"explode(if(settled, sequence(0, outer - 1), sequence(-inner, {last_partner}))) AS partner"
    paired = circles.rows.selectExpr(
        "pivot", "node", "label", "block", partners
    ).filter("block != partner")
    tile = "xxhash64(pivot, least(block, partner), greatest(block, partner)) AS tile"
    memberships = scratch.save(paired.selectExpr("node", "label", tile))

    def verify_tile(members: pa.Table) -> pa.Table:
        tile_texts = members["text"].combine_chunks()
        shingle_sets = [
            shingles
            for rows in slices_by_text_bytes(tile_texts)
            for shingles in compute_shingle_sets(
                tile_texts[rows], similarity.shingle_words
            )
        ]
        labels = members["label"].to_numpy()
        roots = labels[
            find_roots(
                len(shingle_sets),
                *_find_similar_pairs(shingle_sets, similarity.percent),
            )
        ]
        return pa.table(
            {"left": labels[labels != roots], "right": roots[labels != roots]}
        )

    tiles = skew_join(
        memberships.rows,
        texts,
        ["node"],
        busy=hubs(memberships.rows, "node", circles.totals["blocks"]),
    )
    repartitioned = tiles.select("tile", "label", "text").repartition(
        get_shuffle_partitions(tiles), "tile"
    )
    return scratch.save(
        repartitioned.groupBy("tile").applyInArrow(verify_tile, "left long, right long")
    ).rows


def _find_similar_pairs(
    shingle_sets: Sequence[np.ndarray], percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs that meet the Jaccard threshold. Intersection sizes are incidence matrix products over shared shingles."""
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_first = np.concatenate([[True], np.diff(shingles[order]) != 0, [True]])
    is_shared = ~(is_first[:-1] & is_first[1:])
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order][is_shared]
    columns = np.cumsum(is_first[:-1][is_shared]) - 1

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    chunk_width = max(_MATRIX_CELLS // len(shingle_sets), 1)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(shingle_sets), columns[cells][-1] - start + 1), np.float32
        )
        incidence[rows[cells], columns[cells] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return np.nonzero(
        100 * intersections >= percent * (sizes[:, None] + sizes - intersections)
    )


def _find_unresolved_nodes(
    circles: MaterializedTable, labels: MaterializedTable
) -> DataFrame:
    """Return the labelled nodes of multi-tile clusters that still span more than one component."""
    large_clusters = circles.rows.filter("outer > 1").select("pivot", "node")
    labelled = large_clusters.join(labels.rows, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    unresolved_pivots = (
        labelled.groupBy("pivot")
        .agg(F.expr("min(label) != max(label) AS split"))
        .filter("split")
    )
    hot_keys = hubs(large_clusters, "pivot", circles.totals["blocks"] * BLOCK_NODES)
    return (
        skew_join(labelled, unresolved_pivots, ["pivot"], busy=hot_keys)
        .select("node", "label")
        .distinct()
    )


def _compute_shingles(labelled: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(
                    batch["text"], similarity.shingle_words
                )
            ]
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "label": batch["label"],
                    "shingles": to_list_array(shingle_sets),
                }
            )

    return labelled.mapInArrow(
        shingle_partition, "node long, label long, shingles array<long>"
    )


def _build_prefix_filter_buckets(
    shingle_sets: MaterializedTable, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Build buckets so that every near-duplicate pair shares one, with the smaller set as an ``anchor``.

    With shingles ordered by ascending frequency, a pair's first shared shingle must be in the prefix of both sets,
    or too few would remain to meet the threshold. Shingles from widely quoted passages sort last.
    """
    exploded = shingle_sets.rows.selectExpr(
        "node",
        "label",
        "bigint(size(shingles)) AS n_shingles",
        "explode(shingles) AS bucket",
    )
    frequencies = (
        exploded.groupBy("bucket")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    shared_shingles = skew_join(
        exploded,
        frequencies,
        ["bucket"],
        busy=hubs(exploded, "bucket", shingle_sets.count),
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("frequency"), "bucket")
    ranked = shared_shingles.withColumn(
        "remaining", F.row_number().over(frequency_window).cast("long")
    )
    prefixes = ranked.filter(f"100 * remaining >= {percent} * n_shingles")
    anchor = f"{100 + percent} * remaining >= {2 * percent} * n_shingles AS anchor"
    return scratch.save(
        prefixes.selectExpr("node", "label", "n_shingles", "bucket", anchor)
    ).rows

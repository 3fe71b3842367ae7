"""Near-duplicate document detection using an inverted index join on MinHash signatures.

1. Documents with identical shingle sets are collapsed into a single node.
2. Each node is indexed by the tokens, or (coordinate, value) pairs, of its signature. Two nodes
   that collide in enough coordinates share one of their rarest tokens, called the *prefix*. Only
   those posting lists are merged (prefix filtering), so common phrases generate no candidates.
3. Nodes are partitioned into bounded-size cells by their longest posting list. Each cell also gets
   that list's most representative node, then counts collisions and verifies edges on the full
   shingle sets. This resolves most clusters, however large, with work linear in their size.
4. Posting lists that still span multiple cells and components are resolved exactly: cells with
   nodes outside the list's largest component are compared with all its other cells, one pair per
   task.

Posting lists are never truncated, and no task holds more than two cells or emits more edges than
nodes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tierhouse.llm import arrays
from tierhouse.llm.components import connected_components, propagate_component_min
from tierhouse.llm.minhash_sets import SimilarityConfig, find_tile_edges
from tierhouse.llm.rows import (
    dedup_sort_key,
    row_fingerprint,
    unwrap_columns,
    wrap_columns,
)
from tierhouse.llm.runtime import Materializer, configure_workers, stored, workspace
from tierhouse.operators.joins import lookup

# Fixed per-node overhead added to a cell's load, on top of the node's shingle count.
_NODE_LOAD = 512


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_load: int = 400_000,
) -> DataFrame:
    """Cluster documents whose ``text`` values are near duplicates, directly or transitively.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its cluster) and ``kept`` (whether ``doc_id`` equals ``component_id``). Each cell holds about
    ``cell_load`` shingles.

    Null, empty and blank texts have no shingles and never match. Null ids sort last, so
    ``component_id`` is null only if every id in the cluster is null. Rows with duplicate ids are
    compared by their own texts. Other columns are ignored, and empty input produces empty output.
    """
    clusters = _cluster_documents(docs.select("doc_id", "text"), similarity, cell_load)
    return clusters.select(
        "doc_id",
        "n_shingles",
        col("first.id").alias("component_id"),
        col("doc_id").eqNullSafe(col("first.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_load: int = 400_000,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster, preserving all columns.

    The row with the smallest id is kept, with ties broken by row hash. Identical rows are
    deduplicated.
    """
    canonical_keys = (
        _cluster_documents(docs, similarity, cell_load)
        .where("key = first.key")
        .select("key")
        .distinct()
    )
    distinct_docs = wrap_columns(docs, key=row_fingerprint(docs)).dropDuplicates(
        ["key"]
    )
    return unwrap_columns(distinct_docs.join(canonical_keys, "key", "left_semi"))


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, cell_load: int
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles`` and canonical cluster row (``first``)."""
    configure_workers(docs.sparkSession)
    texts = docs.select(
        row_fingerprint(docs).alias("key"), "doc_id", col("text").cast("string")
    )
    schema = texts.drop("text").schema
    schema = (
        schema.add("n_shingles", "long")
        .add("digest", "binary")
        .add("signature", "binary")
    )
    with workspace(docs.sparkSession, "minhash") as materialize:
        sketches = materialize(
            texts.mapInArrow(partial(_compute_signatures, similarity), schema),
            "sketches",
        )
        rows = sketches.withColumn("first", dedup_sort_key(col("doc_id"), col("key")))
        non_empty_rows = rows.where("n_shingles > 0")
        nodes = non_empty_rows.groupBy("digest").agg(
            F.min("first").alias("first"),
            (first("n_shingles") + _NODE_LOAD).alias("load"),
            first("signature").alias("signature"),
        )
        nodes = materialize(
            nodes.withColumn("node", monotonically_increasing_id()), "nodes"
        )
        candidates = materialize(
            _find_candidates(nodes, texts, similarity, materialize), "suspects"
        )
        components = _cluster_candidates(candidates, similarity, cell_load, materialize)
        canonical_rows = materialize(
            propagate_component_min(nodes, components, materialize).select(
                "digest", "first"
            ),
            "classes",
        )

        output_cols = ["key", "doc_id", "n_shingles", "first"]
        clustered = lookup(
            non_empty_rows.drop("first"), canonical_rows, ["digest"]
        ).select(*output_cols)
        return stored(
            clustered.union(rows.where("n_shingles = 0").select(*output_cols)), "groups"
        )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in arrays.iter_text_slices(batch["text"], 1 << 22):
            shingle_sets = similarity.shingle_sets(batch["text"][chunk])
            signatures = [
                similarity.signature(shingles).tobytes() if len(shingles) else b""
                for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"][chunk],
                    "doc_id": batch["doc_id"][chunk],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "signature": pa.array(signatures, pa.binary()),
                }
            )


def _emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens, offsets = arrays.unpack_ragged(batch["signature"], np.int64)
        nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
        yield pa.record_batch({"node": nodes, "token": tokens})


def _find_candidates(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return nodes sharing enough tokens to have a near duplicate, with ``prefix`` and ``text``.

    Tokens unique to one node are the rarest. They count towards the prefix length but need no
    posting list.
    """
    postings = nodes.select("node", "signature").mapInArrow(
        _emit_postings, "node long, token long"
    )
    shared_tokens = materialize(
        postings.groupBy("token").count().where("count > 1"), "shared-tokens"
    )
    min_collisions = similarity.min_collisions
    prefixes = (
        lookup(postings, shared_tokens, ["token"], "inner")
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("tokens"),
            F.sum("count").alias("typicality"),
        )
        .where(size("tokens") >= min_collisions)
        .withColumn("prefix", F.slice("tokens", 1, size("tokens") - min_collisions + 1))
        .join(nodes.select("node", "load", "first.key"), "node")
    )
    distinct_texts = texts.select("key", "text").dropDuplicates(["key"])
    return prefixes.join(distinct_texts, "key").select(
        "node", "load", "typicality", "prefix", "text"
    )


def _cluster_candidates(
    candidates: DataFrame,
    similarity: SimilarityConfig,
    cell_load: int,
    materialize: Materializer,
) -> DataFrame:
    """Return ``(node, component)`` for every node with at least one near duplicate."""

    def compute_edges(assignments: DataFrame, name: str) -> DataFrame:
        def process_tile(tile: pa.Table) -> pa.Table:
            return find_tile_edges(similarity, tile)

        tiles = assignments.join(
            candidates.select("node", "prefix", "text"), "node"
        ).groupBy("tile")
        return materialize(tiles.applyInArrow(process_tile, "a long, b long"), name)

    primary_cells = materialize(
        _assign_primary_cells(candidates, cell_load, materialize), "homes"
    )
    assignments = primary_cells.select(
        explode(array("node", "hub")).alias("node"), "cell"
    ).distinct()
    assignments = assignments.selectExpr(
        "node", "cell AS tile", "node AS component", "true AS posted", "true AS probes"
    )
    components = connected_components(
        compute_edges(assignments, "home-links"), materialize, "within-cells"
    )

    assigned_nodes = primary_cells.join(components, "node", "left").join(
        candidates.drop("text"), "node"
    )
    assigned_nodes = materialize(
        assigned_nodes.withColumn("component", coalesce("component", "node")), "placed"
    )
    unresolved_lists = materialize(
        _find_unresolved_posting_lists(assigned_nodes), "open-lists"
    )
    if unresolved_lists.isEmpty():
        return components
    cross_cell_edges = compute_edges(
        _assign_cross_cell_tiles(
            assigned_nodes, unresolved_lists, cell_load, materialize
        ),
        "other-links",
    )
    if cross_cell_edges.isEmpty():
        return components
    existing_edges = components.selectExpr("node AS a", "component AS b")
    return connected_components(
        existing_edges.union(cross_cell_edges), materialize, "across-cells"
    )


def _assign_primary_cells(
    candidates: DataFrame, cell_load: int, materialize: Materializer
) -> DataFrame:
    """Assign each node a ``cell`` within its longest posting list.

    ``hub`` is that list's most representative node, the one with the highest ``typicality``.
    """
    postings = candidates.select(
        "node", "load", "typicality", explode("prefix").alias("token")
    )
    list_stats = postings.groupBy("token").agg(
        count("*").alias("nodes"),
        F.sum("load").alias("list_load"),
        F.max(struct("typicality", "node"))["node"].alias("hub"),
    )
    return (
        lookup(
            postings,
            materialize(list_stats.where("nodes > 1"), "lists"),
            ["token"],
            "inner",
        )
        .groupBy("node")
        .agg(F.max(struct("list_load", "token", "hub")).alias("longest"))
        .select(
            "node",
            "longest.hub",
            _cell(col("longest.token"), col("longest.list_load"), cell_load).alias(
                "cell"
            ),
        )
    )


def _find_unresolved_posting_lists(assigned_nodes: DataFrame) -> DataFrame:
    """Find posting lists spanning multiple cells and components, with their ``largest`` component."""
    return (
        assigned_nodes.select("cell", "component", explode("prefix").alias("token"))
        .groupBy("token", "component")
        .agg(
            count("*").alias("nodes"),
            F.min("cell").alias("low"),
            F.max("cell").alias("high"),
        )
        .groupBy("token")
        .agg(
            F.max(struct("nodes", "component"))["component"].alias("largest"),
            F.sum("nodes").alias("length"),
            ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("open"),
        )
        .where("open")
    )


def _assign_cross_cell_tiles(
    assigned_nodes: DataFrame,
    unresolved_lists: DataFrame,
    cell_load: int,
    materialize: Materializer,
) -> DataFrame:
    """Assign the nodes of unresolved posting lists to tiles (pairs of cells) for comparison.

    Every node outside a list's largest component (flagged ``stray``) shares a tile with each of the
    list's other nodes. Flagged nodes get separate cells, because two cells without any never need
    comparing. A node is replicated once per cell paired with its own, so cells should be few and
    full: they are built by partitioning whole regions of overlapping lists.
    """
    postings = assigned_nodes.select(
        "node", "load", "component", explode("prefix").alias("token")
    )
    postings = lookup(postings, unresolved_lists, ["token"], "inner").withColumn(
        "stray", col("component") != col("largest")
    )
    nodes = postings.groupBy("node", "load", "component").agg(
        F.max(struct("length", "token")).alias("longest"),
        F.max("stray").alias("strays"),
        collect_list(struct("token", "stray")).alias("lists"),
    )
    nodes = materialize(nodes, "open-nodes")
    regions = nodes.select("longest", inline("lists")).groupBy("token")
    regions = materialize(regions.agg(F.max("longest").alias("region")), "regions")
    nodes = lookup(nodes.withColumn("token", col("longest.token")), regions, ["token"])
    nodes = materialize(
        nodes.withColumn("group", xxhash64("region", "strays")), "grouped-nodes"
    )
    group_loads = materialize(
        nodes.groupBy("group").agg(F.sum("load").alias("group_load")), "group-loads"
    )
    nodes = lookup(nodes, group_loads, ["group"]).withColumn(
        "cell", _cell(col("group"), col("group_load"), cell_load)
    )

    token_cells = nodes.select("cell", inline("lists")).groupBy("token", "cell")
    token_cells = materialize(
        token_cells.agg(F.max("stray").alias("stray")), "listed-cells"
    )
    unresolved_cells = token_cells.where("stray").select(
        "token", col("cell").alias("other")
    )
    tiles = (
        unresolved_cells.join(token_cells, "token")
        .select(array(least("cell", "other"), greatest("cell", "other")).alias("tile"))
        .distinct()
        .select("tile", explode(array_distinct("tile")).alias("cell"))
    )
    return nodes.join(tiles, "cell").selectExpr(
        "node",
        "tile",
        "component",
        "cell = tile[0] AS posted",
        "cell = tile[1] AS probes",
    )


def _cell(group: Column, group_load: Column, cell_load: int) -> Column:
    """Hash-partition a group's nodes into ``ceil(group_load / cell_load)`` cells."""
    return xxhash64(group, pmod(xxhash64("node"), ceil(group_load / cell_load)))

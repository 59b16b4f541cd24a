"""Group near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated into one node. Each node is list-decoded to the spherical-cap
filters it passes. Nodes that share a filter are candidates, and are verified in double precision.

Only ids are shuffled by filter; vectors are joined back for the few filters with multiple nodes. A
large filter is split into blocks, and each pair of blocks forms a tile, verified with one matrix
product. A tile emits one row per node, never per pair. The core of a large near-duplicate cluster
needs no tiles: vectors within half the threshold angle of a centroid are all pairwise linked.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callgauge.functions.columns import column
from callgauge.llm.arrays import (
    is_run_start,
    list_array,
    unpack_list_array,
    lengths_to_offsets,
    parent_indices,
)
from callgauge.llm.cap_filters import choose_codebook_size, cap_filters
from callgauge.llm.components import (
    connected_components,
    label_local_components,
    with_components,
)
from callgauge.llm.frames import Materializer, skew_safe_join, workspace
from callgauge.llm.tasks import Batches, make_arrow_udf, map_batches, rebatch_by_group
from callgauge.llm.vectors import (
    as_matrix,
    inner_product,
    is_finite_vector,
    unit_vector,
)
from callgauge.sources.scratch import checkpoint

# Well above the rounding error of a cosine, so a core never contains a pair below the threshold.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class CosineSimilarityConfig:
    """Settings for linking vectors whose cosine similarity is at least ``cosine``.

    A pair exactly at the threshold shares no filter with probability ``miss_rate``; pairs below it
    are never linked. A tile contains two blocks of about ``block_size`` vectors.
    """

    cosine: float = 0.93
    miss_rate: float = 1e-4
    block_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.cosine <= 1 and 0 < self.miss_rate < 1 and self.block_size > 0
        ):
            raise ValueError(
                "expected 0 < cosine <= 1, 0 < miss_rate < 1 and block_size > 0"
            )


def near_vector_groups(
    rows: DataFrame,
    config: CosineSimilarityConfig = CosineSimilarityConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Return ``id``, ``n_links`` and ``component_id`` for each input row.

    ``n_links`` is the number of other rows directly linked to the row, and ``component_id`` is the
    minimum id in its connected component, including its own. If ``label_column`` is set, only rows
    with the same label are compared, and rows with a null label are never linked. Neither are
    vectors that are null, empty or zero, or that contain a null or non-finite element. Vectors of
    different dimensions are never compared. Duplicate rows and rows with a null id are counted; a
    component with only null ids has a null ``component_id``. Other columns are ignored, and empty
    input produces empty output.
    """
    vector = column(vector_column).cast("array<double>")
    label = column(label_column).cast("string") if label_column else F.lit("")
    is_valid = (
        is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
        & label.isNotNull()
    )
    scope = F.struct(label.alias("label"), F.size(vector).alias("length"))
    # Two 64-bit hashes keep the collision probability negligible at any scale.
    digest = F.when(
        is_valid,
        F.struct(*(F.xxhash64(F.lit(n), scope, vector).alias(n) for n in "ab")),
    )
    rows = rows.select(
        column(id_column).alias("id"),
        digest.alias("digest"),
        scope.alias("scope"),
        column(vector_column).alias("vector"),
    )
    with workspace(rows.sparkSession, "near-vectors") as materialize:
        nodes = materialize(
            rows.filter("digest IS NOT NULL")
            .groupBy("digest", "scope")
            .agg(
                *map(F.expr, ("min(id) id", "count(*) copies", "first(vector) vector"))
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        candidates = _shared_caps(materialize(_assign_caps(nodes, config)), materialize)
        candidates = materialize(candidates.join(nodes.drop("digest", "id"), "node"))
        cores = materialize(_find_cores(candidates, config))
        tiles = _assign_tiles(candidates, cores, config.block_size)
        verified = materialize(
            _verify(tiles, config.cosine).unionByName(_link_core_members(cores))
        )
        edges = verified.filter("node != other").select("node", "other").distinct()
        components = connected_components(edges, materialize)

        nodes = with_components(
            nodes.select("digest", "node", "id", "copies"), components
        )
        component_ids = nodes.groupBy("component").agg(
            F.min("id").alias("component_id")
        )
        link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
        per_digest = skew_safe_join(
            nodes.join(link_counts, "node", "left"), component_ids, "component"
        ).selectExpr(
            "digest", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
        )
        groups = skew_safe_join(
            rows.select("id", "digest"), per_digest, "digest", "left"
        ).selectExpr(
            "id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
        return checkpoint(groups)


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Cast vectors to doubles and scale by exact powers of two so squaring cannot overflow."""
    matrix = as_matrix(vectors.cast(pa.list_(pa.float64())))
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_caps(nodes: DataFrame, config: CosineSimilarityConfig) -> DataFrame:
    """Return each node's caps, split into ``lone`` (unique in its batch) and ``common`` (repeated).

    A cap is a filter within one scope, i.e. one label and vector dimension.
    """
    filter_args = (
        choose_codebook_size(nodes.count()),
        config.cosine,
        config.miss_rate,
        config.seed,
    )

    def list_decode(vectors: pa.Array, scope_hashes: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        matches = [np.zeros((2, 0), np.int64)]
        for dim in np.unique(dims).tolist():
            dim_rows = np.flatnonzero(dims == dim)
            matrix = _rescale_vectors(vectors.take(dim_rows))
            unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
            rows, filters = cap_filters(dim, *filter_args).filters(unit_vectors)
            matches.append(np.stack([dim_rows[rows], filters]))
        rows, filters = np.hstack(matches)
        caps = filters ^ scope_hashes.to_numpy()[rows]
        order = np.argsort(caps)
        is_first = is_run_start(caps[order])
        is_unique = is_first & np.roll(is_first, -1)

        def group_caps_by_row(indices: np.ndarray) -> pa.Array:
            offsets = lengths_to_offsets(
                np.bincount(rows[indices], minlength=len(vectors))
            )
            return list_array(offsets, caps[indices[np.argsort(rows[indices])]])

        cap_lists = [
            group_caps_by_row(order[is_unique]),
            group_caps_by_row(order[~is_unique]),
        ]
        return pa.StructArray.from_arrays(cap_lists, ["lone", "common"])

    caps_schema = "lone array<bigint>, common array<bigint>"
    decode_udf = make_arrow_udf(nodes.sparkSession, list_decode, caps_schema)
    return nodes.select("node", decode_udf("vector", F.xxhash64("scope")).alias("caps"))


def _shared_caps(node_caps: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the ``caps`` each node shares with other nodes, by descending node count.

    Nearly all entries are unique in their batch and are counted in a single shuffle. Skew is
    bounded: even a hot cap gets at most one such entry per batch, plus one pre-aggregated count for
    all its repeated entries.
    """
    unique = node_caps.selectExpr("node", "explode(caps.lone) AS cap", "1L AS count")
    repeated = node_caps.selectExpr("node", "explode(caps.common) AS cap")
    entries = unique.unionByName(
        repeated.groupBy("cap").count(), allowMissingColumns=True
    )
    cap_size = F.sum("count").over(Window.partitionBy("cap"))
    cap_counts = materialize(entries.withColumn("count", cap_size).filter("count > 1"))
    repeated = skew_safe_join(
        repeated, cap_counts.filter("node IS NULL").drop("node"), "cap"
    )
    shared = cap_counts.filter("node IS NOT NULL").unionByName(repeated)
    sorted_caps = F.sort_array(F.collect_list(F.struct("count", "cap")), asc=False)
    return shared.groupBy("node").agg(sorted_caps.alias("caps"))


def _find_cores(candidates: DataFrame, config: CosineSimilarityConfig) -> DataFrame:
    """Return the nodes within half the threshold angle of their primary cap's centroid.

    A node's primary cap (``home``) is the first in its list. Primary caps that fit in one block are
    skipped here and verified by their tile.
    """
    primary_cap = F.col("caps")[0]
    members = candidates.filter(primary_cap["count"] > config.block_size).select(
        "node",
        "copies",
        F.struct(primary_cap["cap"].alias("cap"), "scope").alias("home"),
        unit_vector(F.col("vector")).alias("unit"),
    )
    coordinates = members.select("home", F.posexplode("unit").alias("axis", "value"))
    axis_sums = coordinates.groupBy("home", "axis").agg(F.sum("value").alias("value"))
    sum_vector = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"]
    centroids = axis_sums.groupBy("home").agg(unit_vector(sum_vector).alias("centre"))
    cos_half_angle = math.sqrt((1 + config.cosine) / 2)
    in_core = (
        inner_product(F.col("unit"), F.col("centre")) >= cos_half_angle + _CORE_MARGIN
    )
    return (
        skew_safe_join(members, centroids, "home")
        .filter(in_core)
        .select("node", "copies", "home")
    )


def _link_core_members(cores: DataFrame) -> DataFrame:
    """Link each node to its core's minimum node (``other``) and count the other members' rows."""
    totals = cores.groupBy("home").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    return skew_safe_join(cores, totals, "home").selectExpr(
        "node", "other", "total - copies AS links"
    )


def _assign_tiles(
    candidates: DataFrame, cores: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each node to every tile that needs it, with its caps ``earlier`` than the tile's.

    A pair is counted only in the first cap it shares. Nodes with the same primary cap therefore
    need no comparison in later caps. Neither do the members of a core, for which the primary cap
    itself counts as earlier. The largest such group (``circle``) in a cap gets separate, closed
    blocks, which are not compared with each other.
    """
    flagged = candidates.join(cores.selectExpr("node", "1 AS core"), "node", "left")
    memberships = flagged.selectExpr("*", "posexplode(caps.cap) AS (place, cap)")
    memberships = memberships.withColumn(
        "settled", F.greatest("place", "core")
    ).selectExpr(
        "node", "cap", "settled", "if(settled > 0, caps[0].cap, NULL) AS circle"
    )
    group_sizes = memberships.groupBy("cap", "circle").count()
    largest_group = F.max(
        F.when(F.col("circle").isNotNull(), F.struct("count", "circle"))
    )
    largest_group_size = F.coalesce(largest_group["count"], F.lit(0))
    layouts = group_sizes.groupBy("cap").agg(
        largest_group["circle"].alias("main_circle"),
        F.ceil((F.sum("count") - largest_group_size) / block_size).alias("open_blocks"),
        F.ceil(largest_group_size / block_size).alias("closed_blocks"),
    )

    open_blocks = F.col("open_blocks")
    closed_blocks = F.col("closed_blocks")
    is_closed = F.col("circle") == F.col("main_circle")
    node_hash = F.xxhash64("node")
    block = F.when(is_closed, open_blocks + F.pmod(node_hash, closed_blocks))
    num_tiles = F.when(is_closed, open_blocks).otherwise(open_blocks + closed_blocks)
    tile = F.xxhash64("cap", F.least("block", "facing"), F.greatest("block", "facing"))
    side = F.signum(F.col("block") - F.col("facing")).cast("tinyint")
    earlier_caps = F.slice("caps.cap", 1, F.col("settled")).alias("earlier")
    passthrough_columns = candidates.drop("caps").columns
    return (
        skew_safe_join(memberships, layouts.filter(open_blocks > 0), "cap")
        .withColumn("block", block.otherwise(F.pmod(node_hash, open_blocks)))
        .join(candidates, "node")
        .withColumn("facing", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select(
            tile.alias("tile"), side.alias("side"), earlier_caps, *passthrough_columns
        )
    )


def _verify(tiles: DataFrame, cosine: float) -> DataFrame:
    """Per tile, return each linked node's count of linked rows and its local root (``other``)."""

    def verify_tiles(batches: Batches) -> Batches:
        for batch, bounds in rebatch_by_group(batches, "tile"):
            vectors = _rescale_vectors(batch["vector"])
            norms = np.linalg.norm(vectors, axis=1)
            labels = (
                batch["scope"].field("label").dictionary_encode().indices.to_numpy()
            )
            nodes, sides, copies = (
                batch[name].to_numpy() for name in ("node", "side", "copies")
            )
            link_counts = np.zeros_like(nodes)
            roots = nodes.copy()
            for start, stop in pairwise(bounds.tolist()):
                tile = slice(start, stop)
                dot_products = vectors[tile] @ vectors[tile].T
                is_match = dot_products / np.outer(norms[tile], norms[tile]) >= cosine
                # A two-block tile has sides -1 and 1; a block compared with itself has side 0.
                is_match &= (sides[tile, None] == -sides[tile]) & (
                    labels[tile, None] == labels[tile]
                )
                if not (is_match := np.triu(is_match, 1)).any():
                    continue
                is_match &= ~_shares_earlier_cap(batch["earlier"][tile])
                link_counts[tile] = (is_match | is_match.T) @ copies[tile]
                roots[tile] = nodes[tile][
                    label_local_components(*np.nonzero(is_match), stop - start)
                ]
            per_node = pa.record_batch(
                {"node": nodes, "other": roots, "links": link_counts}
            )
            yield per_node.filter(link_counts > 0)

    by_tile = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(by_tile, verify_tiles, "node bigint, other bigint, links bigint")


def _shares_earlier_cap(earlier_caps: pa.Array) -> np.ndarray:
    """Return a boolean matrix marking the node pairs that have an earlier cap in common."""
    offsets, caps = unpack_list_array(earlier_caps)
    unique_caps, cap_indices = np.unique(caps, return_inverse=True)
    incidence = np.zeros((len(earlier_caps), len(unique_caps)), np.float32)
    incidence[parent_indices(np.diff(offsets)), cap_indices] = 1
    return incidence @ incidence.T > 0

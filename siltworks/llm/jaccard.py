"""An exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Documents with identical shingle sets are deduplicated into one node, identified by their
   smallest `doc_id`.
2. Nodes that share a rare shingle (see `shingles`) and a size band are grouped into a cell. This
   blocking step has no false negatives and avoids comparing unrelated documents of the same size.
3. A cell is processed as one tile, or as several if it is oversized. Within a tile, each set is
   hashed into a bitmap whose width depends on the band. The Hamming distance between two bitmaps
   gives an upper bound on the sets' overlap, and only pairs that can still reach the threshold
   have their sorted arrays intersected.

Clustering needs no edge between nodes that are already connected. The partitions of an oversized
cell are therefore first connected through a few replicated anchor nodes, and only the nodes outside
its largest component ("strays") are then compared with all others. A large cluster of
near-duplicates thus costs about one comparison per node.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, first, lit

from siltworks.llm.arrays import unpack_binary
from siltworks.llm.blocks import DocumentBlocks
from siltworks.llm.components import find_connected_components
from siltworks.llm.identity import require_integer_ids
from siltworks.llm.scratch import ScratchTable
from siltworks.llm.shingles import summarise_sets, with_shingles
from siltworks.llm.tasks import to_pyarrow_schema
from siltworks.operators.joins import lookup_join, salted_join
from siltworks.session import checkpoint, measured_checkpoint

# Each side of a tile holds about TILE_SETS sets, or fewer if they would exceed TILE_SHINGLES.
TILE_SETS = 128
TILE_SHINGLES = 1 << 21
# Wider tiles reduce replication when many strays must be compared with all other nodes.
WIDE_TILE_SETS = 4_096
# Number of anchor nodes added to a tile, as a fraction of its side length.
ANCHOR_SHARE = 1 / 16
# Bitmap bits per shingle of a band's smallest set. Set sizes within a band vary by up to 2x.
BITS_PER_SHINGLE = 8

_LINK_SCHEMA = "a bigint, b bigint, n_shared bigint, n_united bigint, root bigint"


def similarity_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Cluster documents by Jaccard similarity, returning `doc_id`, `n_shingles` and `component_id`.

    `component_id` is the smallest integer `doc_id` in the document's connected component. Each
    document is represented by its distinct shingles of `words` words, split on ASCII whitespace
    with A-Z lowercased. A shorter text is a single shingle. Two documents are connected if their
    Jaccard similarity is at least `percent` % (inclusive).

    A null or blank text has an empty set and matches nothing. Rows with a null `doc_id` are
    dropped, duplicate rows each get the same result, and other columns are ignored. Texts are never
    truncated, and empty input produces empty output.
    """
    join = _SimilarityJoin(
        docs.select("doc_id", "text"), words, percent, skip_connected=True
    )
    labels = join.nodes.join(join.groups(), "node", "left").selectExpr(
        "fingerprint", "coalesce(component, node) AS label"
    )
    return join.finish(labels).withColumnRenamed("label", "component_id")


def find_similar_pairs(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents that have each set.

    Pairs have columns `a` < `b`, `n_shared` and `n_united`. Members have `doc_id`, `n_shingles` and
    `representative`, the smallest `doc_id` with the same set, which `a` and `b` refer to. A cluster
    of n distinct near-duplicates yields up to n^2/2 pairs. Other behavior matches
    `similarity_groups`.
    """
    join = _SimilarityJoin(
        docs.select("doc_id", "text"), words, percent, skip_connected=False
    )
    links = join.links_within_parts()
    if join.has_crowded_cells:
        singletons = join.nodes.selectExpr("node", "node AS component")
        links = links.union(join.links_across_parts(singletons))
    members = join.finish(join.nodes.selectExpr("fingerprint", "node AS label"))
    return links.drop("root").distinct(), members.withColumnRenamed(
        "label", "representative"
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each cluster found by `similarity_groups`.

    Rows are selected by position, so no text is shuffled, and a unique text is kept even if another
    row has the same id. Null and blank texts are kept once per id, and rows with a null id are
    dropped. All columns are preserved, regardless of their names.
    """
    join = _SimilarityJoin(docs, words, percent, skip_connected=True)
    duplicates = join.groups().where("component < node")
    return join.rows_standing_for(join.nodes.join(duplicates, "node", "left_anti"))


class _SimilarityJoin:
    """Holds the shingle sets, nodes and cells of a corpus and implements both tiling strategies."""

    def __init__(self, docs: DataFrame, words: int, percent: int, skip_connected: bool):
        if words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and percent is from 1 to 100"
            )
        require_integer_ids(docs)
        self._compare = partial(
            _compare, percent, skip_connected, to_pyarrow_schema(_LINK_SCHEMA)
        )
        self._blocks = DocumentBlocks.of(docs.where("doc_id IS NOT NULL"))
        self._with_shingles = partial(with_shingles, blocks=self._blocks, words=words)
        self._table = ScratchTable(docs.sparkSession, "shingle-sets")
        self._sets = self._table.write(summarise_sets(self._blocks, words, percent))
        self._open_sets = self._sets.where("fingerprint IS NOT NULL")
        set_aggs = (
            first(name).alias(name)
            for name in ("size", "shared", "commonness", "prefix")
        )
        first_doc = expr("min(struct(doc_id AS node, block, row)) AS first")
        nodes = self._open_sets.groupBy("fingerprint").agg(first_doc, *set_aggs)
        self.nodes = checkpoint(nodes.selectExpr("* EXCEPT (first)", "first.*"))
        self._members, metrics = measured_checkpoint(
            _assign_cells(_assign_hubs(self.nodes, percent), percent),
            crowded="count_if(parts > 1)",
        )
        self.has_crowded_cells = metrics["crowded"] > 0

    def groups(self) -> DataFrame:
        """Return `node` and `component` for every node with at least one edge."""
        components = find_connected_components(_stars(self.links_within_parts()))
        if not self.has_crowded_cells:
            return components
        cross_edges = _stars(self.links_across_parts(components))
        return find_connected_components(components.toDF("a", "b").union(cross_edges))

    def links_within_parts(self) -> DataFrame:
        """Self-join each partition of a cell, replicating the cell's anchors to all partitions."""
        is_anchor = f"leads OR pmod(xxhash64(node), bigint(parts / {ANCHOR_SHARE})) = 0"
        tile_ids = f"IF({is_anchor}, sequence(0, parts - 1), array(pmod(xxhash64(node), parts)))"
        tiled = self._with_shingles(self._members).selectExpr(
            "*", f"explode({tile_ids}) AS tile"
        )
        flags = {name: lit(True) for name in ("probes", "is_target", "is_stray")}
        return self._links(tiled.withColumns({"component": col("node"), **flags}))

    def links_across_parts(self, components: DataFrame) -> DataFrame:
        """Compare nodes outside an oversized cell's largest component with all its partitions."""
        labelled = self._members.where("parts > 1").join(components, "node", "left")
        labelled = checkpoint(
            labelled.withColumn("component", coalesce("component", "node"))
        )
        component_sizes = labelled.groupBy("hub", "band", "component").count()
        cells = component_sizes.groupBy("hub", "band").agg(
            expr("max(struct(count, component)).component AS largest"),
            expr("sum(count) AS nodes"),
            expr("sum(count) - max(count) AS strays"),
        )
        candidates = lookup_join(
            labelled, cells.where("strays > 0"), ["hub", "band"], "inner", ["node"]
        )
        tile_side = _tile_side_sql(
            f"least(greatest(strays, {TILE_SETS}), {WIDE_TILE_SETS})"
        )
        candidates = self._with_shingles(candidates).selectExpr(
            "* EXCEPT (parts)",
            "component <> largest AS is_stray",
            f"ceil(nodes / {tile_side}) AS parts",
            f"ceil(strays / {tile_side}) AS stray_parts",
        )
        probe_tiles = """transform(sequence(0, parts - 1), part ->
            struct(pmod(xxhash64(node), stray_parts) * parts + part AS tile, true AS probes))"""
        target_tiles = """transform(sequence(0, stray_parts - 1), part ->
            struct(part * parts + pmod(xxhash64(node), parts) AS tile, false AS probes))"""
        tiles = f"inline(concat({target_tiles}, IF(is_stray, {probe_tiles}, array())))"
        return self._links(
            candidates.selectExpr("*", tiles).withColumn("is_target", ~col("probes"))
        )

    def _links(self, tiled: DataFrame) -> DataFrame:
        keys = ["hub", "band", "tile"]
        compare = self._compare
        flags = ["probes", "is_target", "is_stray"]
        tiles = tiled.select(*keys, *flags, "node", "component", "shingles").groupBy(
            *keys
        )
        return checkpoint(tiles.applyInArrow(lambda tile: compare(tile), _LINK_SCHEMA))

    def finish(self, labels: DataFrame) -> DataFrame:
        """Label each document by fingerprint, defaulting to its own id, and drop scratch tables."""
        columns = ("doc_id", "size AS n_shingles")
        singletons = self._sets.where("fingerprint IS NULL").selectExpr(
            *columns, "doc_id AS label"
        )
        labelled = salted_join(
            self._open_sets, labels, ["fingerprint"], "inner", ["doc_id"]
        )
        result = checkpoint(singletons.union(labelled.selectExpr(*columns, "label")))
        self._table.remove()
        self._blocks.table.remove()
        return result

    def rows_standing_for(self, nodes: DataFrame) -> DataFrame:
        """Return the first document of each given node, plus documents with no possible match."""
        singletons = self._sets.where("fingerprint IS NULL AND size > 0").select(
            "block", "row"
        )
        blank_docs = self._sets.where("size = 0").groupBy("doc_id")
        blank_docs = blank_docs.agg(expr("min(struct(block, row)) AS first")).select(
            "first.*"
        )
        positions = checkpoint(
            nodes.select("block", "row").union(singletons).union(blank_docs)
        )
        self._table.remove()
        return self._blocks.at(positions)


def _assign_hubs(nodes: DataFrame, percent: int) -> DataFrame:
    """Assign each node its `hub` blocking keys. Any two similar nodes share at least one hub.

    For each prefix shingle, the node with the highest `commonness` becomes the hub of all nodes
    with that shingle, and is flagged by `leads`. Near-duplicates tend to select the same few hubs,
    so a set is replicated a few times rather than once per shingle. A positional filter keeps a
    node's shingle only if the shingles from that position on could reach the threshold with the
    smallest set that contains it.
    """
    node_columns = ["node", "block", "row", "size"]
    postings = nodes.selectExpr(
        *node_columns,
        "shared",
        "shiftleft(bigint(commonness * 256), 47) + shiftrightunsigned(xxhash64(node), 17) AS rank",
        "posexplode(prefix) AS (place, shingle)",
    ).selectExpr(
        "*",
        f"(shared - place) * {100 + percent} DIV {percent} - size AS largest_partner",
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("voters"),
        F.max("rank").alias("hub"),
        F.min("size").alias("smallest"),
        F.max("largest_partner").alias("largest"),
    )
    joined = salted_join(
        postings, shingle_stats.where("voters > 1"), ["shingle"], "inner", ["node"]
    )
    candidates = joined.where("largest_partner >= smallest AND size <= largest")
    return checkpoint(
        candidates.selectExpr("hub", *node_columns, "hub = rank AS leads").distinct()
    )


def _assign_cells(hub_assignments: DataFrame, percent: int) -> DataFrame:
    """Assign nodes to cells (`hub`, `band`) and compute each cell's partition count, `parts`.

    A pair is compared in the band of its smaller set, so each node is also replicated to the bands
    of its smallest possible matches.
    """
    own_band = "length(bin(size)) - 1"
    min_band = f"length(bin((size * {percent} + 99) DIV 100)) - 1"
    members = hub_assignments.selectExpr(
        "* EXCEPT (size)",
        f"{own_band} AS own",
        f"explode(sequence({min_band}, {own_band})) AS band",
    )
    cells = members.groupBy("hub", "band").agg(
        count("*").alias("nodes"), expr("bool_or(own = band) AS is_home")
    )
    cells = cells.where("nodes > 1 AND is_home").selectExpr(
        "hub", "band", f"ceil(nodes / {_tile_side_sql(TILE_SETS)}) AS parts"
    )
    return salted_join(members, cells, ["hub", "band"], "inner", ["node"]).drop("own")


def _tile_side_sql(max_sets: int | str) -> str:
    """Return a SQL expression for the number of sets per tile side in a `band`."""
    return f"greatest(least({max_sets}, shiftright({TILE_SHINGLES}L, band + 1)), 2)"


def _stars(links: DataFrame) -> DataFrame:
    return links.selectExpr("explode(array(a, b)) AS a", "root AS b")


def _compare(
    percent: int, skip_connected: bool, schema: pa.Schema, tile: pa.Table
) -> pa.Table:
    """Find edges between a tile's probes and targets. `root` is a node in the edge's component."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    components = tile["component"].to_numpy().copy()
    is_target = tile["is_target"].to_numpy()
    is_stray = tile["is_stray"].to_numpy()
    shingles, offsets = unpack_binary(tile["shingles"], np.uint64)
    sets = np.split(shingles, offsets[1:-1])
    sizes = np.diff(offsets)
    width = max(BITS_PER_SHINGLE << tile["band"][0].as_py(), 64)
    bitmaps = np.stack([bitmap_signature(shingle_set, width) for shingle_set in sets])

    matches = []
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        # Each pair of strays appears twice, so only compare against strays with a higher node id.
        is_eligible = is_target & (~is_stray | (nodes > nodes[probe]))
        targets = np.flatnonzero(is_eligible & (components != components[probe]))
        total_sizes = sizes[probe] + sizes[targets]
        min_overlaps = -(-percent * total_sizes // (100 + percent))
        is_candidate = (
            overlap_upper_bound(bitmaps[probe], bitmaps[targets], total_sizes)
            >= min_overlaps
        )
        for target, min_overlap in zip(
            targets[is_candidate], min_overlaps[is_candidate], strict=True
        ):
            low, high = sorted((components[probe], components[target]))
            if (
                low != high
                and (overlap := _intersection_size(sets[probe], sets[target]))
                >= min_overlap
            ):
                matches.append((probe, target, overlap))
                if skip_connected:
                    components[components == high] = low

    left, right, overlaps = np.array(matches, np.int64).reshape(-1, 3).T
    endpoints = np.sort([nodes[left], nodes[right]], axis=0)
    union_sizes = sizes[left] + sizes[right] - overlaps
    return pa.Table.from_arrays(
        [*endpoints, overlaps, union_sizes, components[left]], schema=schema
    )


def bitmap_signature(shingles: np.ndarray, width: int) -> np.ndarray:
    """Build a bitmap by toggling one bit per shingle. `width` must be a power of two >= 64."""
    bit_counts = np.bincount((shingles & (width - 1)).view(np.int64), minlength=width)
    return np.packbits(bit_counts & 1).view(np.uint64)


def overlap_upper_bound(
    bitmap: np.ndarray, others: np.ndarray, total_sizes: np.ndarray
) -> np.ndarray:
    """Return upper bounds on overlap: each differing bit implies a shingle in only one set."""
    return (
        total_sizes - np.bitwise_count(others ^ bitmap).sum(axis=1, dtype=np.int64)
    ) // 2


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )

"""Exact Jaccard similarity self-join on word shingles, using an R-tree of count vectors.

A single tree would compare nearly every pair of bounding boxes, so the join first prunes pairs
that cannot match. None of these steps introduces false negatives:

1. Identical shingle sets are deduplicated, and shingles unique to one set are only counted.
   Sets with the same size and the same remaining shingles collapse into one *point*.
2. Prefix filtering: similar sets must share one of their rarest shingles. Points connected this
   way form a *neighbourhood*, and each neighbourhood gets its own tree.
3. The top level of each tree is a table of size-limited *tiles* and their bounding boxes. Each
   tile pair that passes the similarity bound is one work unit, which builds both subtrees,
   traverses them together and verifies the candidate pairs (`count_tree`).

Matching pairs (links) are never materialised. A work unit returns one row per point, with its
number of linked documents and a representative of its connected component.

Tables that grow with the corpus always use sort-merge joins, so broadcasts do not accumulate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertloom.llm.bloom import BloomFilter
from alertloom.llm.corpus import DOC_KEY, join_to_docs, read_table
from alertloom.llm.count_tree import (
    GROUPS,
    Points,
    count_vectors,
    meets_jaccard_threshold,
)
from alertloom.llm.shingles import describe_sets, find_shared_shingles
from alertloom.llm.words import HashSequences, counts_to_offsets
from alertloom.operators.graphs import connected_components
from alertloom.operators.lookups import lookup
from alertloom.sources.workspace import stage_and_clean_up, stage

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
TILE_POINTS = 512
# A point with more shingles than this uses proportionally more of its tile's capacity.
_POINT_SHINGLES = 1024
# Side length of a square block of tile pairs whose results are merged in one task.
_BLOCK_TILES = 16
_CONTRACTED_ENDS = 1 << 21


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have Jaccard similarity >= `percent` %.

    Each row gets its key, `n_shingles`, `n_links` (the number of other rows it links to),
    `component_id` (the lowest `doc_id` in its connected component) and `is_first`, which marks one
    document per component: the one with the lowest id, with ties broken by lowest text hash.

    Null or blank texts have no links. Duplicate rows link to each other like any other copies.
    Null ids sort last, so `component_id` is null only if the component has no non-null id.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")

    def run_join() -> DataFrame:
        doc_sets = stage(describe_sets(docs, width))
        distinct_sets = stage(
            doc_sets.where("n_shingles > 0")
            .groupBy("set_key", "n_shingles", F.sort_array("sample").alias("sample"))
            .agg(F.count("*").alias("copies"))
        )
        set_points = stage(
            _assign_points(
                distinct_sets, find_shared_shingles(docs, distinct_sets, width), percent
            )
        )
        points = stage(_aggregate_points(set_points))
        tiled = stage(
            _assign_tiles(points, _find_neighbourhoods(points, percent), tile_points)
        )
        links = stage(_join_tiles(tiled, percent))
        return _label_documents(
            doc_sets,
            distinct_sets,
            _find_linked_sets(set_points, points, links, percent),
        )

    return stage_and_clean_up(docs.sparkSession, run_join)


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Keep the first row of each `jaccard_join` component, preserving all columns of `docs`.

    A Bloom filter of the ids with rows to drop lets most other documents bypass the shuffle.
    """
    labelled = jaccard_join(docs, width, percent)
    drop_flags = labelled.groupBy("doc_id").agg(
        F.expr("count(*) > 1 OR NOT every(is_first) AS loses")
    )
    bloom_filter = BloomFilter.of(stage(drop_flags.where("loses")), "doc_id")
    candidates, unaffected = bloom_filter.split(
        docs.select("doc_id", F.struct("*").alias("row"))
    )
    canonical_keys = (
        labelled.where("is_first").select(*DOC_KEY).distinct().hint("merge")
    )
    # Unlike a semi join, the inner join leaves the texts already partitioned for dropDuplicates.
    deduplicated = join_to_docs(
        candidates.select("row.*"), canonical_keys, "inner"
    ).dropDuplicates(["doc"])
    return unaffected.select("row.*").union(deduplicated.select("row.*"))


def _assign_points(
    distinct_sets: DataFrame, shared_shingles: DataFrame, percent: int
) -> DataFrame:
    """Assign a `point` to each set with enough shared `shingles` (sorted rarest first) to match."""
    rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "shingle")))[
        "shingle"
    ]
    return (
        shared_shingles.repartition("set_key")
        .groupBy("set_key")
        .agg(rarest_first.alias("shingles"))
        .join(distinct_sets.drop("sample").hint("merge"), "set_key")
        .where(f"100L * size(shingles) >= {percent} * n_shingles")
        .withColumn("point", F.xxhash64("n_shingles", "shingles"))
    )


def _aggregate_points(set_points: DataFrame) -> DataFrame:
    """Return one row per point with its count `vector` and number of `documents`."""

    @F.arrow_udf("array<int>")
    def to_count_vector(shingles: pa.Array) -> pa.Array:
        vectors = count_vectors(_to_shingle_sets(shingles))
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * GROUPS, vectors.ravel()
        )

    return (
        set_points.groupBy("point", "n_shingles", "shingles")
        .agg(F.sum("copies").alias("documents"))
        .withColumn("vector", to_count_vector("shingles"))
    )


def _find_neighbourhoods(points: DataFrame, percent: int) -> DataFrame:
    """Group points into connected components by shared prefix shingles.

    Each point is connected to the lowest point that shares the shingle. A link requires an overlap
    of at least `percent` % of each set, so the rarest common shingle must fall in both prefixes.
    """
    prefix_length = f"int(size(shingles) - ({percent} * n_shingles + 99) DIV 100 + 1)"
    prefixes = points.selectExpr(
        "point", f"explode(slice(shingles, 1, {prefix_length})) AS shingle"
    )
    min_points = (
        prefixes.groupBy("shingle").agg(F.min("point").alias("lowest")).hint("merge")
    )
    edges = lookup(prefixes, min_points, "shingle").selectExpr(
        "point AS a", "lowest AS b"
    )
    return connected_components(edges).toDF("point", "neighbourhood")


def _assign_tiles(
    points: DataFrame, neighbourhoods: DataFrame, tile_points: int
) -> DataFrame:
    """Partition each neighbourhood into tiles by set size, then by hash within each size.

    The window sorts only distinct sizes, so it stays cheap even for very large neighbourhoods.
    """
    bucket_keys = ["neighbourhood", "n_shingles"]
    members = points.join(neighbourhoods.hint("merge"), "point", "left").withColumn(
        "neighbourhood", F.coalesce("neighbourhood", "point")
    )
    size_window = Window.partitionBy("neighbourhood").orderBy("n_shingles")
    size_buckets = (
        members.groupBy(*bucket_keys)
        .agg(F.expr(f"sum(greatest(size(shingles), {_POINT_SHINGLES})) AS room"))
        .withColumn("before", F.sum("room").over(size_window) - F.col("room"))
    )
    tile_expr = (
        f"(before + pmod(point, room)) DIV {tile_points * _POINT_SHINGLES} AS tile"
    )
    return lookup(members, size_buckets.hint("merge"), bucket_keys).selectExpr(
        *members.columns, tile_expr
    )


def _find_candidate_tile_pairs(tiled: DataFrame, percent: int) -> DataFrame:
    """Return tile pairs (neighbourhood, low, high) whose bounding boxes may hold similar sets."""
    boxes = tiled.groupBy("neighbourhood", "tile").agg(
        F.count("*").alias("points"),
        F.min("n_shingles").alias("smallest"),
        F.max("n_shingles").alias("largest"),
        F.array(*(F.max(F.col("vector")[group]) for group in range(GROUPS))).alias(
            "corner"
        ),
    )
    minima = "zip_with(low.corner, high.corner, (a, b) -> least(a, b))"
    max_overlap = F.expr(
        f"least(aggregate({minima}, 0L, (sum, count) -> sum + count), low.largest)"
    )
    return (
        boxes.alias("low")
        .join(boxes.alias("high"), "neighbourhood")
        .where("low.tile < high.tile OR low.tile = high.tile AND low.points > 1")
        .where(
            meets_jaccard_threshold(
                max_overlap, F.col("low.smallest"), F.col("high.smallest"), percent
            )
        )
        .selectExpr("neighbourhood", "low.tile AS low", "high.tile AS high")
    )


def _join_tiles(tiled: DataFrame, percent: int) -> DataFrame:
    """Join each candidate tile pair and return the points that have at least one link.

    Each row has the `point`, its number of `linked` documents, its component `representative`, and
    the `block` of adjacent tile pairs that produced it.
    """

    def join_tile_pair(tile_pair: pa.Table) -> pa.Table:
        tile_pair = tile_pair.sort_by([("tile", "ascending"), ("point", "ascending")])
        ids, tiles, sizes, doc_counts = (
            tile_pair[name].to_numpy()
            for name in ("point", "tile", "n_shingles", "documents")
        )
        vectors = (
            tile_pair["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, GROUPS)
        )
        points = Points(
            _to_shingle_sets(tile_pair["shingles"].combine_chunks()), vectors, sizes
        )
        trees = [
            points.tree(np.flatnonzero(tiles == tile)) for tile in np.unique(tiles)
        ]
        link_counts = np.zeros(len(ids), np.int64)
        labels = ids.copy()
        for point, matches in points.join(trees[0], trees[-1], percent):
            link_counts[point] += doc_counts[matches].sum()
            link_counts[matches] += doc_counts[point]
            if (labels[matches] != labels[point]).any():
                labels_to_merge = np.append(labels[matches], labels[point])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        result = pa.table(
            {"point": ids, "linked": link_counts, "representative": labels}
        )
        return result.append_column("block", tile_pair["block"]).filter(link_counts > 0)

    tile_pairs = _find_candidate_tile_pairs(tiled, percent).selectExpr(
        "*",
        f"xxhash64(neighbourhood, low DIV {_BLOCK_TILES}, high DIV {_BLOCK_TILES}) AS block",
        "explode(array_distinct(array(low, high))) AS tile",
    )
    return (
        lookup(tile_pairs, tiled, ["neighbourhood", "tile"])
        .groupBy("neighbourhood", "low", "high")
        .applyInArrow(
            join_tile_pair,
            "point bigint, linked bigint, representative bigint, block bigint",
        )
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Compute connected components, contracting each block's edges locally first.

    After contraction, only very large components need further passes.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(edges.size for edges in buffer) > _CONTRACTED_ENDS:
                yield _contract_to_stars(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(np.hstack(buffer))

    by_block = links.repartition("block").sortWithinPartitions("block")
    edges = by_block.select("point", "representative").mapInArrow(
        contract_partition, "a bigint, b bigint"
    )
    return connected_components(edges)


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Rewrite `edges` so that every node points directly to the lowest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (parents[endpoints[0]] != parents[endpoints[1]]).any():
        roots = parents[endpoints]
        np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return pa.record_batch({"a": nodes, "b": nodes[parents]})


def _find_linked_sets(
    set_points: DataFrame, points: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Return the sets that link to another set, with `n_links` and their `component` label."""
    components = _find_components(links).hint("merge")
    link_counts = (
        links.groupBy("point").agg(F.sum("linked").alias("linked")).hint("merge")
    )
    # The intersection of two sets with the same point is exactly that point's shingles.
    size = F.col("n_shingles")
    matches_within_point = meets_jaccard_threshold(
        F.size("shingles").cast("bigint"), size, size, percent
    )
    linked_points = (
        points.select("point", "documents", matches_within_point.alias("cohesive"))
        .join(link_counts, "point", "left")
        .where("cohesive OR linked > 0")
        .join(components.withColumnRenamed("node", "point"), "point", "left")
        .hint("merge")
    )
    return lookup(
        set_points.select("set_key", "copies", "point"), linked_points, "point"
    ).selectExpr(
        "set_key",
        "coalesce(component, point) AS component",
        "coalesce(linked, 0) + IF(cohesive, documents, copies) - 1 AS n_links",
    )


def _label_documents(
    doc_sets: DataFrame, distinct_sets: DataFrame, linked_sets: DataFrame
) -> DataFrame:
    """Join set-level results back to documents and label each component by its first `doc_id`."""
    set_results = distinct_sets.select("set_key", "copies").join(
        linked_sets.hint("merge"), "set_key", "left"
    )
    group_expr = (
        "IF(n_shingles > 0, coalesce(component, set_key), xxhash64(doc_id, text_hash))"
    )
    members = stage(
        lookup(doc_sets, set_results.hint("merge"), "set_key", "left").selectExpr(
            "struct(doc_id IS NULL AS unnamed, doc_id, text_hash) AS doc",
            "n_shingles",
            f"{group_expr} AS group",
            "coalesce(n_links, copies - 1, 0) AS n_links",
        )
    )
    canonical_docs = members.groupBy("group").agg(F.min("doc").alias("first"))
    return lookup(members, canonical_docs.hint("merge"), "group").selectExpr(
        "doc.doc_id",
        "doc.text_hash",
        "n_shingles",
        "first.doc_id AS component_id",
        "n_links",
        "doc = first AS is_first",
    )


def _to_shingle_sets(shingle_lists: pa.Array) -> HashSequences:
    hashes = shingle_lists.flatten().to_numpy().view(np.uint64)
    return HashSequences(
        hashes, counts_to_offsets(shingle_lists.value_lengths().to_numpy())
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its near-duplicate cluster and link count."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("text_hash")

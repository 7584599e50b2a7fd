"""Cluster near-duplicate documents using MinHash LSH buckets and hub-and-spoke candidate edges.

1. Documents with identical shingle sets form an equivalence class, represented by its smallest id.
2. Classes whose signatures match in a band share an LSH bucket.
3. Each bucket forms a star graph around its most central member, and each class is compared with its best
   hub. This takes one comparison per class and resolves a group of close duplicates of any size.
4. A star misses edges that do not involve its hub. So if a bucket still contains multiple groups, each member
   outside the largest group (an "outsider") becomes a hub, with a candidate edge to every member that the
   parity bitmaps cannot rule out. The closest candidates are verified first, and the rest only if their
   groups are still disconnected.

Every candidate edge is verified on the full texts, and the groups are the connected components of the verified
edges. The result matches an all-pairs comparison within each bucket. Step 4 costs one XOR per outsider-member
pair in a bucket, distributed over tiles of bounded size. In buckets with many outsiders, the texts usually
share only a passage, so those with too many unique shingles to match any other text are pruned first.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    first,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from ringmeter.llm.dedup.sketches import (
    SimilaritySettings,
    is_near_duplicate,
    parity_bitmap,
    shingle_hashes,
    minhash_sketch,
)
from ringmeter.llm.frames import text_or_empty, unique_column_name, with_struct_fields
from ringmeter.operators.graphs import connected_components
from ringmeter.operators.keyed import left_join_null_safe, broadcast_if_small
from ringmeter.sources.scratch import scratch_tables, materialize_parquet

TILE_SIDE = 512
_MAX_CLOSEST_SPOKES = 2
_BROADCAST_ROW_BYTES = 64

Materializer = Callable[[DataFrame], DataFrame]


class _Member(NamedTuple):
    id: int
    group: int
    n_shingles: int
    bits: int
    parities: int
    folded: int

    @classmethod
    def of(cls, row: dict) -> "_Member":
        bits = 8 * len(row["parities"])
        parities = int.from_bytes(row["parities"], "little")
        folded = (parities >> bits // 2) ^ (parities & ((1 << bits // 2) - 1))
        return cls(row["id"], row["group"], row["n_shingles"], bits, parities, folded)

    def least_difference(self, other: "_Member") -> int:
        """Return a lower bound on the size of the symmetric difference of the two shingle sets."""
        if self.bits == other.bits:
            return (self.parities ^ other.parities).bit_count()
        small, large = (self, other) if self.bits < other.bits else (other, self)
        if large.bits == 2 * small.bits:
            return (large.folded ^ small.parities).bit_count()
        return large.n_shingles - small.n_shingles


def _find_stars_in_tile(tile: dict, percent: int, limit: int | None) -> Iterator[dict]:
    members = [_Member.of(row) for row in tile["members"]]
    for hub in map(_Member.of, tile["hubs"]):
        spokes = []
        for member in members:
            # Each pair of outsiders appears twice, once with each as the hub, so check only one direction.
            if member.group == tile["lead"] or member.group < hub.group:
                difference = hub.least_difference(member)
                if (100 + percent) * difference <= (100 - percent) * (
                    hub.n_shingles + member.n_shingles
                ):
                    spokes.append((difference, member.id))
        closest = sorted(spokes)[:limit]
        for _, other in closest:
            edge = {"node": max(hub.id, other), "other": min(hub.id, other)}
            yield {
                "bucket": tile["bucket"],
                **edge,
                "has_more": len(spokes) > len(closest),
            }


def _find_shared_buckets(classes: DataFrame) -> DataFrame:
    """Return ``(bucket, size, id)`` for buckets with multiple classes. Bands with identical members form one bucket."""
    class_bands = classes.select("id", explode("bands").alias("band"))
    bands = class_bands.groupBy("band").agg(
        bit_xor(xxhash64("id")).alias("bucket"), F.count("*").alias("size")
    )
    shared = left_join_null_safe(
        class_bands, bands.filter("size > 1"), ["band"]
    ).filter("size > 1")
    return shared.select("bucket", "size", "id").distinct()


def _assign_spokes_to_hubs(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one candidate edge per class, to the most central hub among its buckets."""
    ranks = candidates.select(
        "id", struct((-col("centrality")).alias("order"), "id").alias("rank")
    )
    hubs = members.join(ranks, "id").groupBy("bucket").agg(F.min("rank").alias("hub"))
    best_hubs = (
        left_join_null_safe(members, hubs, ["bucket"])
        .groupBy("id")
        .agg(F.min("hub").alias("hub"))
    )
    return best_hubs.selectExpr("id AS node", "hub.id AS other").filter("node != other")


def _find_multi_group_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the members of buckets that contain multiple groups, with the bucket's largest group as ``lead``."""
    member_groups = members.join(groups.toDF("id", "root"), "id", "left")
    member_groups = member_groups.select(
        "bucket", "id", coalesce("root", "id").alias("group")
    )
    group_sizes = member_groups.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(struct("count", "group"))["group"].alias("lead"),
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return left_join_null_safe(member_groups, bucket_stats, ["bucket"]).filter(
        "outsiders > 0"
    )


def _find_unmatchable_ids(docs: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Return the ids of texts with too many unique shingles to match any other text in ``docs``."""
    doc_columns = ["id", "n_shingles"]
    shingles = docs.select(
        *doc_columns,
        explode_outer(shingle_hashes(col("text"), likeness)).alias("shingle"),
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("texts"), *(F.min(c).alias(c) for c in doc_columns)
    )
    unique_counts = doc_frequencies.filter("texts = 1").groupBy(*doc_columns).count()
    return unique_counts.filter(
        f"100 * count > {100 - likeness.percent} * n_shingles"
    ).select("id")


def _spokes_of_outsiders(
    divided: DataFrame,
    candidates: DataFrame,
    percent: int,
    limit: int | None,
    tile_side: int,
) -> DataFrame:
    """Return up to ``limit`` candidate edges per outsider and tile, with ``has_more`` set if truncated.

    A bucket's outsiders are hash-partitioned across the rows of a grid, and all its members across the columns.
    The ``seat`` column is a tile key: twice the tile index, plus 1 for a hub.
    """
    n_rows, n_cols = (ceil(col(name) / tile_side) for name in ("outsiders", "size"))
    row_index, col_index = (pmod(xxhash64("id"), count) for count in (n_rows, n_cols))
    member_keys = transform(
        sequence(lit(0), n_rows - 1), lambda i: 2 * (i * n_cols + col_index)
    )
    hub_keys = transform(
        sequence(lit(0), n_cols - 1), lambda j: 2 * (row_index * n_cols + j) + 1
    )
    tile_keys = when(col("group") == col("lead"), member_keys).otherwise(
        concat(member_keys, hub_keys)
    )
    replicated = divided.join(
        candidates.select("id", "n_shingles", "parities"), "id"
    ).withColumns(
        {
            "entry": struct("id", "group", "n_shingles", "parities"),
            "seat": explode(tile_keys),
        }
    )
    tiles = replicated.groupBy("bucket", "lead", expr("seat DIV 2 AS tile")).agg(
        expr("collect_list(entry) FILTER (WHERE seat % 2 = 1) AS hubs"),
        expr("collect_list(entry) FILTER (WHERE seat % 2 = 0) AS members"),
    )
    schema = pa.schema(
        {
            "bucket": pa.int64(),
            "node": pa.int64(),
            "other": pa.int64(),
            "has_more": pa.bool_(),
        }
    )

    def generate_candidate_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges_by_tile = (
                _find_stars_in_tile(tile.as_py(), percent, limit)
                for tile in batch.to_struct_array()
            )
            yield pa.RecordBatch.from_pylist(
                [edge for edges in edges_by_tile for edge in edges], schema
            )

    return tiles.mapInArrow(
        generate_candidate_edges, "bucket long, node long, other long, has_more boolean"
    )


def _verify_candidate_edges(
    edges: DataFrame, candidates: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return the ``(node, other)`` edges whose texts are near-duplicates. A hub's edges may span many tasks."""
    for side in ("node", "other"):
        edges = left_join_null_safe(
            edges,
            candidates.selectExpr(f"id AS {side}", f"text AS {side}_text"),
            [side],
        )
    return edges.filter(
        is_near_duplicate(col("node_text"), col("other_text"), likeness)
    ).select("node", "other")


def _find_class_roots(
    classes: DataFrame,
    texts: DataFrame,
    likeness: SimilaritySettings,
    tile_side: int,
    materialize: Materializer,
) -> DataFrame:
    """Return ``(node, root)`` for each class connected to a class with a smaller id."""
    members = materialize(_find_shared_buckets(classes))
    # A document with many edited copies appears in all their large buckets, which makes it the best hub.
    centrality = materialize(
        members.groupBy("id").agg(F.sum("size").alias("centrality"))
    )
    candidate_texts = texts.join(
        broadcast_if_small(centrality, centrality.count(), _BROADCAST_ROW_BYTES), "id"
    ).distinct()
    candidates = materialize(
        with_struct_fields(candidate_texts, parity_bitmap(col("text"), likeness))
    )

    def find_outsider_edges(divided: DataFrame, limit: int | None) -> DataFrame:
        return materialize(
            _spokes_of_outsiders(
                divided, candidates, likeness.percent, limit, tile_side
            )
        )

    def verify_edges(candidate_edges: DataFrame) -> DataFrame:
        edges = candidate_edges.select("node", "other")
        return (
            edges
            if edges.isEmpty()
            else materialize(
                _verify_candidate_edges(edges.distinct(), candidates, likeness)
            )
        )

    hub_edges = materialize(
        _verify_candidate_edges(
            _assign_spokes_to_hubs(members, candidates), candidates, likeness
        )
    )
    divided = materialize(_find_multi_group_buckets(members, hub_edges))
    is_oversized = col("outsiders") > tile_side
    if not (oversized := divided.filter(is_oversized)).isEmpty():
        pruned = oversized.join(
            _find_unmatchable_ids(candidates.join(oversized, "id", "semi"), likeness),
            "id",
            "anti",
        )
        divided = materialize(
            _find_multi_group_buckets(
                materialize(pruned.unionByName(divided.filter(~is_oversized))),
                hub_edges,
            )
        )
    closest_edges = find_outsider_edges(divided, _MAX_CLOSEST_SPOKES)
    roots = connected_components(hub_edges.union(verify_edges(closest_edges)))

    truncated_buckets = closest_edges.filter("has_more").select("bucket")
    if truncated_buckets.isEmpty():
        return roots
    extra_edges = verify_edges(
        find_outsider_edges(
            _find_multi_group_buckets(
                divided.join(truncated_buckets, "bucket", "semi"), roots
            ),
            None,
        )
    )
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(roots))
    )


def near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Cluster near-duplicates and return each row's integer id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true for rows with that
    id. Null texts and texts without words match nothing. Rows with a null id also match nothing; they are kept
    and have no component. Duplicate input rows produce duplicate output rows. Other columns are dropped.
    ``tile_side`` bounds the work per task and does not affect the result.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        text_or_empty(text_column).alias("text"),
    )
    with scratch_tables(docs.sparkSession) as materialize:
        sketches = materialize(
            with_struct_fields(texts, minhash_sketch(col("text"), likeness)).drop(
                "text"
            )
        )
        is_comparable = col("id").isNotNull() & (col("n_shingles") > 0)
        comparable = sketches.filter(is_comparable)
        classes = comparable.groupBy("digest").agg(
            F.min("id").alias("id"), first("bands").alias("bands")
        )

        roots = _find_class_roots(
            classes, texts, likeness, tile_side, materialize
        ).toDF("id", "root")
        components = classes.join(roots, "id", "left").selectExpr(
            "digest", "coalesce(root, id) AS root"
        )
        clustered = left_join_null_safe(comparable, components, ["digest"]).select(
            "id", "n_shingles", "root"
        )
        singletons = sketches.filter(~is_comparable).select(
            "id", "n_shingles", col("id").alias("root")
        )
        result = clustered.union(singletons).selectExpr(
            "id", "n_shingles", "root AS component_id", "id <=> root AS kept"
        )
        return materialize_parquet(result).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilaritySettings = SimilaritySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups`` with all their columns, deduplicated by non-null id."""
    groups = near_duplicate_groups(docs, likeness, id_column, text_column).dropna(
        subset=id_column
    )
    temp_column = unique_column_name(docs, "listed")
    id_stats = groups.groupBy(col(id_column).alias(temp_column)).agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    duplicate_ids = materialize_parquet(id_stats.filter("NOT kept OR n > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        join_keys = broadcast_if_small(
            ids.select(temp_column), ids.count(), _BROADCAST_ROW_BYTES
        )
        return docs.join(join_keys, col(id_column) == col(temp_column), how)

    unique_docs = filter_by_ids(duplicate_ids, "anti")
    repeated_kept_ids = duplicate_ids.filter("kept")
    if repeated_kept_ids.isEmpty():
        return unique_docs
    dedup_window = Window.partitionBy(id_column).orderBy(xxhash64(to_json(struct("*"))))
    ranked = filter_by_ids(repeated_kept_ids, "semi").withColumn(
        temp_column, row_number().over(dedup_window)
    )
    return unique_docs.union(ranked.filter(col(temp_column) == 1).drop(temp_column))

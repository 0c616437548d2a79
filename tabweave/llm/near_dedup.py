"""Near-duplicate detection using MinHash LSH with tensored banding, verified against the full shingle sets.

Documents that share an LSH key are candidates. Every candidate pair is resolved without enumerating the pairs:

1. Documents with identical shingle sets are deduplicated, so each set is hashed into the LSH tables only once.
2. Each candidate is compared with its most frequent bucket leader (the smallest id in a bucket). This resolves a group
   of near-duplicates of any size with one comparison per member.
3. Buckets that still contain multiple components are split into tiles of bounded size. A bitmap filter prunes the pairs
   that cannot match, and the remaining pairs form clusters.
4. The clusters are also split into tiles, where pairs are verified against the full shingle sets.

Each tile returns only a spanning forest, so the row count stays linear in the group size.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tabweave.execution import materialize, materialize_with_count
from tabweave.functions.columns import select_columns
from tabweave.llm.joins import materialize_lookup
from tabweave.llm.minhash import MinHash
from tabweave.llm.tasks import map_groups, with_text_columns
from tabweave.llm.texts import WORD_PATTERN, Texts, list_array
from tabweave.operators.components import label_components

# Each block is paired with every other block in its bucket, so large blocks are more efficient. Followers are compared
# only with their leader, so small follower blocks add almost no overhead.
DOCS_PER_BLOCK = 512
FOLLOWERS_PER_BLOCK = 48
SHINGLES_PER_BLOCK = 250_000
CROWDED_BLOCKS, CROWDED_TEXT_BLOCKS = 8, 2
LINKS_PER_PARTITION = 250_000

_SKETCH_SCHEMA = (
    "n_shingles bigint, set_digest binary, halves array<bigint>, bitmap binary"
)
_EDGE_SCHEMA = "src bigint, dst bigint"


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the document's connected component, and the document with that id is kept.
    Null or blank texts never match. Rows with a null id never match either and get a null component. Rows that share an
    id are treated as one document and get the same component. Texts are compared in full regardless of length, other
    columns are ignored, and empty input returns an empty result.
    """
    sketches, components = _find_components(docs, minhash)
    return sketches.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, true) AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    duplicate_ids = (
        _find_components(docs, minhash)[1]
        .filter("component != doc_id")
        .select("doc_id")
    )
    return select_columns(docs.join(duplicate_ids, "doc_id", "left_anti"), docs.columns)


def _find_components(docs: DataFrame, minhash: MinHash) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of every row and the connected component of every document with at least one edge."""
    docs = docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    sketches = materialize(
        with_text_columns(docs, minhash.sketch, _SKETCH_SCHEMA).drop("text")
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    exact_duplicates = materialize_lookup(
        _with_bucket_leader(valid_sketches, "set_digest")
        .filter("doc_id != leader")
        .select("doc_id", "leader")
    )
    lsh_keys = _build_lsh_keys(
        valid_sketches.join(exact_duplicates, "doc_id", "left_anti"),
        minhash.collection_size,
    )
    members = materialize(_with_bucket_leader(lsh_keys, "bucket"))
    shingle_counts = valid_sketches.groupBy("doc_id").agg(
        F.min("n_shingles").alias("n_shingles")
    )
    leaders = materialize_lookup(
        _most_frequent_leaders(members).join(shingle_counts, "doc_id")
    )
    candidates = materialize(
        docs.join(leaders, "doc_id")
        .filter(F.col("text").rlike(WORD_PATTERN))
        .distinct()
    )

    components = _connected_components(_find_leader_edges(candidates, minhash))
    labelled = _with_component(candidates, components)
    members = _with_component(members.drop("leader"), components).withColumn(
        "weight", F.lit(1 / DOCS_PER_BLOCK)
    )
    bucket_tiles = _build_pruned_tiles(
        members, labelled, minhash, CROWDED_BLOCKS
    ).select("tile", "doc_id", "component")
    bitmaps = (
        valid_sketches.select("doc_id", "n_shingles", "bitmap")
        .join(leaders, "doc_id", "left_semi")
        .distinct()
    )
    clusters = _connected_components(
        map_groups(
            bucket_tiles.join(bitmaps, "doc_id"),
            "tile",
            minhash.plausible_links,
            _EDGE_SCHEMA,
            ["component"],
        )
    )
    clustered = labelled.join(clusters.toDF("doc_id", "bucket"), "doc_id")
    clustered = clustered.withColumn("weight", _text_weight(DOCS_PER_BLOCK))
    cluster_tiles = _build_pruned_tiles(
        clustered, labelled, minhash, CROWDED_TEXT_BLOCKS
    ).select("tile", "component", "text")
    cluster_edges = map_groups(
        cluster_tiles, "tile", minhash.confirmed_links, _EDGE_SCHEMA, ["component"]
    )
    return sketches, _connected_components(
        cluster_edges.union(components).union(exact_duplicates)
    )


def _with_bucket_leader(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key is shared by multiple documents, and add the key's smallest id as ``leader``."""
    id_ranges = rows.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return rows.join(
        materialize_lookup(id_ranges.filter("leader != last").drop("last")), key
    )


def _build_lsh_keys(sketches: DataFrame, collection_size: int) -> DataFrame:
    """Build an LSH key from each pair of left and right half-keys, skipping unique halves, which cannot collide."""
    shared_halves = _with_bucket_leader(
        sketches.selectExpr("doc_id", "posexplode(halves) AS (place, half)"), "half"
    )
    halves_by_doc = shared_halves.groupBy("doc_id").agg(
        F.expr(f"collect_set(half) FILTER (WHERE place < {collection_size}) AS lefts"),
        F.expr(
            f"collect_set(half) FILTER (WHERE place >= {collection_size}) AS rights"
        ),
    )
    return (
        materialize(halves_by_doc.filter("size(lefts) > 0 AND size(rights) > 0"))
        .withColumn("left_half", F.explode("lefts"))
        .withColumn("right_half", F.explode("rights"))
        .select("doc_id", F.xxhash64("left_half", "right_half").alias("bucket"))
    )


def _most_frequent_leaders(members: DataFrame) -> DataFrame:
    """Return each document's most frequent bucket leader, choosing itself only if it leads all of its buckets."""
    leader_counts = members.groupBy("doc_id", "leader").count()
    return leader_counts.groupBy("doc_id").agg(
        F.expr("min(struct(leader = doc_id, -count, leader)).leader AS leader")
    )


def _find_leader_edges(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Find verified edges by hash-partitioning each leader's followers into tiles and replicating the leader to each."""
    followers = candidates.filter("doc_id != leader")
    num_blocks = F.ceil(F.sum(_text_weight(FOLLOWERS_PER_BLOCK)))
    block_counts = materialize_lookup(
        followers.groupBy("leader").agg(num_blocks.alias("blocks"))
    )
    salted_followers = followers.join(block_counts, "leader").withColumn(
        "block", F.expr("pmod(xxhash64(doc_id), blocks)")
    )
    replicated_leaders = (
        candidates.withColumn("leader", F.col("doc_id"))
        .join(block_counts, "leader")
        .withColumn("block", F.expr("explode(sequence(0L, blocks - 1))"))
    )
    tiles = salted_followers.union(replicated_leaders).selectExpr(
        "xxhash64(leader, block) AS tile", "doc_id AS component", "text"
    )
    return map_groups(
        tiles, "tile", minhash.confirmed_links, _EDGE_SCHEMA, ["component"]
    )


def _build_pruned_tiles(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, skew_threshold: int
) -> DataFrame:
    """Build tiles for the buckets that contain multiple components.

    Boilerplate shared by many unrelated documents creates skewed buckets, whose tile count is quadratic in their size.
    Documents that provably cannot match another component are pruned from these buckets first.
    """
    is_skewed = F.col("other_blocks") > skew_threshold
    observation = Observation()
    block_plan = materialize_lookup(
        _plan_bucket_blocks(members).observe(
            observation, F.count_if(is_skewed).alias("crowded")
        )
    )
    if observation.get["crowded"]:
        skewed_buckets = block_plan.filter(is_skewed).select("bucket")
        skewed_members = members.join(skewed_buckets, "bucket", "left_semi")
        high_overlap_ids = _find_high_overlap_docs(
            candidates.join(skewed_members.select("doc_id").distinct(), "doc_id"),
            minhash,
        )
        members = materialize(
            members.join(skewed_buckets, "bucket", "left_anti").unionByName(
                skewed_members.join(high_overlap_ids, "doc_id")
            )
        )
        block_plan = materialize_lookup(_plan_bucket_blocks(members))
    return _assign_tiles(members, block_plan)


def _find_high_overlap_docs(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ids of documents that share enough shingles with other components to possibly match one."""
    shingles = materialize(
        with_text_columns(
            candidates, partial(_compute_shingles, minhash), "shingles array<bigint>"
        ).selectExpr(
            "doc_id", "component", "n_shingles", "explode(shingles) AS shingle"
        )
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component) != max(component) AS is_shared")
    )
    numerator, denominator = minhash.ratio.as_integer_ratio()
    return (
        shingles.join(
            materialize_lookup(shingle_flags.filter("is_shared").select("shingle")),
            "shingle",
        )
        .groupBy("doc_id")
        .agg(
            (denominator * F.count("*") >= numerator * F.min("n_shingles")).alias(
                "may_link"
            )
        )
        .filter("may_link")
        .select("doc_id")
    )


def _compute_shingles(minhash: MinHash, texts: Texts) -> list[pa.Array]:
    shingles, offsets = minhash.shingles(texts)
    return [list_array(shingles.view(np.int64), offsets)]


def _text_weight(docs_per_block: int) -> Column:
    """Return the fraction of a block that a document occupies when it is shuffled with its text."""
    return F.least(
        F.greatest(F.col("n_shingles") / SHINGLES_PER_BLOCK, F.lit(1 / docs_per_block)),
        F.lit(1.0),
    )


def _plan_bucket_blocks(members: DataFrame) -> DataFrame:
    """Compute block counts for multi-component buckets. In a large bucket, the largest component gets its own blocks."""
    return (
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS parts",
                    "sum(weight) AS total",
                    "max(struct(weight, component)) AS top",
                ),
            )
        )
        .filter("parts > 1")
        .selectExpr(
            "bucket",
            "IF(total > 1, top.component, NULL) AS main",
            "IF(total > 1, ceil(top.weight), 0) AS main_blocks",
            "ceil(total - top.weight) AS other_blocks",
        )
    )


def _assign_tiles(members: DataFrame, block_plan: DataFrame) -> DataFrame:
    """Replicate each member to every block pair that includes its block, except pairs within the largest component."""
    block_sql = "IF(component = main, other_blocks + pmod(draw, main_blocks), pmod(draw, other_blocks))"
    paired_blocks_sql = (
        "sequence(0L, other_blocks + IF(component = main, 0, main_blocks) - 1)"
    )
    return (
        members.join(block_plan, "bucket")
        .withColumn("draw", F.xxhash64("doc_id"))
        .withColumn("block", F.expr(block_sql))
        .withColumn("partner", F.explode(F.expr(paired_blocks_sql)))
        .withColumn(
            "tile",
            F.expr("xxhash64(bucket, least(block, partner), greatest(block, partner))"),
        )
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    edges, num_edges = materialize_with_count(edges)
    labels = label_components(
        edges.coalesce(max(1, math.ceil(num_edges / LINKS_PER_PARTITION)))
    )
    return materialize_lookup(labels.selectExpr("id AS doc_id", "component"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )

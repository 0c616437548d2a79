import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabweave.llm import near_dedup
from tabweave.llm.minhash import MinHash
from tabweave.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tabweave.llm.tasks import map_groups
from tabweave.llm.texts import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    add_conflicting_columns,
)


def brute_force_dedup(rows, threshold):
    """Compute the expected deduplication result from all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            shingles[a]
            and labels[a] != labels[b]
            and Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
            >= threshold
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in rows
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return words


def make_near_duplicate_corpus():
    """Build a corpus with a transitive chain, a near-threshold group, a large duplicate cluster and templated texts."""
    rng = random.Random(0)
    chain, base, hot, template = [random_words(rng, 100)], *(
        random_words(rng, 120) for _ in range(3)
    )
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    templated = [template + random_words(rng, 25) for _ in range(80)]
    texts = (
        chain
        + [apply_random_edits(rng, base, rng.randrange(1, 4)) for _ in range(80)]
        + templated
    )
    texts += [apply_random_edits(rng, words, 1) for words in templated[:20]] + [
        apply_random_edits(rng, hot, n % 2) for n in range(120)
    ]
    rng.shuffle(texts)
    return [(doc_id - 5, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_matches_brute_force(spark):
    rows = make_near_duplicate_corpus()
    assert sorted(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == brute_force_dedup(rows, Fraction(4, 5))


def test_matches_brute_force_with_small_tiles_and_oversized_buckets(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(near_dedup, "DOCS_PER_BLOCK", 8)
    monkeypatch.setattr(near_dedup, "CROWDED_BLOCKS", 2)
    monkeypatch.setattr(near_dedup, "LINKS_PER_PARTITION", 100)
    rows = make_near_duplicate_corpus()
    assert sorted(
        find_near_duplicates(documents(spark, rows), MinHash(0.85)).collect()
    ) == brute_force_dedup(rows, Fraction(17, 20))


def test_handles_edge_case_rows_and_pair_at_exact_threshold(spark):
    rng = random.Random(1)
    at_threshold = random_words(rng, 104)
    below_threshold = random_words(rng, 104)
    long_doc = random_words(rng, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        *map(
            " ".join,
            (
                at_threshold,
                at_threshold[:89],
                below_threshold,
                below_threshold[:88],
                long_doc,
                apply_random_edits(rng, long_doc, 9),
            ),
        ),
    ]
    rows = [*enumerate(texts), (3, "one"), (11, texts[11])]
    docs = add_conflicting_columns(
        documents(spark, [*rows, (None, "one")]), "component", "leader", "n_shingles"
    )
    result = find_near_duplicates(docs, MinHash(0.85)).collect()
    assert (None, 1, None, True) in result
    assert sorted(row for row in result if row.doc_id is not None) == brute_force_dedup(
        rows, Fraction(17, 20)
    )
    assert {row.doc_id for row in result if not row.kept} == {4, 12, 16}


def test_half_overlapping_long_texts_are_pruned_before_tiling(spark, monkeypatch):
    rng, captured_dfs = random.Random(3), []
    shared_words = random_words(rng, 2000)
    texts = [shared_words + random_words(rng, 2000) for _ in range(400)]
    texts += [apply_random_edits(rng, words, 40) for words in texts[:5]]

    def spy_map_groups(df, *args):
        captured_dfs.append(df)
        return map_groups(df, *args)

    monkeypatch.setattr(near_dedup, "map_groups", spy_map_groups)
    result = find_near_duplicates(
        documents(spark, list(enumerate(map(" ".join, texts))))
    ).collect()
    assert sorted((row.doc_id, row.component_id) for row in result) == [
        (doc_id, doc_id % 400) for doc_id in range(405)
    ]
    assert captured_dfs[-1].count() < 50


def test_empty_input_preserves_columns(spark):
    docs = add_conflicting_columns(documents(spark, []), "component")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and deduplicated_df.count() == 0


def test_half_key_collision_rate_matches_theory():
    rng, minhash = random.Random(2), MinHash(0.8)
    texts = [
        " ".join(words[:size])
        for words in (random_words(rng, 104) for _ in range(2000))
        for size in (104, 84)
    ]
    half_keys = (
        minhash.sketch(Texts(pa.array(texts)))[2]
        .flatten()
        .to_numpy()
        .reshape(2000, 2, 2, -1)
    )
    collisions = half_keys[:, 0] == half_keys[:, 1]
    assert collisions.mean() == pytest.approx(0.8**3, abs=0.01)
    assert collisions.sum(axis=2).var() == pytest.approx(
        minhash.collection_size * 0.512 * 0.488, rel=0.15
    )
    assert collisions.any(axis=2).all()


def test_hot_bucket_tiles_are_bounded_and_scale_linearly(spark):
    members = spark.range(30_000).selectExpr(
        "0L AS bucket", "id AS doc_id", "IF(id < 3, id, 3) AS component"
    )
    members = members.withColumn("weight", F.lit(1 / near_dedup.DOCS_PER_BLOCK))
    tiles = near_dedup._assign_tiles(members, near_dedup._plan_bucket_blocks(members))
    sizes = [size for _, size in tiles.groupBy("tile").count().collect()]
    assert max(sizes) < 1.3 * near_dedup.DOCS_PER_BLOCK and sum(sizes) < 31_000


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        MinHash(85)

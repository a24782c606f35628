from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import greatest, least

from tallyhouse.llm.jaccard_join import BLOCK_TEXTS, JaccardJoin
from tallyhouse.llm.minhash import (
    SimilarityConfig,
    prune_candidate_pairs,
    compute_signatures,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    tokenize_words,
    generate_text,
    get_shingles,
)
from tests.support import assert_rows


def make_corpus():
    """Build a corpus for near-duplicate detection.

    It contains a dense cluster, a transitive chain with dissimilar endpoints, documents that
    share a passage, short texts and edge cases.
    """
    texts = [
        replace_random_words(generate_text(1, 150), seed, seed % 4)
        for seed in range(60)
    ]
    texts.append(generate_text(2, 200))
    for seed in range(20):
        texts.append(replace_random_words(texts[-1], seed, 3))
    texts += [
        f"{generate_text(100 + n, 5 + 2 * n)}\n{generate_text(3, 80)}"
        for n in range(25)
    ]
    words = [f"w{n}" for n in range(14)]
    texts += [" ".join(words[:n]) for n in (14, 12, 11)]
    texts += ["Yes, it is.", "yes it is", "yes it", "?! ...", "--"]
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0])]


def jaccard(left, right):
    return len(left & right) / len(left | right) if left and right else 0


def find_similar_pairs(rows):
    texts = {text or "" for _, text in rows}
    shingles = {
        t: get_shingles(t, min(len(tokenize_words(t)), 5)) - {()} for t in texts
    }
    pairs = (
        (a, b, jaccard(shingles[a], shingles[b])) for a, b in combinations(shingles, 2)
    )
    return [pair for pair in pairs if pair[2] >= 0.8]


def brute_force_jaccard_join(rows):
    rows = [(doc_id, text or "") for doc_id, text in rows]
    neighbors = {text: {text} for _, text in rows}
    classes = {text: {text} for text in neighbors}
    for left, right, _ in find_similar_pairs(rows):
        neighbors[left].add(right)
        neighbors[right].add(left)
        merged = classes[left] | classes[right]
        classes.update(dict.fromkeys(merged, merged))
    for doc_id, text in rows:
        members = [
            other_id for other_id, other_text in rows if other_text in classes[text]
        ]
        class_id = min(
            (member for member in members if member is not None), default=None
        )
        n_links = sum(other_text in neighbors[text] for _, other_text in rows) - 1
        yield doc_id, class_id, len(members), n_links, len(neighbors[text]) - 1


@pytest.mark.parametrize("block_texts", [4, BLOCK_TEXTS])
def test_classes_and_link_counts_match_brute_force(spark, block_texts):
    docs = make_documents_df(
        spark, make_corpus(), "fingerprint signature text_id class_id"
    )
    classes = JaccardJoin(docs, block_texts=block_texts).classes()
    assert_rows(classes, brute_force_jaccard_join(make_corpus()))


def test_pairs_match_brute_force_including_at_threshold(spark):
    rows = make_corpus()[: -len(EDGE_CASE_ROWS) - 1]
    min_ids = {text: doc_id for doc_id, text in reversed(rows)}
    expected = [
        (*sorted((min_ids[a], min_ids[b])), j) for a, b, j in find_similar_pairs(rows)
    ]
    assert min(pair[2] for pair in expected) == 0.8
    assert_rows(
        JaccardJoin(make_documents_df(spark, rows), block_texts=7).pairs(), expected
    )


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    rows = make_corpus()
    keep_mask = (result[0] == result[1] for result in brute_force_jaccard_join(rows))
    expected = {
        (*row, "mine", "mine", "mine") for row, keep in zip(rows, keep_mask) if keep
    }
    docs = make_documents_df(spark, rows, "fingerprint row class_id")
    assert_rows(JaccardJoin(docs).one_per_class(), expected)


def test_tile_size_is_bounded_for_large_near_duplicate_cluster(spark):
    rows = [
        (seed, replace_random_words(generate_text(1, 200), seed, 1))
        for seed in range(300)
    ]
    tile_rows = JaccardJoin(
        make_documents_df(spark, rows), block_texts=30
    )._travellers()
    tiles = tile_rows.groupBy(least("side", "other"), greatest("side", "other")).count()
    assert max(tile["count"] for tile in tiles.collect()) < 100


def test_pruning_thresholds_match_posterior():
    config = SimilarityConfig()
    grid = np.linspace(0, 1, 200_001)

    def posterior(n_equal, n_compared):
        likelihood = grid**n_equal * (1 - grid) ** (n_compared - n_equal)
        return likelihood[grid >= config.threshold].sum() / likelihood.sum()

    for step, min_matches in enumerate(config.least_matches, start=1):
        assert (
            posterior(min_matches - 1, 32 * step)
            < config.tolerance
            <= posterior(min_matches, 32 * step)
        )


def test_signatures_are_unbiased_and_pruning_drops_only_dissimilar_pairs():
    config = SimilarityConfig()
    texts = [
        replace_random_words(generate_text(seed, 300), seed, n)
        for seed in range(300)
        for n in (0, 6, 35)
    ]
    bands = np.array(list(compute_signatures(texts, config)))
    similar, dissimilar = (
        np.array([(row, row + n) for row in range(0, len(texts), 3)]) for n in (1, 2)
    )

    minhashes = bands.view(np.uint16)
    exact = [
        jaccard(get_shingles(texts[left]), get_shingles(texts[right]))
        for left, right in similar
    ]
    errors = (minhashes[similar[:, 0]] == minhashes[similar[:, 1]]).mean(axis=1) - exact
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.04
    assert len(prune_candidate_pairs(bands, similar, config.least_matches)) == len(
        similar
    )
    assert len(prune_candidate_pairs(bands, dissimilar, config.least_matches)) == 0


def test_handles_empty_input(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert join.classes().collect() == join.one_per_class().collect() == []

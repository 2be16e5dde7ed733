import random
from itertools import combinations

from spotwatt.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    DOC_SCHEMA,
    sort_rows,
    generate_words,
    generate_text,
    simhash,
    find_connected_components,
)


def generate_fingerprints():
    """Generate random fingerprints, neighbours within a Hamming distance of five, and one dense cluster."""
    rng = random.Random(6)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64) for _ in range(900)]
    values += [flip_bits(rng.choice(values), rng.randint(1, 5)) for _ in range(700)]
    values += [flip_bits(values[0], rng.randint(1, 3)) for _ in range(700)]
    return sorted({value - 2**63 for value in values})


def test_close_pairs_match_brute_force_with_sharding_and_spanning_forest(spark):
    values = generate_fingerprints()
    expected = [
        pair
        for pair in combinations(values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= 3
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint BIGINT"
    )
    assert sorted(find_close_pairs(fingerprints_df).collect()) == expected
    assert (
        sorted(find_close_pairs(fingerprints_df, shard_rows=500).collect()) == expected
    )
    forest = find_close_pairs(fingerprints_df, spanning=True).collect()
    assert len(forest) < len(values) and find_connected_components(
        values, forest
    ) == find_connected_components(values, expected)


def test_near_duplicate_groups_match_brute_force(spark, either_size):
    rng = random.Random(7)
    vocabulary = generate_words(rng, 500)
    texts = [None, "", " \t\x0b\x0c\r\n", "One", "one  TWO", "one two"]
    texts += ["É x y z", "é x y z", "a b c d", "w x y " * 30_000]
    for _ in range(8):
        words = generate_text(rng, vocabulary, 400).split()
        for _ in range(8):
            words[rng.randrange(400)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    ids = rng.sample(range(-50, 1000), len(texts))
    fingerprints = {doc_id: simhash(text) for doc_id, text in zip(ids, texts)}
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = find_connected_components(ids, edges)
    assert len(set(component_ids.values())) < len(set(fingerprints.values())) - 10
    actual = find_near_duplicate_groups(
        spark.createDataFrame(list(zip(ids, texts)), DOC_SCHEMA)
    ).collect()
    expected = sorted(
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id in ids
    )
    assert (
        sorted(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    expected = [(1, "a b c", 7), (None, "x y", 1), (1, "same id", 2), (5, None, 3)]
    rows = [*expected, expected[0], (2, "A B C", 8), (None, "a b c", 9), (6, "", 4)]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, f"{DOC_SCHEMA}, text_hash INT")
    )
    assert sort_rows(deduplicated_df.collect()) == sort_rows(expected)


def test_empty_table(spark):
    assert drop_near_duplicates(spark.createDataFrame([], DOC_SCHEMA)).count() == 0

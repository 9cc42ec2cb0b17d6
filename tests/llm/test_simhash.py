import numpy as np
import pytest
import xxhash

from encore.llm.components import connected_components
from encore.llm.simhash import DISTANCE, SMALL_GROUP, anchors_of, fingerprint, fingerprint_links, near_duplicates


def components_of(nodes, links):
    group = {n: n for n in nodes}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {n: new if g == old else g for n, g in group.items()}
    return group


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "A b c d", "É ü a b c É ü a b c d", "x " * 500 + "y z"])
def test_fingerprint_matches_its_definition(text):
    assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 3, DISTANCE, 7])
def test_every_close_pair_is_connected(spark, distance):
    rng = np.random.default_rng(distance)
    bits = [int(x) for x in rng.integers(0, 2**64, 60, dtype=np.uint64)]
    for k in range(240):
        flips = rng.choice(64, rng.integers(1, distance + 3), replace=False)
        bits.append(bits[k % len(bits)] ^ sum(1 << int(b) for b in flips))
    bits = list(dict.fromkeys(bits))
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)]
    found = connected_components(fingerprint_links(spark.createDataFrame(rows, "id long, bits long"), distance)).collect()
    links = [(i, j) for i in range(len(bits)) for j in range(i) if (bits[i] ^ bits[j]).bit_count() <= distance]
    expected = components_of(range(len(bits)), links)
    got = {r.node: r.component for r in found}
    assert {n: got.get(n, n) for n in expected} == expected


def test_groups_of_unlike_texts_stay_small_as_texts_multiply():
    bits = np.random.default_rng(5).integers(0, 2**64, 200_000, dtype=np.uint64)
    largest = [np.unique(anchors_of(bits[:n], DISTANCE)[1], return_counts=True)[1].max() for n in (20_000, 200_000)]
    assert largest[1] <= largest[0] + 2 <= 6


def test_a_very_long_text_is_read_to_its_end():
    words = [f"w{i * i % 9973}" for i in range(150_000)]
    assert fingerprint(" ".join(words)) == plain_fingerprint(" ".join(words))
    assert fingerprint(" ".join(words + words[::-1])) == plain_fingerprint(" ".join(words + words[::-1]))


def test_a_group_larger_than_one_comparison_stays_whole(spark):
    rows = [(i, (1 << i % 64) | (1 << i // 64)) for i in range(64 * 5)]
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in rows]
    assert len(rows) > 2 * SMALL_GROUP
    found = connected_components(fingerprint_links(spark.createDataFrame(rows, "id long, bits long"))).collect()
    assert {r.component for r in found} == {0} and len(found) == len(rows)


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1500)] + [(7000, 7000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: 0 for n in range(301)} | {n: 1000 for n in range(1000, 1500)}


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(9, text, "x"), (4, text + " end", "x"), (5, "quite another text than that", "x"), (6, None, "x"), (7, "  ", "x"), (9, text, "x")]
    got = sorted((r.doc_id, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component string")).collect())
    assert got == [(4, 4), (5, 5), (6, 6), (7, 6), (9, 4), (9, 4)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0

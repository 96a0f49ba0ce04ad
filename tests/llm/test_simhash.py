import random

import numpy as np
import xxhash

from quarry.llm import simhash
from quarry.llm.components import connected_components

rng = random.Random(4)


def brute_print(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(nodes, links):
    lowest = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_fingerprints_and_groups(spark):
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    texts = [None, "", " \n", "One two", "oNE TWO", "a b c d", "é x É", " ".join(base), "y " * 4000]
    for _ in range(30):
        changed = list(base)
        for place in rng.sample(range(300), rng.randrange(12)):
            changed[place] = "new"
        texts += [" ".join(changed), " ".join(rng.choices(base, k=50))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    prints = [brute_print(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    rows = simhash.near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [r["fingerprint"] % 2**64 for r in rows] == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute_groups(range(len(texts)), links)
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_no_link_is_lost_in_crowded_anchors(spark):
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(9))) for c in centres for _ in range(150)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % 2**64).bit_count() <= 4]
    expected = brute_groups(signed, links)
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for group_rows in (100_000, 40):
        joined = connected_components(simhash.find_links(frame, 4, group_rows)).collect()
        found = {r["node"]: r["component"] for r in joined}
        assert {p: found.get(p, p) for p in signed} == expected


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in rows} == {i: 0 for i in range(1, 201)} | {501: 500}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

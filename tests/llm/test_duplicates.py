"""Exact and near duplicates against brute force on small tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from churnscope.llm import exact_dedup, minhash, simhash
from churnscope.llm.components import connected_components


def _smallest(n, linked):
    """Smallest member of each node's component, by repeated relabelling."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_a_chain_a_star_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(200, 201), (201, 200), (300, 300)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    labels = {r.node: r.component for r in found}
    assert labels == {**{i: 0 for i in range(1, 41)}, **{100 + i: 100 for i in range(1, 30)}, 201: 200}


def test_fingerprint_bits_follow_the_majority_of_shingles():
    text = "One two  THREE\tfour five one two three"
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) % (1 << 64) == expected
    assert simhash.fingerprint(b"one two") % (1 << 64) == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


def _near_components(spark, values):
    """Component of each value by the operator and from all pairs."""
    bits = np.array(values, np.int64).view(np.uint64)
    near = np.concatenate([np.argwhere(np.bitwise_count(bits[i : i + 500, None] ^ bits) <= 3) + [i, 0] for i in range(0, len(bits), 500)])
    expected = [values[i] for i in _smallest(len(values), near[near[:, 0] < near[:, 1]].tolist())]
    found = simhash.near_components(spark.createDataFrame([(v,) for v in values], "fingerprint bigint")).collect()
    component = {r.node: r.component for r in found}
    assert len(component) == len(found)
    return [component.get(v, v) for v in values], expected


def test_near_components_are_those_of_all_pairs_within_three_bits(spark):
    draw = random.Random(4)
    values = []
    for _ in range(30):
        value = draw.getrandbits(64)
        for _ in range(8):
            values.append(value)
            # Steps of up to four bits, at times all in one half.
            reach = draw.choice([range(64), range(32), range(32, 64), range(5)])
            for bit in draw.sample(reach, draw.randint(1, 4)):
                value ^= 1 << bit
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    found, expected = _near_components(spark, values)
    assert found == expected


def test_one_dense_group_of_fingerprints_and_its_outliers(spark):
    """3000 fingerprints a few bits from one another, some out of reach."""
    draw = random.Random(7)
    centre, values = draw.getrandbits(62), set()
    while len(values) < 3000:
        values.add(centre ^ sum(1 << b for b in draw.sample(range(62), draw.randint(0, 5))))
    found, expected = _near_components(spark, sorted(values))
    assert found == expected and 1 < len(set(found)) < 3000


def test_only_close_fingerprints_of_a_crowded_half_are_completed(spark):
    draw = random.Random(9)
    # All have one half and 14 bits of the other in common; two differ in three bits.
    crowd = [draw.getrandbits(18) << 14 for _ in range(40)]
    crowd = [v for i, v in enumerate(crowd) if all((v ^ w).bit_count() > 5 for w in crowd[:i])]
    rests = [*crowd, crowd[0] ^ (1 << 3 | 1 << 9 | 1 << 30)]
    met = spark.createDataFrame([(i, 7, True, rest) for i, rest in enumerate(rests)], "component bigint, variant bigint, exact boolean, rest bigint")
    assert len(crowd) > 5 and simhash._three_bit_variants(met).count() < 50 * len(rests)
    assert {(r.a, r.b) for r in simhash._three_bit_links(met).collect()} == {(0, len(crowd)), (len(crowd), 0)}


def test_near_duplicates_keep_one_row_of_each_group(documents, odd_documents):
    base = " ".join(f"word{i}" for i in range(400))
    kept = simhash.drop_near_duplicates(documents([(3, base), (2, base + " end"), (1, "something else entirely"), (3, base)]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    odd = simhash.drop_near_duplicates(odd_documents)
    assert odd.columns == odd_documents.columns
    assert sorted(r.doc_id for r in odd.collect()) == [5, 8, 10, 11, 12]
    assert simhash.drop_near_duplicates(odd_documents.limit(0)).count() == 0


def test_exact_groups_of_odd_rows(odd_documents):
    found = exact_dedup.duplicate_groups(odd_documents).collect()
    groups = sorted((r.key.id or 0, r.keep_id, r.group_size) for r in found)
    assert groups == [(0, 8, 4), (5, 5, 2), (6, 5, 2), (7, 7, 1), (8, 8, 4), (8, 8, 4), (9, 8, 4), (10, 10, 1), (11, 11, 1), (12, 12, 1)]
    assert sum(r.kept for r in found) == 6
    kept = exact_dedup.drop_exact_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns and sorted(r.doc_id for r in kept.collect()) == [5, 7, 8, 10, 11, 12]
    assert exact_dedup.duplicate_groups(odd_documents.limit(0)).count() == 0


def test_exact_state_is_kept_between_calls(documents, tmp_path):
    exact_dedup.duplicate_groups(documents([(5, "same"), (6, "other")]), str(tmp_path)).count()
    later = exact_dedup.duplicate_groups(documents([(4, "same"), (7, "same")]), str(tmp_path)).collect()
    assert sorted((r.key.id, r.keep_id, r.group_size) for r in later) == [(4, 4, 3), (5, 4, 3), (6, 6, 1), (7, 4, 3)]


def test_equal_digests_of_different_texts_stay_apart(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda column, bits: exact_dedup.F.lit("00"))
    found = exact_dedup.duplicate_groups(documents([(1, "a"), (2, "b"), (3, "a")])).collect()
    assert sorted((r.key.id, r.keep_id, r.group_size) for r in found) == [(1, 1, 2), (2, 2, 1), (3, 1, 2)]


def _shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_signatures_estimate_jaccard():
    draw = random.Random(1)
    texts = ["", " \n", "a b", "A  b"]
    for _ in range(12):
        words = [f"w{draw.randint(0, 500)}" for _ in range(300)]
        texts += [" ".join(words), " ".join(words[: draw.randint(50, 300)])]
    hashes, counts = minhash.shingle_hashes([t.encode() for t in texts])
    sets = np.split(hashes, np.cumsum(counts)[:-1])
    assert [len(set(s.tolist())) for s in sets] == [len(_shingles(t)) for t in texts]
    found = minhash.signatures([t.encode() for t in texts])
    for i, a in enumerate(map(_shingles, texts)):
        for j, b in enumerate(map(_shingles, texts)):
            true = len(a & b) / len(a | b) if a | b else 1.0
            assert (found[i] == found[j]).mean() == pytest.approx(true, abs=0.2)


def test_minhash_groups(documents, odd_documents):
    base = [f"word{i}" for i in range(200)]
    near = " ".join(base[:190])
    groups = minhash.near_duplicate_groups(documents([(4, " ".join(base)), (3, near), (2, " ".join(base[:100])), (1, None), (0, "")])).collect()
    assert {r.doc_id: r.group_id for r in groups} == {4: 3, 3: 3, 2: 2, 1: 0, 0: 0}
    assert minhash.near_duplicate_groups(odd_documents).count() == 9


def test_near_copies_meet_inside_a_large_family(documents):
    """1500 texts share a passage (similarity 0.6); ten have a near copy."""
    passage = " ".join(f"shared{i}" for i in range(94))
    texts = [f"{passage} " + " ".join(f"own{n}x{i}" for i in range(30)) for n in range(1500)]
    copies = [f"{t} end" for t in texts[:10]]
    groups = minhash.near_duplicate_groups(documents(list(enumerate(texts + copies)))).collect()
    assert {r.doc_id: r.group_id for r in groups} == {i: i if i < 1500 else i - 1500 for i in range(1510)}

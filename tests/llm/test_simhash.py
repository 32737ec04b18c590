"""Test SimHash connected components against a brute-force pairwise comparison."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import EDGE_CASE_ROWS, create_docs_df, sort_rows, generate_text
from tillhouse.llm import simhash
from tillhouse.runtime.scratch import materialize

MASK = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[n : n + 4]) for n in range(max(1, len(words) - 3))]
        if words
        else []
    )
    bits = "".join(
        f"{xxhash.xxh64(s.encode(), seed=42).intdigest():064b}" for s in shingles
    )
    return int(
        "".join(
            str(int(2 * bits[n::64].count("1") > len(shingles))) for n in range(64)
        ),
        2,
    )


def find_connected_components(fingerprints, radius=4):
    """Map each fingerprint to its connected component, linking pairs within the Hamming radius."""
    components = []
    for value in set(fingerprints):
        adjacent = [
            c
            for c in components
            if any(((value ^ other) & MASK).bit_count() <= radius for other in c)
        ]
        components = [c for c in components if c not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return {value: component for component in components for value in component}


def make_near_duplicates():
    words = generate_text("original", 400).split()
    variants = [
        " ".join(words[:n] + ["changed"] + words[n + 1 :]) for n in range(0, 400, 25)
    ]
    return list(
        enumerate(variants + ["One Two", "one\x0btwo", "É x", "é x", "a b c d e"], 1)
    )


def test_fingerprints_and_components_match_brute_force(spark):
    rows = make_near_duplicates() + EDGE_CASE_ROWS
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components([value for _, value in fingerprints])
    expected = [
        (
            doc_id,
            value,
            min(
                (i for i, v in fingerprints if v in components[value] and i),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    actual = simhash.group_near_duplicates(create_docs_df(spark, rows)).collect()
    assert sort_rows(
        (r.doc_id, r.fingerprint & MASK, r.component_id) for r in actual
    ) == sort_rows(expected)
    assert max(map(len, components.values())) > 5


@pytest.mark.parametrize(("segments", "tile_size"), [(1, 16), (3, 4), (8, 1000)])
def test_tile_pruning_preserves_components(spark, monkeypatch, segments, tile_size):
    monkeypatch.setattr(simhash, "_segments_for", lambda *_: segments)
    rng = random.Random(segments)
    values = [0, 15, MASK, MASK >> 4]
    for _ in range(60):
        values.append(rng.getrandbits(64))
        for num_flips in (4, 4, 5, 3):
            values.append(
                values[-1] ^ sum(1 << bit for bit in rng.sample(range(64), num_flips))
            )
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(signed, "long").toDF("fingerprint")
    roots_df = simhash.link_fingerprints(fingerprints_df, tile_size=tile_size)
    assert dict(roots_df.collect()) == {
        value: min(component)
        for value, component in find_connected_components(signed).items()
    }


def test_segment_count_grows_with_corpus_size():
    counts = (0, 10**5, 10**7, 10**9, 10**11)
    assert [simhash._segments_for(count, simhash.TILE_SIZE) for count in counts] == [
        1,
        1,
        3,
        6,
        8,
    ]


@pytest.mark.parametrize("radius", [0, 1, 4, 9, 64])
@pytest.mark.parametrize("with_itself", [True, False])
@pytest.mark.parametrize("strands", [1, 2, 3, 4])
def test_compare_tiles_components_match_brute_force(
    monkeypatch, radius, with_itself, strands
):
    monkeypatch.setattr(simhash, "_PAIRS_FOR_STRANDS", (0,) * (strands - 1))
    rng, values = random.Random(radius), [0, MASK]
    for i in range(300):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        values.append(values[-1] ^ flip_mask if i % 6 else rng.getrandbits(64))
    tile = np.array(list(dict.fromkeys(values)), np.uint64).view(np.int64)
    left, right = (tile, tile) if with_itself else (tile[::2], tile[1::2])

    def build_components(edges):
        components = {value: frozenset([value]) for value in tile.tolist()}
        for src, dst in edges:
            if dst not in components[src]:
                merged = components[src] | components[dst]
                components |= dict.fromkeys(merged, merged)
        return set(components.values())

    pairs = product(left.tolist(), right.tolist())
    expected = build_components(
        (a, b) for a, b in pairs if ((a ^ b) & MASK).bit_count() <= radius
    )
    actual_edges = simhash.compare_tiles(left, None if with_itself else right, radius)
    assert build_components(actual_edges.T.tolist()) == expected


def test_dense_component_yields_spanning_tree():
    component = np.unique([(1 << a) | (1 << b) for a in range(60) for b in range(60)])
    assert simhash.compare_tiles(component, None, 4).shape == (2, len(component) - 1)


def test_dedup_keeps_one_row_per_component_and_preserves_schema(spark):
    duplicate_text = generate_text("copied", 50)
    docs_df = create_docs_df(
        spark,
        [
            (None, duplicate_text),
            *((n, duplicate_text) for n in range(7, 40)),
            *EDGE_CASE_ROWS,
        ],
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_ids = [7, 9001, 9004, 9005, 9006, 9007, 9008, 9009, 9009, None, -(2**62)]
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        zip(expected_ids)
    )


def test_texts_are_shuffled_once_and_never_sorted(spark, capsys):
    docs_df = materialize(
        create_docs_df(spark, [(n, generate_text(n % 3, 30)) for n in range(9)])
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    deduped_df.explain()
    plan = capsys.readouterr().out
    # Expect one shuffle for the texts and one for the keys.
    assert plan.count("Exchange") == 2 and "Sort" not in plan
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 2]


def test_empty_input_returns_no_rows(spark):
    assert simhash.group_near_duplicates(create_docs_df(spark, [])).collect() == []
    assert simhash.drop_near_duplicates(create_docs_df(spark, [])).collect() == []

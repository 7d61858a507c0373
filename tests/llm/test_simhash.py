import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import (
    documents,
    prose,
    create_df,
    collect_sorted_tuples,
    with_clashing_columns,
)
from tickloom.llm import texts
from tickloom.llm.queries import near_duplicates, read_table
from tickloom.llm.simhash import SimHash, fingerprint
from tickloom.operators.components import component_roots


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + shingle_size]
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle), seed=42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    roots = {}
    for start in sorted(fingerprints):
        component = [] if start in roots else [start]
        for node in component:
            roots[node] = start
            neighbours = (
                other
                for other in fingerprints
                if (fingerprints[node] ^ fingerprints[other]).bit_count()
                <= max_distance
            )
            component += [other for other in neighbours if other not in component]
    return roots


@settings(deadline=None, database=None)
@given(st.text("aBÄ\u00a0\x1c \t\n\x0b\x0c\r", max_size=60), st.integers(1, 4))
def test_fingerprint_matches_reference_regardless_of_chunking(text, shingle_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(texts, "PIECE_BYTES", 3)
        assert fingerprint(
            text.encode(), shingle_size
        ) % 2**64 == reference_fingerprint(text, shingle_size)


@pytest.mark.parametrize("most_bits, segments", [(3, 2), (3, 3), (0, 2), (5, 4)])
def test_components_match_brute_force_for_clustered_fingerprints(
    spark, most_bits, segments
):
    rng = random.Random(most_bits)
    fingerprints = [rng.getrandbits(64) for _ in range(3)] + [0, 2**64 - 1, 2**63]
    for _ in range(400):
        flipped_bits = rng.sample(range(rng.choice([32, 64])), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = {int(np.uint64(value).view(np.int64)): value for value in fingerprints}
    links = SimHash(most_bits=most_bits, segments=segments, page_size=3).links(
        create_df(spark, zip(signed), "x BIGINT")
    )
    expected = {
        node: root
        for node, root in reference_components(signed, most_bits).items()
        if node != root
    }
    assert dict(component_roots(links).collect()) == expected


def test_reindexes_fingerprints_with_identical_segment(spark):
    rng = random.Random(7)
    fingerprints = {
        rng.choice([4, 5, 7]) << 32 | rng.getrandbits(24) for _ in range(1500)
    }
    simhash = SimHash(page_size=1)
    df = create_df(spark, zip(fingerprints), "x BIGINT")
    roots = reference_components(dict(zip(fingerprints, fingerprints)), 3)
    assert dict(component_roots(simhash.links(df)).collect()) == {
        x: roots[x] for x in fingerprints if x != roots[x]
    }


def test_near_duplicates_match_brute_force(spark, small_dir):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in read_table(spark, small_dir, "documents").collect()
    }
    roots = reference_components(fingerprints, 3)
    assert len(set(roots.values())) < len(roots)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(collect_sorted_tuples(near_duplicates(spark, small_dir))) == expected


@pytest.fixture(scope="module")
def odd_documents(spark):
    long_text = prose(random.Random(0), 300_000)
    rows = [
        (5, long_text),
        (4, long_text.upper() + " end"),
        (3, None),
        (2, ""),
        (9, " \n"),
    ]
    rows += [
        (6, "a b"),
        (6, "a b"),
        (None, "A  b"),
        (6, "same id, other text"),
        (None, "unnamed"),
        (None, "unnamed"),
    ]
    return with_clashing_columns(
        create_df(spark, rows, "doc_id BIGINT, text STRING"), "fingerprint", "leads"
    )


def test_groups_edge_case_rows(odd_documents):
    groups = SimHash().groups(odd_documents)
    expected = [
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 4),
        (6, 6),
        (6, 6),
        (6, 6),
        (9, 2),
        (None, 6),
        (None, None),
        (None, None),
    ]
    assert collect_sorted_tuples(groups.select("doc_id", "component_id")) == expected
    assert collect_sorted_tuples(groups.filter("fingerprint = 0").select("doc_id")) == [
        (2,),
        (3,),
        (9,),
    ]


def test_deduplicate_keeps_one_complete_row_per_group(odd_documents):
    deduplicated = SimHash().deduplicate(odd_documents)
    assert deduplicated.columns == odd_documents.columns
    suffixes = deduplicated.selectExpr("doc_id", "right(text, 4)")
    assert collect_sorted_tuples(suffixes) == [
        (2, ""),
        (4, " end"),
        (6, "a b"),
        (6, "text"),
        (None, "amed"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert SimHash().groups(documents(spark, [])).collect() == []

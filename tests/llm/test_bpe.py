import json
import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.rows import documents, get_executed_plan, prose, with_clashing_columns
from tickloom.llm import bpe, texts
from tickloom.llm.bpe import ID_TYPE, BytePairCodec, CachingEncoder
from tickloom.llm.merge_tree import REMOVED, MergeTable
from tickloom.llm.queries import read_table, token_digests

EDGE_CASE_TEXTS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]
EDGE_CASE_TEXTS += [" ", "\n", "\u00a0", "\x1c", "'S", "ΟΔΟΣ", "İ", "e\u0301"]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def packed(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def reference_round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return packed(ids), tokenizer.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request) -> tuple[BytePairCodec, Tokenizer]:
    return BytePairCodec(tokenizer_path(request.param)), Tokenizer.from_file(
        tokenizer_path(request.param)
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    merges = MergeTable([(1, 2, 12), (0, 0, 10), (0, 1, 11), (10, 12, 20)])
    merged = merges.apply(
        np.array([0, 0, 0, 0, 1, 2, 0, 0, 1, 2, 0]), np.array([3, 3, 4, 1])
    )
    assert merged.tolist() == [
        10,
        REMOVED,
        0,
        0,
        12,
        REMOVED,
        20,
        REMOVED,
        REMOVED,
        REMOVED,
        0,
    ]


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_TEXTS) | st.text(max_size=8)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_round_trip_matches_reference_regardless_of_chunking(both, samples):
    codec, reference = both
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(texts, "PIECE_BYTES", 8)
        patch.setattr(bpe, "_CACHE_BYTES", 500)
        ids = CachingEncoder(codec).encode([text.encode() for text in samples])
    assert list(zip(ids, codec.decode_all(ids).to_pylist())) == [
        reference_round_trip(reference, text) for text in samples
    ]


def test_decoding_unknown_ids_and_invalid_utf8_matches_reference(both):
    codec, reference = both
    id_lists = [[999_999, 500, 2**32 - 1, 501], [], [158, 224], [70_000]]
    assert codec.decode_all(
        list(map(packed, id_lists))
    ).to_pylist() == reference.decode_batch(id_lists, False)


def test_tokenizes_edge_case_rows(spark, both):
    codec, reference = both
    rng = random.Random(0)
    samples = [
        None,
        "",
        " ",
        "Twice!",
        "Twice!",
        prose(rng, 250_000),
        prose(rng, 5000).replace(" ", ""),
    ]
    tokenized = codec.tokenize(
        with_clashing_columns(documents(spark, samples), "n_tokens"), decode=True
    )
    actual = tokenized.withColumn("again", codec.decode()).collect()
    assert [(bytes(row.token_ids), row.decoded) for row in actual] == [
        reference_round_trip(reference, text) for text in samples
    ]
    assert all(
        row.again == row.decoded and 4 * row.n_tokens == len(row.token_ids)
        for row in actual
    )
    assert get_executed_plan(tokenized).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(tokenized)
    assert codec.tokenize(documents(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(tokenizer_path()).read_text(encoding="utf-8"))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError):
        BytePairCodec(tmp_path / "dropout.json")


def test_token_digests_match_reference(spark, small_dir):
    reference = Tokenizer.from_file(tokenizer_path())
    expected = set()
    for row in read_table(spark, small_dir, "documents").collect():
        ids, decoded = reference_round_trip(reference, row.text)
        expected.add(
            (
                row.doc_id,
                len(ids) // 4,
                sha256(ids).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert set(map(tuple, token_digests(spark, small_dir).collect())) == expected

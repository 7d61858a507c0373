"""Byte-pair encoding and decoding of whole texts, using byte-level tokenizer files from the tokenizers library.

The library only normalizes and pre-tokenizes uncached words, so its Unicode rules apply exactly. Merging is done
by `merge_tree`, and each task caches the words it has encoded. Token ids are stored as binary values of
little-endian unsigned 32-bit integers, the format that training code memory-maps.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import zip_longest
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

from tickloom.kernels import register_pickle_by_value
from tickloom.llm.merge_tree import REMOVED, MergeTable
from tickloom.llm.texts import Kernel, map_texts, split_text

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")

# A task clears its cache of encoded words when the estimated size exceeds this limit.
_CACHE_BYTES = 96 * 1024**2
_BYTES_PER_ENTRY = 130

# The boundary between a visible character and following whitespace, which no byte-level token spans.
_WORD_END = re.compile(rb"(?<=[!-~])(?=\s)")

_SPACING_PROBE = b"One, two\n\n three  4\tfive "


def _build_byte_decoder() -> dict[str, int]:
    """Map byte-level characters to bytes. Visible Latin-1 maps to itself; other bytes use code points from 256."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    invisible = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(invisible)
    }


def _spellings(vocabulary: dict[str, int], alphabet: dict[str, int]) -> pa.Array:
    """Return the decoded bytes for each token id, with nulls for unused ids and one extra null at the end."""
    bytes_by_id = {
        token_id: (
            bytes(map(alphabet.get, token))
            if alphabet.keys() >= set(token)
            else token.encode()
        )
        for token, token_id in vocabulary.items()
    }
    return pa.array(
        [bytes_by_id.get(token_id) for token_id in range(max(bytes_by_id) + 2)],
        pa.binary(),
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    decoder = (spec["decoder"] or {}).get("type")
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    options += [
        token["normalized"] and spec["normalizer"] for token in spec["added_tokens"]
    ]
    is_byte_level = '"ByteLevel"' in json.dumps(spec["pre_tokenizer"]) and decoder in (
        None,
        "ByteLevel",
    )
    if model["type"] != "BPE" or not is_byte_level or any(options):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class BytePairCodec:
    """A BPE codec matching ``encode(text, add_special_tokens=False)`` without truncation or padding, and
    ``decode(ids, skip_special_tokens=False)``. The tokenizer file at `path` is read once, on the driver.
    """

    def __init__(self, path: str | Path):
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        _check_supported(spec)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"].get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        alphabet = _build_byte_decoder()
        # Token ids indexed by code point: row 0 for a character inside a word, row 1 for one that ends it.
        self._symbols = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for character in alphabet:
            self._symbols[:, ord(character)] = (
                vocabulary[character],
                vocabulary[character + suffix],
            )
        self._separator = b"" if spec["decoder"] else b" "
        self._spellings = _spellings(
            vocabulary | self._added, alphabet if spec["decoder"] else {}
        )
        probe_words = self._words(_SPACING_PROBE)
        self._drops_space = probe_words == [
            word for chunk in _SPACING_PROBE.split() for word in self._words(chunk)
        ]
        if probe_words != [
            word for chunk in self.chunks(_SPACING_PROBE) for word in self._words(chunk)
        ]:
            raise ValueError("the tokenizer must treat each word on its own")

    def tokenize(
        self, docs: DataFrame, text_column: str = "text", decode: bool = False
    ) -> DataFrame:
        """Add ``token_ids`` and ``n_tokens`` to every row, including duplicates, without a shuffle.

        With `decode`, the ids are also decoded into ``decoded`` in the same pass. Texts and words are never
        truncated, and equally ranked pairs merge leftmost first. A null or empty text has no tokens and decodes
        to an empty string. Empty input returns an empty DataFrame. Input columns with the same name as an
        added column are overwritten, and all others pass through.
        """

        def make_kernel() -> Kernel:
            encoder = CachingEncoder(self)

            def kernel(texts: list[bytes]) -> pa.Array:
                ids = encoder.encode(texts)
                decoded = (
                    self.decode_all(ids) if decode else pa.nulls(len(ids), pa.string())
                )
                return pa.StructArray.from_arrays(
                    [pa.array(ids, pa.binary()), decoded], ["ids", "decoded"]
                )

            return kernel

        result = map_texts(
            col(text_column), make_kernel, "STRUCT<ids BINARY, decoded STRING>"
        )
        columns = {
            "token_ids": result["ids"],
            "n_tokens": (length(result["ids"]) / ID_TYPE.itemsize).cast("bigint"),
        }
        return docs.withColumns(
            columns | ({"decoded": result["decoded"]} if decode else {})
        )

    def decode(self, ids_column: str = "token_ids") -> Column:
        """Decode stored token ids to text. Unknown ids are skipped, and null is treated as empty."""
        return map_texts(col(ids_column), lambda: self.decode_all, "STRING")

    def decode_all(self, encoded: Sequence[bytes]) -> pa.Array:
        ids = np.minimum(
            np.frombuffer(b"".join(encoded), ID_TYPE), len(self._spellings) - 1
        )
        tokens = self._spellings.take(ids)
        offsets = np.cumsum([0, *map(len, encoded)]) // ID_TYPE.itemsize
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def chunks(self, text: bytes) -> list[bytes]:
        """Split a text into short chunks that can be encoded independently without changing its tokens."""
        return text.split() if self._drops_space else _WORD_END.split(text)

    def _words(self, chunk: bytes) -> list[str | int]:
        """Pre-tokenize a chunk into byte-level words, with added tokens represented by their ids."""
        words = []
        for part in self._added_pattern.split(chunk.decode(errors="replace")):
            if part in self._added:
                words.append(self._added[part])
            elif part:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                words += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def encode_chunks(self, chunks: Sequence[bytes]) -> list[bytes]:
        words_per_chunk = [self._words(chunk) for chunk in chunks]
        words = [word for chunk_words in words_per_chunk for word in chunk_words]
        # Each added token gets a one-symbol placeholder, which is replaced with its id below.
        word_texts = [word if isinstance(word, str) else "!" for word in words]
        lengths = np.fromiter(map(len, word_texts), np.int64, len(words))
        code_points = np.frombuffer("".join(word_texts).encode("utf-32-le"), "<u4")
        symbols = self._symbols[0, code_points]
        ends = np.cumsum(lengths)
        added_ids = np.array(
            [REMOVED if isinstance(word, str) else word for word in words], np.int64
        )
        symbols[ends - 1] = np.where(
            added_ids == REMOVED, self._symbols[1, code_points[ends - 1]], added_ids
        )
        merged = self._merges.apply(symbols, lengths)
        token_positions = np.flatnonzero(merged != REMOVED)
        chunk_offsets = np.append(0, ends)[np.cumsum([0, *map(len, words_per_chunk)])]
        byte_offsets = (
            np.searchsorted(token_positions, chunk_offsets) * ID_TYPE.itemsize
        ).tolist()
        packed = merged[token_positions].astype(ID_TYPE).tobytes()
        return [packed[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]


class CachingEncoder:
    """Encodes batches of texts, applying BPE merges only to uncached chunks."""

    def __init__(self, codec: BytePairCodec):
        self._codec = codec
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        piece_batches = zip_longest(
            *(split_text(text, _WORD_END) for text in texts), fillvalue=b""
        )
        return [
            b"".join(parts) for parts in zip(*map(self._encode_pieces, piece_batches))
        ]

    def _encode_pieces(self, texts: Sequence[bytes]) -> list[bytes]:
        if self._size > _CACHE_BYTES:
            self._known, self._size = {}, 0
        chunks_per_text = [self._codec.chunks(text) for text in texts]
        uncached = list(set().union(*chunks_per_text).difference(self._known))
        encoded = self._codec.encode_chunks(uncached)
        self._known.update(zip(uncached, encoded))
        self._size += (
            _BYTES_PER_ENTRY * len(uncached)
            + sum(map(len, uncached))
            + sum(map(len, encoded))
        )
        return [
            b"".join(map(self._known.__getitem__, chunks)) for chunks in chunks_per_text
        ]

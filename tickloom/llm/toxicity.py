"""Toxicity scoring by compression distance: toxic text compresses better with a dictionary trained on toxic text.

Each window of a text is compressed with two zstandard dictionaries. A window contributes to the score if the
toxic dictionary saves at least a calibrated number of bytes. The savings over the text's highest-scoring
contiguous span are then calibrated into a probability.

Toxic texts consist mostly of ordinary words, so zstandard's frequency-based trainer fills both dictionaries
with those words, leaving only noise as the difference. The dictionaries are trained contrastively instead:
both contain the common vocabulary of ordinary text, and the toxic one adds words specific to toxic text.
Words are encoded as fixed-width codes, since matching a short word would cost more bytes than it saves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    exp,
    expr,
    inline,
    posexplode_outer,
    substring,
    xxhash64,
)

from tickloom.kernels import register_pickle_by_value
from tickloom.llm.texts import Kernel, map_texts, split_text
from tickloom.operators.joins import can_broadcast
from tickloom.session import materialize

register_pickle_by_value(__name__)

_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)

# A word is encoded as its stem hash followed by its full hash, so that unseen inflections still partially match.
_STEM_BYTES = 4
_WORD_CODE_DTYPE = np.dtype([("stem", "<u8"), ("word", "<u8")])
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_WINDOW_BYTES = 16 * _WORD_CODE_DTYPE.itemsize

# zstandard stores a block uncompressed unless it shrinks by several bytes. This padding ensures every window does.
_TAIL_PADDING = bytes(24)

# Candidate values for the minimum bytes a window must save to contribute. Calibration selects one.
_WINDOW_THRESHOLDS = (2, 3, 4, 5, 6, 7, 8)

# Penalty in bytes per window of a span, so that rare chance matches do not accumulate in long texts.
_DRIFT = 0.25

# A word or stem is a toxicity marker if this toxic rate explains its occurrences far better than the base rate.
_MARKER_PURITY = 0.9

# Words and stems with fewer contexts than this are excluded from the marker test.
_MIN_TESTABLE_CONTEXTS = 4


def _iter_word_lists(text: bytes) -> Iterator[list[bytes]]:
    for chunk in split_text(text):
        yield chunk.decode(errors="replace").lower().encode().translate(
            _WORD_TRANSLATION_TABLE
        ).split()


def _encode_words(words: Sequence[bytes]) -> bytes:
    codes = np.empty(len(words), _WORD_CODE_DTYPE)
    stems = np.array(words, f"S{_STEM_BYTES}").view("<u4") * _GOLDEN_RATIO
    codes["stem"] = stems ^ (stems >> np.uint64(32))
    codes["word"] = np.fromiter(
        map(xxhash.xxh64_intdigest, words), np.uint64, len(words)
    )
    return codes.tobytes()


def _make_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        search_log=5,
        hash_log=17,
        chain_log=17,
        window_log=20,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _TAIL_PADDING + content + _TAIL_PADDING,
        dict_type=zstandard.DICT_TYPE_RAWCONTENT,
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw content of the ordinary and toxic zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def evidence(self, text: Column, thresholds: Sequence[int]) -> Column:
        """Compute two log1p-scaled features for each window threshold.

        The features are the maximum bytes saved over a contiguous span, and that value normalized by window count.
        """

        def make_kernel() -> Kernel:
            compress_ordinary = _make_compressor(self.ordinary).compress
            compress_toxic = _make_compressor(self.toxic).compress
            min_savings = np.array(thresholds)[:, None]

            def compute_features(document: bytes) -> list[list[float]]:
                savings = [0]
                for codes in map(_encode_words, _iter_word_lists(document)):
                    windows = (
                        codes[i : i + _WINDOW_BYTES] + _TAIL_PADDING
                        for i in range(0, len(codes), _WINDOW_BYTES)
                    )
                    savings += [
                        len(compress_ordinary(window)) - len(compress_toxic(window))
                        for window in windows
                    ]
                bytes_saved = np.array(savings)
                cumulative = np.cumsum(
                    bytes_saved * (bytes_saved >= min_savings) - _DRIFT, axis=1
                )
                max_span_savings = (
                    cumulative - np.minimum.accumulate(cumulative, axis=1)
                ).max(axis=1)
                return np.log1p(
                    [max_span_savings, max_span_savings / len(bytes_saved)]
                ).T.tolist()

            return lambda texts: pa.array(
                map(compute_features, texts), pa.list_(pa.list_(pa.float64()))
            )

        return map_texts(text, make_kernel, "ARRAY<ARRAY<DOUBLE>>")


def _extract_word_contexts(texts: list[bytes]) -> pa.Array:
    """Return the (word, context) pairs of each text, where context is a hash of the two adjacent words."""

    def pair_with_contexts(words: list[bytes]) -> pa.Array:
        contexts = map(
            xxhash.xxh32_intdigest,
            map(b" ".join, zip([b"", *words], [*words[1:], b""])),
        )
        columns = [
            pa.array(words, pa.binary()),
            np.fromiter(contexts, np.int64, len(words)),
        ]
        return pa.StructArray.from_arrays(columns, ["word", "context"])

    occurrences = [
        pa.concat_arrays(
            [pair_with_contexts(words) for words in _iter_word_lists(text)]
        )
        for text in texts
    ]
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, occurrences)]), pa.concat_arrays(occurrences)
    )


def _train_dictionaries(
    sample: DataFrame, dictionary_words: int
) -> CompressionDictionaries:
    """Train both dictionaries, counting each word once per context so that duplicated texts do not skew counts."""
    occurrences = inline(
        map_texts(
            col("text"),
            lambda: _extract_word_contexts,
            "ARRAY<STRUCT<word BINARY, context BIGINT>>",
        )
    )
    counts = sample.select("label", occurrences).distinct().groupBy("word")
    counts = counts.agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("ordinary")
    )
    words = materialize(
        counts.withColumn("stem", substring("word", 1, _STEM_BYTES)), "word-uses"
    )
    testable_count = count_if(col("toxic") + col("ordinary") >= _MIN_TESTABLE_CONTEXTS)
    totals = words.select(F.sum("toxic"), F.sum("ordinary"), testable_count).first()
    toxic_total, ordinary_total, vocab_size = ((total or 0) + 1 for total in totals)
    base_rate = min(toxic_total / (toxic_total + ordinary_total), 0.5)

    def is_marker(toxic_count: Column, ordinary_count: Column) -> Column:
        """Apply a likelihood-ratio test with fewer than one expected false positive across the vocabulary."""
        toxic_weight = math.log(_MARKER_PURITY / base_rate)
        ordinary_weight = math.log((1 - base_rate) / (1 - _MARKER_PURITY))
        log_ratio = (
            toxic_count * toxic_weight
            - ordinary_count * max(1, toxic_total / ordinary_total) * ordinary_weight
        )
        return (toxic_count >= _MIN_TESTABLE_CONTEXTS) & (
            log_ratio > math.log(vocab_size)
        )

    def collect_most_frequent(df: DataFrame, count_column: str) -> list:
        return (
            df.filter(col(count_column) > 0)
            .orderBy(desc(count_column), "word")
            .limit(dictionary_words)
            .collect()
        )

    words = words.withColumn("marks", is_marker(col("toxic"), col("ordinary")))
    stems = words.groupBy("stem").agg(
        is_marker(F.sum("toxic"), F.sum("ordinary")).alias("stem_marks"),
        expr(
            "(max(struct(ordinary, word)) FILTER (WHERE ordinary > 0 AND NOT marks)).word AS lookalike"
        ),
    )
    markers = collect_most_frequent(
        words.join(stems, "stem").filter("marks OR (stem_marks AND ordinary = 0)"),
        "toxic",
    )
    # Include benign words that share a marker's stem, so that a match on that stem alone does not score.
    benign_words = {row.lookalike for row in markers if row.lookalike is not None}
    benign_words |= {
        row.word for row in collect_most_frequent(words.filter("NOT marks"), "ordinary")
    }
    common = _encode_words(sorted(benign_words))
    return CompressionDictionaries(
        ordinary=common, toxic=_encode_words([row.word for row in markers]) + common
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a logistic regression with a small L2 penalty using damped Newton steps.

    Returns the loss and the weights, intercept first.
    """
    design = np.column_stack([np.ones(len(labels)), features])
    penalty = 0.1

    def loss(weights: np.ndarray) -> float:
        return (
            counts @ np.logaddexp(0, design @ weights * (1 - 2 * labels))
            + penalty * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    while True:
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (
            counts * probabilities * (1 - probabilities)
        ) @ design + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (counts * (probabilities - labels)) + penalty * weights
        )
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(next_weights) > loss(weights) - 1e-9:
            return loss(weights), weights
        weights = next_weights


def _calibrate(
    texts: DataFrame, labels: DataFrame, dictionaries: CompressionDictionaries
) -> tuple[int, tuple[float, ...]]:
    """Return the window threshold and weights with the lowest loss, fitted on a histogram of the features.

    Features are computed without shuffling the texts. If the labelled ids can be broadcast, unlabelled texts
    are filtered out first.
    """
    if can_broadcast(labels.select("id")):
        texts = texts.join(broadcast(labels.select("id")), "id")
    features = texts.select(
        "id", dictionaries.evidence(col("text"), _WINDOW_THRESHOLDS).alias("evidence")
    )
    # With an inner explode, Spark would add a filter on the evidence column and compress every text twice.
    labelled = features.join(labels, "id").select(
        "label", posexplode_outer("evidence").alias("choice", "evidence")
    )
    rounded = (F.round(col("evidence")[index], 1) for index in range(2))
    histogram = np.array(
        sorted(labelled.groupBy("choice", *rounded, "label").count().collect())
    )
    by_threshold = (
        histogram[histogram[:, 0] == index] for index in range(len(_WINDOW_THRESHOLDS))
    )
    losses, weights = zip(
        *(_fit_logistic(bins[:, 1:3], bins[:, 3], bins[:, 4]) for bins in by_threshold)
    )
    best = int(np.argmin(losses))
    return _WINDOW_THRESHOLDS[best], tuple(weights[best].tolist())


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with two dictionaries, a per-window savings threshold in bytes, and regression weights."""

    dictionaries: CompressionDictionaries
    window_threshold: int
    weights: tuple[float, ...]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
        sample_size: int = 8000,
        dictionary_words: int = 4096,
    ) -> ToxicityModel:
        """Train on the documents labelled in `labels` as toxic (1 or true) or non-toxic (0 or false).

        The dictionaries are trained on at most `sample_size` ids, with a quarter of that limit reserved for toxic
        ones. They hold at most `dictionary_words` common words and as many toxic words. Thresholds are calibrated
        on all labelled documents. Null labels and null ids are ignored, and an id is toxic if any of its labels is.
        If only one class is present, the model always predicts it; with no labels, as with empty input, it always
        predicts non-toxic. Duplicate documents count once in the dictionaries. Other columns are ignored,
        regardless of their names.
        """
        texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
        doc_labels = labels.select(
            col(id_column).alias("id"), col(label_column).cast("boolean").alias("label")
        )
        doc_labels = (
            doc_labels.dropna()
            .groupBy("id")
            .agg(F.max("label").cast("int").alias("label"))
        )
        doc_labels = materialize(
            doc_labels.join(texts.select("id").distinct(), "id"), "labels"
        )
        classes = {row.label for row in doc_labels.select("label").distinct().collect()}
        if len(classes) < 2:
            return cls(
                CompressionDictionaries(b"", b""),
                1,
                (math.inf if 1 in classes else -math.inf, 0.0, 0.0),
            )

        def sample_class(label: int, count: int) -> DataFrame:
            return (
                doc_labels.filter(col("label") == label)
                .orderBy(xxhash64("id"), "id")
                .limit(count)
            )

        sample = sample_class(1, sample_size // 4).union(
            sample_class(0, sample_size - sample_size // 4)
        )
        dictionaries = _train_dictionaries(
            texts.join(broadcast(sample), "id"), dictionary_words
        )
        return cls(dictionaries, *_calibrate(texts, doc_labels, dictionaries))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic, using all of its windows and no other input.

        Identical texts get identical scores. Null or empty text is scored as having no evidence of toxicity.
        """
        text = col(text) if isinstance(text, str) else text
        evidence = self.dictionaries.evidence(text, [self.window_threshold])[0]
        intercept, span_weight, density_weight = self.weights
        return 1 / (
            1
            + exp(
                -(evidence[0] * span_weight + evidence[1] * density_weight + intercept)
            )
        )

    def keep_clean(
        self, docs: DataFrame, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score strictly below `threshold`, preserving duplicates and all columns.

        Runs in a single scan with no shuffle. Empty input produces empty output.
        """
        return docs.filter(self.score(text_column) < threshold)

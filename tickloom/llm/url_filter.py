"""URL filtering with explicit rules, falling back to a trained classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. Parsing, feature
extraction and scoring all run row by row in the JVM, so classification takes a single scan and no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing A-Z.

    Returns an empty string if there is no ``://``.
    """
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path between the host and the next ``?`` or ``#``, or an empty string if there is no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the longest matching rule as a (name, verdict) struct, or null if none matches. Block rules win ties."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = (
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    )
    return coalesce(*matches, lit(None).cast("STRUCT<name STRING, verdict STRING>"))


def _char_ngrams(column_name: str) -> Column:
    """Extract a column's character n-grams, including start and end markers.

    Each n-gram is prefixed with the column name so that host and path get separate weights.
    """
    padded = concat(lit("^"), lower(column_name), lit("$"))
    ngrams = (
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
        for length in _NGRAM_LENGTHS
    )
    return transform(
        concat(*ngrams), lambda ngram: concat(lit(f"{column_name}:"), ngram)
    )


def _with_features(df: DataFrame, url_column: str, buckets: int) -> DataFrame:
    """Pack each input row into a ``row`` struct and add ``host``, ``path`` and L2-normalized ``features``."""
    url = col(url_column)
    parsed = df.select(
        struct("*").alias("row"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="present", numFeatures=buckets, binary=True
    )
    hashed = hashing_tf.transform(
        parsed.withColumn("grams", concat(_char_ngrams("host"), _char_ngrams("path")))
    )
    return Normalizer(inputCol="present", outputCol="features").transform(hashed)


@dataclass(frozen=True)
class UrlFilter:
    """A trained URL filter. If `regression` is None, every URL gets the score `constant`."""

    regression: LogisticRegressionModel | None
    constant: float
    buckets: int

    @classmethod
    def train(
        cls,
        labelled: DataFrame,
        url_column: str = "url",
        label_column: str = "blocked",
        buckets: int = 2**16,
        penalty: float = 1e-4,
    ) -> UrlFilter:
        """Fit the classifier on all labelled URLs, where a label of true or 1 means blocked.

        Rows with a null label are ignored, and duplicates are kept. If only one class is present, the classifier
        always predicts it; with no labels, it allows every URL.
        """
        label = col(label_column).cast("boolean").cast("double").alias("label")
        examples = labelled.select(col(url_column).alias("url"), label).filter(
            "label IS NOT NULL"
        )
        blocked_rate = examples.select(avg("label")).first()[0] or 0.0
        if blocked_rate in (0.0, 1.0):
            return cls(None, blocked_rate, buckets)
        estimator = LogisticRegression(
            regParam=penalty, standardization=False, tol=1e-4
        )
        features = _with_features(examples, "url", buckets).select(
            "features", "row.label"
        )
        return cls(estimator.fit(features), blocked_rate, buckets)

    def judge(
        self,
        df: DataFrame,
        rules: Sequence[Rule] = (),
        url_column: str = "url",
        threshold: float = 0.5,
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to every row, including duplicates.

        The longest matching rule sets the verdict. If none matches, ``rule`` is null and the URL is blocked when
        its score is at least `threshold`. URLs that are null or lack ``://`` are scored with an empty host and
        path. URLs are never truncated, and empty input produces empty output. Input columns with one of the five
        output names are replaced; all others pass through.
        """
        scored = _with_features(df, url_column, self.buckets)
        score = lit(self.constant)
        if self.regression is not None:
            scored = self.regression.transform(scored)
            score = vector_to_array("probability")[1]
        rule = _match_longest_rule(rules, col("host"), col("path"))
        new_columns = {
            "host": col("host"),
            "path": col("path"),
            "rule": rule["name"],
            "verdict": coalesce(
                rule["verdict"], when(score >= threshold, BLOCK).otherwise(ALLOW)
            ),
            "block_score": score,
        }
        passthrough_columns = {
            name: col("row")[name]
            for name in df.columns
            if name.lower() not in new_columns
        }
        return scored.select(
            *(
                column.alias(name)
                for name, column in (passthrough_columns | new_columns).items()
            )
        )

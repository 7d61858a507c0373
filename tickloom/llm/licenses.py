"""License scanning: templates with optional and replaceable regions, compiled into word-level automata.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores ASCII
case, whitespace and punctuation. Every word in a template is mandatory, except in these regions:

``<<beginOptional>> ... <<endOptional>>``
    may be omitted as a whole, and may be nested.
``<<var;name="holder";words="1-12">>``
    matches any 1 to 12 words.
``<<var;name="verb";match="released|made available">>``
    matches one of the given alternatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tickloom.kernels import register_pickle_by_value
from tickloom.llm.license_templates import TEMPLATES, Template
from tickloom.llm.texts import map_texts, split_text

register_pickle_by_value(__name__)

_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_ANY_WORD = None

_SCAN_TYPE = (
    "STRUCT<n_words BIGINT, licenses ARRAY<STRUCT<start BIGINT, length BIGINT, label STRING, kind STRING>>, "
    "license_share DOUBLE>"
)


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


class TemplateAutomaton:
    """An acyclic word-level NFA for one template. It starts in state 0, and all transitions lead to later states."""

    def __init__(self, markup: str):
        self._moves: list[dict[bytes | None, int]] = [{}]
        self._skips: list[list[int]] = [[]]
        state, optional_starts, required_phrases = 0, [], [b""]
        for index, part in enumerate(re.split(r"<<(.*?)>>", markup, flags=re.DOTALL)):
            if index % 2 == 0:
                words = _words(part.encode())
                state = self._chain(state, words)
                if not optional_starts:
                    required_phrases.append(b" ".join(words))
            elif part == "beginOptional":
                optional_starts.append(state)
            elif part == "endOptional" and optional_starts:
                state = self._after(state, optional_starts.pop())
            else:
                state = self._replaceable(state, part)
        self._accepting = state
        self._reach: dict[int, frozenset[int]] = {}
        for state in reversed(range(len(self._moves))):
            self._reach[state] = frozenset({state}).union(
                *(self._reach[target] for target in self._skips[state])
            )
        self._first_words = {
            word for state in self._reach[0] for word in self._moves[state]
        }
        # Every match contains the anchor, and its length is bounded by the number of word transitions.
        self.anchor = max(required_phrases, key=len)
        self.most_words = sum(map(len, self._moves))
        if optional_starts:
            raise ValueError("an optional region is not closed")
        if not self.anchor or _ANY_WORD in self._first_words:
            raise ValueError(
                "a template needs mandatory wording, and must not begin with arbitrary words"
            )

    def _after(self, *states: int) -> int:
        """Add and return a state with an epsilon transition from each of the given states."""
        for state in states:
            self._skips[state].append(len(self._moves))
        self._moves.append({})
        self._skips.append([])
        return len(self._moves) - 1

    def _chain(self, state: int, words: Sequence[bytes | None]) -> int:
        state = self._after(state)
        for word in words:
            self._moves[state][word] = self._after()
            state = self._moves[state][word]
        return state

    def _replaceable(self, state: int, tag: str) -> int:
        if choices := re.fullmatch(r'var;name="[^"]*";match="([^"]+)"', tag):
            return self._after(
                *[
                    self._chain(state, _words(choice.encode()))
                    for choice in choices[1].split("|")
                ]
            )
        if bounds := re.fullmatch(r'var;name="[^"]*";words="(\d+)-(\d+)"', tag):
            end_states = [self._chain(state, [_ANY_WORD] * int(bounds[1]))]
            for _ in range(int(bounds[1]), int(bounds[2])):
                end_states.append(self._chain(end_states[-1], [_ANY_WORD]))
            return self._after(*end_states)
        raise ValueError(f"unexpected markup: <<{tag}>>")

    def matches(
        self, words: Sequence[bytes], n_starts: int
    ) -> Iterator[tuple[int, int]]:
        """Yield (start, length) for the longest match, if any, at each of the first `n_starts` positions."""
        for start in [
            start for start in range(n_starts) if words[start] in self._first_words
        ]:
            states, position, end = self._reach[0], start, start
            while states and position < len(words):
                targets = (
                    self._moves[state].get(word)
                    for state in states
                    for word in (words[position], _ANY_WORD)
                )
                states = set().union(
                    *(self._reach[state] for state in targets if state is not None)
                )
                position += 1
                if self._accepting in states:
                    end = position
            if end > start:
                yield start, end - start


class LicenseScanner:
    """Scans whole texts against a set of license templates."""

    def __init__(self, templates: Sequence[Template]):
        self._automata = [
            (TemplateAutomaton(markup), label, kind)
            for label, kind, markup in templates
        ]
        self._overlap = max(
            (automaton.most_words for automaton, _, _ in self._automata), default=0
        )

    def _stretches(self, text: bytes) -> Iterator[tuple[list[bytes], int]]:
        """Yield overlapping windows as (words, stride). The next window begins with ``words[stride:]``."""
        words = []
        for piece in split_text(text):
            if (stride := len(words) - self._overlap) > 0:
                yield words, stride
                words = words[stride:]
            words = words + _words(piece)
        yield words, len(words)

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int, str, str]], float]:
        """Return the word count, the sorted matches, and the fraction of words covered by a match."""
        count, hits = 0, set()
        for words, stride in self._stretches(text):
            window_text = b" ".join(words)
            for automaton, label, kind in self._automata:
                if automaton.anchor in window_text:
                    hits.update(
                        (count + start, size, label, kind)
                        for start, size in automaton.matches(words, stride)
                    )
            count += stride
        sorted_hits = sorted(hits)
        n_covered = 0
        max_end = 0
        for start, length, _, _ in sorted_hits:
            n_covered += max(0, start + length - max(start, max_end))
            max_end = max(max_end, start + length)
        return count, sorted_hits, n_covered / max(count, 1)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``licenses`` and ``license_share`` to every row, including duplicates, without a shuffle.

    ``licenses`` is a sorted array of (start, length, label, kind) with each template's longest match at every
    matching position. Spans are zero-based, measured in words, and may overlap or coincide. ``license_share`` is
    the fraction of words covered by a match. Texts are never truncated. A null or empty text has no words,
    no matches and a share of 0. Empty input returns an empty DataFrame. Input columns with the same name as an
    added column are overwritten, and all others pass through.
    """
    scanner = LicenseScanner(templates)
    scan_type = to_arrow_type(DataType.fromDDL(_SCAN_TYPE))

    def kernel(texts: list[bytes]) -> pa.Array:
        return pa.array([scanner.scan(text) for text in texts], scan_type)

    result = map_texts(col(text_column), lambda: kernel, _SCAN_TYPE)
    return docs.withColumns({field.name: result[field.name] for field in scan_type})

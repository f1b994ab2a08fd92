"""Licence notice detection using a positional index of each notice's rarest words.

The index stores anchor words, the highest-IDF words of each template's rarest key phrase, with their positions.
A template becomes a candidate where its anchor words in a text imply the same start position, and it matches
if all its key phrases are then verified.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import compress, count
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, col, sort_array

from plumbline.llm.license_templates import TEMPLATES, Template
from plumbline.llm.workers import map_column, sanitize_text

# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_WORD = re.compile(rb"[^ ]+")

# The SPDX expression after a tag: identifiers joined by operators, optionally in parentheses.
_SPDX_IDENTIFIER = r"[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?\+?"
_SPDX_EXPRESSION = re.compile(
    rf"[:\t (]*({_SPDX_IDENTIFIER}(?:[ )]+(?:and|or|with)[ (]+{_SPDX_IDENTIFIER})*)".encode(),
    re.IGNORECASE,
)

# Short words and numbers are rare in templates but common in other text, so their IDF overstates their selectivity.
_SHORT_WORD_LENGTH = 3

_NUM_ANCHOR_WORDS = 2
_MATCH_SCHEMA = "struct<label: string, mention: boolean, first_word: long, n_words: long, score: double>"


class Match(NamedTuple):
    """A template match, spanning from the start of the first key phrase to the end of the last."""

    label: str
    mention: bool
    first_word: int
    n_words: int
    score: float


class _ParsedTemplate(NamedTuple):
    template: Template
    words: list[bytes]
    key_phrases: list[tuple[int, list[bytes]]]


def tokenize_license_text(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lower-casing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def _parse_template(template: Template) -> _ParsedTemplate:
    words, key_phrases = [], []
    for i, part in enumerate(re.split("[{}]", template.text)):
        phrase = tokenize_license_text(part.encode())
        if i % 2:
            key_phrases.append((len(words), phrase))
        words += phrase
    if min((len(phrase) for _, phrase in key_phrases), default=0) < _NUM_ANCHOR_WORDS:
        raise ValueError(
            f"template {template.label} needs key phrases of at least {_NUM_ANCHOR_WORDS} words"
        )
    return _ParsedTemplate(template, words, key_phrases)


class LicenseIndex:
    """Inverted index of each template's anchor words. IDF is computed over the templates.

    Anchor words come from a required key phrase, so the index produces no false negatives.
    """

    def __init__(self, templates: Sequence[Template], slack: int) -> None:
        self._templates = [_parse_template(template) for template in templates]
        self._slack = slack
        self._tag_labels = {template.label for template in templates if template.tag}
        doc_freqs = Counter(
            word for parsed in self._templates for word in set(parsed.words)
        )
        self._idf = {
            word: math.log(1 + len(templates) / doc_freq)
            for word, doc_freq in doc_freqs.items()
        }
        postings = defaultdict(list)
        self._anchors = list(map(self._rarest_words, self._templates))
        for template_idx, anchors in enumerate(self._anchors):
            for offset, word in anchors:
                postings[word].append((template_idx, offset))
        self.postings = dict(postings)

    def _rarest_words(self, parsed: _ParsedTemplate) -> list[tuple[int, bytes]]:
        """Select anchor words from the most selective key phrase, with their offsets from the first key phrase."""

        def rarity_key(entry: tuple[int, bytes]) -> tuple[bool, bool, float, int]:
            word = entry[1]
            return (
                not word.isdigit(),
                len(word) > _SHORT_WORD_LENGTH,
                self._idf[word],
                len(word),
            )

        base = parsed.key_phrases[0][0]
        ranked = [
            sorted(enumerate(phrase, pos - base), key=rarity_key, reverse=True)
            for pos, phrase in parsed.key_phrases
        ]
        rarest, *others = max(
            ranked, key=lambda entries: list(map(rarity_key, entries))
        )[:_NUM_ANCHOR_WORDS]
        return [
            rarest,
            *(entry for entry in others if len(entry[1]) > _SHORT_WORD_LENGTH),
        ]

    def __call__(self, texts: pa.Array) -> list[list]:
        rows = []
        for text in texts.cast(pa.large_binary()).to_pylist():
            words = tokenize_license_text(text)
            rows.append((len(words), self._with_tags_read(self.find(words), text)))
        return [list(column) for column in zip(*rows, strict=True)]

    def find(self, words: list[bytes]) -> list[Match]:
        """Return the matches in ``words``, ordered by position. Tags are not expanded and keep their template label."""
        votes = Counter(
            (template_idx, pos - offset)
            for pos in compress(count(), map(self.postings.__contains__, words))
            for template_idx, offset in self.postings[words[pos]]
        )
        candidates = {
            (template_idx, start + shift)
            for (template_idx, start), n_votes in votes.items()
            if n_votes == len(self._anchors[template_idx])
            for shift in range(-self._slack, self._slack + 1)
        }
        verified = (
            self._verify(self._templates[template_idx], words, start)
            for template_idx, start in candidates
        )
        return list(_drop_contained_matches(filter(None, verified)))

    def _with_tags_read(self, matches: list[Match], text: bytes) -> list[Match]:
        """Expand each tag into its SPDX licences, using the raw text because tokenisation strips punctuation."""
        tags = [match for match in matches if match.label in self._tag_labels]
        word_ends = (
            [
                word.end()
                for word in _WORD.finditer(text.translate(_NORMALIZATION_TABLE))
            ]
            if tags
            else []
        )
        spdx_matches = [
            tag._replace(
                label=label,
                n_words=tag.n_words + len(tokenize_license_text(expression[1])),
            )
            for tag in tags
            if (
                expression := _SPDX_EXPRESSION.match(
                    text, word_ends[tag.first_word + tag.n_words - 1]
                )
            )
            for label in _parse_spdx_licenses(expression[1].decode())
        ]
        other_matches = [
            match for match in matches if match.label not in self._tag_labels
        ]
        return sorted(
            [*other_matches, *spdx_matches], key=lambda match: match.first_word
        )

    def _verify(
        self, parsed: _ParsedTemplate, words: list[bytes], start: int
    ) -> Match | None:
        """Return a scored match if all key phrases appear in order, within the slack of their offset from the first."""
        template_start = start - parsed.key_phrases[0][0]
        end = max(start, 0)
        for i, (offset, phrase) in enumerate(parsed.key_phrases):
            expected = template_start + offset
            slack = self._slack if i else 0
            positions = range(max(expected - slack, end), expected + slack + 1)
            pos = next(
                (pos for pos in positions if words[pos : pos + len(phrase)] == phrase),
                None,
            )
            if pos is None:
                return None
            end = pos + len(phrase)
        matched_words = [
            word
            for pos, word in enumerate(parsed.words, template_start)
            if word in words[max(pos - self._slack, 0) : max(pos + self._slack + 1, 0)]
        ]
        score = sum(map(self._idf.get, matched_words)) / sum(
            map(self._idf.get, parsed.words)
        )
        return Match(
            parsed.template.label, parsed.template.mention, start, end - start, score
        )


def _parse_spdx_licenses(expression: str) -> list[str]:
    """Return the distinct lower-cased licence identifiers in an SPDX expression, excluding WITH exceptions."""
    tokens = ["or", *re.findall(_SPDX_IDENTIFIER, expression.lower())]
    return list(
        dict.fromkeys(
            name
            for operator, name in zip(tokens[::2], tokens[1::2])
            if operator != "with"
        )
    )


def _drop_contained_matches(matches: Iterator[Match]) -> Iterator[Match]:
    """Drop notices contained in a longer or higher-scoring notice. Mentions are always kept."""
    max_end = 0
    for match in sorted(
        matches,
        key=lambda match: (match.first_word, -match.n_words, -match.score, match),
    ):
        if match.mention:
            yield match
        elif match.first_word + match.n_words > max_end:
            max_end = match.first_word + match.n_words
            yield match


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    slack: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and its licence ``matches``, ordered by position.

    Each match has the fields of :class:`Match`. Its ``score``, at most 1, is the IDF-weighted fraction of
    template words found within ``slack`` words of their expected position. Case, punctuation and line breaks
    are ignored. A repeated notice matches once per occurrence, and null or empty text has no words and no
    matches. No shuffle is needed; only the index is broadcast, and its size depends only on the templates.
    """
    index = LicenseIndex(templates, slack)
    output_schema = f"n_words long, matches array<{_MATCH_SCHEMA}>"
    return map_column(
        docs, col(id_col).alias("doc_id"), sanitize_text(text_col), index, output_schema
    )


def format_labels(matches: Column) -> Column:
    """Format the distinct labels of ``matches`` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches.label)), ",")

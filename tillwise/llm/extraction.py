"""Extract the main text of web pages as their maximum-scoring subsequence (Pasternack and Roth, 2009).

Words score positive and tags negative, with weights learned from labelled pages. A word scores the fraction of tokens
of its kind that were main text, and a tag is penalized in proportion to the fraction that were not. One linear scan
then finds the contiguous region with the highest sum. It skips the kinds of boilerplate that are mostly not main text,
so that an advert neither splits an article nor ends up in it.
"""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length

from tillwise.llm.page_tokens import (
    ARTICLE,
    BESIDE_ARTICLE,
    BESIDE_DENSEST,
    DENSEST,
    BOILERPLATE,
    LINKED_WORD,
    TAG,
    WORD,
    Token,
    extract_text_blocks,
    tokenize_page,
)
from tillwise.llm.sampling import bounded_sample
from tillwise.llm.texts import compute_text_columns, sanitize_text

# Penalty for a tag that never occurs in main text, relative to a score of 1 for a word that always does.
_FULL_TAG_COST = 6.5

# Prior main-text probabilities by zone and role, and the strength of the prior as a token pseudo-count.
_PRIOR_SHARES = {
    ARTICLE: {WORD: 0.99, LINKED_WORD: 0.99, TAG: 0.99},
    DENSEST: {WORD: 0.97, LINKED_WORD: 0.3, TAG: 0.97},
    BESIDE_DENSEST: {WORD: 0.2, LINKED_WORD: 0.02, TAG: 0.2},
    BESIDE_ARTICLE: {WORD: 0.01, LINKED_WORD: 0.01, TAG: 0.01},
    BOILERPLATE: {WORD: 0.01, LINKED_WORD: 0.01, TAG: 0.01},
}
_PRIOR_TOKENS = 20


@dataclass(frozen=True)
class MainTextExtractor:
    """Main-text model that stores token counts by kind, and by (zone, role) as a backoff for rare kinds."""

    seen: Counter
    in_main_text: Counter

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        html: str = "html",
        main_text: str | None = None,
        max_sample_rows: int = 1000,
        max_sample_bytes: int = 32 << 20,
    ) -> "MainTextExtractor":
        """Fit on up to ``max_sample_rows`` distinct labelled pages, totalling at most ``max_sample_bytes``.

        Labels come from the ``main_text`` column, which has one block per line and is null for unlabelled pages. If it
        is omitted, labels are derived from article markup. Each page is also used with that markup ignored, which
        trains the weights for pages that have none. With no labelled pages, the model falls back to its priors.
        """
        rows = pages.select(
            sanitize_text(html).alias("html"),
            sanitize_text(main_text or lit("")).alias("label"),
        )
        rows = rows.filter(
            col("label") != ""
            if main_text
            else col("html").rlike(r"(?i)<(article|main)\b")
        )
        row_bytes = octet_length("html") + octet_length("label")
        extractor = cls(Counter(), Counter())
        for row in bounded_sample(
            rows, max_sample_rows, row_bytes, max_sample_bytes
        ).to_pylist():
            tokens = tokenize_page(row["html"])
            label = row["label"] or _tokens_to_text(
                [token for token in tokens if token.kind[0] == ARTICLE]
            )
            if blocks := {" ".join(line.split()) for line in label.split("\n")} - {""}:
                extractor._learn(tokens, blocks)
                extractor._learn(
                    tokenize_page(row["html"], trust_article=False), blocks
                )
        return extractor

    def extract(self, pages: DataFrame, html: str = "html") -> DataFrame:
        """Add each page's main ``text``: one block per line in page order, entities decoded and whitespace collapsed.

        ``<br>`` ends a block. Null and boilerplate-only pages yield an empty string. Ties go to the first region.
        Every row is processed independently, including duplicates.
        """

        def extract_batch(html_batch: pa.Array) -> dict[str, list[str]]:
            weight_cache = {}
            return {
                "text": [
                    self._main_text(tokenize_page(page), weight_cache)
                    for page in html_batch.to_pylist()
                ]
            }

        return pages.withColumns(
            compute_text_columns(extract_batch, "text string", html)
        )

    def weight(self, kind: tuple[str, str, str]) -> float:
        """Return the score of one token of the given kind: positive for words and negative for tags."""
        probability = self._share(kind)
        return _FULL_TAG_COST * (probability - 1) if kind[1] == TAG else probability

    def _share(self, kind: tuple[str, str, str]) -> float:
        zone, role, name = kind
        probability = _PRIOR_SHARES[zone][role]
        # Boilerplate uses only its own marker's word counts: labelling comments as main text says nothing about menus.
        for key in (
            [(zone, WORD, name)] if zone == BOILERPLATE else [(zone, role), kind]
        ):
            probability = (self.in_main_text[key] + _PRIOR_TOKENS * probability) / (
                self.seen[key] + _PRIOR_TOKENS
            )
        return probability

    def _main_text(self, tokens: list[Token], weight_cache: dict) -> str:
        for kind in {token.kind for token in tokens} - weight_cache.keys():
            weight_cache[kind] = (
                self.weight(kind)
                if kind[0] != BOILERPLATE or self._share(kind) > 0.5
                else None
            )
        tokens = [token for token in tokens if weight_cache[token.kind] is not None]
        return _tokens_to_text(
            tokens[
                find_max_sum_region(
                    weight_cache[token.kind] * token.count for token in tokens
                )
            ]
        )

    def _learn(self, page: list[Token], main_blocks: set[str]) -> None:
        tokens = [token for token in page if token.kind[0] != BOILERPLATE]
        # A breadcrumb that only repeats the title is not main text.
        boilerplate_main_blocks = main_blocks - {
            text for text, _ in extract_text_blocks(tokens)
        }
        for text, span in extract_text_blocks(page):
            for (zone, role, marker), count, _ in page[span]:
                if zone == BOILERPLATE and role != TAG:
                    self.seen[zone, WORD, marker] += count
                    self.in_main_text[zone, WORD, marker] += count * (
                        text in boilerplate_main_blocks
                    )
        main_region = _find_main_region(tokens, main_blocks)
        for index, (kind, count, _) in enumerate(tokens):
            for key in (kind[:2], kind):
                self.seen[key] += count
                self.in_main_text[key] += count * (index in main_region)


def find_max_sum_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum subarray as a slice (Kadane's algorithm); empty if no sum is positive."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best = slice(start, index + 1)
            best_sum = running_sum
    return best


def _find_main_region(tokens: list[Token], main_blocks: set[str]) -> range:
    """Return the token range from the first main block to the last, including enclosing tags in the same zone."""
    spans = [span for text, span in extract_text_blocks(tokens) if text in main_blocks]
    if not spans:
        return range(0)

    def count_enclosing_tokens(boundary: Token, outer_tokens: list[Token]) -> int:
        return len(
            list(
                takewhile(
                    lambda token: token.kind[0] == boundary.kind[0]
                    and not token.text.strip(),
                    outer_tokens,
                )
            )
        )

    start, stop = spans[0].start, spans[-1].stop
    before = count_enclosing_tokens(tokens[start], tokens[:start][::-1])
    after = count_enclosing_tokens(tokens[stop - 1], tokens[stop:])
    return range(start - before, stop + after)


def _tokens_to_text(tokens: list[Token]) -> str:
    return "\n".join(text for text, _ in extract_text_blocks(tokens))

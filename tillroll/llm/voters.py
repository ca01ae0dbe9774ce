"""Lexicon and regex labelling functions (voters) for toxicity. Each voter fires or abstains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.linear import SparseMatrix


class Lexicon(NamedTuple):
    """A voter that fires if any one of its terms occurs at least `min_uses` times in a text."""

    terms: Sequence[str]
    min_uses: int = 1


# Common abusive English terms by category; a trailing `*` matches any suffix.
_SEED_TERMS = {
    "stupidity": (
        "cretin*",
        "dimwit*",
        "dumbass*",
        "idiot*",
        "imbecil*",
        "moron*",
        "stupid*",
    ),
    "contempt": ("clown", "clowns", "loser*", "lowlife*", "pathetic", "worthless"),
    "filth": (
        "degenerate",
        "disgusting",
        "filth*",
        "scum*",
        "subhuman",
        "trash",
        "vermin",
    ),
    "profanity": (
        "asshole*",
        "bastard*",
        "bitch*",
        "bullshit",
        "dickhead",
        "fuck*",
        "shit*",
    ),
}
SEED_LEXICONS = {name: Lexicon(terms) for name, terms in _SEED_TERMS.items()}
# Abusive phrases in RE2 syntax, matched case-insensitively.
SEED_PATTERNS = {
    "name_calling": (
        r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:dumb|fool|freak|pig|ugly|useless)\b"
    ),
    "dismissal": r"\b(?:drop dead|get lost|go to hell|nobody likes you|screw you|shut up)\b",
    "threat": r"\b(?:(?:will|gonna|going to) (?:beat|destroy|hurt|kill) you|kill yourself)\b",
    "hatred": r"\b(?:i|we) (?:despise|hate|loathe) (?:all of )?(?:them|you)\b",
    "masked_word": r"\b(?:a[$*]{2}hole|b[!*1]tch|f[*@]+c?k|sh[!*1]t|[1!]d[i1!][o0]t|m0r[o0]n)",
}
# A document's votes are packed into an integer bitmask, and the vote histogram is held in memory.
MAX_VOTERS = 22
# Minimum support for a term, in toxic documents. Higher if a single occurrence fires the lexicon.
MIN_WITNESSES, MIN_WITNESSES_FOR_ONE_USE = 2, 3
MIN_TERM_PRECISION = 0.85


@dataclass(frozen=True)
class Voters:
    """Lexicons and regex patterns, keyed by name. A pattern fires on any match."""

    lexicons: Mapping[str, Lexicon] = field(default_factory=SEED_LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=SEED_PATTERNS.copy)

    def __post_init__(self):
        if not 0 < len(self.names) <= MAX_VOTERS:
            raise ValueError(
                f"There must be 1 to {MAX_VOTERS} voters, mined lexicons included"
            )

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        return sorted(
            {term for lexicon in self.lexicons.values() for term in lexicon.terms}
        )

    def hits(
        self, texts: pa.Array, counts: SparseMatrix, vocabulary: Sequence[str]
    ) -> np.ndarray:
        """Return hits per text and voter. `vocabulary` indexes `counts` and must cover `terms`."""
        lexicon_hits = [
            _excess_counts(counts, min_uses).times(np.isin(vocabulary, terms))
            for terms, min_uses in self.lexicons.values()
        ]
        pattern_hits = [
            pc.match_substring_regex(texts, pattern, ignore_case=True).to_numpy(False)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(lexicon_hits + pattern_hits).astype(float)


def build_covering_lexicons(
    terms: Sequence[str],
    counts: SparseMatrix,
    targets: np.ndarray,
    min_uses: int,
    n_lexicons: int,
) -> dict[str, Lexicon]:
    """Build disjoint lexicons of discriminative terms, each a greedy set cover of toxic documents.

    Each step adds the term that covers the most new toxic documents, with a penalty for clean
    ones, until the gain is too small. Words that only co-occur with abuse add no gain and are skipped.
    """
    matches = _excess_counts(counts, min_uses)
    term_docs = matches._replace(values=np.ones(len(matches.values))).transposed()
    unused = np.ones(len(terms), bool)
    min_support = MIN_WITNESSES if min_uses > 1 else MIN_WITNESSES_FOR_ONE_USE
    lexicons = {}
    for number in range(1, n_lexicons + 1):
        doc_weights = targets - 3 * (1 - targets)
        selected = []
        while (gains := term_docs.times(doc_weights) * unused).max(
            initial=0
        ) >= min_support:
            best = gains.argmax()
            selected.append(terms[best])
            doc_weights[matches.rows[matches.columns == best]] = 0
            unused &= [not _terms_overlap(term, terms[best]) for term in terms]
        if selected:
            lexicons[f"mined_{min_uses}_{number}"] = Lexicon(selected, min_uses)
    return lexicons


def build_high_precision_lexicon(
    terms: Sequence[str], counts: SparseMatrix, targets: np.ndarray
) -> Lexicon:
    """Build a lexicon of non-overlapping, high-precision terms from `terms`, ranked best first."""
    term_docs = counts._replace(values=np.ones(len(counts.values))).transposed()
    n_toxic = term_docs.times(targets)
    n_total = term_docs.times(np.ones(len(targets)))
    is_precise = n_toxic >= np.maximum(
        MIN_TERM_PRECISION * n_total, MIN_WITNESSES_FOR_ONE_USE
    )
    selected = []
    for term in compress(terms, is_precise):
        if not any(_terms_overlap(term, other) for other in selected):
            selected.append(term)
    return Lexicon(selected)


def _terms_overlap(*terms: str) -> bool:
    """Return whether one term is a prefix of the other, so that a word might match both."""
    shorter, longer = sorted((term.rstrip("*") for term in terms), key=len)
    return longer.startswith(shorter)


def _excess_counts(counts: SparseMatrix, min_uses: int) -> SparseMatrix:
    """Subtract `min_uses - 1` from each count, keeping only the positive entries."""
    mask = counts.values >= min_uses
    values = counts.values[mask] - min_uses + 1
    return SparseMatrix(counts.rows[mask], counts.columns[mask], values, counts.shape)

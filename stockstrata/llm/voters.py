"""Lexicon and regex voters: noisy labeling functions for toxicity."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockstrata.llm.arrays import (
    RaggedArray,
    to_ragged_bytes,
    find_words,
    hash_slices,
    mix64,
    parent_indices,
)

# Words that are often, but not always, abusive. Each lexicon's accuracy is estimated from the corpus.
LEXICONS = {
    "insults": """buffoon clown cretin dimwit dumb dumbass fool halfwit idiot idiotic idiots imbecile jerk loser losers
        moron moronic morons stupid""",
    "contempt": "despicable disgusting loathsome pathetic repulsive revolting useless vile worthless",
    "dehumanising": "cockroaches filth garbage lowlife parasites scum scumbag subhuman trash vermin",
    "profanity": "arsehole asshole bastard bitch bullshit dickhead fuck fucked fucker fucking shit wanker",
    "foreign insults": """abschaum arschloch dummkopf mistkerl vollidiot abruti connard crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil pendejo""",
}

# Abusive phrases and writing styles, in RE2 syntax.
PATTERNS = {
    "personal attack": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a piece of|a waste of|so ugly|so dumb)\b",
    "threat": r"(?i)\b(?:(?:kill|hang) yourself|(?:will|'ll|gonna|going to) (?:kill|hurt|beat) you|hope you die)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|screw you|nobody likes you|i hate you)\b",
    "masked swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2})",
    "shouting": r"[A-Z]{4,} [A-Z]{2,}!{2,}",
}

# Each word also yields prefixes of these byte lengths as stems, so that inflected forms match.
STEM_BYTES = (4, 6)

_FILTER_SIZE = 2**18


@dataclass(frozen=True)
class Terms:
    """Hashed terms for a batch of texts. ``place`` indexes each term's source word in the hashed ``words``.

    The two low bits of a term hash distinguish whole words from stems.
    """

    hashes: np.ndarray
    place: np.ndarray
    words: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Extract terms. Words are lowercased runs of ASCII alphanumerics and non-ASCII characters except punctuation."""
        normalized = to_ragged_bytes(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[\x{A0}-\x{BF}\x{2000}-\x{206F}]", " "
            )
        )
        values = normalized.values
        starts, lengths = find_words(
            normalized,
            (values >= 0x80) | (values - ord("a") < 26) | (values - ord("0") < 10),
        )
        hashes = [hash_slices(values, starts.values, lengths) << 2]
        word_idx = [np.arange(len(lengths))]
        for term_type, stem_bytes in enumerate(STEM_BYTES, 1):
            word_idx.append(np.flatnonzero(lengths >= stem_bytes))
            hashes.append(
                hash_slices(
                    values,
                    starts.values[word_idx[-1]],
                    np.full(len(word_idx[-1]), stem_bytes),
                )
                << 2
                | term_type
            )
        return cls(
            np.concatenate(hashes).view(np.int64),
            np.concatenate(word_idx),
            RaggedArray(hashes[0], starts.offsets),
        )

    def among(self, vocabulary: np.ndarray) -> "Terms":
        """Filter to the terms in ``vocabulary``."""
        prefilter = np.zeros(_FILTER_SIZE, bool)
        prefilter[vocabulary & (_FILTER_SIZE - 1)] = True
        candidate_idx = np.flatnonzero(prefilter[self.hashes & (_FILTER_SIZE - 1)])
        match_idx = candidate_idx[np.isin(self.hashes[candidate_idx], vocabulary)]
        return Terms(self.hashes[match_idx], self.place[match_idx], self.words)

    def per_text(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term hash, text index and distinct word form count for each (term, text) pair, sorted by term."""
        text_idx = parent_indices(self.words.lengths)
        n_texts = len(self.words.lengths)
        word_idx = np.flatnonzero(np.bincount(self.place))
        _, first_idx = np.unique(
            mix64(self.words.values[word_idx]).view(np.int64) + text_idx[word_idx],
            return_index=True,
        )
        is_first = np.isin(self.place, word_idx[first_idx], kind="table")
        vocabulary, term_idx = np.unique(self.hashes[is_first], return_inverse=True)
        pairs, form_counts = np.unique(
            term_idx * n_texts + text_idx[self.place[is_first]], return_counts=True
        )
        return vocabulary[pairs // n_texts], pairs % n_texts, form_counts

    def reach(self, min_words: int, min_fraction: float = 0.0) -> np.ndarray:
        """Return a mask of texts where at least ``min_words`` words, and ``min_fraction`` of all words, match a term."""
        match_counts = np.diff(
            np.searchsorted(np.unique(self.place), self.words.offsets)
        )
        return (match_counts >= min_words) & (
            match_counts >= min_fraction * self.words.lengths
        )


@dataclass(frozen=True)
class LexiconVoter:
    """A labeling function that flags a text when enough of its words match ``terms``."""

    name: str
    terms: np.ndarray
    least_words: int = 1
    least_share: float = 0.0


@dataclass(frozen=True)
class Panel:
    """An ordered collection of voters: lexicons first, then patterns."""

    lexicons: Sequence[LexiconVoter]
    patterns: Mapping[str, str]

    @classmethod
    def of(cls, lexicons: Mapping[str, str], patterns: Mapping[str, str]) -> "Panel":
        terms = {
            name: Terms.of(pa.array([words])).hashes for name, words in lexicons.items()
        }
        return cls(
            [
                LexiconVoter(name, hashes[hashes & 3 == 0])
                for name, hashes in terms.items()
            ],
            patterns,
        )

    @property
    def names(self) -> list[str]:
        return [*(voter.name for voter in self.lexicons), *self.patterns]

    def with_learned(self, terms: np.ndarray) -> "Panel":
        """Return a copy with low- and high-threshold voters added for whole words and each stem length in ``terms``."""
        learned_voters = [
            LexiconVoter(
                f"learned {name}, {variant}", terms[terms & 3 == term_type], *thresholds
            )
            for term_type, name in enumerate(
                ["words", *(f"stems of {stem_bytes}" for stem_bytes in STEM_BYTES)]
            )
            for variant, thresholds in {
                "eager": (1, 0.0),
                "cautious": (2, 0.005),
            }.items()
        ]
        return Panel(
            [*self.lexicons, *(voter for voter in learned_voters if voter.terms.size)],
            self.patterns,
        )

    def votes(self, texts: pa.Array, terms: Terms) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per voter."""
        matched = terms.among(
            np.concatenate(
                [np.zeros(0, np.int64), *(voter.terms for voter in self.lexicons)]
            )
        )
        lexicon_votes = [
            matched.among(voter.terms).reach(voter.least_words, voter.least_share)
            for voter in self.lexicons
        ]
        pattern_votes = [
            pc.match_substring_regex(texts, pattern).fill_null(False)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(lexicon_votes + pattern_votes)

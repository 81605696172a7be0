"""Labeling functions for weakly supervised toxicity detection, and the classifier's features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.lexicon_mining import extract_terms
from quarterbook.llm.words import TokenizedTexts, normalize_texts, split_words

# Abusive words in English, German, French and Spanish. A trailing * matches any suffix.
LEXICONS = {
    "stupidity": """
        cretin* dimwit* dumb dumbass fool halfwit* idiot* imbecile* moron* stupid*
        blöd* dumm dummkopf trottel abruti* crétin* débile imbécile* estúpid* imbécil tonto
        """,
    "contempt": """
        clown clowns coward* creep freak jerk liar loser* pathetic useless worthless
        erbärmlich versager minable pathétique inútil patético perdedor
        """,
    "disgust": """
        disgusting filth* garbage parasite* repulsive scum* trash vermin vile
        abschaum ekelhaft widerlich dégoûtant ordure asqueros* basura escoria
        """,
    "profanity": """
        asshole* bastard* bitch* bullshit dickhead* fuck* shit shitty wanker*
        arschloch scheiße wichser connard* merde putain salope cabrón gilipollas mierda
        """,
}
# Regexes for abusive phrases, plus all-caps text and repeated punctuation.
PATTERNS = {
    "name_calling": (
        r"(?i)\byou(?:'re| are)?(?: (?:an?|so|such|just|complete|total))* "
        r"(?:idiot|moron|stupid|dumb|loser|pathetic|worthless|disgusting|ugly)\b"
    ),
    "threat": r"(?i)\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:kill|hurt|destroy) you\b",
    "death_wish": r"(?i)\b(?:kill yourself|drop dead|hope you die|deserves? to die)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|piss off|screw you|nobody likes you)\b",
    "masked_profanity": r"(?i)\b(?:f\*[c*]k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|[i1]d[i1]0t|m0r[o0]n)",
    "shouting": r"(?:[A-Z]{3,}[ !,.]+){4}",
    "exclaiming": r"[!?]{3}",
}
# Mined terms are distributed round-robin across this many additional lexicons.
MINED_LEXICONS = 8

# Smoothing term added to the word count, so a single hit cannot produce a high density.
_PRIOR_WORDS = 100
_BURST_WORDS = 50


class LabelingFunctions:
    """Labeling functions based on fixed lexicons, regexes, mined terms and hit statistics."""

    def __init__(self, mined_terms: Sequence[str]) -> None:
        lexicons = {name: terms.split() for name, terms in LEXICONS.items()}
        lexicons |= {
            f"mined_{n}": mined_terms[n::MINED_LEXICONS] for n in range(MINED_LEXICONS)
        }
        self._lexicons = list(lexicons)
        masks: dict[str, int] = {}
        for bit, terms in enumerate(lexicons.values()):
            masks.update({term: masks.get(term, 0) | 1 << bit for term in terms})
        self._terms = pa.array(list(masks))
        self._masks = np.array(list(masks.values()))

        toxic, clean, features = self._judge(pa.array([""]))
        self.names = [*toxic, *clean]
        self.feature_names = list(features)
        self.sides = np.repeat([1, 0], [len(toxic), len(clean)])

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the vote matrix (1 = fired, 0 = abstained) and features, one row per text."""
        toxic, clean, features = self._judge(texts)
        votes = np.column_stack([*toxic.values(), *clean.values()]).astype(np.int64)
        return votes, np.column_stack(list(features.values())).astype(np.float32)

    def _judge(self, texts: pa.Array) -> tuple[dict, dict, dict]:
        """Compute toxic votes, clean votes and features, each keyed by name."""
        words = split_words(normalize_texts(texts))
        masks = self._lexicon_masks(words)
        hits = np.flatnonzero(masks)
        text_ids = np.searchsorted(words.bounds, hits, "right") - 1

        def count_per_text(ids: np.ndarray) -> np.ndarray:
            return np.bincount(ids, minlength=len(texts))

        density_scale = 100 / (np.diff(words.bounds) + _PRIOR_WORDS)
        n_hits = count_per_text(text_ids)
        density = count_per_text(text_ids) * density_scale
        n_distinct = count_per_text(
            np.unique(np.stack((text_ids, words.ids[hits])), axis=1)[0]
        )
        burst_ends = np.minimum(hits + _BURST_WORDS, words.bounds[text_ids + 1])
        burst = np.zeros(len(texts), np.int64)
        np.maximum.at(
            burst, text_ids, np.searchsorted(hits, burst_ends) - np.arange(len(hits))
        )

        lexicon_hits = {
            name: count_per_text(text_ids[masks[hits] >> bit & 1 == 1])
            for bit, name in enumerate(self._lexicons)
        }
        pattern_matches = {
            name: pc.match_substring_regex(texts, pattern).to_numpy(
                zero_copy_only=False
            )
            for name, pattern in PATTERNS.items()
        }
        toxic = {
            name: count > 0 for name, count in lexicon_hits.items()
        } | pattern_matches
        toxic |= {
            "dense": (n_hits >= 2) & (density >= 0.6),
            "very_dense": density >= 1.2,
            "varied": (n_distinct >= 3) & (density >= 0.3),
            "burst": burst >= 3,
        }
        clean = {
            "no_hits": n_hits == 0,
            "sparse": density < 0.3,
            "one_word": n_distinct == 1,
        }

        features = {"bias": np.ones(len(texts)), "density": np.log1p(density)}
        features |= {"repeats": np.log1p((n_hits - 1).clip(0) * density_scale)}
        features |= {"variety": np.log1p(n_distinct), "burst": np.log1p(burst)}
        features |= {
            name: np.log1p(count * density_scale)
            for name, count in lexicon_hits.items()
        }
        return toxic, clean, features | pattern_matches

    def _lexicon_masks(self, words: TokenizedTexts) -> np.ndarray:
        """Return a bitmask per token, with one bit set for each lexicon that matches it."""
        terms, word_ids = extract_terms(words.distinct)
        term_ids = pc.index_in(terms, self._terms).fill_null(-1).to_numpy()
        masks = np.zeros(len(words.distinct), np.int64)
        np.bitwise_or.at(
            masks, word_ids[term_ids >= 0], self._masks[term_ids[term_ids >= 0]]
        )
        return masks[words.ids]

"""Dense text feature extraction for the toxicity classifier."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.llm.batches import to_list_array, to_python_strings

# Common abusive words in English, German, French and Spanish. Corpus-specific terms are learned from the labels.
SEED_LEXICONS = {
    "insult": """
        asshole bastard bitch cretin dumb dumbass fool idiot idiots imbecile jerk loser losers moron morons pathetic
        scum scumbag stupid ugly worthless abschaum arschloch depp dummkopf trottel vollidiot abruti connard crétin
        imbécile ordure salaud cabrón estúpido gilipollas idiota imbécil pendejo
    """.split(),
    "profanity": """
        bullshit crap damn fuck fucked fucker fucking piss shit shitty scheiße verdammt bordel merde putain
        coño joder mierda
    """.split(),
    "threat": """
        choke hate hurt kill murder punch shoot stab strangle hasse töten umbringen crève déteste tuer matar odio
    """.split(),
}
SECOND_PERSON = """
    u ur you your youre yours yourself yourselves dein deine dich dir du euch toi ton tu vous eres tú usted vosotros
""".split()
# Characters substituted for letters to evade word filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# A learned term is either a whole word or a word prefix followed by `STEM_MARKER`.
STEM_LENGTHS = (3, 4, 5, 6, 7)
STEM_MARKER = "*"
# Minimum term strength for each tier of the learned lexicon.
STRENGTH_TIERS = {"weak": 0.33, "firm": 0.55, "strong": 0.75}

_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»‘’“”„…"
_MAX_VOTES = 4
_PROXIMITY_WORDS = 4
_PASSAGE_WORDS = 200

_LEXICONS = (*SEED_LEXICONS, *STRENGTH_TIERS)
FEATURES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in _LEXICONS
        for measure in ("density", "peak")
    ),
    "second_person_density",
    "addressed_density",
    "second_person_proximity",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_abuse_rate",
)


@dataclass(frozen=True)
class Lexicon:
    """Learned terms and their strength matrix, with one column per lexicon version."""

    terms: pa.Array
    strengths: np.ndarray

    def strengths_of(self, words: pa.Array) -> np.ndarray:
        """Return the maximum strength among matching terms for each word and lexicon version."""
        result = np.zeros((len(words), self.strengths.shape[1]), np.float32)
        stripped = pc.utf8_rtrim(self.terms, STEM_MARKER)
        lengths = np.where(
            _to_numpy_mask(pc.ends_with(self.terms, STEM_MARKER)),
            pc.utf8_length(stripped).to_numpy(),
            0,
        )
        for length in np.unique(lengths).tolist():
            term_ids = np.flatnonzero(lengths == length)
            indices = pc.index_in(
                pc.utf8_slice_codeunits(words, 0, length) if length else words,
                stripped.take(term_ids),
            )
            hits = _to_numpy_mask(indices.is_valid())
            result[hits] = np.maximum(
                result[hits], self.strengths[term_ids[indices.drop_null().to_numpy()]]
            )
        return result


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


class Tokens:
    """Whitespace-delimited tokens of a batch of texts, dictionary-encoded so each distinct token is processed once."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.utf8_split_whitespace(texts.cast(pa.string()))
        is_non_empty = pc.not_equal(token_lists.flatten(), "")
        encoded = token_lists.flatten().filter(is_non_empty).dictionary_encode()
        self.owners = (
            pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
        )
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.spellings = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.cores = pc.utf8_trim(pc.utf8_lower(self.spellings), _PUNCTUATION)
        self.is_irregular = pc.invert(pc.utf8_is_alpha(self.cores))

    def words(self) -> pa.Array:
        """Normalise each distinct token to lowercase letters, decoding leetspeak substitutions."""
        non_alpha = self.cores.filter(self.is_irregular)
        # A trailing run of symbols is punctuation rather than leetspeak, so strip it first.
        decoded = pc.replace_substring_regex(non_alpha, r"[^\pL0-9]{3,}$", "")
        for symbol, letter in LEETSPEAK_MAP.items():
            decoded = pc.replace_substring(decoded, symbol, letter)
        decoded = pc.if_else(
            pc.match_substring_regex(non_alpha, r"\pL"),
            pc.replace_substring_regex(decoded, r"\PL+", ""),
            "",
        )
        return pc.replace_with_mask(self.cores, self.is_irregular, decoded)

    def rate(self, positions: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's tokens that are at the given `positions`."""
        return np.bincount(
            self.owners[positions], minlength=len(self.counts)
        ) / np.maximum(self.counts, 1)

    def positions(self, token_mask: np.ndarray) -> np.ndarray:
        """Return the positions of all occurrences of the distinct tokens selected by `token_mask`."""
        return np.flatnonzero(token_mask[self.codes])

    def greatest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each text's maximum value at the given `positions`, or 0 if it has none."""
        max_values = np.zeros(len(self.counts))
        np.maximum.at(max_values, self.owners[positions], values)
        return max_values

    def apart(self, positions: np.ndarray) -> np.ndarray:
        """Add a large per-text offset to `positions` so that tokens from different texts are never close."""
        return positions + self.owners[positions] * 2.0**32


def term_votes(texts: pa.Array) -> pa.Array:
    """Map each text's words and stems to the number of distinct words that match them, capped at `_MAX_VOTES`.

    Abusive texts tend to use several forms of a stem, a signal that plain document frequency would lose.
    """
    tokens = Tokens(texts)
    words = to_python_strings(tokens.words())
    terms = []
    votes = []
    offsets = [0]
    for codes in np.split(tokens.codes, np.cumsum(tokens.counts)[:-1]):
        distinct_words = set(words[codes]) - {""}
        counts = Counter(distinct_words)
        for length in STEM_LENGTHS:
            counts.update(
                [
                    word[:length] + STEM_MARKER
                    for word in distinct_words
                    if len(word) >= length
                ]
            )
        terms += counts
        votes += counts.values()
        offsets.append(len(terms))
    votes = np.minimum(np.array(votes, np.int32), _MAX_VOTES)
    return pa.MapArray.from_arrays(offsets, pa.array(terms, pa.string()), votes)


def toxicity_features(
    texts: pa.Array, lexicon: Lexicon, versions: np.ndarray
) -> pa.Array:
    """Compute `FEATURES` over each full text, using the lexicon version given for it in `versions`.

    Peak is the maximum hit count in any 200-word sliding window, so surrounding benign text cannot dilute it.
    Proximity is the inverse of the minimum distance between an abusive word and a second-person word.
    """
    tokens = Tokens(texts)
    words = tokens.words()
    hits = [
        tokens.positions(_to_numpy_mask(pc.is_in(words, pa.array(seed))))
        for seed in SEED_LEXICONS.values()
    ]
    strengths = lexicon.strengths_of(words)
    learned_hits = tokens.positions(strengths.any(axis=1))
    hit_strengths = strengths[
        tokens.codes[learned_hits], versions[tokens.owners[learned_hits]]
    ]
    hits += [
        learned_hits[hit_strengths >= min_strength]
        for min_strength in STRENGTH_TIERS.values()
    ]
    columns = []
    for positions in hits:
        offsets = tokens.apart(positions)
        window_counts = np.searchsorted(offsets, offsets + _PASSAGE_WORDS) - np.arange(
            len(offsets)
        )
        columns += [tokens.rate(positions), tokens.greatest(positions, window_counts)]

    abusive_hits = np.unique(np.concatenate(hits))
    pronoun_hits = tokens.positions(
        _to_numpy_mask(pc.is_in(words, pa.array(SECOND_PERSON)))
    )
    offsets = tokens.apart(abusive_hits)
    pronoun_offsets = np.r_[-np.inf, tokens.apart(pronoun_hits), np.inf]
    next_idx = np.searchsorted(pronoun_offsets, offsets)
    distances = np.minimum(
        pronoun_offsets[next_idx] - offsets, offsets - pronoun_offsets[next_idx - 1]
    )
    proximity = np.where(distances < 2**31, 1 / np.maximum(distances, 1), 0)
    addressed_hits = abusive_hits[distances <= _PROXIMITY_WORDS]
    columns += [
        tokens.rate(pronoun_hits),
        tokens.rate(addressed_hits),
        tokens.greatest(abusive_hits, proximity),
    ]

    raw_tokens = tokens.spellings
    style_masks = [
        pc.and_(pc.utf8_is_upper(raw_tokens), pc.greater(pc.utf8_length(words), 1)),
        pc.match_substring(raw_tokens, "!"),
        pc.invert(pc.utf8_is_alnum(raw_tokens)),
        pc.match_substring_regex(tokens.cores, r"\pL[0-9@$!*#_.]+\pL|^[0-9@$]\pL\pL"),
    ]
    style_hits = [tokens.positions(_to_numpy_mask(mask)) for mask in style_masks]
    columns += [
        *map(tokens.rate, style_hits),
        tokens.rate(np.intersect1d(style_hits[-1], abusive_hits)),
    ]
    return to_list_array(np.column_stack(columns), [len(FEATURES)] * len(texts))

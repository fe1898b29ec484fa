"""Dense feature extraction for the toxicity model, vectorized over a block of texts."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerolag.llm.arrays import (
    WordSequence,
    to_binary_array,
    flatten_to_bytes,
    counts_to_offsets,
    repeat_indices,
)

# Common insults and profanity in English, German, French and Spanish. The learned lexicon adds corpus-specific terms.
INSULTS = """
    asshole bastard bitch bullshit creep disgusting dumb fool fuck fucking idiot idiots jerk loser moron pathetic
    scum shit stupid ugly worthless
    arschloch depp dumm scheiße trottel vollidiot
    abruti connard crétin imbécile merde salaud
    cabrón estúpido gilipollas idiota imbécil mierda
""".split()

# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = """
    you your yours yourself u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
""".split()

# Leetspeak characters used in obfuscated words, and the letters they replace.
_DISGUISES, _DISGUISED = b"013457@$", b"oieastas"
_WORD_BYTES = bytes(
    byte > 127 or chr(byte).isalnum() or byte in b"@$*" for byte in range(256)
)
_TYPOGRAPHY = "‘’“”„«»¿¡…–—* "
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_NEARBY_WORDS = 5

# Minimum evidence score for each tier of lexicon terms.
_TIERS = {"weak": 0.0, "fair": 20.0, "strong": 60.0}

FEATURES = [
    "log_words",
    "insult_density",
    *(f"{tier}_{measure}" for tier in _TIERS for measure in ("density", "terms")),
    "best_evidence",
    "evidence_density",
    "second_person_rate",
    "second_person_closeness",
    "addressed_share",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguised_word_rate",
    "stretched_word_rate",
    "single_letter_rate",
]


class Tokens:
    """Dictionary-encoded tokens for a block of texts, so that each distinct spelling is processed only once."""

    def __init__(self, texts: pa.Array):
        words = WordSequence(texts, _WORD_BYTES)
        separators = bytes(byte for byte in range(256) if not _WORD_BYTES[byte])
        token_bytes = np.frombuffer(
            words.data.tobytes().translate(None, separators), np.uint8
        )
        encoded = to_binary_array(
            token_bytes, counts_to_offsets(words.ends - words.starts)
        ).dictionary_encode()
        self.counts = np.diff(words.offsets)
        self.text = repeat_indices(self.counts)
        self.word = encoded.indices.to_numpy().astype(np.int64)
        self.spellings = encoded.dictionary.view(pa.string())
        data, offsets = flatten_to_bytes(
            pc.utf8_trim(pc.utf8_lower(self.spellings), _TYPOGRAPHY)
        )
        normalized = np.frombuffer(
            data.tobytes().translate(bytes.maketrans(_DISGUISES, _DISGUISED)), np.uint8
        )
        self.plain = to_binary_array(normalized, offsets).view(pa.string())

    def terms(self) -> Iterator[tuple[int, pa.Array]]:
        """Yield the vocabulary as whole words (stem length 0), then truncated to each stem length (null if shorter)."""
        yield 0, self.plain
        lengths = pc.utf8_length(self.plain)
        for stem_length in _STEM_LENGTHS:
            yield stem_length, pc.if_else(
                pc.less(lengths, stem_length),
                None,
                pc.utf8_slice_codeunits(self.plain, 0, stem_length),
            )

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum values over each text's tokens, given one value per vocabulary entry."""
        return np.bincount(
            self.text, np.asarray(vocab_values)[self.word], len(self.counts)
        )


def build_feature_matrix(
    texts: pa.Array, lexicon: Mapping[tuple[int, str], float]
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. ``lexicon`` maps (stem length, term) to an evidence score."""
    tokens = Tokens(texts)
    word_counts = np.maximum(tokens.counts, 1)
    is_insult = np.asarray(pc.is_in(tokens.plain, pa.array(INSULTS)))
    evidence = np.maximum(_lookup_evidence(tokens, lexicon), is_insult * _TIERS["fair"])

    features = {
        "log_words": np.log(word_counts),
        "insult_density": tokens.total(is_insult) / word_counts,
    }
    hits = np.flatnonzero((evidence > 0)[tokens.word])
    text_ids, word_ids = divmod(
        np.unique(tokens.text[hits] << 32 | tokens.word[hits]), 2**32
    )
    for tier, threshold in _TIERS.items():
        meets_threshold = evidence[tokens.word[hits]] >= threshold
        features[f"{tier}_density"] = (
            np.bincount(tokens.text[hits], meets_threshold, len(word_counts))
            / word_counts
        )
        features[f"{tier}_terms"] = np.bincount(
            text_ids, evidence[word_ids] >= threshold, len(word_counts)
        )
    features["best_evidence"] = _max_per_text(
        text_ids, evidence[word_ids], len(word_counts)
    )
    features["evidence_density"] = tokens.total(evidence) / word_counts
    features |= _second_person_features(tokens, hits) | _style_features(texts, tokens)
    return np.column_stack([features[name] for name in FEATURES])


def _lookup_evidence(
    tokens: Tokens, lexicon: Mapping[tuple[int, str], float]
) -> np.ndarray:
    """Return the highest evidence score among the lexicon terms matching each vocabulary entry."""
    max_evidence = np.zeros(len(tokens.plain))
    for stem_length, terms in tokens.terms():
        term_scores = {
            term: evidence
            for (length, term), evidence in lexicon.items()
            if length == stem_length
        }
        indices = (
            pc.index_in(terms, pa.array(list(term_scores), pa.string()))
            .fill_null(len(term_scores))
            .to_numpy()
        )
        max_evidence = np.maximum(
            max_evidence, np.array([*term_scores.values(), 0.0])[indices]
        )
    return max_evidence


def _second_person_features(tokens: Tokens, hits: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the rate of second-person words and their proximity to lexicon matches."""
    is_pronoun = np.asarray(pc.is_in(tokens.plain, pa.array(SECOND_PERSON)))
    # Add a large offset per text so that tokens from different texts never count as nearby.
    positions = np.arange(len(tokens.word)) + (tokens.text << 32)
    pronoun_positions = np.concatenate(
        [[-np.inf], positions[is_pronoun[tokens.word]], [np.inf]]
    )
    next_idx = np.searchsorted(pronoun_positions, positions[hits])
    distance = np.minimum(
        pronoun_positions[next_idx] - positions[hits],
        positions[hits] - pronoun_positions[next_idx - 1],
    )
    text_ids = tokens.text[hits]
    num_texts = len(tokens.counts)
    return {
        "second_person_rate": tokens.total(is_pronoun) / np.maximum(tokens.counts, 1),
        "second_person_closeness": _max_per_text(
            text_ids, (distance < 2**31) / (1 + distance), num_texts
        ),
        "addressed_share": np.bincount(text_ids, distance <= _NEARBY_WORDS, num_texts)
        / np.bincount(text_ids, None, num_texts).clip(1),
    }


def _style_features(texts: pa.Array, tokens: Tokens) -> dict[str, np.ndarray]:
    """Compute rates of capitalization, punctuation and obfuscated spelling."""
    data, offsets = flatten_to_bytes(texts)
    raw = data.tobytes()

    def byte_rate(charset: bytes) -> np.ndarray:
        positions = np.flatnonzero(
            np.frombuffer(
                raw.translate(bytes(byte in charset for byte in range(256))), bool
            )
        )
        return np.diff(np.searchsorted(positions, offsets)) / np.maximum(
            np.diff(offsets), 1
        )

    def word_rate(mask: pa.Array) -> np.ndarray:
        return tokens.total(mask) / np.maximum(tokens.counts, 1)

    lengths = pc.utf8_length(tokens.spellings)
    elongation_pattern = "|".join(3 * letter for letter in "abcdefghijklmnopqrstuvwxyz")
    return {
        "capital_rate": byte_rate(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "shouted_word_rate": word_rate(
            pc.and_(pc.utf8_is_upper(tokens.spellings), pc.greater(lengths, 2))
        ),
        "punctuation_rate": byte_rate(b"!?.,;:#%&*"),
        "exclamation_rate": byte_rate(b"!?"),
        "disguised_word_rate": word_rate(
            pc.match_substring_regex(tokens.spellings, "[a-zA-Z][0-9@$*]+[a-zA-Z]")
        ),
        "stretched_word_rate": word_rate(
            pc.match_substring_regex(tokens.plain, elongation_pattern)
        ),
        "single_letter_rate": word_rate(pc.equal(lengths, 1)),
    }


def _max_per_text(
    text_ids: np.ndarray, values: np.ndarray, num_texts: int
) -> np.ndarray:
    max_values = np.zeros(num_texts)
    np.maximum.at(max_values, text_ids, values)
    return max_values

"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on deobfuscated text.

A document's evidence is the total weight of its matched terms per hundred words. Matches inside an
exception phrase are ignored. To stop clean text from diluting an abusive passage, a lexicon can
score a text by its highest-weighted sliding window. The lexicon can be written by hand or learned
from labels.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.llm.arrays import text_batch_slices, to_utf8_bytes
from airtime.llm.corpus import sample_labelled_docs
from airtime.llm.logistic import fit_logistic, log_loss, probability
from airtime.operators.sizing import repartition_if_small
from airtime.scratch import materialize

SAMPLE_ROWS = 30_000
MIN_TOXICITY_SCORE = 0.7

# Candidate window sizes for training, in words. ``None`` means the whole text.
PASSAGE_WORDS = (None, 800, 400, 200)

# Benign phrases containing words that are often insults.
ALLOWED_PHRASES = (
    "clown fish",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
    "garbage collection",
    "dumb terminal",
    "jerk chicken",
)

# Smoothing added to every word count, so a single match doesn't flag a short text.
_PADDING_WORDS = 100

# Cyrillic, Greek and other homoglyphs, keyed by the Latin letter they resemble. The uppercase and
# lowercase forms of a letter can map to different Latin letters.
_HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвΒβ",
    "c": "Ссς",
    "d": "Ԁԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнҺһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "Ӏӏ",
    "m": "МмΜμ",
    "n": "Νηո",
    "o": "ОоΟοՕօ",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υՍս",
    "v": "ν",
    "w": "Ԝԝω",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TABLE = {
    ord(glyph): latin for latin, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_NON_LATIN1_PATTERN = re.compile("[^\0-\xff]+")

# Leetspeak digits and symbols. A symbol is replaced only when followed by a letter or digit.
_DIGITS, _DIGIT_LETTERS = "01345789", "oieastbg"
_SYMBOL_SUBSTITUTIONS = {
    r"@(\w)": r"a\1",
    r"\$(\d*[a-z])": r"s\1",
    r"(\w)!(\w)": r"\1i\2",
}
_SEPARATORS = string.punctuation + "".join(map(chr, range(32)))
_ASCII_TRANSLATION = bytes.maketrans(
    (_DIGITS + _SEPARATORS).encode(), (_DIGIT_LETTERS + " " * len(_SEPARATORS)).encode()
)


@dataclass(frozen=True)
class Lexicon:
    """Term weights, an intercept (the log odds with no matches), and exception phrases.

    A term is a word or a phrase. A trailing ``*`` makes it a prefix match.
    If ``passage_words`` is set, longer texts use their highest-weighted window of that many words.
    """

    weights: Mapping[str, float]
    intercept: float = -4.0
    exceptions: Sequence[str] = ALLOWED_PHRASES
    passage_words: int | None = None


def normalize_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text as deobfuscated lowercase words, separated and padded by single spaces.

    Removes invisible characters and maps styled letters, homoglyphs and digits within words to
    plain letters. Numbers and punctuation are treated as separators. Accents are preserved.
    """
    for batch_slice in text_batch_slices(texts):
        normalized = [
            _normalize_unicode(text or "").lower()
            for text in texts[batch_slice].tolist()
        ]
        normalized = pc.replace_substring_regex(
            pa.array(normalized, pa.large_string()), r"\p{Cf}", ""
        )
        normalized = pc.replace_substring_regex(
            normalized, r"\b\d+\b|[^\x00-\x7f\pL\pN\pM]", " "
        )
        for pattern, replacement in _SYMBOL_SUBSTITUTIONS.items():
            normalized = pc.replace_substring_regex(normalized, pattern, replacement)
        for row in to_utf8_bytes(normalized):
            padded = b" %b " % row.translate(_ASCII_TRANSLATION)
            while b"  " in padded:
                padded = padded.replace(b"  ", b" ")
            yield padded.decode()


def _normalize_unicode(text: str) -> str:
    normalized = unicodedata.normalize("NFKC", text)
    return _NON_LATIN1_PATTERN.sub(
        lambda match: match[0].translate(_HOMOGLYPH_TABLE), normalized
    )


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Return the probability that a text is toxic. Null and empty texts use only the intercept."""
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    exceptions = list(lexicon.exceptions)
    passage_words = lexicon.passage_words

    @F.arrow_udf("double")
    def lexicon_evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(terms, exceptions)
        for texts in batches:
            doc_densities = (
                matcher.find(text).densities(weights, passage_words)
                for text in normalize_texts(texts)
            )
            weighted_sums = [
                sum(weights[term_id] * densities[term_id] for term_id in densities)
                for densities in doc_densities
            ]
            yield pa.array(weighted_sums, pa.float64())

    return probability(lexicon.intercept + lexicon_evidence(text))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a toxicity ``score`` column, replacing any existing column of that name.

    Reads only ``text``, without truncation, and treats null as empty. Duplicates are all scored.
    """
    return repartition_if_small(docs).withColumn(
        "score", toxicity_score(F.col("text"), lexicon)
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = MIN_TOXICITY_SCORE
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return repartition_if_small(docs).filter(
        toxicity_score(F.col("text"), lexicon) < threshold
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    exceptions: Sequence[str] = ALLOWED_PHRASES,
    passage_words: Sequence[int | None] = PASSAGE_WORDS,
) -> Lexicon:
    """Train on ``labels.toxic`` using up to ``sample_rows`` documents outside the held-out fold.

    Candidates are the words and stems significantly associated with toxic documents. Their bigrams
    that are significantly associated with clean documents are added to ``exceptions``. Logistic
    regression then fits the weights, downweighting words that merely co-occur with insults.
    The window size in ``passage_words`` with the lowest log loss is chosen; ties go to the first.
    With no labels or only one class, the lexicon is empty and all texts get the same score.
    """
    sample_df = repartition_if_small(
        materialize(sample_labelled_docs(docs, labels, "toxic", sample_rows), "sample")
    )
    terms = _find_toxic_terms(sample_df)
    exceptions = (*exceptions, *_find_exception_phrases(sample_df, terms, exceptions))

    @F.arrow_udf("array<map<int, double>>")
    def term_densities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(terms, exceptions)
        uniform_weights = [1.0] * len(terms)
        for texts in batches:
            doc_matches = map(matcher.find, normalize_texts(texts))
            densities = [
                [
                    matches.densities(uniform_weights, window_size)
                    for window_size in passage_words
                ]
                for matches in doc_matches
            ]
            yield pa.array(densities, pa.list_(pa.map_(pa.int32(), pa.float64())))

    table = sample_df.select(
        "doc_id", "label", term_densities("text").alias("terms")
    ).toArrow()
    table = table.sort_by("doc_id")
    densities = table["terms"].combine_chunks()
    targets = table["label"].to_numpy().astype(np.float64)
    fits = {
        window_size: _fit_term_weights(
            pc.list_element(densities, i), targets, len(terms)
        )
        for i, window_size in enumerate(passage_words)
    }
    best_size = min(fits, key=lambda window_size: fits[window_size].loss)
    weights = {
        term: weight
        for term, weight in zip(terms, fits[best_size].weights.tolist())
        if weight
    }
    return Lexicon(weights, fits[best_size].intercept, exceptions, best_size)


class _FitResult(NamedTuple):
    intercept: float
    weights: np.ndarray
    loss: float


def _fit_term_weights(
    doc_densities: pa.MapArray, labels: np.ndarray, n_terms: int
) -> _FitResult:
    """Fit one weight per term from the term densities of the labelled documents."""
    row_indices = np.repeat(
        np.arange(len(doc_densities)),
        np.diff(doc_densities.offsets) if len(doc_densities) else 0,
    )
    term_ids = doc_densities.keys.to_numpy()
    densities = doc_densities.items.to_numpy()
    end_offsets = np.cumsum(np.bincount(term_ids, minlength=n_terms))
    indices_by_term = np.split(np.argsort(term_ids, kind="stable"), end_offsets)[:-1]
    features = [
        (row_indices[indices], densities[indices]) for indices in indices_by_term
    ]
    intercept, weights = fit_logistic(
        features, labels, lasso=0.05, ridge=0.01, non_negative=True
    )
    margins = intercept + np.bincount(
        row_indices, weights[term_ids] * densities, len(labels)
    )
    return _FitResult(intercept, weights, log_loss(margins, labels))


class _Matches(NamedTuple):
    """Ordered term matches in a text of ``n_words`` words, with the word index where each ends."""

    terms: list[int]
    places: list[int]
    n_words: int

    def densities(
        self, weights: Sequence[float], passage_words: int | None
    ) -> dict[int, float]:
        """Return term frequencies per hundred words in the text or its highest-weighted window."""
        term_ids, window_size = self.terms, min(
            self.n_words, passage_words or self.n_words
        )
        if term_ids and window_size < self.n_words:
            cumulative_weights = np.cumsum(
                [0, *(weights[term_id] for term_id in term_ids)]
            )
            # A window's terms change only where a match enters or leaves, so check only those.
            positions = np.array(self.places)
            starts = np.append(positions - window_size + 1, positions + 1).clip(
                0, self.n_words - window_size
            )
            lo, hi = (
                np.searchsorted(positions, np.append(0, starts) + offset)
                for offset in (0, window_size)
            )
            best_window = np.argmax(cumulative_weights[hi] - cumulative_weights[lo])
            term_ids = term_ids[lo[best_window] : hi[best_window]]
        scale = 100 / (window_size + _PADDING_WORDS)
        return {term_id: count * scale for term_id, count in Counter(term_ids).items()}


class _Matcher:
    """Aho-Corasick matcher for terms and exceptions. Spaces in patterns mark word boundaries."""

    def __init__(self, terms: Sequence[str], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        phrases = [*terms, *exceptions]
        for i, (phrase, pattern) in enumerate(
            zip(phrases, normalize_texts(pa.array(phrases, "str")))
        ):
            if pattern.strip():
                pattern = pattern.rstrip() if phrase.endswith("*") else pattern
                term_id = i if i < len(terms) else None
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def find(self, normalized_text: str) -> _Matches:
        """Return the term matches in normalized text, excluding those inside exception phrases."""
        result = _Matches([], [], normalized_text.count(" ") - 1)
        matches = (
            list(self._automaton.iter(normalized_text)) if len(self._automaton) else []
        )
        if not matches:
            return result
        exception_mask = bytearray(len(normalized_text))
        for end, (term_id, length) in matches:
            if term_id is None:
                exception_mask[end + 1 - length : end + 1] = b"\1" * length
        word_index, prev_end = -1, 0
        for end, (term_id, length) in matches:
            if not all(exception_mask[end + 1 - length : end + 1]):
                word_index = word_index + normalized_text.count(" ", prev_end, end)
                prev_end = end
                result.terms.append(term_id)
                result.places.append(word_index)
        return result


def _find_toxic_terms(sample_df: DataFrame) -> list[str]:
    """Return the words and stems significantly associated with toxic documents."""

    def explode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[batch_slice] for batch_slice in text_batch_slices(batch["text"])
            ):
                words = [
                    list(set(text.split())) for text in normalize_texts(rows["text"])
                ]
                words = pa.array(words, pa.list_(pa.string()))
                label = rows["label"].take(pc.list_parent_indices(words))
                yield pa.record_batch({"word": words.flatten(), "label": label})

    doc_words_df = sample_df.mapInArrow(explode_words, "word string, label int")
    word_counts_df = materialize(
        doc_words_df.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.count("*").alias("uses")
        ),
        "words",
    )
    n_toxic, n_total, vocab_size = word_counts_df.agg(
        F.sum("toxic"), F.sum("uses"), F.count("*")
    ).first()
    if not n_toxic or n_toxic == n_total:
        return []
    word = F.col("word")
    stems = (
        F.when(
            F.length(word) >= stem_length,
            F.concat(word.substr(1, stem_length), F.lit("*")),
        )
        for stem_length in range(4, 9)
    )
    term_counts_df = (
        word_counts_df.withColumn(
            "term", F.explode(F.array_compact(F.array(word, *stems)))
        )
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("uses").alias("uses"),
            F.count_if(F.col("toxic") > 0).alias("forms"),
        )
    )
    base_rate = n_toxic / n_total
    toxic_terms_df = (
        term_counts_df.filter(~F.col("term").endswith("*") | (F.col("forms") >= 3))
        .filter(2 * F.col("toxic") > (1 + base_rate) * F.col("uses"))
        .filter(_log_likelihood_ratio(base_rate) > np.log(vocab_size))
        .select(-_log_likelihood_ratio(base_rate), "term")
    )
    return [term for _, term in sorted(toxic_terms_df.collect())]


def _find_exception_phrases(
    sample_df: DataFrame, terms: list[str], exceptions: Sequence[str]
) -> list[str]:
    """Return the bigrams that contain a term but occur mostly in clean documents."""

    @F.arrow_udf("array<string>")
    def term_contexts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _Matcher(terms, exceptions)

        def extract_bigrams(normalized_text: str) -> list[str]:
            starts = {
                position - offset
                for position in matcher.find(normalized_text).places
                for offset in (0, 1)
            }
            words = normalized_text.split(" ")[1:-1] if starts else []
            return list(
                {" ".join(words[i : i + 2]) for i in starts if 0 <= i < len(words) - 1}
            )

        for texts in batches:
            yield pa.array(
                list(map(extract_bigrams, normalize_texts(texts))),
                pa.list_(pa.string()),
            )

    if not terms:
        return []
    bigrams_df = sample_df.select(
        "label", F.explode(term_contexts("text")).alias("phrase")
    )
    counts_df = bigrams_df.groupBy("phrase").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("uses")
    )
    counts_df = materialize(counts_df, "contexts")
    n_toxic, n_total, n_phrases = counts_df.agg(
        F.sum("toxic"), F.sum("uses"), F.count("*")
    ).first()
    if not n_toxic or n_toxic == n_total:
        return []
    is_clean = 10 * F.col("toxic") < F.col("uses")
    exceptions_df = counts_df.filter(
        is_clean & (_log_likelihood_ratio(n_toxic / n_total) > np.log(n_phrases))
    )
    return sorted(row.phrase for row in exceptions_df.collect())


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of ``toxic`` out of ``uses`` against ``base_rate``."""
    outcomes = (F.col("toxic"), base_rate), (
        F.col("uses") - F.col("toxic"),
        1 - base_rate,
    )
    return sum(
        F.zeroifnull(observed * F.log(observed / (F.col("uses") * rate)))
        for observed, rate in outcomes
    )

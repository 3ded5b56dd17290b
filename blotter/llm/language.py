"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from a word's affixes, character n-grams and lexicon membership. Learned
transition scores link adjacent words, and forward-backward gives each word a probability per
language. This segments code-switched text into spans and yields each document's dominant language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cluster import collect_bounded
from blotter.llm import crf
from blotter.llm.batches import decode_utf8, apply_text_udf
from blotter.llm.corpus import is_sampled
from blotter.llm.word_features import FEATURE_BITS, Vocabulary, TokenizedTexts
from blotter.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# The model takes 1 MiB per language and is broadcast to every executor.
MAX_LANGUAGES = 256

_PREDICTION_FIELDS = "lang_pred: string, score: double"
_SPANS_FIELD = "spans: array<struct<start: long, end: long, lang: string>>"

_PASSAGE_PATTERN = r"(?s)\p{L}(?:.{0,118}\p{L}(?![\p{L}\p{M}])|.{0,119})"
_PASSAGES_PER_CHAIN = 4
_CHAINS_PER_STEP = 32
_MIN_STEPS = 100
_EPOCHS = 2
_LEARNING_RATE = 0.05
_MIN_LEXICON_COUNT = 3


@dataclass(frozen=True)
class LanguageModel:
    """Per-language CRF weights for hashed features, lexicon membership and transitions.

    `lexicon` holds the sorted hashes of all lexicon words, and `listed_in` flags their languages.
    """

    languages: list[str]
    weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    listed_in: np.ndarray

    def emissions(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return the emission scores, with shape (languages, words)."""
        scores = self.lexicon_weights @ self.lexicon_features(vocabulary)
        for word_ids, feature_ids in vocabulary.features():
            for lang_scores, weights in zip(scores, self.weights):
                lang_scores += np.bincount(
                    word_ids, weights[feature_ids], len(lang_scores)
                )
        return scores

    def lexicon_features(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return a (lexicons, words) membership matrix, plus a final row of ones for the bias."""
        hashes = vocabulary.hashes()
        idx = np.searchsorted(self.lexicon, hashes) % len(self.lexicon)
        in_lexicon = self.listed_in[:, idx] & (self.lexicon[idx] == hashes)
        return np.vstack([in_lexicon, np.ones(len(hashes))]).astype(np.float32)

    def label(self, texts: list[str], with_spans: bool = False) -> list[tuple]:
        """Predict each text's dominant language and its expected fraction of the words."""
        if not self.languages:
            return [(UNDETERMINED, 0.0, [])[: 2 + with_spans]] * len(texts)
        tokens = TokenizedTexts.of(texts)
        emissions = self.emissions(tokens.vocabulary)[:, tokens.numbers]
        marginals, _ = crf.forward_backward(emissions, self.transitions, tokens.counts)
        predictions = []
        ends = tokens.counts.cumsum().tolist()
        for text, token_slice in zip(texts, map(slice, [0, *ends], ends)):
            if not any(map(str.isalpha, text)):
                predictions.append((UNDETERMINED, 0.0, []))
                continue
            scores = marginals[:, token_slice].mean(axis=1, dtype=float)
            spans = (
                self._spans(marginals[:, token_slice], tokens.spans[token_slice])
                if with_spans
                else None
            )
            predictions.append(
                (self.languages[scores.argmax()], min(round(scores.max(), 4), 1), spans)
            )
        return [prediction[: 2 + with_spans] for prediction in predictions]

    def _spans(
        self, marginals: np.ndarray, word_spans: np.ndarray
    ) -> list[tuple[int, int, str]]:
        lang_ids = marginals.argmax(axis=0)
        first_idx = np.flatnonzero(np.diff(lang_ids, prepend=-1))
        last_idx = np.append(first_idx[1:], len(lang_ids)) - 1
        span_langs = [self.languages[lang_id] for lang_id in lang_ids[first_idx]]
        return list(zip(word_spans[first_idx, 0], word_spans[last_idx, 1], span_langs))


def identify_language(
    docs: DataFrame, model: LanguageModel, with_spans: bool = False
) -> DataFrame:
    """Return all input rows and columns, with `language` predicted from each row's full text.

    `language` is a struct of `lang_pred`, the language with the highest expected word count (ties
    broken by name), and `score`, its fraction of the words. With `with_spans` it also has `spans`:
    runs of words in the same language, as code point offsets. Null texts and texts without letters
    get `und` with score 0, as does every text if the model has no languages. Duplicate rows get the
    same result, and the input may be empty.
    """
    return docs.withColumn(
        "language", _predict_language(docs.sparkSession, model, with_spans)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows, unchanged, where one known language covers at least `min_score` of the words.

    A model with no languages can't score texts, so it only drops those without letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    language = _predict_language(docs.sparkSession, model, with_spans=False)
    return docs.filter(language["score"] >= max(min_score, math.ulp(0)))


def fit_language_model(
    labelled_df: DataFrame,
    docs_per_lang: int = 1000,
    max_passages: int = 4000,
    seed: int = 0,
) -> LanguageModel:
    """Train on documents labelled with `lang`, ignoring those with no label or no letters.

    For each language, about `docs_per_lang` documents are sampled and split into passages of up to
    120 characters, of which at most `max_passages` are used. Passages are spliced into synthetic
    code-switched sequences, so the model can learn transitions within and across languages from
    document-level labels.
    """
    labelled_df = labelled_df.filter(F.col("lang").isNotNull())
    lang_counts = collect_bounded(
        labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    fractions = F.create_map(
        *[F.lit(v) for lang, n in lang_counts for v in (lang, docs_per_lang / n)]
    )
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE_PATTERN), 0))
    sampled_df = labelled_df.filter(
        is_sampled(fractions.cast("map<string, double>")[F.col("lang")])
    )
    candidates_df = sampled_df.select("lang", passage.alias("passage")).distinct()
    random_order = [F.xxhash64(F.lit(seed), "passage"), "passage"]
    sample = top_n_per_group(
        candidates_df, random_order, max_passages, ["lang"]
    ).toArrow()
    return train_on_passages(
        sorted(zip(sample["lang"].to_pylist(), sample["passage"].to_pylist())), seed
    )


def train_on_passages(passages: list[tuple[str, str]], seed: int = 0) -> LanguageModel:
    """Fit the model to spliced (language, text) passages by maximum likelihood, using AdaGrad."""
    languages, labels = np.unique([lang for lang, _ in passages], return_inverse=True)
    texts = [text for _, text in passages]
    n_langs = len(languages)
    shapes = (n_langs, 2**FEATURE_BITS), (n_langs, n_langs + 1), (n_langs, n_langs)
    parameters = [np.zeros(shape, np.float32) for shape in shapes]
    model = LanguageModel(
        languages.tolist(), *parameters, *_build_lexicons(texts, labels, n_langs)
    )
    if n_langs < 2:
        return model

    rng = np.random.default_rng(seed)
    accumulators = [np.full(shape, 1e-3, np.float32) for shape in shapes]
    batch_size = _CHAINS_PER_STEP * _PASSAGES_PER_CHAIN
    for _ in range(max(_MIN_STEPS, _EPOCHS * len(texts) // batch_size)):
        batch_idx = _sample_spliced_passages(labels, rng)
        active_features, grads = _compute_batch_gradients(
            model, [texts[i] for i in batch_idx], labels[batch_idx]
        )
        # The few dense weights need larger updates than the many sparse n-gram weights.
        updates = zip(
            parameters, accumulators, grads, (active_features, ..., ...), (1, 4, 8)
        )
        for weights, accumulator, grad, columns, lr_scale in updates:
            accumulator[:, columns] += grad**2
            weights[:, columns] -= (
                lr_scale * _LEARNING_RATE * grad / np.sqrt(accumulator[:, columns])
            )
    return model


def _predict_language(
    spark: SparkSession, model: LanguageModel, with_spans: bool
) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        spark,
        lambda texts: model_bc.value.label(
            [decode_utf8(text) for text in texts], with_spans
        ),
        (
            f"struct<{_PREDICTION_FIELDS}, {_SPANS_FIELD}>"
            if with_spans
            else f"struct<{_PREDICTION_FIELDS}>"
        ),
    )


def _build_lexicons(
    texts: list[str], labels: np.ndarray, n_langs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a lexicon of frequent words per language. Rare words would only cause overfitting."""
    lang_lexicons = []
    for label in range(n_langs):
        tokens = TokenizedTexts.of([texts[i] for i in np.flatnonzero(labels == label)])
        lang_lexicons.append(
            tokens.vocabulary.hashes()[
                np.bincount(tokens.numbers) >= _MIN_LEXICON_COUNT
            ]
        )
    lexicon = np.unique(np.concatenate([np.zeros(1, np.uint64), *lang_lexicons]))
    return lexicon, np.array([np.isin(lexicon, hashes) for hashes in lang_lexicons])


def _sample_spliced_passages(
    labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample the passage indices for one mini-batch, resampling the language every two passages."""
    counts = np.bincount(labels)
    by_language = np.argsort(labels, kind="stable")
    lang_ids = rng.integers(
        len(counts), size=_CHAINS_PER_STEP * _PASSAGES_PER_CHAIN // 2
    ).repeat(2)
    return by_language[counts.cumsum()[lang_ids] - 1 - rng.integers(counts[lang_ids])]


def _compute_batch_gradients(
    model: LanguageModel, texts: list[str], labels: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the batch's active features, and the feature, lexicon and transition gradients."""
    tokens = TokenizedTexts.of(texts)
    vocabulary = tokens.vocabulary
    lengths = tokens.counts.reshape(_CHAINS_PER_STEP, -1).sum(axis=1)
    emissions = model.emissions(vocabulary)[:, tokens.numbers]
    emission_grad, transition_grad = crf.compute_gradients(
        emissions, model.transitions, lengths, labels.repeat(tokens.counts)
    )
    word_grad = np.array([np.bincount(tokens.numbers, row) for row in emission_grad])
    word_ids, feature_ids = map(np.concatenate, zip(*vocabulary.features()))
    active_features, feature_ids = np.unique(feature_ids, return_inverse=True)
    feature_grad = np.array(
        [np.bincount(feature_ids, row[word_ids]) for row in word_grad]
    )
    return active_features, [
        feature_grad,
        word_grad @ model.lexicon_features(vocabulary).T,
        transition_grad,
    ]

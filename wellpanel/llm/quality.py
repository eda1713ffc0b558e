"""Document quality scoring by weak supervision, where heuristic rules vote instead of acting as hard filters.

Each rule checks one text metric and votes good, votes bad or abstains. Expectation-maximization estimates each rule's
accuracy from the votes across the corpus, and documents are filtered on their posterior probability of being good.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpanel.llm.expressions import WHITE_SPACE
from wellpanel.llm.kernels import make_text_udf
from wellpanel.llm.label_model import LabelModel, fit_class_conditional, cast_vote
from wellpanel.llm.shingles import (
    CASE_SENSITIVE_MAP,
    CharacterMap,
    Hashes,
    concat_code_points,
    hash_words,
    is_combining_mark,
    mix64,
    hash_windows,
)
from wellpanel.sources.workspace import materialize

# Hard limits: a text that violates either is rejected regardless of the rule votes.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

_REPEAT_WINDOW = 5
_SYMBOLS = "#*$%&|<>"
_SENTENCE_ENDS = tuple(".!?:;\"')”»…。！？")
_SPACE, _SMALL_LETTER, _CAPITAL, _DIGIT, _SYMBOL, _EXCLAMATION, _OTHER_SIGN = range(7)
_METRIC_NAMES = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_letters n_capitals n_exclamations n_doubled_signs "
    "n_lone_signs n_signs n_commonest_word n_stutters n_lines n_finished_lines"
).split()


def score_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return ``doc_id``, the text metrics, ``quality``, ``base_failed`` and ``kept`` for each row of ``docs``.

    ``quality`` is the probability that the text is good. ``base_failed`` flags texts with fewer than 10 words or
    more than 20% repeated words. ``kept`` is true for unflagged texts with a quality of at least ``min_probability``.

    A null text has no words and therefore fails. Duplicate rows each count toward the fit and get the same result.
    Only the ``doc_id`` and ``text`` columns are read.
    """
    metrics_df = materialize(compute_text_metrics(docs))
    return _with_quality_scores(metrics_df, fit_rules(metrics_df), min_probability)


def filter_by_quality(
    docs: DataFrame, label_model: LabelModel | None = None, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all columns unchanged.

    By default, ``label_model`` is fitted on ``docs``. Each text is scored within its own row, so no text is
    shuffled and ids may be null or duplicated. Null and empty texts are dropped.
    """
    if label_model is None:
        label_model = fit_rules(compute_text_metrics(docs))
    metrics_df = docs.select(F.struct("*").alias("row"), _metrics_column()).select(
        "row", "figures.*"
    )
    return (
        _with_quality_scores(metrics_df, label_model, min_probability)
        .filter("kept")
        .select("row.*")
    )


def _with_quality_scores(
    metrics_df: DataFrame, label_model: LabelModel, min_probability: float
) -> DataFrame:
    votes = list(rule_votes().values())
    word_count = F.col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    scored_df = metrics_df.withColumns(
        {"quality": label_model.posterior_column(votes), "base_failed": base_failed}
    )
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def rule_votes() -> dict[str, Column]:
    """Return each rule's vote over the text metrics. A rule abstains between its thresholds or if the text is too short."""

    def ratio(numerator: str, denominator: str, min_denominator: int = 1) -> Column:
        return F.when(
            F.col(denominator) >= min_denominator, F.col(numerator) / F.col(denominator)
        )

    def threshold_vote(
        metric: Column, good_threshold: float, bad_threshold: float
    ) -> Column:
        return cast_vote(metric <= good_threshold, metric > bad_threshold)

    mean_word_length = ratio("word_chars", "n_words", MIN_WORDS)
    return {
        "symbols": threshold_vote(ratio("n_symbols", "n_words"), 0.02, 0.1),
        "lone_signs": threshold_vote(ratio("n_lone_signs", "n_words"), 0.05, 0.2),
        "doubled_signs": threshold_vote(ratio("n_doubled_signs", "n_words"), 0.02, 0.2),
        "exclamations": threshold_vote(ratio("n_exclamations", "n_words"), 0.05, 0.3),
        "signs": threshold_vote(ratio("n_signs", "word_chars"), 0.1, 0.25),
        "capitals": threshold_vote(ratio("n_capitals", "n_letters"), 0.2, 0.5),
        "word_length": cast_vote(
            mean_word_length.between(3.5, 9), ~mean_word_length.between(2.5, 12)
        ),
        "commonest_word": threshold_vote(
            ratio("n_commonest_word", "n_words", 2 * MIN_WORDS), 0.15, 0.3
        ),
        "stutters": threshold_vote(ratio("n_stutters", "n_words"), 0.05, 0.3),
        "repeated_words": threshold_vote(ratio("n_repeat_words", "n_words"), 0.05, 0.2),
        "repeated_lines": threshold_vote(ratio("n_dup_lines", "n_lines", 3), 0.1, 0.3),
        "unfinished_lines": threshold_vote(
            1 - ratio("n_finished_lines", "n_lines", 3), 0.3, 0.8
        ),
    }


def fit_rules(metrics_df: DataFrame) -> LabelModel:
    """Estimate each rule's accuracy from the votes on all rows. Collects at most ``3 ** n_rules`` rows to the driver."""
    votes = [vote.alias(name) for name, vote in rule_votes().items()]
    pattern_counts = np.array(
        metrics_df.groupBy(*votes).count().collect(), np.int64
    ).reshape(-1, len(votes) + 1)
    pattern_counts = np.unique(pattern_counts, axis=0)
    return fit_class_conditional(pattern_counts[:, :-1], pattern_counts[:, -1])


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the rules' input metrics, computed over the full text. Words are split on ASCII whitespace.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` the words in 5-grams that occur more than once.
    """
    return docs.select("doc_id", _metrics_column()).select("doc_id", "figures.*")


def _metrics_column() -> Column:
    return make_text_udf(
        _compute_batch_metrics, ", ".join(f"{name} long" for name in _METRIC_NAMES)
    )("text").alias("figures")


def _classify_character(character: str) -> int:
    if character.isalpha() or is_combining_mark(character):
        return _CAPITAL if character.isupper() else _SMALL_LETTER
    explicit_classes = ((WHITE_SPACE, _SPACE), (_SYMBOLS, _SYMBOL), ("!", _EXCLAMATION))
    default_class = _DIGIT if character.isalnum() else _OTHER_SIGN
    return next(
        (
            char_class
            for characters, char_class in explicit_classes
            if character in characters
        ),
        default_class,
    )


_CHAR_CLASSES = CharacterMap(_classify_character)


def _compute_batch_metrics(batch: pa.Array) -> pa.Array:
    texts = batch.to_pylist()
    codepoints, text_starts = concat_code_points(texts)
    metrics = _compute_character_metrics(
        codepoints, text_starts
    ) | _compute_word_metrics(hash_words(CASE_SENSITIVE_MAP(codepoints), text_starts))
    metrics |= dict(
        zip(
            ("n_lines", "n_dup_lines", "n_finished_lines"),
            zip(*map(_compute_line_metrics, texts)),
        )
    )
    return pa.StructArray.from_arrays(
        [pa.array(metrics[name], pa.int64()) for name in _METRIC_NAMES], _METRIC_NAMES
    )


def _compute_character_metrics(
    codepoints: np.ndarray, text_starts: np.ndarray
) -> dict[str, np.ndarray]:
    classes = _CHAR_CLASSES(codepoints).astype(np.uint8)
    is_space = classes == _SPACE
    is_punctuation = classes >= _SYMBOL
    masks = {
        "word_chars": ~is_space,
        "n_symbols": classes == _SYMBOL,
        "n_letters": (classes == _SMALL_LETTER) | (classes == _CAPITAL),
        "n_capitals": classes == _CAPITAL,
        "n_exclamations": classes == _EXCLAMATION,
        "n_signs": is_punctuation,
        "n_doubled_signs": is_punctuation & (codepoints == np.roll(codepoints, 1)),
        "n_lone_signs": is_punctuation & np.roll(is_space, 1) & np.roll(is_space, -1),
    }
    return {
        name: np.add.reduceat(mask, text_starts, dtype=np.int32)
        for name, mask in masks.items()
    }


def _compute_word_metrics(words: Hashes) -> dict[str, np.ndarray]:
    distinct_words, counts = words.counted()
    max_word_counts = np.zeros(words.row_count, np.int64)
    np.maximum.at(max_word_counts, distinct_words.rows, counts)

    ngrams, ngram_starts = hash_windows(words, _REPEAT_WINDOW)
    row_ngram_keys = ngrams.values + mix64(ngrams.rows.astype(np.uint64))
    _, inverse, ngram_counts = np.unique(
        row_ngram_keys, return_inverse=True, return_counts=True
    )
    in_repeated_ngram = np.zeros(len(words.values), bool)
    in_repeated_ngram[
        ngram_starts[ngram_counts[inverse] > 1, np.newaxis] + np.arange(_REPEAT_WINDOW)
    ] = True
    is_consecutive_repeat = (np.diff(words.values) == 0) & (np.diff(words.rows) == 0)
    return {
        "n_words": words.sizes(),
        "n_commonest_word": max_word_counts,
        "n_repeat_words": np.bincount(
            words.rows[in_repeated_ngram], minlength=words.row_count
        ),
        "n_stutters": np.bincount(
            words.rows[1:][is_consecutive_repeat], minlength=words.row_count
        ),
    }


def _compute_line_metrics(text: str) -> tuple[int, int, int]:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines),
    )

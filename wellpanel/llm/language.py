"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a text, by rank. A document is assigned the language whose
profile has the smallest out-of-place distance to its own. The n-grams have one to three characters and are extracted
from lowercased runs of letters, padded with a boundary marker at each end.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellpanel.llm.kernels import (
    cache_per_worker,
    iter_batch_slices,
    make_text_udf,
    limit_arrow_batch_size,
)
from wellpanel.llm.shingles import (
    CharacterMap,
    code_points,
    is_combining_mark,
    lower_code_point,
)
from wellpanel.operators.columns import unique_column_name

UNDETERMINED = "und"

# Profiles are broadcast, so cap their number. More distinct labels suggest the column does not contain languages.
_MAX_LANGUAGES = 2_000
# Three 21-bit code points fit in one 64-bit integer, so n-grams are counted without hash collisions.
_CODE_POINT_BITS = 21
# Counting uses about 100 bytes of memory per character, so long texts are processed in chunks.
_STRETCH_CHARS = 2**18
_BOUNDARY = ord(" ")
_LETTERS = CharacterMap(
    lambda c: lower_code_point(c) if c.isalpha() or is_combining_mark(c) else _BOUNDARY
)


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles, stored as parallel arrays of (n-gram, language index, rank) sorted by n-gram."""

    languages: list[str]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str, document_size: int) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance and its score, 1 - distance / max distance."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = count_ngrams(text)
        doc_profile = ngrams[np.argsort(-counts, kind="stable")[:document_size]]
        match_starts = np.searchsorted(self.grams, doc_profile)
        match_counts = np.searchsorted(self.grams, doc_profile, "right") - match_starts
        doc_ranks = np.repeat(np.arange(len(doc_profile)), match_counts)
        match_indices = (
            np.arange(len(doc_ranks))
            + (match_starts - np.cumsum(match_counts) + match_counts)[doc_ranks]
        )
        # A missing n-gram gets the maximum penalty (the profile size), so only shared n-grams reduce the distance.
        ngram_scores = np.maximum(
            self.size - np.abs(self.ranks[match_indices] - doc_ranks), 0
        )
        lang_scores = np.bincount(
            self.owners[match_indices], ngram_scores, len(self.languages)
        )
        return self.languages[lang_scores.argmax()], float(
            lang_scores.max() / (self.size * len(doc_profile))
        )


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of the full text, encoded as sorted integers, and their counts."""
    padded = f" {text}  "
    starts = range(0, len(text) + 1, _STRETCH_CHARS)
    return reduce(
        _merge_counts,
        (
            _count_chunk_ngrams(padded[start : start + _STRETCH_CHARS + 2])
            for start in starts
        ),
    )


def _count_chunk_ngrams(chunk: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that start before the last two characters, which overlap with the next chunk."""
    codes = _LETTERS(code_points(chunk)).astype(np.int64)
    is_letter = codes != _BOUNDARY
    bigrams = (codes[:-1] << _CODE_POINT_BITS) | codes[1:]
    trigrams = (bigrams[:-1] << _CODE_POINT_BITS) | codes[2:]
    # N-grams that fall between words or span two words are masked to 0, which sorts first and is dropped.
    first_is_letter = is_letter[:-2]
    second_is_letter = is_letter[1:-1]
    ngrams = [
        [0],
        codes[:-2] * first_is_letter,
        bigrams[:-1] * (first_is_letter | second_is_letter),
        trigrams * second_is_letter,
    ]
    unique_ngrams, counts = np.unique(np.concatenate(ngrams), return_counts=True)
    return unique_ngrams[1:], counts[1:]


def _merge_counts(
    *tallies: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*tallies))
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def fit_profiles(labelled_df: DataFrame, size: int = 1_000) -> LanguageProfiles:
    """Build a profile for each ``lang`` from the ``size`` most frequent n-grams across all its texts.

    Rows with a null ``lang`` or ``text`` are ignored, and duplicate rows are counted each time. Frequency ties are
    broken by n-gram length and then by code point.
    """
    limit_arrow_batch_size(labelled_df.sparkSession)
    valid_df = labelled_df.select(F.col("lang").cast("string"), "text").dropna()
    partial_counts = valid_df.mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    max_entries = _MAX_LANGUAGES * size
    top_ngrams = counts.select("lang", "gram", rank.alias("rank")).filter(
        F.col("rank") <= size
    )
    entries = top_ngrams.limit(max_entries + 1).toArrow().sort_by("gram")
    languages = sorted(entries["lang"].unique().to_pylist())
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {_MAX_LANGUAGES} different values"
        )
    lang_indices = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    return LanguageProfiles(
        languages,
        size,
        entries["gram"].to_numpy(),
        lang_indices,
        entries["rank"].to_numpy() - 1,
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            ngrams, counts = _merge_counts(
                *(
                    count_ngrams(" ".join(texts[rows].to_pylist()))
                    for rows in iter_batch_slices(texts)
                )
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams,
                    "count": counts,
                }
            )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, document_size: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), based on the ``document_size`` most frequent n-grams of the full text.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if ``profiles`` is empty. Ties
    go to the language that sorts first. Each row is classified independently from its text. Existing ``lang_pred``
    and ``score`` columns are overwritten, and all other columns pass through.
    """
    prediction_col = unique_column_name(docs, "verdict")
    predicted_df = docs.withColumn(
        prediction_col, _predict_language(docs, profiles, document_size)
    )
    return predicted_df.withColumns(
        {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.1,
    document_size: int = 300,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all profiled languages, and the default ``min_score``
    rejects texts in scripts that no profile covers. If ``profiles`` is empty, there is nothing to compare against,
    so only texts without letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    allowed_languages = sorted(
        set(profiles.languages if languages is None else languages) - {UNDETERMINED}
    )
    prediction = _predict_language(docs, profiles, document_size)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(
    docs: DataFrame, profiles: LanguageProfiles, document_size: int
) -> Column:
    get_profiles = cache_per_worker(docs.sparkSession, lambda: profiles)

    def predict_batch(texts: pa.Array) -> pa.Array:
        languages, scores = zip(
            *(get_profiles().nearest(text, document_size) for text in texts.to_pylist())
        )
        return pa.StructArray.from_arrays(
            [pa.array(languages), pa.array(scores)], ["lang_pred", "score"]
        )

    return make_text_udf(predict_batch, "lang_pred string, score double")("text")

"""Personal data (PII) detection with weak supervision, using only built-in Spark functions.

1. Regex patterns generate candidate spans of each kind.
2. Regex, gazetteer and context labelers vote on every candidate, or abstain.
3. Spark counts each combination of votes across the corpus, and expectation-maximisation estimates each labeler's
   reliability from those counts.
4. The resulting labels are used to train a logistic regression span classifier. It also uses each span's kind and
   shape as features, so it can classify spans on which the labelers abstain or tie.

Candidates are stored in an array column on each document's row, so neither texts nor spans are shuffled.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellpanel.llm.expressions import bind_once, prefix_scan
from wellpanel.llm.label_model import LabelModel, fit_symmetric, sigmoid, cast_vote
from wellpanel.llm.personal_kinds import BASE_KINDS, COUNTER_CUES, KINDS, SpanKind
from wellpanel.sources.workspace import materialize

LABELERS = (
    "valid_form",
    "placeholder",
    "fragment",
    "known_start",
    "known_end",
    "unlikely_word",
    "cue",
    "counter_cue",
)

_NUM_SHAPES = 4
_CONTEXT_CHARS = 24
# Matches a character repeated eight times, a word repeated twice, or the digit sequence 1234567890.
_PLACEHOLDER_PATTERN = r"(\w)(?:\W?\1){7}|^(\p{L}+) \2$|" + r"\W?".join("1234567890")
# Labelers are not fully independent, so reliability is bounded to stop any one from outvoting several others.
_RELIABILITY_BOUNDS = (0.7, 0.92)
# L2 regularisation strength towards the label model's weights, which are the only signal for kinds unseen in training.
_SHRINKAGE = 0.5
_NEWTON_STEPS = 25


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, spans)`` row per row of ``docs``, using a classifier fitted on the same documents.

    A span is ``(kind, start, end, base)``, with offsets in code points and an exclusive end. Spans are sorted by start
    and then by kind, and spans of different kinds may overlap. ``base`` flags valid email addresses, IP addresses,
    card numbers and international phone numbers, which are always reported.

    Null and empty texts have no spans. Duplicate rows each count towards the fit and get the same spans. Only
    ``doc_id`` and ``text`` are read. If there are no candidates, the labelers keep their prior reliability.
    """
    candidates_df = materialize(
        docs.select("doc_id", candidate_spans(F.col("text")).alias("candidates"))
    )
    return candidates_df.select(
        "doc_id",
        fit_span_classifier(candidates_df).spans(F.col("candidates")).alias("spans"),
    )


def redact_personal_data(
    docs: DataFrame, classifier: "SpanClassifier | None" = None
) -> DataFrame:
    """Return all rows of ``docs``, replacing each ``find_personal_data`` span in ``text`` with its kind in brackets.

    By default the classifier is fitted on ``docs``. Each text is redacted within its own row, so texts are not
    shuffled and ids may be null or non-unique. Null texts stay null, and all other columns pass through.
    """
    candidates = candidate_spans(F.col("text"))
    if classifier is None:
        classifier = fit_span_classifier(
            materialize(docs.select(candidates.alias("candidates")))
        )
    return docs.withColumn("text", redact(F.col("text"), classifier.spans(candidates)))


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind in brackets. Overlapping spans produce a single placeholder."""

    def build_redacted_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        span_array = inputs["spans"]
        max_ends = inputs["reach"]

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            gap = F.array_join(
                F.slice(characters, previous_end + 1, span["start"] - previous_end), ""
            )
            return F.when(
                span["start"] >= previous_end,
                F.concat(gap, F.lit("["), span["kind"], F.lit("]")),
            )

        return F.concat(
            F.array_join(F.transform(span_array, build_segment), ""),
            F.substr(text, F.array_max(max_ends) + 1),
        )

    def replace_spans(span_array: Column) -> Column:
        max_ends = prefix_scan(span_array["end"], F.greatest)
        inputs = F.struct(
            F.split(text, "").alias("characters"),
            span_array.alias("spans"),
            max_ends.alias("reach"),
        )
        return F.when(
            F.size(span_array) > 0, bind_once(inputs, build_redacted_text)
        ).otherwise(text)

    return bind_once(spans, replace_spans)


def candidate_spans(text: Column) -> Column:
    """Return the leftmost non-overlapping matches of each kind, as ``(start, kind, end, base, votes, shape)``."""

    def match_all_kinds(has_digit: Column) -> Column:
        marker_checks = [
            has_digit if kind.marker == "0" else text.contains(kind.marker)
            for kind in KINDS
        ]
        return F.array(
            *[
                F.when(has_marker, _find_candidates_of_kind(text, kind))
                for has_marker, kind in zip(marker_checks, KINDS)
            ]
        )

    return F.flatten(F.array_compact(bind_once(text.rlike("[0-9]"), match_all_kinds)))


def _find_candidates_of_kind(text: Column, kind: SpanKind) -> Column:
    """Return the candidate spans of one kind.

    Spark does not return match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def to_candidate(end: Column, index: Column) -> Column:
            span = matches[index]
            after = F.substring(gaps[index + 1], 1, 1)
            return bind_once(
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)),
                lambda before: _build_candidate(kind, span, end, before, after),
            )

        segment_lengths = F.transform(
            matches, lambda span, index: F.length(gaps[index]) + F.length(span)
        )
        return F.transform(prefix_scan(segment_lengths), to_candidate)

    def locate_if_matched(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            bind_once(
                F.split(text, kind.pattern), lambda gaps: locate_matches(matches, gaps)
            ),
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0), locate_if_matched
    )


def _build_candidate(
    kind: SpanKind, span: Column, end: Column, before: Column, after: Column
) -> Column:
    votes = _labeler_votes(kind, span, before, after)
    shape_features = F.array(
        before.rlike("[\"']$"),
        before.rlike(r"[:=]\W*$"),
        before.rlike(r"(?:^|[.!?\n])\s*\z"),
        F.length(span) >= 12,
    )
    return F.struct(
        (end - F.length(span)).alias("start"),
        F.lit(KINDS.index(kind)).alias("kind"),
        end.alias("end"),
        (kind.is_valid(span) if kind in BASE_KINDS else F.lit(False)).alias("base"),
        F.array(*[votes[name] for name in LABELERS]).alias("votes"),
        shape_features.cast("array<int>").alias("shape"),
    )


def _labeler_votes(
    kind: SpanKind, span: Column, before: Column, after: Column
) -> dict[str, Column]:
    def matches_any(text: Column, words: str, template: str) -> Column | bool:
        return bool(words) and text.rlike(
            template.replace("WORD", f"(?:{'|'.join(words.split())})")
        )

    is_valid = kind.is_valid(span) if kind.is_valid else F.lit(None).cast("boolean")
    whole_word = r"(?iu)(?<!\p{L})WORD(?!\p{L})"
    regex_votes = {
        "valid_form": cast_vote(is_valid, ~is_valid),
        "placeholder": cast_vote(False, span.rlike(_PLACEHOLDER_PATTERN)),
        "fragment": cast_vote(
            False, before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(r"[\p{L}\p{N}]")
        ),
    }
    gazetteer_votes = {
        "known_start": cast_vote(matches_any(span, kind.known_starts, "^WORD"), False),
        "known_end": cast_vote(matches_any(span, kind.known_ends, "[ .]WORD$"), False),
        "unlikely_word": cast_vote(
            False, matches_any(span, kind.unlikely_words, whole_word)
        ),
    }
    context_votes = {
        "cue": cast_vote(matches_any(before, kind.cues, whole_word), kind.needs_cue),
        "counter_cue": cast_vote(False, matches_any(before, COUNTER_CUES, whole_word)),
    }
    return regex_votes | gazetteer_votes | context_votes


@dataclass(frozen=True)
class SpanClassifier:
    """A fitted label model, plus logistic regression weights for the vote, shape and kind features, in that order."""

    labelers: LabelModel
    weights: np.ndarray

    def log_odds(self, candidate: Column) -> Column:
        """Return the log-odds that a candidate is personal data."""
        feature_weights = F.lit(self.weights[: -len(KINDS)].tolist())
        kind_weights = F.lit(self.weights[-len(KINDS) :].tolist())
        terms = F.zip_with(
            F.concat(candidate["votes"], candidate["shape"]),
            feature_weights,
            lambda x, weight: x * weight,
        )
        return F.aggregate(
            terms, kind_weights[candidate["kind"]], lambda total, term: total + term
        )

    def spans(self, candidates: Column) -> Column:
        """Return the base spans from ``candidate_spans``, plus spans of other kinds classified as personal data."""
        kind_names = F.lit([kind.name for kind in KINDS])

        def is_personal(candidate: Column) -> Column:
            return candidate["base"] | (
                (candidate["kind"] >= len(BASE_KINDS)) & (self.log_odds(candidate) > 0)
            )

        def to_span(candidate: Column) -> Column:
            span_fields = [
                candidate[name].alias(name) for name in ("start", "end", "base")
            ]
            return F.struct(kind_names[candidate["kind"]].alias("kind"), *span_fields)

        return F.transform(F.sort_array(F.filter(candidates, is_personal)), to_span)


def fit_span_classifier(candidates_df: DataFrame) -> SpanClassifier:
    """Fit a classifier on the ``candidates`` column. Only counts per (votes, shape, kind) combination are collected."""
    features_df = candidates_df.select(F.inline("candidates")).select(
        F.concat("votes", "shape", F.array("kind")).alias("row")
    )
    feature_counts = sorted(
        [*row, count] for row, count in features_df.groupBy("row").count().collect()
    )
    table = np.array(feature_counts, np.int64).reshape(
        -1, len(LABELERS) + _NUM_SHAPES + 2
    )
    votes = table[:, : len(LABELERS)]
    kinds = table[:, -2]
    counts = table[:, -1]

    label_model = fit_symmetric(votes, counts, _RELIABILITY_BOUNDS)
    posterior = label_model.posterior(votes)
    # Weight labels by confidence, and normalise per kind so that frequent kinds do not dominate.
    sample_weights = (
        np.abs(2 * posterior - 1) * counts / np.bincount(kinds, counts)[kinds]
    )
    features = np.hstack([table[:, :-2], np.eye(len(KINDS))[kinds]])
    prior_weights = np.pad(label_model.evidence()[0], (0, _NUM_SHAPES + len(KINDS)))
    return SpanClassifier(
        label_model,
        _fit_logistic_regression(
            features, posterior > 0.5, sample_weights, prior_weights
        ),
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    weights = prior_weights.copy()
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (predicted - labels)) + _SHRINKAGE * (
            weights - prior_weights
        )
        hessian = (features.T * sample_weights * predicted * (1 - predicted)) @ features
        weights -= np.linalg.solve(
            hessian + _SHRINKAGE * np.eye(len(weights)), gradient
        )
    return weights

"""PII detection in text by weak supervision, using only built-in Spark expressions.

Regex patterns generate candidate spans. Regex, gazetteer and context labelers vote on each. Spark
counts the vote patterns over the whole corpus; expectation-maximisation uses those counts to
estimate each labeler's accuracy and produce soft labels, on which a logistic span classifier is
trained. The classifier then runs as a column expression.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    lit,
    map_from_arrays,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from tillflow.llm.frames import (
    constant_array,
    drop_null_ids,
    unique_column_name,
    spread,
    stored,
    select_texts,
)
from tillflow.llm.pii_labelers import (
    CONTEXT_CHARS,
    KINDS,
    PiiKind,
    by_kind,
    extract_digits,
    labeler_votes,
)
from tillflow.llm.weak_supervision import fit_classifier, fit_label_model

# Categorical span features that the classifier uses alongside the votes, and their cardinalities.
FEATURE_CARDINALITIES = {"kind_number": len(KINDS), "length_class": 4, "digit_class": 3}


class SpanClassifier(NamedTuple):
    """Estimated labeler accuracies, and log-odds weights per vote and per feature value."""

    reliability: dict[str, float]
    vote_weights: dict[str, float]
    trait_weights: dict[str, list[float]]

    def probability(self) -> Column:
        """Return the probability that a labelled candidate is PII."""
        terms = [col(name) * weight for name, weight in self.vote_weights.items()]
        for name, weights in self.trait_weights.items():
            terms.append(get(constant_array(weights, "double"), col(name)))
        return 1 / (1 + exp(-sum(terms)))


def _extract_matches(kind: PiiKind) -> Column:
    matches = regexp_extract_all("text", lit(kind.pattern), 0)
    return when(col("hints")[kind.hint], matches).alias(kind.name)


def _with_gaps(kind_number: int, kind: PiiKind) -> Column:
    gaps = when(F.size(kind.name) > 0, split("text", kind.pattern))
    return struct(
        lit(kind_number).alias("kind_number"),
        lit(kind.name).alias("kind"),
        col(kind.name).alias("matches"),
        gaps.alias("gaps"),
    )


def _match_with_context(value: Column, index: Column) -> Column:
    gap = col("gaps")[index]
    return struct(
        index.alias("index"),
        value.alias("value"),
        (F.length(gap) + F.length(value)).alias("advance"),
        right(gap, lit(CONTEXT_CHARS)).alias("before"),
        left(col("gaps")[index + 1], lit(CONTEXT_CHARS)).alias("after"),
    )


def labelled_candidates(docs: DataFrame) -> DataFrame:
    """Return every candidate span with its offsets, features and votes, but without its text.

    Spark does not report match offsets, so they come from a running sum of match and gap lengths.
    """
    hints = sorted({kind.hint for kind in KINDS})
    hint_matches = map_from_arrays(lit(hints), array(*map(col("text").rlike, hints)))
    candidates = (
        spread(select_texts(docs))
        .withColumn("hints", hint_matches)
        .select("doc_id", "text", *map(_extract_matches, KINDS))
        .select(
            "doc_id",
            inline(
                array(*(_with_gaps(*indexed_kind) for indexed_kind in enumerate(KINDS)))
            ),
        )
        .filter("gaps IS NOT NULL")
        .select(
            "doc_id",
            "kind_number",
            "kind",
            inline(transform("matches", _match_with_context)),
        )
    )
    length = F.length("value")
    labelled = candidates.select(
        *("doc_id", "kind_number", "kind", "index", "advance"),
        length.alias("length"),
        least(floor(length / 8), lit(3)).cast("int").alias("length_class"),
        F.round(2 * F.length(extract_digits(col("value"))) / length)
        .cast("int")
        .alias("digit_class"),
        *(vote.alias(name) for name, vote in labeler_votes().items()),
    ).distinct()
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "kind_number").orderBy("index")
    )
    is_base = by_kind(lambda kind: lit(kind.base)) & (col("regex_check") >= 0)
    with_offsets = labelled.withColumns(
        {"start": end - col("length"), "end": end, "base": is_base}
    )
    return with_offsets.drop("index", "advance", "length")


def fit_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Fit the classifier on all candidates' votes. Only pattern counts are sent to the driver."""
    labelers = list(labeler_votes())
    pattern_counts = sorted(
        candidates.groupBy(*labelers, *FEATURE_CARDINALITIES).count().collect()
    )
    table = np.array(pattern_counts, np.int64).reshape(
        -1, len(labelers) + len(FEATURE_CARDINALITIES) + 1
    )
    votes = table[:, : len(labelers)]
    features = table[:, len(labelers) : -1].T
    counts = table[:, -1]

    accuracy, soft_labels = fit_label_model(votes, features[0], counts)
    one_hot = [
        np.eye(size)[values]
        for size, values in zip(FEATURE_CARDINALITIES.values(), features)
    ]
    weights = fit_classifier(np.hstack([votes, *one_hot]), soft_labels, counts)
    vote_weights, *feature_weights = np.split(
        weights, np.cumsum([len(labelers), *FEATURE_CARDINALITIES.values()])[:-1]
    )
    return SpanClassifier(
        dict(zip(labelers, accuracy.tolist())),
        dict(zip(labelers, vote_weights.tolist())),
        {
            name: values.tolist()
            for name, values in zip(FEATURE_CARDINALITIES, feature_weights)
        },
    )


def _overlaps_base() -> Column:
    doc_window = Window.partitionBy("doc_id")
    max_base_end = F.max(when(col("base"), col("end"))).over(
        doc_window.orderBy("start")
    )
    next_base_start = F.min(when(col("base"), col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    return coalesce(
        (max_base_end > col("start")) | (next_base_start < col("end")), lit(False)
    )


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a ``spans`` column with each document's PII spans, ordered by start and then kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``base`` and
    ``probability``. Base spans are the leftmost, non-overlapping matches per kind for email, ip,
    card and phone that pass validation; they are always included. A match that fails validation is
    used only for training. Any other candidate is included if its probability is at least
    ``threshold`` and it overlaps no base span.

    Null and empty texts have no spans. Duplicate rows get the same spans and count once in
    training. Rows with a null id are dropped.
    """
    candidates = stored(labelled_candidates(docs))
    scored = candidates.withColumn(
        "probability", fit_span_classifier(candidates).probability()
    )
    is_likely_pii = (col("regex_check") >= 0) & (col("probability") >= threshold)
    accepted = (
        scored.filter(col("base") | is_likely_pii)
        .withColumn("hidden", ~col("base") & _overlaps_base())
        .filter("NOT hidden")
    )
    sorted_spans = sort_array(
        collect_list(
            struct("start", "kind_number", "end", "kind", "base", "probability")
        )
    )
    spans = transform(sorted_spans, lambda span: span.dropFields("kind_number"))

    join_key = unique_column_name(docs, "owner")
    spans_by_doc = accepted.groupBy(col("doc_id").alias(join_key)).agg(
        spans.alias("spans")
    )
    joined = (
        drop_null_ids(docs)
        .drop("spans")
        .join(spans_by_doc, col("doc_id") == col(join_key), "left")
    )
    return joined.withColumn("spans", coalesce("spans", array())).drop(join_key)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets. Overlapping spans are merged."""

    def make_state(output: Column, offset: Column) -> Column:
        return struct(output.alias("done"), offset.cast("long").alias("at"))

    def mask_span(acc: Column, span: Column) -> Column:
        gap = substr(text, acc.at + 1, span.start - acc.at)
        masked = concat(acc.done, gap, lit("["), upper(span.kind), lit("]"))
        output = when(span.start >= acc.at, masked).otherwise(acc.done)
        return make_state(output, greatest(acc.at, span.end))

    def append_remainder(acc: Column) -> Column:
        return concat(acc.done, substr(text, acc.at + 1))

    return aggregate(spans, make_state(lit(""), lit(0)), mask_span, append_remainder)

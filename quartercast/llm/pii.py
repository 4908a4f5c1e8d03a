"""Find and redact personal data by weak supervision, with built-in functions only.

Patterns propose candidate spans, and regex, gazetteer and context labelers vote on each. One pass counts the
combinations of votes and span shapes in the whole corpus. From those counts expectation-maximisation estimates how
reliable each labeler is for each kind, and its probabilities train a logistic classifier that also sees the shapes.
A second pass applies that classifier as a column expression. No text is shuffled.

Valid e-mail addresses, IPv4 addresses, card numbers and international phone numbers are *certain*: they are reported
whatever the classifier says. It adds spans of the other kinds. A null or empty text has no spans.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.frames import let
from quartercast.llm.label_model import LabelModel, fit_label_model, fit_soft_logistic
from quartercast.llm.pii_labelers import PII_KINDS, LABELERS, labeler_votes
from quartercast.llm.spans import matches_to_spans, find_matches, replace_spans

# Features that only the classifier sees: the part of a candidate that is tested, and the pattern.
SHAPES = (
    ("value", "^.{24}"),
    ("value", r"\p{Lu}"),
    ("before", r"""[:="']\s*\z"""),
    ("before", r"(?:\A|[.!?\n])\s*\z"),
)


def candidates(text: Column) -> Column:
    """The candidate spans by kind and start, with the number of their ``kind`` and ``features``: votes, then shapes."""

    def search(has_digit: Column) -> Column:
        found = (
            F.when(
                has_digit if kind.needs == "0" else text.contains(kind.needs),
                find_matches(text, kind.pattern),
            )
            for kind in PII_KINDS
        )
        return F.array(*found)

    def spans_of(found: Column, kind: Column) -> Column:
        spans = F.transform(
            matches_to_spans(found), lambda span: span.withField("kind", kind)
        )
        return F.when(found["gaps"].isNotNull(), spans).otherwise(F.array())

    def described(span: Column) -> Column:
        shapes = F.array(
            *(span[part].rlike(pattern).cast("int") for part, pattern in SHAPES)
        )
        place = (
            span[name].alias(name)
            for name in ("kind", "start", "end", "byte_start", "byte_end")
        )
        return F.struct(*place, F.concat(labeler_votes(span), shapes).alias("features"))

    return F.transform(
        F.flatten(F.transform(let(text.rlike("[0-9]"), search), spans_of)), described
    )


def _build_design_matrix(features: np.ndarray) -> np.ndarray:
    """A constant, then for each feature whether it is -1 and whether it is 1."""
    return np.column_stack([np.ones(len(features)), features == -1, features == 1])


class SpanClassifier(NamedTuple):
    """For each kind, its labelers' estimated reliabilities and the coefficients of the final classifier."""

    label_models: dict[str, LabelModel]
    coefficients: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "SpanClassifier":
        """Learn from the candidates in every ``text``. At most 3,072 counts per kind leave the cluster."""
        found = docs.select(F.inline_outer(candidates(F.col("text"))))
        counted = sorted(
            row
            for row in found.groupBy("kind", "features").count().collect()
            if row.kind is not None
        )
        # Every possible combination counts a little, so that one that this corpus lacks is judged by its votes.
        possible = np.array(
            list(
                product(
                    *((0, *cast) for cast in LABELERS.values()), *[(0, 1)] * len(SHAPES)
                )
            )
        )
        models, coefficients = {}, []
        for number, kind in enumerate(PII_KINDS):
            seen = np.array(
                [row.features for row in counted if row.kind == number], int
            ).reshape(-1, possible.shape[1])
            counts = np.array(
                [row["count"] for row in counted if row.kind == number], float
            )
            models[kind.name] = model = fit_label_model(
                seen[:, : len(LABELERS)], counts
            )
            features = np.vstack([seen, possible])
            weights = np.append(
                counts / (counts.sum() + 1), np.full(len(possible), 1 / len(possible))
            )
            targets = model.posterior(features[:, : len(LABELERS)])
            coefficients.append(
                fit_soft_logistic(
                    _build_design_matrix(features), targets, weights, l2=1e-4
                )
            )
        return cls(models, np.array(coefficients))

    def spans(self, text: Column) -> Column:
        """A text's personal data, by kind and start: ``kind, start, end``, byte offsets, ``probability, certain``."""
        width = len(LABELERS) + len(SHAPES)
        table = F.from_json(
            F.lit(str(self.coefficients.tolist())), "array<array<double>>"
        )
        names = F.lit([kind.name for kind in PII_KINDS])
        certain_kinds = F.lit([kind.certain for kind in PII_KINDS])

        def judged(span: Column) -> Column:
            own = table[span["kind"]]
            terms = F.transform(
                span["features"],
                lambda x, i: F.abs(x) * own[1 + i + width * F.greatest(x, F.lit(0))],
            )
            margin = F.aggregate(terms, own[0], lambda total, term: total + term)
            certain = certain_kinds[span["kind"]]
            result = F.struct(
                names[span["kind"]].alias("kind"),
                *(
                    span[name].alias(name)
                    for name in ("start", "end", "byte_start", "byte_end")
                ),
                (1 / (1 + F.exp(-margin))).alias("probability"),
                certain.alias("certain"),
            )
            return F.when(
                F.when(certain, span["features"][0] == 1).otherwise(margin >= 0), result
            )

        return F.filter(
            F.transform(candidates(text), judged), lambda span: span.isNotNull()
        )


def detect_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Report ``doc_id`` and the ``spans`` of personal data for each row of ``docs``."""
    return docs.select("doc_id", classifier.spans(F.col("text")).alias("spans"))


def _placeholder(span: Column) -> Column:
    return F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """All rows and columns, with each span of ``text`` replaced by its kind, as in ``[EMAIL]``. Null stays null."""
    text = F.col("text")
    return docs.withColumn(
        "text", replace_spans(text, classifier.spans(text), _placeholder)
    )

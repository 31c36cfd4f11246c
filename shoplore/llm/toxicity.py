"""Toxicity scoring with two Kneser-Ney language models, one for toxic text and one for non-toxic (ordinary) text.

The models predict bytes within words, so they need no vocabulary and generalise to unseen forms of a known stem. Toxic
text differs from ordinary text in only a few expressions, and estimating everything else per class would add enough
noise to mask that signal. Class-specific counts are therefore kept only for n-grams that are significantly more common
in toxic documents. Rare and neutral n-grams back off to counts shared by both classes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, log

from shoplore.llm import kneser_ney
from shoplore.llm.batches import (
    Texts,
    lengths_to_offsets,
    flag_run_starts,
    iter_text_chunks,
    make_text_udf,
)
from shoplore.llm.examples import sample_labelled_texts
from shoplore.llm.frames import scratch_tables, with_struct_fields
from shoplore.llm.kneser_ney import BackoffModel, Table

THRESHOLD = 0.7

# Cap the length that scales the per-byte log-likelihood ratio, so length alone does not inflate confidence.
_MAX_SCORED_BYTES = 2000

# An n-gram is discriminative (the `telling` column) if a G-test finds that its odds of appearing in a toxic document
# exceed this multiple of the baseline odds.
_MIN_LIFT = 1.5
_MIN_DEVIANCE = 8.0

_COUNT_COLUMNS = ("ordinary", "toxic", "ordinary_docs", "toxic_docs")


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier made of a `shared` backoff model, one model per class, and the prior log odds of toxicity."""

    shared: BackoffModel
    ordinary: BackoffModel
    toxic: BackoffModel
    prior: float

    def score(self, docs: DataFrame, *, threshold: float = THRESHOLD) -> DataFrame:
        """Score the `text` column, adding both per-byte log likelihoods, a `score` in [0, 1], and `predicted`.

        `predicted` is 1 if the score is at least `threshold`, else 0. Texts are never truncated. Null texts and texts
        with no words get the proportion of toxic training examples as their score, capped at 0.5. Rows are scored
        independently, empty input gives empty output, and existing columns with these names are overwritten.
        """
        scored = with_struct_fields(docs, self._scores(docs))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, *, threshold: float = THRESHOLD) -> DataFrame:
        """Filter out rows that `score` predicts to be toxic, leaving the schema unchanged."""
        return docs.filter(self._scores(docs)["score"] < threshold)

    def _scores(self, docs: DataFrame) -> Column:
        arrays = [
            [tuple(table) for table in model]
            for model in (self.shared, self.toxic, self.ordinary)
        ]
        broadcast_models = docs.sparkSession.sparkContext.broadcast(arrays)
        prior = self.prior

        def score_batch(texts: Texts) -> dict:
            shared_model, *class_models = (
                BackoffModel(*(Table(*table) for table in model))
                for model in broadcast_models.value
            )
            ngrams, occurrences, lengths = kneser_ney.extract_ngrams(texts)
            order = np.argsort(ngrams)
            shared_log_probs = shared_model.log_probabilities(ngrams[order])
            toxic_ll, ordinary_ll = means = np.zeros((2, len(lengths)))
            for mean, model in zip(means, class_models):
                log_probs = np.empty(len(ngrams))
                log_probs[order] = model.over(ngrams[order], shared_log_probs)
                mean[lengths > 0] = np.add.reduceat(
                    log_probs.take(occurrences),
                    lengths_to_offsets(lengths)[:-1][lengths > 0],
                )
                mean /= np.maximum(lengths, 1)
            log_odds = np.where(
                lengths > 0,
                prior
                + (toxic_ll - ordinary_ll) * np.minimum(lengths, _MAX_SCORED_BYTES),
                min(prior, 0),
            )
            probability = np.exp(-np.logaddexp(0, -log_odds))
            return {
                "toxic_likelihood": toxic_ll,
                "ordinary_likelihood": ordinary_ll,
                "score": probability,
            }

        return make_text_udf(
            score_batch,
            "toxic_likelihood double, ordinary_likelihood double, score double",
        )("text")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 250_000,
    max_ngrams: int = 500_000,
) -> ToxicityModel:
    """Train a toxicity model on up to `max_examples` of the `docs` labelled in `labels` (`doc_id`, `toxic`).

    Examples are deduplicated, and all their n-grams are counted in Spark. Each model keeps at most `max_ngrams`,
    prioritising discriminative n-grams and then frequent ones; the rest back off. If either class has no examples,
    all texts get the same score.
    """
    examples = (
        sample_labelled_texts(docs, labels, "toxic", max_examples).dropna().distinct()
    )
    with scratch_tables(docs.sparkSession) as store:
        partial_counts = examples.mapInArrow(
            _count_ngrams,
            f"gram long, {', '.join(f'{name} long' for name in _COUNT_COLUMNS)}",
        )
        counts = store(
            partial_counts.groupBy("gram").agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
            )
        )
        totals = (
            counts.groupBy(expr("gram = 0 AS whole"))
            .sum("ordinary_docs", "toxic_docs")
            .collect()
        )
        odds = {
            is_doc_total: (toxic + 1) / (ordinary + 1)
            for is_doc_total, ordinary, toxic in totals
        }
        flagged = counts.filter("gram != 0").withColumn(
            "telling", _is_discriminative(_MIN_LIFT * odds.get(False, 1))
        )
        table = (
            _select_top_ngrams(flagged, max_ngrams)
            .select("gram", "ordinary", "toxic", "telling")
            .toArrow()
        )

    ngrams = table["gram"].to_numpy().view(np.uint64)
    order = np.argsort(ngrams)
    ngrams, ordinary, toxic, is_discriminative = (
        column[order] for column in (ngrams, *(c.to_numpy() for c in table.columns[1:]))
    )
    shared_model = kneser_ney.fit_shared(ngrams, ordinary + toxic)
    class_models = (
        kneser_ney.fit_class(ngrams, class_counts, is_discriminative, shared_model)
        for class_counts in (ordinary, toxic)
    )
    return ToxicityModel(shared_model, *class_models, math.log(odds.get(True, 1)))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield occurrence and document counts per n-gram and class. The empty n-gram, 0, holds the document totals."""
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            labels = batch["label"][rows].to_numpy(zero_copy_only=False)
            ngrams, occurrences, lengths = kneser_ney.extract_ngrams(texts)
            bins = 2 * occurrences.astype(np.int64) + np.repeat(labels, lengths)
            bin_doc_pairs = np.sort(
                bins << 32 | np.repeat(np.arange(len(lengths)), lengths)
            )
            deduped_bins = bin_doc_pairs[flag_run_starts(bin_doc_pairs)] >> 32
            counts = np.hstack(
                [
                    np.bincount(ids, minlength=2 * len(ngrams)).reshape(-1, 2)
                    for ids in (bins, deduped_bins)
                ]
            )
            counts = np.vstack(
                [counts, [0, 0, len(labels) - labels.sum(), labels.sum()]]
            )
            yield pa.record_batch(
                [np.append(ngrams.view(np.int64), 0), *counts.T.copy()],
                ["gram", *_COUNT_COLUMNS],
            )


def _is_discriminative(min_odds: float) -> Column:
    doc_count = col("toxic_docs") + col("ordinary_docs")
    expected = {
        "toxic_docs": doc_count * min_odds / (1 + min_odds),
        "ordinary_docs": doc_count / (1 + min_odds),
    }
    deviance = 2 * sum(
        col(name) * log(greatest(name, lit(1)) / value)
        for name, value in expected.items()
    )
    return (col("toxic_docs") > expected["toxic_docs"]) & (deviance > _MIN_DEVIANCE)


def _select_top_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` top-priority n-grams. Priority has under 1,000 values, so a histogram finds the cutoff."""
    priority = expr("floor(8 * log2(toxic_docs + ordinary_docs)) + if(telling, 500, 0)")
    running_total = 0
    for cutoff, count in sorted(
        counts.groupBy(priority).count().collect(), reverse=True
    ):
        if (running_total := running_total + count) > limit:
            return counts.filter(priority > cutoff)
    return counts

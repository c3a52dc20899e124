"""Identify a text's language by choosing the character model with the lowest cross-entropy."""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendrisk.llm import kneser_ney
from spendrisk.llm.blocks import Columns, make_block_udf
from spendrisk.llm.workspace import TempWorkspace

UNDETERMINED = "und"
FALSE_REJECTION_RATE = 0.001

# One in this many texts is held out to calibrate the rejection thresholds.
_CALIBRATION_PERIOD = 8
# Tail quantiles are unreliable on small samples, so a threshold is at least this multiple of the
# median.
_MIN_HEADROOM = 2.0
_SCHEMA = "lang_pred string, score double, cross_entropy double, rejected boolean"


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and the cross-entropy thresholds above which a text is rejected."""

    order: int
    models: dict[str, kneser_ney.Model]
    limits: dict[str, float] = field(default_factory=dict)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace `lang_pred`, `score`, `cross_entropy` and `rejected`, using only `text`.

        `lang_pred` is the best-fitting language even if the text is `rejected` for exceeding its
        threshold; ties are broken by language name. `score` is between 0 and 1 and increases with
        the margin over the other languages. A text that is null or has no letters is labelled `und`
        with score 0 and is rejected, as is every text if there are no fitted models.
        """
        output_columns = [column.split()[0] for column in _SCHEMA.split(", ")]
        predictions = docs.withColumn("lang_pred", self.verdict(docs.sparkSession))
        return predictions.withColumns(
            {name: F.col("lang_pred")[name] for name in output_columns}
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Keep the rows whose text is in a known language, leaving their columns unchanged."""
        return docs.filter(~self.verdict(docs.sparkSession)["rejected"])

    def verdict(self, spark: SparkSession) -> Column:
        """Return the `identify` outputs for the `text` column as a single struct column."""
        broadcast_models = spark.sparkContext.broadcast(list(self.models.values()))
        order = self.order
        languages = np.array([*self.models, UNDETERMINED], object)
        thresholds = np.array(
            [*(self.limits.get(lang, np.inf) for lang in self.models), -np.inf]
        )

        def predict_block(texts: pa.Array) -> Columns:
            bits, lengths = kneser_ney.compute_text_bits(
                broadcast_models.value, texts, order
            )
            best_idx, scores, entropies = np.full(len(texts), -1), *np.zeros(
                (2, len(texts))
            )
            if len(bits):
                has_letters = lengths > 0
                bits_per_char = bits[:, has_letters] / lengths[has_letters]
                best_idx[has_letters], entropies[has_letters] = bits_per_char.argmin(
                    axis=0
                ), bits_per_char.min(axis=0)
                # The standard error of the cross-entropy scales with 1 / sqrt(length).
                margins = (bits_per_char - entropies[has_letters]) * np.sqrt(
                    lengths[has_letters]
                )
                scores[has_letters] = 1 / np.exp2(-margins).sum(axis=0)
            return (
                languages[best_idx],
                scores,
                pa.array(entropies, mask=best_idx < 0),
                entropies > thresholds[best_idx],
            )

        return make_block_udf(spark, predict_block, _SCHEMA)(
            F.col("text").cast("string")
        )


def fit_language_identifier(
    docs: DataFrame,
    order: int = kneser_ney.ORDER,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
    max_ngrams: int = kneser_ney.MAX_NGRAMS,
) -> LanguageIdentifier:
    """Fit on the full `text` of every row with a non-null `lang`; other columns are ignored.

    Rejection thresholds are calibrated on texts held out from a provisional set of models, so that
    at most `false_rejection_rate` of the correctly classified ones would be rejected. Identical
    texts fall in the same fold. A language with no such texts has no threshold. The final models
    are then fitted on all texts, without deduplication.
    """
    if order < 2:
        raise ValueError("the order must be at least 2")
    labelled_docs = docs.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang",
        f"int(pmod(xxhash64(text), {_CALIBRATION_PERIOD}) = 0) AS fold",
        "string(text) AS text",
    )
    with TempWorkspace(docs.sparkSession) as workspace:
        counts = workspace.store(kneser_ney.count_ngrams(labelled_docs, order))
        provisional, final = (
            LanguageIdentifier(
                order,
                kneser_ney.fit_ngram_models(train_counts, order, max_ngrams, workspace),
            )
            for train_counts in (counts.filter("fold = 0"), counts)
        )
    held_out_predictions = provisional.identify(labelled_docs.filter("fold = 1"))
    quantiles = F.percentile_approx("cross_entropy", [0.5, 1 - false_rejection_rate])
    threshold = F.greatest(_MIN_HEADROOM * quantiles[0], quantiles[1])
    thresholds = (
        held_out_predictions.filter("lang = lang_pred AND NOT rejected")
        .groupBy("lang")
        .agg(threshold)
    )
    return replace(final, limits=dict(thresholds.collect()))

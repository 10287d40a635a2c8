"""Scores toxicity using gradient-boosted trees over dense features, with isotonic calibration.

Training uses out-of-fold lexicon features, so they match what the trees will see on new texts. One
fold is held out from tree training and used to calibrate the output.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.batches import map_texts
from flowlens.llm.columns import pack_row, unpack_row, sanitize_text
from flowlens.llm.samples import bounded_sample
from flowlens.llm.toxic_lexicon import ALL_FOLDS, Lexicon, learn_lexicons
from flowlens.llm.toxicity_features import toxicity_features
from flowlens.session import cached, checkpoint, create_literal_df

TOXICITY_THRESHOLD = 0.5

_NUM_FOLDS = 5
_CALIBRATION_FOLD = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a GBT classifier over its features, and a probability calibrator."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Score the ``text`` column, adding ``toxicity`` and intermediate columns."""
        features = docs.withColumn("features", _feature_vector(self.lexicon))
        return self.calibration.transform(self.trees.transform(features))


@dataclass(frozen=True)
class BaseRateModel:
    """Constant fallback model used when the training labels do not include both classes."""

    rate: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Set ``toxicity`` to the base rate for every row."""
        return docs.withColumn("toxicity", F.lit(self.rate))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    num_trees: int = 20,
    max_depth: int = 3,
) -> ToxicityModel | BaseRateModel:
    """Train on the text of at most ``max_examples`` documents with a ``toxic`` label of 0 or 1.

    Null labels and labels with no matching document are ignored. Identical texts are deduplicated
    and labelled by majority vote, with ties treated as toxic. If either class is missing, the
    result is a ``BaseRateModel`` with the fraction of toxic examples, or 0 with no examples.
    """
    with cached(_build_training_examples(docs, labels, max_examples)) as examples:
        is_training = F.col("fold") != _CALIBRATION_FOLD
        training_label = F.when(is_training, F.col("label"))
        base_rate, training_base_rate = examples.agg(
            F.avg("label"), F.avg(training_label)
        ).first()
        if training_base_rate in (None, 0, 1):
            return BaseRateModel(base_rate or 0.0)
        lexicons = learn_lexicons(examples, _NUM_FOLDS, max_terms)
        folds = (
            examples.filter(F.col("fold") == fold).withColumn(
                "features", _feature_vector(lexicons[fold])
            )
            for fold in range(_NUM_FOLDS)
        )
        features = (
            reduce(DataFrame.union, folds)
            .withColumn("order", F.xxhash64("text"))
            .drop("text")
        )
        # The sampled features are small enough for one partition. Sort for a deterministic fit.
        features = checkpoint(features.repartition(1).sortWithinPartitions("order"))
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        maxBins=64,
        minInstancesPerNode=3,
        seed=0,
    )
    gbt_model = classifier.fit(features.filter(is_training))
    calibrator = _fit_calibrator(gbt_model.transform(features.filter(~is_training)))
    return ToxicityModel(lexicons[ALL_FOLDS], gbt_model, calibrator)


def score_toxicity(docs: DataFrame, model: ToxicityModel | BaseRateModel) -> DataFrame:
    """Add ``toxicity``, the probability that a document is toxic, based only on ``text``.

    Null text is scored as an empty string, and long text is never truncated. All rows and columns
    are preserved, including duplicate rows, but an existing ``toxicity`` column is overwritten.
    Empty input produces an empty result.
    """
    return _score_packed_rows(docs, model).select(
        *unpack_row(docs, "toxicity"), "toxicity"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel | BaseRateModel,
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return the input rows whose ``score_toxicity`` score is below ``threshold``, unchanged."""
    return (
        _score_packed_rows(docs, model)
        .filter(F.col("toxicity") < threshold)
        .select("row.*")
    )


def _score_packed_rows(
    docs: DataFrame, model: ToxicityModel | BaseRateModel
) -> DataFrame:
    return model.score(docs.select(pack_row(), "text"))


def _feature_vector(lexicon: Lexicon) -> Column:
    return array_to_vector(
        map_texts(partial(toxicity_features, lexicon), "array<double>")
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    sampled_labels = F.broadcast(bounded_sample(valid_labels, limit))
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.round(F.avg("toxic")).alias("label"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)))
    )


def _fit_calibrator(predictions: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression from the GBT probabilities to the observed toxic rate.

    Three anchor points on the identity line preserve the raw scores where there are no examples.
    """
    anchor_rows = [(p, [1 - p, p]) for p in (0.0, 0.5, 1.0)]
    anchors = create_literal_df(
        predictions.sparkSession, "label double, probability array<double>", anchor_rows
    )
    points = predictions.select("label", "probability").union(
        anchors.select("label", array_to_vector(F.col("probability")))
    )
    isotonic = IsotonicRegression(featuresCol="probability", featureIndex=1)
    return isotonic.setPredictionCol("toxicity").fit(points)

"""Sentiment from comment text, learned from rated reviews with Spark ML.

Labels come from ratings (4-5 Positive, 3 Neutral, 1-2 Negative).  Comments
are tokenised into letter runs, word pairs are added so that negations such
as 'not good' carry weight, terms are hashed into a fixed-size vector (so
the model does not grow with the vocabulary), and a multinomial naive Bayes
model is fitted.  Fitting is one aggregation pass over the training rows,
run on the executors, so it scales with the data like any group-by.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.text import strip

LABELS = ("Negative", "Neutral", "Positive")
# Reviews whose id is divisible by this are held out from training.
HOLDOUT_MODULUS = 5


def label_of(rating: str = "rating"):
    r = F.col(rating)
    return (F.when(r.between(1, 2), 0.0).when(r == 3, 1.0).when(r.between(4, 5), 2.0))


def _with_text(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("_text", strip("comments")).where(F.col("_text").isNotNull() & (F.col("_text") != ""))


def build_pipeline(num_features: int = 1 << 18, smoothing: float = 1.0) -> Pipeline:
    tok = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"\p{L}+", gaps=False, toLowercase=True)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    merge = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="_features", labelCol="label", predictionCol="_pred", modelType="multinomial",
                    smoothing=smoothing)
    return Pipeline(stages=[tok, pairs, merge, tf, nb])


def train(reviews: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on labelled reviews not held out; return the model and metrics
    (held-out accuracy, majority-label share, held-out size) as one row."""
    labelled = _with_text(reviews).withColumn("label", label_of()).where(F.col("label").isNotNull())
    held = F.col("review_id") % HOLDOUT_MODULUS == 0
    model = build_pipeline().fit(labelled.where(~held))
    scored = model.transform(labelled.where(held))
    per_label = scored.groupBy("label").agg(F.count(F.lit(1)).alias("n"),
                                            F.count(F.when(F.col("_pred") == F.col("label"), 1)).alias("hit"))
    metrics = per_label.agg(
        (F.sum("hit") / F.sum("n")).alias("holdout_accuracy"),
        (F.max("n") / F.sum("n")).alias("majority_share"),
        F.sum("n").cast("bigint").alias("holdout_reviews"))
    return model, metrics


def predict_unrated(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Predicted sentiment of reviews with a comment but no rating."""
    unrated = _with_text(reviews.where(F.col("rating").isNull()))
    out = model.transform(unrated)
    name = F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col("_pred").cast("int") + 1)
    return out.select("review_id", name.alias("predicted_sentiment")).orderBy("review_id")


def comment_sentiment_model(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train, then predict for unrated reviews: (predictions, metrics)."""
    model, metrics = train(reviews)
    return predict_unrated(model, reviews), metrics

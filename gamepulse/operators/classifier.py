"""A three-class sentiment classifier trained on the labelled comments (Spark ML).

Pipeline: tokenise on non-word characters, hash term frequencies, weight by
inverse document frequency, scale each document to unit length (so long posts
are not judged more confidently than the short comments the model learns
from), and fit a multinomial logistic regression. Rows are split into
training and held-out sets by their record number, so the
split is the same on every run and on any partitioning. Everything runs as
distributed Spark ML stages; nothing is collected to the driver except the
fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, Normalizer, RegexTokenizer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ["positive", "negative", "neutral"]
# Records whose number is divisible by this are held out.
HELD_OUT_EVERY = 5
NUM_FEATURES = 1 << 16


def labelled_examples(comment_rows: DataFrame) -> DataFrame:
    """Cleaned comment rows (each text with its own label) that carry one of the three labels.

    Rows are taken before the staging merge: staged comments share ids across
    files, so a staged text can sit next to another file's label.
    """
    return comment_rows.where(F.col("sentiment_label").isin(LABELS) & (F.col("text") != "")).select(
        F.col("first_row").alias("row"), "text", "sentiment_label"
    )


def split_examples(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, held_out): every fifth record of a file is held out."""
    held_out = F.pmod(F.col("row.record_no"), F.lit(HELD_OUT_EVERY)) == 0
    return examples.where(~held_out), examples.where(held_out)


def build_pipeline(reg: float = 0.03, iterations: int = 100) -> Pipeline:
    indexer = StringIndexerModel.from_labels(LABELS, inputCol="sentiment_label", outputCol="label")
    tokens = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}_']+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2)
    unit = Normalizer(inputCol="tfidf", outputCol="features", p=2.0)
    lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=iterations)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=LABELS)
    return Pipeline(stages=[indexer, tokens, tf, idf, unit, lr, to_label])


def train(comment_rows: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split of cleaned comment rows; return the model and its held-out report."""
    train_set, held_out = split_examples(labelled_examples(comment_rows))
    model = build_pipeline().fit(train_set)
    return model, evaluate(model, held_out)


def evaluate(model: PipelineModel, held_out: DataFrame) -> DataFrame:
    """Support, precision and recall per class, and for all held-out rows as 'overall' (both are then the accuracy)."""
    true, guess = F.col("sentiment_label"), F.col("predicted_label")
    share = lambda hits, of: F.coalesce(F.try_divide(hits, of), F.lit(0.0))
    hits = F.count_if(true == guess)
    rows = [
        F.struct(
            F.lit(name).alias("label"), F.count_if(true == name).alias("support"),
            share(F.count_if((true == name) & (guess == name)), F.count_if(guess == name)).alias("precision"),
            share(F.count_if((true == name) & (guess == name)), F.count_if(true == name)).alias("recall"),
        )
        for name in LABELS
    ]
    every = F.count(F.lit(1))
    rows.append(F.struct(
        F.lit("overall").alias("label"), every.alias("support"),
        share(hits, every).alias("precision"), share(hits, every).alias("recall"),
    ))
    return model.transform(held_out).agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def model_path(comment_rows: DataFrame, folder: str) -> str:
    """Where the model of these comments belongs below ``folder``: the name follows from the rows, in any order."""
    mark = comment_rows.agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.bit_xor(F.xxhash64(*comment_rows.columns)), F.lit(0)).alias("hash")
    ).first()
    return f"{folder}/comment-sentiment-{mark['rows']}-{mark['hash'] & (1 << 64) - 1:016x}"


def predict(model: PipelineModel, docs: DataFrame, key: str = "post_id", text: str = "text") -> DataFrame:
    """Label and confidence (the highest class probability) for every document."""
    pred = model.transform(docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")))
    return pred.select(
        key,
        F.col("predicted_label").alias("label"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )

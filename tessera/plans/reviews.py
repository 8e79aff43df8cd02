"""Jobs over product reviews: lexicon sentiment per review and per language,
and a trained positive-review classifier."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.sentiment import TOKEN, sentiment
from tessera.workspace import read_table, run_dir, work_root

log = logging.getLogger(__name__)


def reviews_and_lexicon(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "reviews"), read_table(spark, folder, "lexicon")


def review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score and magnitude of every review from the lexicon."""
    reviews, lexicon = reviews_and_lexicon(spark, folder)
    return sentiment(reviews, lexicon, "doc_id", "text")


REVIEW_SENTIMENT_SQL = r"""
WITH sent AS (
  SELECT r.doc_id, r.text IS NULL AS tnull, s.sentence, s.sidx
  FROM reviews r LEFT JOIN LATERAL (
    SELECT unnest(regexp_split_to_array(r.text, '[.!?\n]+')) AS sentence,
           generate_subscripts(regexp_split_to_array(r.text, '[.!?\n]+'), 1) AS sidx) s ON true
), tok AS (
  SELECT sent.doc_id, sent.tnull, sent.sidx, lower(t.token) AS token
  FROM sent LEFT JOIN LATERAL (SELECT unnest(regexp_extract_all(sent.sentence, '\p{L}+')) AS token) t ON true
), w AS (
  SELECT tok.*, coalesce(l.weight, 0) AS weight FROM tok LEFT JOIN lexicon l ON l.word = tok.token
), ps AS (
  SELECT doc_id, sidx, bool_or(tnull) AS tnull, sum(weight) AS r, count(token) AS ntok
  FROM w GROUP BY doc_id, sidx
), ss AS (
  SELECT doc_id, tnull, CASE WHEN ntok > 0 THEN trunc(1000.0 * r / (abs(r) + 4)) END AS s FROM ps
)
SELECT doc_id,
       CASE WHEN bool_or(tnull) THEN NULL WHEN count(s) = 0 THEN 0.0
            ELSE sum(s) / (1000.0 * count(s)) END::DOUBLE AS score,
       CASE WHEN bool_or(tnull) THEN NULL ELSE coalesce(sum(abs(s)), 0) / 1000.0 END::DOUBLE AS magnitude
FROM ss GROUP BY doc_id
"""


def review_sentiment_by_lang(spark: SparkSession, folder: str) -> DataFrame:
    """Per language (exact text, NULL its own group): reviews, scored
    reviews, average score and average magnitude."""
    reviews, lexicon = reviews_and_lexicon(spark, folder)
    scored = sentiment(reviews, lexicon, "doc_id", "text", keep=["lang"])
    return scored.groupBy("lang").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("score").alias("scored"),
        F.avg("score").alias("avg_score"), F.avg("magnitude").alias("avg_magnitude"))


REVIEW_SENTIMENT_BY_LANG_SQL = f"""
WITH sc AS ({REVIEW_SENTIMENT_SQL})
SELECT r.lang, count(*) AS reviews, count(sc.score) AS scored,
       avg(sc.score) AS avg_score, avg(sc.magnitude) AS avg_magnitude
FROM reviews r JOIN sc USING (doc_id) GROUP BY r.lang
"""

# Reviews whose doc_id is a multiple of this are held out from training.
HOLDOUT_MODULUS = 10


def review_features(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Text-only features: the lexicon score and magnitude (and whether the
    score is positive) next to the cleaned text."""
    scored = sentiment(reviews, lexicon, "doc_id", "text")
    return (reviews.select("doc_id", "stars", F.coalesce("text", F.lit("")).alias("clean_text"))
            .join(scored, "doc_id")
            .select("doc_id", "stars", "clean_text",
                    F.coalesce("score", F.lit(0.0)).alias("f_score"),
                    F.coalesce("magnitude", F.lit(0.0)).alias("f_magnitude"),
                    F.when(F.coalesce("score", F.lit(0.0)) > 0, 1.0).otherwise(0.0).alias("f_positive")))


def positive_review_model_search():
    """Two candidate pipelines, chosen between by 3-fold cross-validated
    accuracy on the training rows:

    - letter-run tokens -> hashed term frequencies -> IDF, next to the
      lexicon features, into a logistic regression (wins with enough data);
    - the lexicon features alone into a depth-2 decision tree (robust when
      the training set is small and words are sparse).

    The winner is refit on all training rows.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, VectorAssembler
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    lexicon_features = ["f_score", "f_magnitude", "f_positive"]
    text_stages = [
        RegexTokenizer(inputCol="clean_text", outputCol="tokens", pattern=TOKEN, gaps=False,
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 14),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        VectorAssembler(inputCols=["tfidf", *lexicon_features], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.02,
                           elasticNetParam=0.0, tol=1e-4),
    ]
    lexicon_stages = [
        VectorAssembler(inputCols=lexicon_features, outputCol="features"),
        DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=2, seed=7),
    ]
    pipeline = Pipeline(stages=text_stages)
    grid = ParamGridBuilder().addGrid(pipeline.stages, [text_stages, lexicon_stages]).build()
    return CrossValidator(estimator=pipeline, estimatorParamMaps=grid,
                          evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
                          numFolds=3, seed=7, parallelism=2)


def review_positive_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train a positive-review classifier (stars >= 4) on reviews whose
    doc_id is not a multiple of 10, save it, and score the held-out ones.

    The fitted pipeline is saved to ``model_path`` (a new folder below the
    checkpoint folder by default) for later scoring with
    ``PipelineModel.load``; the held-out accuracy is logged and saved next
    to it as ``<model_path>-metrics``.
    """
    from pyspark.ml.functions import vector_to_array

    reviews, lexicon = reviews_and_lexicon(spark, folder)
    work_root(spark)
    # Cut the lineage once: every pipeline stage re-reads its input, and the
    # features come from a sentiment job with two shuffles.
    labelled = (review_features(reviews.filter(F.col("stars").isNotNull()), lexicon)
                .withColumn("label", (F.col("stars") >= 4).cast("double"))
                .checkpoint())
    held_out = F.col("doc_id") % HOLDOUT_MODULUS == 0
    model = positive_review_model_search().fit(labelled.filter(~held_out)).bestModel
    target = model_path or run_dir(spark, "positive_review_model")
    model.write().save(target)
    scored = (model.transform(labelled.filter(held_out))
              .select("doc_id", "label",
                      vector_to_array("probability")[1].alias("positive_prob")))
    scored = scored.withColumn("predicted", F.col("positive_prob") >= 0.5)
    metrics = scored.agg(F.avg((F.col("predicted").cast("double") == F.col("label")).cast("double"))
                         .alias("accuracy"), F.count(F.lit(1)).alias("rows"))
    metrics.write.mode("errorifexists").json(target + "-metrics")
    log.info("held-out accuracy written to %s-metrics", target)
    return scored.select("doc_id", "positive_prob", "predicted")


def lexicon_rating_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of the rated reviews and of the lexicon with the mean rating of
    the reviews that hold it, and ``z``, how many standard errors this lies from the
    mean of all, to find wrong weights and words that the lexicon lacks."""
    rated = read_table(spark, folder, "reviews").where("stars is not null and text is not null")
    mean, deviation = rated.agg(F.avg("stars"), F.stddev_pop("stars")).first()
    tokens = F.transform(F.regexp_extract_all("text", F.lit(TOKEN), 0), lambda t: F.lower(t))
    held = rated.select(F.explode(F.array_distinct(tokens)).alias("word"), "stars").groupBy("word").agg(
        F.count("*").alias("reviews"), F.avg("stars").alias("avg_stars"))
    lexicon = read_table(spark, folder, "lexicon").select("word", F.col("weight").cast("long").alias("weight"))
    error = F.lit(deviation or None).cast("double") / F.sqrt("reviews")
    return held.join(lexicon, "word", "full").select(
        "word", "weight", F.coalesce("reviews", F.lit(0)).alias("reviews"), "avg_stars",
        ((F.col("avg_stars") - F.lit(mean).cast("double")) / error).alias("z"))


LEXICON_RATING_CHECK_SQL = r"""
WITH r AS (SELECT doc_id, text, stars FROM reviews WHERE stars IS NOT NULL AND text IS NOT NULL),
m AS (SELECT avg(stars) AS m, nullif(stddev_pop(stars), 0) AS s FROM r),
w AS (SELECT doc_id, stars, unnest(list_distinct(list_transform(regexp_extract_all(text, '\p{L}+'),
                                                               lambda t: lower(t)))) AS word FROM r),
g AS (SELECT word, count(*) AS reviews, avg(stars) AS avg_stars FROM w GROUP BY word)
SELECT word, weight, coalesce(reviews, 0) AS reviews, avg_stars,
       (avg_stars - (SELECT m FROM m)) / ((SELECT s FROM m) / sqrt(reviews)) AS z
FROM g FULL JOIN lexicon USING (word)
"""

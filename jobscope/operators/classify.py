"""Classifiers learned from hand labels: tech job ads and entry-level ads.

Features are hashed word presence in the title and the page text, plus
tech-term counts (tech jobs) or the fixed entry-level text pattern (entry
level); the model is a logistic regression, all in Spark ML so training and scoring run on the
executors. Records labelled twice with disagreeing values are dropped.

Labelled records are scored out of fold: the labels are split into k folds
by a hash of the record id, and each fold is scored by a model trained on
the other folds, so a labelled record's score never comes from a model that
saw its label. All other records are scored by a model trained on every
label.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.operators.content import entry_level, requires_experience
from jobscope.operators.records import page_text
from jobscope.session import run_dir, stored
from jobscope.vocab import TECH_TERMS

# Words are runs of letters, digits, '#' and '+' (so c#, c++ stay whole).
TOKEN_SPLIT = "[^\\p{L}\\p{N}#+]+"


def consistent_labels(labels: DataFrame, label: str, where=None) -> DataFrame:
    """One label per record; records whose labels disagree are dropped."""
    src = labels.where(where) if where is not None else labels
    return (src.where(F.col(label).isNotNull()).groupBy("record_id")
            .agg(F.min(F.col(label).cast("int")).alias("lo"), F.max(F.col(label).cast("int")).alias("hi"))
            .where(F.col("lo") == F.col("hi")).select("record_id", F.col("lo").cast("double").alias("label")))


def _features(pages: DataFrame, extra_features: list[str], num_features: int) -> DataFrame:
    """record_id and features of each page: hashed words of title and text, and the extra columns."""
    stages = [
        RegexTokenizer(inputCol="title", outputCol="title_tokens", pattern=TOKEN_SPLIT, toLowercase=True),
        RegexTokenizer(inputCol="text", outputCol="text_tokens", pattern=TOKEN_SPLIT, toLowercase=True),
        HashingTF(inputCol="title_tokens", outputCol="title_tf", numFeatures=num_features // 4, binary=True),
        HashingTF(inputCol="text_tokens", outputCol="text_tf", numFeatures=num_features, binary=True),
        VectorAssembler(inputCols=["title_tf", "text_tf", *extra_features], outputCol="features"),
    ]
    for stage in stages:
        pages = stage.transform(pages)
    return pages.select("record_id", "features")


def tech_term_count(text: Column, terms=TECH_TERMS) -> Column:
    """Distinct tech vocabulary terms among the lower-cased words of text."""
    vocab = F.array(*[F.lit(t) for t in sorted(set(terms))])
    return F.size(F.array_intersect(F.split(F.lower(text), TOKEN_SPLIT, -1), vocab)).cast("double")


def train_and_score(pages: DataFrame, labels: DataFrame, extra_features: list[str] = (), folds: int = 5,
                    num_features: int = 1 << 12, reg: float = 0.01, max_iter: int = 50,
                    rows_per_partition: int = 5_000) -> DataFrame:
    """Out-of-fold scores for labelled pages, full-model scores for the others.

    pages: record_id, text and any extra feature columns. labels: record_id, label.
    A model's score is the one label of its training pages if they have no other, and 0.5 if there are none.
    """
    spark = pages.sparkSession
    fold = F.when(F.col("label").isNotNull(), F.abs(F.xxhash64("record_id")) % folds)
    features = _features(pages, list(extra_features), num_features).join(labels.select("record_id", "label"), "record_id", "left")
    # Pages are read once; training and scoring start from their stored features.
    features = stored(features.withColumn("fold", fold), "page-features")
    labelled = stored(features.where("fold IS NOT NULL"), "labelled-pages")
    others = features.where("fold IS NULL")
    found = labelled.groupBy("fold", "label").count().collect()
    models = run_dir(spark, "page-models")
    regression = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter)

    def score(k: int | None) -> DataFrame:
        """Scores of fold k by a model of the other folds; for None, of pages without a label by a model of all."""
        train, rest = (labelled, others) if k is None else (labelled.where(F.col("fold") != k), labelled.where(F.col("fold") == k))
        used = [r for r in found if r.fold != k]
        seen = {r.label for r in used}
        if len(seen) < 2:
            return rest.select("record_id", F.lit(seen.pop() if seen else 0.5).cast("double").alias("p"))
        # Training runs many short jobs: keep its rows in as few partitions as their number needs.
        parts = -(-sum(r["count"] for r in used) // rows_per_partition)
        # A fitted model holds on to the Spark session, which cannot always be sent to the executors; a stored one does not.
        regression.fit(train.repartition(parts, "record_id")).save(f"{models}/{k}")
        model = LogisticRegressionModel.load(f"{models}/{k}")
        return model.transform(rest).select("record_id", vector_to_array("probability")[1].alias("p"))

    with ThreadPool(folds + 1) as pool:
        return reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(spark)(score), [*range(folds), None]))


def text_pages(records: DataFrame) -> DataFrame:
    """Response records with non-empty page text, with tech-term counts of title and text."""
    # A filter on the text would make Spark work out each page's text several times more, to filter the records first.
    page = F.array(F.struct("record_id", "title", "text"))
    return (page_text(records).select(F.inline(F.filter(page, lambda p: p["text"] != "")))
            .select("record_id", "title", "text", tech_term_count(F.col("title")).alias("title_tech"),
                    tech_term_count(F.col("text")).alias("text_tech")))


def tech_job_classifier(records: DataFrame, labels: DataFrame, folds: int = 4) -> DataFrame:
    """Per response record with text: p_tech and is_tech_job (p_tech >= 0.5)."""
    pages = text_pages(records)
    pages = pages.withColumn("title_has_tech", (F.col("title_tech") > 0).cast("double"))
    scores = train_and_score(pages, consistent_labels(labels, "is_tech_job"),
                             ["title_has_tech", "title_tech", "text_tech"], folds=folds)
    return scores.select("record_id", F.col("p").alias("p_tech"), (F.col("p") >= 0.5).alias("is_tech_job"))


def entry_level_classifier(records: DataFrame, labels: DataFrame, folds: int = 4) -> DataFrame:
    """Per response record with text: p_entry and is_entry_level (p_entry >= 0.5).

    Trained on job ads with an entry-level label; the fixed entry-level and
    experience patterns enter as two extra features.
    """
    pages = text_pages(records).select(
        "record_id", "title", "text", entry_level(F.col("text")).cast("double").alias("pattern_entry"),
        requires_experience(F.col("text")).cast("double").alias("pattern_experience"))
    lab = consistent_labels(labels, "is_entry_level", F.col("is_job_ad"))
    # A small vocabulary and stronger regularisation keep the few labels from
    # drowning the pattern features in word noise.
    scores = train_and_score(pages, lab, ["pattern_entry", "pattern_experience"], folds=folds,
                             num_features=1 << 8, reg=0.1)
    return scores.select("record_id", F.col("p").alias("p_entry"), (F.col("p") >= 0.5).alias("is_entry_level"))

"""Crowdfunding campaign classifier jobs: prepared rows, features, training and evaluation."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressoir.operators import classifier, features
from pressoir.session import run_dir
from pressoir.sources import tables, writes

ID = "project_id"
SPLIT_SEED = 4500
TRAIN_SHARE = 0.9
TUNE_SEED = 4501
TUNE_SHARE = 0.7

TRAINING_SCHEMA = T.StructType([
    T.StructField("project_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("country2", T.StringType()),
    T.StructField("currency2", T.StringType()),
    T.StructField("days_campaign", T.IntegerType()),
    T.StructField("hours_prepa", T.DoubleType()),
    T.StructField("goal", T.DoubleType()),
    T.StructField("final_status", T.IntegerType()),
])


def _judged(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.read_table(spark, base, "campaigns")
    typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRAINING_SCHEMA.fields])
    reason = (F.when(F.col("text").isNull(), "missing_text")
              .when(F.col("goal").isNull(), "missing_goal")
              .when(~F.coalesce(F.col("final_status").isin(0, 1), F.lit(False)), "bad_label"))
    return typed.withColumn("reject_reason", reason)


def training_rows(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """Usable campaign rows (declared types, copies collapsed, label and inputs present).

    Rows that share a project id are identical copies.  With ``cols``, only the id and these
    columns take part in finding them, which keeps the long texts out of the shuffle.
    """
    usable = _judged(spark, base).where(F.col("reject_reason").isNull())
    return usable.select(*([ID, *cols] if cols else TRAINING_SCHEMA.names)).dropDuplicates([ID])


def stored_training_rows(spark: SparkSession, base: str) -> DataFrame:
    """The usable rows written once, for jobs that derive several blocks from them."""
    path = f"{run_dir(spark, 'training-rows')}/rows"
    training_rows(spark, base).write.parquet(path)
    return tables.scan_parquet(spark, path)


def rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    return _judged(spark, base).where(F.col("reject_reason").isNotNull()).dropDuplicates([ID])


def load_training_set(spark: SparkSession, base: str, quarantine: str | None = None) -> DataFrame:
    """The usable rows; rejected rows are written with their reason to a quarantine table."""
    target = quarantine or f"{run_dir(spark, 'training-quarantine')}/rejected"
    rejected_rows(spark, base).write.mode("errorifexists").parquet(target)
    return training_rows(spark, base)


# ---------------------------------------------------------------------------------------------
# Features in long form


def tokenize_campaigns(spark: SparkSession, base: str) -> DataFrame:
    return features.tokens(training_rows(spark, base), ID)


def remove_stop_words(spark: SparkSession, base: str) -> DataFrame:
    return features.without_stop_words(training_rows(spark, base), ID)


def _counts_and_vocab(rows: DataFrame, min_df: float):
    counts = features.term_counts(features.without_stop_words(rows, ID), ID)
    return counts, features.vocabulary(counts, min_df, rows.count() if min_df < 1 else 0)


def term_frequencies(spark: SparkSession, base: str, min_df: float = 55) -> DataFrame:
    """Per document, the counts of vocabulary terms (terms in at least ``min_df`` documents)."""
    counts, vocab = _counts_and_vocab(stored_training_rows(spark, base), min_df)
    return counts.join(vocab.select("term"), "term").select(ID, "term", "tf")


def _tf_idf(rows: DataFrame, min_df: float) -> DataFrame:
    counts, vocab = _counts_and_vocab(rows, min_df)
    return features.tf_idf(counts, vocab, rows.count(), ID)


def tf_idf(spark: SparkSession, base: str, min_df: float = 55) -> DataFrame:
    """Term counts weighted by ``ln((N + 1) / (df + 1))``."""
    return _tf_idf(stored_training_rows(spark, base), min_df)


def success_by_term(spark: SparkSession, base: str, min_df: int = 55) -> DataFrame:
    """For each word in at least ``min_df`` campaigns, the share of them that were funded, and
    its lift over the share among all campaigns."""
    rows = training_rows(spark, base, "text", "final_status")
    terms = rows.select("final_status", F.explode(F.array_distinct(features.kept_terms("text"))).alias("term"))
    funded = F.count_if(F.col("final_status") == 1)
    overall = training_rows(spark, base, "final_status").agg(funded / F.count(F.lit(1)))
    per_term = terms.groupBy("term").agg(F.count(F.lit(1)).alias("campaigns"), funded.alias("funded"))
    share = F.col("funded") / F.col("campaigns")
    return per_term.where(F.col("campaigns") >= min_df).select(
        "*", share.alias("funded_share"), F.try_divide(share, overall.scalar()).alias("lift"))


def index_categories(spark: SparkSession, base: str) -> DataFrame:
    """Country and currency values numbered by falling frequency."""
    rows = training_rows(spark, base, *classifier.CATEGORIES)
    return features.category_index(rows, classifier.CATEGORIES)


def one_hot_categories(spark: SparkSession, base: str) -> DataFrame:
    """One-hot slot of each row's country and currency (NULL for the dropped last category)."""
    rows = training_rows(spark, base, *classifier.CATEGORIES)
    index = features.category_index(rows, classifier.CATEGORIES)
    indexed = features.indexed_rows(rows, index, classifier.CATEGORIES, ID)
    return features.one_hot_slots(indexed, index, classifier.CATEGORIES, ID)


def assemble_features(spark: SparkSession, base: str, min_df: float = 55) -> DataFrame:
    """Non-zero features of each indexed campaign in long form."""
    rows = stored_training_rows(spark, base)
    index = features.category_index(rows, classifier.CATEGORIES)
    indexed = features.indexed_rows(rows, index, classifier.CATEGORIES, ID)
    slots = features.one_hot_slots(indexed, index, classifier.CATEGORIES, ID)
    ids = indexed.select(ID)
    text = _tf_idf(rows, min_df).join(ids, ID, "left_semi").select(
        ID, F.concat(F.lit("tfidf:"), F.col("term")).alias("feature"), F.col("tfidf").alias("value"))
    numeric = indexed.select(ID, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in classifier.NUMERIC])).alias("f")).select(ID, "f.feature", "f.value")
    numeric = numeric.where(F.col("value").isNotNull() & (F.col("value") != 0))
    cats = slots.where(F.col("slot").isNotNull()).join(
        index.select("column_name", F.col("index").alias("slot"), "value"), ["column_name", "slot"])
    cats = cats.select(ID, F.concat(F.col("column_name"), F.lit(":"), F.col("value")).alias("feature"),
                       F.lit(1.0).alias("value"))
    return text.unionByName(numeric).unionByName(cats)


def split_train_test(spark: SparkSession, base: str) -> DataFrame:
    """Reproducible 90/10 split keyed on ``md5('4500:<project_id>')``."""
    rows = training_rows(spark, base, "final_status")
    return features.split_by_hash(rows, ID, SPLIT_SEED, TRAIN_SHARE).select(ID, "part")


# ---------------------------------------------------------------------------------------------
# Training and evaluation


def _parts(spark: SparkSession, base: str):
    rows = features.split_by_hash(stored_training_rows(spark, base), ID, SPLIT_SEED, TRAIN_SHARE)
    train = rows.where(F.col("part") == "train").drop("part")
    test = rows.where(F.col("part") == "test").drop("part")
    return train, test


def fit_classifier(spark: SparkSession, base: str, reg_param: float = 0.1,
                   min_df: float = 55) -> DataFrame:
    """Fit on the training part, score the test rows whose categories were seen."""
    train, test = _parts(spark, base)
    model = classifier.fit(train, reg_param, min_df)
    return classifier.score(model, test, ID)


def tuned(train: DataFrame) -> classifier.TuningResult:
    """The grid search on the training rows."""
    return classifier.tune(features.split_by_hash(train, ID, TUNE_SEED, TUNE_SHARE, "fit", "validate", "tune_part"))


def tune_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Validation weighted F1 of the 12 candidates; exactly one is chosen."""
    return spark.createDataFrame(tuned(_parts(spark, base)[0]).candidates,
                                 "reg_param double, min_df double, val_f1 double, chosen boolean")


def score_campaigns(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Test campaigns scored by the tuned model (success when probability > 0.3).

    Test rows with a category that the model does not know are left out; they are written with
    the reason, and counted per reason, to the new folder ``output``.
    """
    train, test = _parts(spark, base)
    model = tuned(train).model
    write_dropped(model, test, output or run_dir(spark, "campaign-scores"))
    return classifier.score(model, test, ID)


def write_dropped(model: PipelineModel, rows: DataFrame, folder: str) -> None:
    """Write the rows that the model cannot score, and how many there are for each reason."""
    dropped = rows.select(ID, *classifier.CATEGORIES, classifier.obstacle(model).alias("reason"))
    dropped.where(F.col("reason").isNotNull()).write.parquet(f"{folder}/dropped_rows")
    written = rows.sparkSession.read.schema(dropped.schema).parquet(f"{folder}/dropped_rows")
    written.groupBy("reason").count().write.parquet(f"{folder}/dropped_counts")


def score_new(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Scores of campaigns without a known outcome: one row each, with a reason in ``status`` and
    no score where the model cannot give one."""
    judged = rows.dropDuplicates([ID]).withColumn("status", F.coalesce(classifier.obstacle(model), F.lit("scored")))
    scored = classifier.predictions(model, judged.where(F.col("status") == "scored"))
    others = judged.where(F.col("status") != "scored").select(
        ID, "status", F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("prediction"))
    return scored.select(ID, "status", "probability", "prediction").unionByName(others)


THRESHOLDS = [k / 20 for k in range(1, 20)]


def threshold_report_of(scored: DataFrame) -> DataFrame:
    """Right and wrong decisions and weighted F1 at each of ``THRESHOLDS``, in one pass."""
    funded = F.col("final_status") == 1
    counts = F.array(*[F.struct(
        F.lit(t).alias("threshold"),
        F.count_if(funded & (F.col("probability") > t)).alias("true_positives"),
        F.count_if(~funded & (F.col("probability") > t)).alias("false_positives"),
        F.count_if(funded & (F.col("probability") <= t)).alias("false_negatives"),
        F.count_if(~funded & (F.col("probability") <= t)).alias("true_negatives")) for t in THRESHOLDS])
    report = scored.agg(counts.alias("c")).select(F.inline("c"))
    wrong = F.col("false_positives") + F.col("false_negatives")

    def weighted(right: str, missed: str):
        f1 = F.try_divide(2 * F.col(right), 2 * F.col(right) + wrong)
        return F.coalesce(f1, F.lit(0.0)) * (F.col(right) + F.col(missed))

    n = F.col("true_positives") + F.col("true_negatives") + wrong
    f1 = weighted("true_positives", "false_negatives") + weighted("true_negatives", "false_positives")
    return report.withColumn("f1", F.try_divide(f1, n))


def threshold_report(spark: SparkSession, base: str) -> DataFrame:
    """How the decisions on the test campaigns change with the probability threshold."""
    return threshold_report_of(score_campaigns(spark, base))


def _stand_in(spark: SparkSession, base: str) -> DataFrame:
    rows = training_rows(spark, base, "goal", "final_status")
    return rows.select(F.col("final_status"), (F.col("goal") < 5000).cast("int").alias("prediction"))


def weighted_f1(spark: SparkSession, base: str) -> DataFrame:
    """Weighted F1 of the fixed rule 'success when goal < 5000' over the usable rows."""
    return classifier.weighted_f1(_stand_in(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Rows per true and predicted label for the fixed rule 'success when goal < 5000'."""
    return classifier.confusion_matrix(_stand_in(spark, base))


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save the model in ``folder``, where it takes the place of an earlier one.

    Each save has a folder of its own and counts once it is complete, so a save that stops
    half-way leaves the earlier model in use.
    """
    version = uuid.uuid4().hex
    model.write().save(f"{folder}/{version}")
    writes.log(spark, f"{folder}/_saved", "model", version)


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The model saved last in ``folder``."""
    return PipelineModel.load(f"{folder}/{writes.logged(spark, f'{folder}/_saved')['model']}")


def save_and_reload_model(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Save the tuned model, reload it and score the test rows with both."""
    folder = folder or run_dir(spark, "campaign-model")
    train, test = _parts(spark, base)
    model = tuned(train).model
    save_model(spark, model, folder)
    scores = [classifier.score(m, test, ID).select(ID, F.col("prediction").alias(f"prediction_{name}"),
                                                   F.col("probability").alias(f"probability_{name}"))
              for m, name in ((model, "saved"), (load_model(spark, folder), "loaded"))]
    return scores[0].join(scores[1], ID).select(ID, "prediction_saved", "prediction_loaded", "probability_saved",
                                                "probability_loaded")


def train_campaign_classifier(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """The whole training job: split, tune, refit, save, score the test part and report.

    Saves the model in ``output/models`` (``load_model`` reads the last one) and writes the test
    confusion matrix and the dropped test rows in a new folder under ``output/reports``; returns
    one summary row.  ``output`` is a new folder under the shared folder by default.
    """
    out = output or run_dir(spark, "campaign-training")
    report = f"{out}/reports/{uuid.uuid4().hex}"
    train, test = _parts(spark, base)
    res = tuned(train)
    save_model(spark, res.model, f"{out}/models")
    write_dropped(res.model, test, report)
    scored = classifier.score(res.model, test, ID).persist()
    classifier.confusion_matrix(scored).write.parquet(f"{report}/confusion_matrix")
    counts = train.groupBy("final_status").count().collect()
    majority = sorted(counts, key=lambda r: (-r["count"], r["final_status"]))[0]["final_status"]
    baseline = scored.select("final_status", F.lit(majority).cast("int").alias("prediction"))
    n_train, n_test, n_scored = sum(r["count"] for r in counts), test.count(), scored.count()
    test_f1 = classifier.f1_value(scored)
    base_f1 = classifier.f1_value(baseline)
    scored.unpersist()
    return spark.createDataFrame(
        [(n_train, n_test, n_scored, res.best_reg_param, res.best_min_df, test_f1, base_f1)],
        "n_train bigint, n_test bigint, n_scored bigint, best_reg_param double, best_min_df double, "
        "test_f1 double, baseline_f1 double")


# ---------------------------------------------------------------------------------------------
# Plain-SQL statements of the rule-based metrics and the split

_ROWS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project_id) AS _k FROM campaigns)
WHERE _k = 1 AND text IS NOT NULL AND goal IS NOT NULL AND final_status IN (0, 1)
"""
CONFUSION_MATRIX_SQL = f"""
SELECT final_status, CAST(goal < 5000 AS INTEGER) AS prediction, count(*) AS n
FROM ({_ROWS_SQL}) GROUP BY 1, 2
"""
WEIGHTED_F1_SQL = f"""
WITH p AS (SELECT final_status AS y, CAST(goal < 5000 AS INTEGER) AS yhat FROM ({_ROWS_SQL})),
c AS (SELECT DISTINCT y AS k FROM p),
s AS (SELECT k,
        (SELECT count(*) FROM p WHERE y = k AND yhat = k) AS tp,
        (SELECT count(*) FROM p WHERE yhat = k) AS np,
        (SELECT count(*) FROM p WHERE y = k) AS na FROM c),
f AS (SELECT na, CASE WHEN np = 0 THEN 0.0 ELSE tp / np END AS pr,
             CASE WHEN na = 0 THEN 0.0 ELSE tp / na END AS rc FROM s)
SELECT sum(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END * na) / sum(na) AS weighted_f1,
       CAST(sum(na) AS BIGINT) AS n
FROM f
"""
SPLIT_TRAIN_TEST_SQL = f"""
SELECT project_id,
       CASE WHEN ('0x' || substr(md5('4500:' || CAST(project_id AS VARCHAR)), 1, 8))::UBIGINT
                 / 4294967296.0 < 0.9 THEN 'train' ELSE 'test' END AS part
FROM ({_ROWS_SQL})
"""
INDEX_CATEGORIES_SQL = f"""
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER) AS index, n
FROM (SELECT 'country2' AS column_name, country2 AS value, count(*) AS n FROM ({_ROWS_SQL})
      WHERE country2 IS NOT NULL GROUP BY 2
      UNION ALL
      SELECT 'currency2', currency2, count(*) FROM ({_ROWS_SQL}) WHERE currency2 IS NOT NULL GROUP BY 2)
"""
TOKENIZE_CAMPAIGNS_SQL = f"""
SELECT project_id, CAST(i AS INTEGER) AS pos, token FROM (
  SELECT project_id, unnest(s) AS token, generate_subscripts(s, 1) AS i
  FROM (SELECT project_id,
               list_filter(regexp_split_to_array(lower(text), '[^a-zA-Z0-9_]+'), lambda x: x <> '') AS s
        FROM ({_ROWS_SQL})))
"""

"""Training, comparing, saving and scoring the four sentiment classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.config import new_run_dir
from sentiscope.functions.text import tokens
from sentiscope.operators import bayes, models, pages, tuning
from sentiscope.operators import report as report_ops
from sentiscope.operators import reviews as review_ops
from sentiscope.operators.layout import for_training, per_core
from sentiscope.plans import reviews as review_jobs
from sentiscope.sources import files
from sentiscope.sources.tables import read_table

SCORE_COLUMNS = ["model", "item_id", "text", "words", "prediction"]


def _report_frame(spark: SparkSession, reports, with_valid: bool = True) -> DataFrame:
    df = spark.createDataFrame([r.row() for r in reports], models.REPORT_SCHEMA)
    return df if with_valid else df.drop("n_valid")


def train_one(spark: SparkSession, tables: str, algorithm: str, folder: str | None = None):
    """Train one model and save it in ``folder`` (default: a new one) under ``models``, with its
    report under ``reports`` and the invalid rows under ``quarantine``, replacing earlier ones."""
    run = folder or new_run_dir(spark, f"train_{algorithm}")
    raw = review_jobs.labeled(spark, tables)
    return models.train_model(
        raw, algorithm, f"{run}/models/{algorithm}", quarantine_path=f"{run}/quarantine/{algorithm}",
        report_path=f"{run}/reports/{algorithm}",
    )


def _train_job(algorithm: str):
    def job(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
        _, report = train_one(spark, tables, algorithm, folder)
        return _report_frame(spark, [report]).drop("seconds")

    job.__name__ = f"train_{algorithm}"
    job.__doc__ = (
        f"Train the {algorithm.replace('_', ' ')} sentiment model on the labelled reviews, "
        "save it (see ``train_one``) and report its held-out accuracy."
    )
    return job


train_logistic_regression = _train_job("logistic_regression")
train_decision_tree = _train_job("decision_tree")
train_linear_svm = _train_job("linear_svm")
train_naive_bayes = _train_job("naive_bayes")


def train_all(spark: SparkSession, tables: str, run: str):
    """Train and save all four models in turn, each with its own split. Returns the
    model folders by name and the reports."""
    paths, reports = {}, []
    for algorithm in models.ALGORITHMS:
        _, report = train_one(spark, tables, algorithm, run)
        paths[algorithm] = f"{run}/models/{algorithm}"
        reports.append(report)
    return paths, reports


def train_all_models(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The training entry point: all four models, saved in ``folder`` (default: a new one), their
    accuracies and timings."""
    _, reports = train_all(spark, tables, folder or new_run_dir(spark, "train_all_models"))
    return _report_frame(spark, reports)


def compare_classifiers(spark: SparkSession, tables: str) -> DataFrame:
    """All four classifiers on one shared split and featurisation; invalid rows are set aside."""
    quarantine = f"{new_run_dir(spark, 'compare_classifiers')}/quarantine"
    _, reports = models.compare_models(review_jobs.labeled(spark, tables), quarantine_path=quarantine)
    return _report_frame(spark, reports, with_valid=False)


def _valid_rows(spark: SparkSession, tables: str, run: str, *columns) -> DataFrame:
    """Valid labelled reviews as (label, words, *columns), stored; invalid rows are set aside."""
    valid, bad = review_ops.split_valid(review_jobs.labeled(spark, tables))
    bad.write.mode("overwrite").parquet(f"{run}/quarantine")
    rows = for_training(valid.select("label", "text", "scraped_at"))
    rows.select("label", tokens(F.col("text")).alias("words"), *columns).write.mode("overwrite").parquet(f"{run}/rows")
    return spark.read.parquet(f"{run}/rows")


def tune_logistic_regression(
    spark: SparkSession, tables: str, reg_params=(0.0, 0.0001, 0.001, 0.01, 0.1), folder: str | None = None
) -> DataFrame:
    """Choose the regularisation of the logistic regression by cross-validation with five random parts, and
    save the model fitted on all valid reviews with the best value (ties: the larger) in ``folder``."""
    run = folder or new_run_dir(spark, "tune_logistic_regression")
    # Parts are drawn once and stored, so they are the same for all candidates.
    rows = _valid_rows(spark, tables, run, F.floor(F.rand(7) * 5).cast("int").alias("fold"))
    correct = tuning.cross_validate(rows, list(reg_params))
    n_valid, chosen = rows.count(), max(correct, key=lambda value: (correct[value], value))
    featurizer = models.Featurizer.of(models.training_vocabulary(rows))
    classifier = models.make_classifier("logistic_regression").setRegParam(chosen)
    fitted = classifier.fit(per_core(featurizer.transform(rows).select("label", "features")))
    models.save_model(PipelineModel(stages=[featurizer.tokenizer, featurizer.vectorizer, fitted]), f"{run}/models/logistic_regression")
    found = [(float(value), n_valid, n, n / n_valid, value == chosen) for value, n in correct.items()]
    return spark.createDataFrame(found, "reg_param double, n_valid bigint, n_correct bigint, accuracy double, chosen boolean")


def backtest_by_month(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """How a saved sentiment model ages: each month's reviews (UTC) scored by naive Bayes fitted on all earlier
    ones. The models are saved in ``folder`` (default: a new one), one for each month."""
    run = folder or new_run_dir(spark, "backtest_by_month")
    month = F.trunc(F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("scraped_at").cast("timestamp_ntz"))), "month")
    rows = _valid_rows(spark, tables, run, month.alias("month"), F.monotonically_increasing_id().alias("row_id"))
    found = [(m, n_train, n, right, right / n, most / n) for m, n_train, n, right, most in tuning.backtest(rows, run)]
    schema = "month date, n_train bigint, n_scored bigint, n_correct bigint, accuracy double, majority_share double"
    return spark.createDataFrame(found, schema)


def model_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report tables behind the charts, in long form (metric, subject, value).

    Accuracy (as a percentage) and whole seconds per model come from one
    ``compare_classifiers`` run; mean text length per class is exact. Each metric is also
    registered as a temporary view of (value, subject) -- ``report_accuracy``,
    ``report_seconds`` and ``report_avg_text_length`` -- for SQL and charts.
    """
    _, reports = models.compare_models(review_jobs.labeled(spark, tables))
    rows = [("accuracy", r.model, None if r.accuracy is None else 100.0 * r.accuracy) for r in reports]
    rows += [("seconds", r.model, float(r.seconds)) for r in reports]
    perf = spark.createDataFrame(rows, "metric string, subject string, value double")
    lengths = review_jobs.avg_length_by_label(spark, tables).select(
        F.lit("avg_text_length").alias("metric"),
        F.when(F.col("label") == 1.0, F.lit("positive")).otherwise(F.lit("negative")).alias("subject"),
        F.col("avg_text_length").alias("value"),
    )
    report = perf.unionByName(lengths)
    for metric in ("accuracy", "seconds", "avg_text_length"):
        report_ops.sql_over_view(
            report.filter(F.col("metric") == metric).select("value", "subject"), f"report_{metric}"
        )
    return report


def score_with(models_by_name: dict[str, PipelineModel], df: DataFrame) -> DataFrame:
    """Score the same rows with each model; one row per model and input row."""
    out = None
    for name, model in models_by_name.items():
        scored = models.score(model, df).select(F.lit(name).alias("model"), *df.columns, "words", "prediction")
        out = scored if out is None else out.unionByName(scored)
    return out


def report_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """The table behind the charts of ``model_report``: a row per subject, a column per metric."""
    table = report_ops.report_pivot(model_report(spark, tables), ["subject"], ["metric"], "value")
    return table.select("subject", "accuracy", "seconds", "avg_text_length")


def _saved_models(spark: SparkSession, tables: str, trained: str | None, run: str) -> dict:
    """The four models saved in the folder ``trained``; without one they are trained first."""
    if trained is None:
        trained = run
        train_all(spark, tables, run)
    return {name: models.load_model(f"{trained}/models/{name}") for name in models.ALGORITHMS}


def score_new_reviews(spark: SparkSession, tables: str, trained: str | None = None) -> DataFrame:
    """Load the four saved models (from the folder ``trained`` that ``train_all_models`` wrote) and
    score every new review with text; rows without text are written apart."""
    run = new_run_dir(spark, "score_new_reviews")
    loaded = _saved_models(spark, tables, trained, run)
    new = review_jobs.new(spark, tables)
    new.filter(F.col("text").isNull()).write.parquet(f"{run}/unscored")
    rows = new.filter(F.col("text").isNotNull()).select("item_id", "text")
    return score_with(loaded, rows).select(*SCORE_COLUMNS)


def save_load_model(spark: SparkSession, tables: str) -> DataFrame:
    """Predictions of each fitted model before saving and after reloading it."""
    run = new_run_dir(spark, "save_load_model")
    rows = review_jobs.new(spark, tables).filter(F.col("text").isNotNull()).select("item_id", "text")
    out = None
    for algorithm in models.ALGORITHMS:
        model, _ = train_one(spark, tables, algorithm, run)
        path = f"{run}/saved/{algorithm}"
        models.save_model(model, path)
        models.save_model(model, path)
        loaded = models.load_model(path)
        # Both models score the same rows in one pass, so no join is needed to pair them.
        before = models.score(model, rows).select(
            "item_id", "text", F.col("prediction").alias("prediction_before")
        )
        pair = models.score(loaded, before).select(
            F.lit(algorithm).alias("model"),
            "item_id",
            "prediction_before",
            F.col("prediction").alias("prediction_after"),
        )
        out = pair if out is None else out.unionByName(pair)
    return out


def page_reviews(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews on the current stored product pages: (url, pos, text)."""
    snapshot = read_table(spark, tables, "page_snapshot")
    current = pages.current_html_pages(snapshot)
    return pages.review_texts(current, keep=("url_c",)).withColumnRenamed("url_c", "url")


def score_page_reviews_all_models(spark: SparkSession, tables: str, trained: str | None = None) -> DataFrame:
    """Classify the reviews on current product pages with each of the four saved models, from the
    folder ``trained`` as in ``score_new_reviews``."""
    run = new_run_dir(spark, "score_page_reviews")
    loaded = _saved_models(spark, tables, trained, run)
    reviews_path = f"{run}/reviews"
    page_reviews(spark, tables).write.parquet(reviews_path)
    found = spark.read.parquet(reviews_path)
    return score_with(loaded, found).select("model", "url", "pos", "prediction")


def review_emoji_export(spark: SparkSession, tables: str) -> DataFrame:
    """Reviews from current product pages, classified by naive Bayes fitted on all valid
    labelled reviews, with sentiment name and emoji; exported as CSV and JSON Lines."""
    run = new_run_dir(spark, "review_emoji_export")
    found_path = f"{run}/reviews"
    page_reviews(spark, tables).write.parquet(found_path)
    found = spark.read.parquet(found_path)
    docs = found.select(F.concat_ws("#", "url", F.col("pos").cast("string")).alias("key"),
                        tokens(F.col("text")).alias("words"))
    params = bayes.naive_bayes_parameters(review_jobs.training_docs(spark, tables))
    params_path = f"{run}/parameters"
    params.write.parquet(params_path)
    scored = bayes.naive_bayes_score(docs, spark.read.parquet(params_path), key="key")
    out = (
        found.withColumn("key", F.concat_ws("#", "url", F.col("pos").cast("string")))
        .join(scored.select("key", "prediction"), "key")
        .select("url", "pos", "text", "prediction", *review_jobs.sentiment_columns(F.col("prediction")))
    )
    out_path = f"{run}/result"
    out.write.parquet(out_path)
    result = spark.read.parquet(out_path)
    files.export_csv(result, f"{run}/export_csv")
    files.export_json(result, f"{run}/export_json")
    return result


def stream_scoring_model(spark: SparkSession, tables: str, run: str) -> str:
    """Train and save the naive Bayes model the scoring stream uses; returns its folder."""
    _, _ = train_one(spark, tables, "naive_bayes", run)
    return f"{run}/models/naive_bayes"

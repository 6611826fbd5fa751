"""Jobs over the labelled and new review tables: cleaning, profiling, tokens, vocabulary
and naive Bayes in long form.

Every job takes the session and the folder holding the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.config import new_run_dir
from sentiscope.functions.text import tokens
from sentiscope.operators import bayes, reviews, vocabulary
from sentiscope.sources.tables import read_table

EMOJI_POSITIVE = "\U0001F642"  # slightly smiling face
EMOJI_NEGATIVE = "\U0001F641"  # slightly frowning face


def labeled(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "labeled_reviews")


def new(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "new_reviews")


def valid_labeled(spark: SparkSession, tables: str) -> DataFrame:
    valid, _ = reviews.split_valid(labeled(spark, tables))
    return valid


def cast_label(spark: SparkSession, tables: str) -> DataFrame:
    """Raw label, the number it denotes, and whether it is a usable class."""
    return reviews.cast_label(labeled(spark, tables).select("item_id", "label"))


def drop_source_columns(spark: SparkSession, tables: str) -> DataFrame:
    return reviews.drop_source_columns(labeled(spark, tables))


def clean_labeled_reviews(spark: SparkSession, tables: str, strict: bool = False) -> DataFrame:
    """Cleaned training table; invalid rows are written to a quarantine folder."""
    cleaned, quarantine = reviews.clean_labeled_reviews(labeled(spark, tables), strict=strict)
    run = new_run_dir(spark, "clean_labeled_reviews")
    quarantine.write.parquet(f"{run}/quarantine")
    cleaned.write.parquet(f"{run}/cleaned")
    return spark.read.parquet(f"{run}/cleaned").select("label", "text", "product_url", "scraped_at")


def validate_labeled_reviews(spark: SparkSession, tables: str) -> DataFrame:
    return reviews.validate_labeled_reviews(labeled(spark, tables).select("label", "text"))


def row_count(spark: SparkSession, tables: str) -> DataFrame:
    return reviews.row_count(labeled(spark, tables))


def avg_length_by_label(spark: SparkSession, tables: str) -> DataFrame:
    return reviews.avg_length_by_label(valid_labeled(spark, tables).select("label", "text"))


def text_length(spark: SparkSession, tables: str) -> DataFrame:
    return reviews.text_length(labeled(spark, tables).select("item_id", "text"))


def tokenize_reviews(spark: SparkSession, tables: str) -> DataFrame:
    df = labeled(spark, tables).filter(F.col("text").isNotNull())
    return df.select("item_id", tokens(F.col("text")).alias("words"))


def preview_reviews(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    return reviews.preview(labeled(spark, tables).select("item_id", "label", "text"), n)


def train_test_split(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    split = reviews.train_test_split(valid_labeled(spark, tables), seed=seed)
    return split.select("item_id", "label", "side")


def training_docs(spark: SparkSession, tables: str) -> DataFrame:
    """All valid labelled rows as (label, words), repeats included."""
    return valid_labeled(spark, tables).select("label", tokens(F.col("text")).alias("words"))


def scoring_docs(spark: SparkSession, tables: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """New reviews with text, one row per item id, as (item_id, *carry, words)."""
    return (
        new(spark, tables)
        .filter(F.col("text").isNotNull())
        .select("item_id", *carry, "text")
        .dropDuplicates(["item_id"])
        .select("item_id", *carry, tokens(F.col("text")).alias("words"))
    )


def fit_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    return vocabulary.fit_vocabulary(training_docs(spark, tables))


def count_vectors(spark: SparkSession, tables: str) -> DataFrame:
    vocab = vocabulary.fit_vocabulary(training_docs(spark, tables))
    return vocabulary.count_vectors(scoring_docs(spark, tables), vocab)


def naive_bayes_parameters(spark: SparkSession, tables: str) -> DataFrame:
    return bayes.naive_bayes_parameters(training_docs(spark, tables))


def bayes_parameters(spark: SparkSession, tables: str) -> DataFrame:
    """Parameters fitted on all valid labelled rows, written once and read back."""
    params = bayes.naive_bayes_parameters(training_docs(spark, tables))
    path = f"{new_run_dir(spark, 'naive_bayes')}/parameters"
    params.write.parquet(path)
    return spark.read.parquet(path)


def naive_bayes_score_new_reviews(spark: SparkSession, tables: str) -> DataFrame:
    return bayes.naive_bayes_score(scoring_docs(spark, tables), bayes_parameters(spark, tables))


def sentiment_columns(prediction):
    """Sentiment name and emoji of a predicted class (null for anything but 0 and 1)."""
    name = F.when(prediction == 1.0, F.lit("Positive")).when(prediction == 0.0, F.lit("Negative"))
    emoji = F.when(prediction == 1.0, F.lit(EMOJI_POSITIVE)).when(prediction == 0.0, F.lit(EMOJI_NEGATIVE))
    return name.alias("sentiment"), emoji.alias("emoji")


def sentiment_emoji(spark: SparkSession, tables: str) -> DataFrame:
    scored = naive_bayes_score_new_reviews(spark, tables)
    return scored.select("item_id", "prediction", *sentiment_columns(F.col("prediction")))


def sentiment_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted sentiment of new reviews per product page (as stored).

    Grouped with partial aggregation, so the hot product is summed from per-partition
    counts rather than gathered.
    """
    docs = scoring_docs(spark, tables, carry=("product_url",))
    scored = bayes.naive_bayes_score(docs, bayes_parameters(spark, tables), carry=("product_url",))
    return feedback(scored.filter(F.col("product_url").isNotNull()), "product_url")


def feedback(scored: DataFrame, page: str) -> DataFrame:
    """Reviews, positive ones and their share per ``page``, with an emoji for the majority."""
    per = scored.groupBy(page).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("prediction") == 1.0).alias("n_positive")
    )
    share = F.col("n_positive") / F.col("n_reviews")
    return per.select(
        page,
        "n_reviews",
        "n_positive",
        share.alias("positive_share"),
        F.when(share >= 0.5, F.lit(EMOJI_POSITIVE)).otherwise(F.lit(EMOJI_NEGATIVE)).alias("emoji"),
    )


def sentiment_drivers_by_product(spark: SparkSession, tables: str) -> DataFrame:
    """The ten words that push the new reviews of each product page most towards positive, and the ten
    most towards negative, by the naive Bayes model of all valid labelled reviews."""
    docs = scoring_docs(spark, tables, carry=("product_url",))
    return bayes.sentiment_drivers(docs, bayes_parameters(spark, tables), "product_url")


def suspect_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Labelled reviews whose wording contradicts their label, for people to correct before training."""
    rows = valid_labeled(spark, tables).select("item_id", "text", "label", "sentiment_source", tokens(F.col("text")).alias("words"))
    return bayes.suspect_labels(rows)


def accuracy(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(n, n_correct, accuracy) of a scored table, counted on the executors; a null
    prediction is not correct and accuracy is null for an empty table."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col(prediction) == F.col(label), F.lit(False))).alias("n_correct"),
    )
    return agg.select(
        "n", "n_correct", F.when(F.col("n") > 0, F.col("n_correct") / F.col("n")).alias("accuracy")
    )


# Expected-result SQL (DuckDB) stating what the jobs above return, over the tables registered as
# views under their own names; the tests compare each job with its statement.

_WS_SQL = r"[ \t\n\x0B\f\r]"
_TRIMMED_SQL = rf"regexp_replace(label, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"
LABEL_VALUE_SQL = (
    rf"(CASE WHEN regexp_matches({_TRIMMED_SQL}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
    rf"AND isfinite(TRY_CAST({_TRIMMED_SQL} AS DOUBLE)) THEN TRY_CAST({_TRIMMED_SQL} AS DOUBLE) END)"
)
VALID_SQL = f"coalesce({LABEL_VALUE_SQL} IN (0, 1), false)"
UTF16_LENGTH_SQL = r"(length(text) + length(regexp_replace(text, '[^\x{{10000}}-\x{{10FFFF}}]', '', 'g')))"
UTF16_LENGTH_SQL = UTF16_LENGTH_SQL.replace("{{", "{").replace("}}", "}")
_LOWER_STRIPPED_SQL = rf"regexp_replace(lower(text), '{_WS_SQL}+$', '')"
TOKENS_SQL = (
    f"(CASE WHEN text = '' THEN [''] WHEN {_LOWER_STRIPPED_SQL} = '' THEN []::VARCHAR[] "
    f"ELSE regexp_split_to_array({_LOWER_STRIPPED_SQL}, '{_WS_SQL}') END)"
)

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n_rows FROM labeled_reviews"

CAST_LABEL_SQL = f"""
SELECT item_id, label, {LABEL_VALUE_SQL} AS label_value, {VALID_SQL} AS valid
FROM labeled_reviews
"""

TEXT_LENGTH_SQL = f"SELECT item_id, {UTF16_LENGTH_SQL}::BIGINT AS text_length FROM labeled_reviews"

VALIDATE_LABELED_REVIEWS_SQL = f"""
WITH o AS (
  SELECT CASE WHEN NOT {VALID_SQL} THEN 'bad_label' WHEN text IS NULL THEN 'null_text' ELSE 'ok' END AS outcome
  FROM labeled_reviews)
SELECT k.outcome, count(o.outcome)::BIGINT AS n_rows
FROM (VALUES ('bad_label'), ('null_text'), ('ok')) AS k(outcome) LEFT JOIN o USING (outcome)
GROUP BY k.outcome
"""

VALID_ROWS_SQL = f"SELECT *, {LABEL_VALUE_SQL} AS label_num FROM labeled_reviews WHERE {VALID_SQL} AND text IS NOT NULL"

AVG_LENGTH_BY_LABEL_SQL = f"""
SELECT label_num AS label, avg({UTF16_LENGTH_SQL}) AS avg_text_length
FROM ({VALID_ROWS_SQL}) GROUP BY label_num
"""

DROP_SOURCE_COLUMNS_SQL = "SELECT label, text, product_url, scraped_at FROM labeled_reviews"

CLEAN_LABELED_REVIEWS_SQL = f"SELECT label_num AS label, text, product_url, scraped_at FROM ({VALID_ROWS_SQL})"

PREVIEW_REVIEWS_SQL = "SELECT item_id, label, text FROM labeled_reviews ORDER BY item_id LIMIT 10"

TOKENIZE_REVIEWS_SQL = f"SELECT item_id, {TOKENS_SQL} AS words FROM labeled_reviews WHERE text IS NOT NULL"

_VOCAB_CTE_SQL = f"""
train AS (SELECT label_num AS label, {TOKENS_SQL} AS words FROM ({VALID_ROWS_SQL})),
tf AS (SELECT term, count(*) AS tf FROM (SELECT unnest(words) AS term FROM train) GROUP BY term),
vocab AS (SELECT (row_number() OVER (ORDER BY tf DESC, term ASC) - 1)::INTEGER AS term_id, term, tf::BIGINT AS tf
          FROM tf ORDER BY tf DESC, term ASC LIMIT 262144)
"""

FIT_VOCABULARY_SQL = f"WITH {_VOCAB_CTE_SQL} SELECT term_id, term, tf FROM vocab"

_DOCS_CTE_SQL = f"""
docs AS (SELECT item_id, {TOKENS_SQL} AS words
         FROM (SELECT DISTINCT item_id, text FROM new_reviews WHERE text IS NOT NULL))
"""

COUNT_VECTORS_SQL = f"""
WITH {_VOCAB_CTE_SQL}, {_DOCS_CTE_SQL}
SELECT item_id, term, count(*)::BIGINT AS tf
FROM (SELECT item_id, unnest(words) AS term FROM docs)
WHERE term IN (SELECT term FROM vocab)
GROUP BY item_id, term
"""

_PARAMS_CTE_SQL = f"""
{_VOCAB_CTE_SQL},
classes AS (SELECT * FROM (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) AS c(label)),
rows_per AS (SELECT c.label, count(t.label) AS n_rows FROM classes c LEFT JOIN train t USING (label) GROUP BY c.label),
toks AS (SELECT label, unnest(words) AS term FROM train),
known AS (SELECT label, term FROM toks WHERE term IN (SELECT term FROM vocab)),
n_cw AS (SELECT label, term, count(*) AS n FROM known GROUP BY label, term),
n_c AS (SELECT c.label, count(k.term) AS n FROM classes c LEFT JOIN known k USING (label) GROUP BY c.label),
v AS (SELECT count(*) AS v FROM vocab),
params AS (
  SELECT r.label, NULL::VARCHAR AS term,
         ln((r.n_rows + 1.0) / ((SELECT sum(n_rows) FROM rows_per) + 2.0)) AS log_prob
  FROM rows_per r
  UNION ALL
  SELECT c.label, vo.term, ln((coalesce(n_cw.n, 0) + 1.0) / (n_c.n + (SELECT v FROM v)))
  FROM classes c CROSS JOIN vocab vo
  JOIN n_c ON n_c.label = c.label
  LEFT JOIN n_cw ON n_cw.label = c.label AND n_cw.term = vo.term)
"""

NAIVE_BAYES_PARAMETERS_SQL = f"WITH {_PARAMS_CTE_SQL} SELECT label, term, log_prob FROM params"

_SCORES_CTE_SQL = f"""
{_PARAMS_CTE_SQL}, {_DOCS_CTE_SQL},
prior AS (SELECT max(CASE WHEN label = 0 THEN log_prob END) AS p0, max(CASE WHEN label = 1 THEN log_prob END) AS p1
          FROM params WHERE term IS NULL),
wide AS (SELECT term, max(CASE WHEN label = 0 THEN log_prob END) AS lp0, max(CASE WHEN label = 1 THEN log_prob END) AS lp1
         FROM params WHERE term IS NOT NULL GROUP BY term),
dt AS (SELECT item_id, unnest(words) AS term FROM docs),
sums AS (SELECT d.item_id, coalesce(sum(w.lp0), 0) AS s0, coalesce(sum(w.lp1), 0) AS s1
         FROM docs d LEFT JOIN dt ON dt.item_id = d.item_id LEFT JOIN wide w ON w.term = dt.term
         GROUP BY d.item_id),
scores AS (SELECT item_id, (SELECT p0 FROM prior) + s0 AS score_0, (SELECT p1 FROM prior) + s1 AS score_1 FROM sums),
scored AS (SELECT item_id, score_0, score_1, 1.0 / (1.0 + exp(score_0 - score_1)) AS probability_1,
                  CASE WHEN score_1 > score_0 THEN 1.0 ELSE 0.0 END AS prediction FROM scores)
"""

NAIVE_BAYES_SCORE_NEW_REVIEWS_SQL = f"WITH {_SCORES_CTE_SQL} SELECT * FROM scored"

SENTIMENT_EMOJI_SQL = f"""
WITH {_SCORES_CTE_SQL}
SELECT item_id, prediction,
       CASE WHEN prediction = 1.0 THEN 'Positive' WHEN prediction = 0.0 THEN 'Negative' END AS sentiment,
       CASE WHEN prediction = 1.0 THEN '{EMOJI_POSITIVE}' WHEN prediction = 0.0 THEN '{EMOJI_NEGATIVE}' END AS emoji
FROM scored
"""

SENTIMENT_BY_PRODUCT_SQL = f"""
WITH {_SCORES_CTE_SQL},
products AS (SELECT DISTINCT item_id, product_url FROM new_reviews WHERE text IS NOT NULL)
SELECT product_url, count(*)::BIGINT AS n_reviews,
       count(*) FILTER (WHERE prediction = 1.0)::BIGINT AS n_positive,
       count(*) FILTER (WHERE prediction = 1.0) / count(*) AS positive_share,
       CASE WHEN count(*) FILTER (WHERE prediction = 1.0) / count(*) >= 0.5
            THEN '{EMOJI_POSITIVE}' ELSE '{EMOJI_NEGATIVE}' END AS emoji
FROM scored JOIN products USING (item_id)
WHERE product_url IS NOT NULL
GROUP BY product_url
"""

"""sentiscope: review-sentiment and product-page analytics on Spark DataFrames.

Sub-packages:

* ``sources``   -- reading the Parquet tables, CSV / JSON Lines scans and exports.
* ``functions`` -- Column expressions: labels, tokens, UTF-16 length, URLs, HTML parsing.
* ``operators`` -- DataFrame-in / DataFrame-out operators (cleaning, vocabulary,
  naive Bayes, MLlib classifiers, page extraction, fetch-log analytics, crawling).
* ``plans``     -- end-to-end jobs over a folder of tables, one function per job.
* ``streaming`` -- Structured Streaming forms of the index, frontier, retry and scoring jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

"""End-to-end jobs, each a function of (session, folder of tables) returning a DataFrame.

* ``reviews``  -- cleaning, validation, profiling, tokens, vocabulary, naive Bayes in SQL form
* ``classify`` -- training, comparing, saving, loading and scoring the four classifiers
* ``pages``    -- page extraction, links, fetch-log analytics, the page index, exports
* ``crawling`` -- budgeted and unbudgeted crawls, restarts, totals and the crawl index
"""

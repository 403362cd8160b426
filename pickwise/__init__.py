"""pickwise: a product-rating recommender built on Spark DataFrames.

Subpackages:

* ``functions``: native column expressions (text fields, months);
* ``sources``: text and message parsers, table reads and writes;
* ``operators``: statistics, ranking, factor kernels, ALS, online scoring;
* ``plans``: the batch jobs, each a function of a session and a table folder;
* ``streaming``: the Structured Streaming jobs.
"""

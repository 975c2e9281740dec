"""threadscope: topic discovery over crawled forum posts, built on Spark DataFrames.

Landed listing pages become a de-duplicated post store; post text is cleaned,
weighted with TF-IDF, reduced with a truncated SVD, clustered with K-Means and
described by keywords, representative posts and 2-D coordinates. Free-text
searches are routed to the nearest topic. Every operator takes and returns
DataFrames so that Catalyst plans the work and the cluster does it.
"""

__version__ = "0.1.0"

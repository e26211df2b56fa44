"""Payment-fraud analytics on Spark: clean a transaction feed, derive features,
score with tree ensembles and an isolation forest, scan the account graph for
loops, rings, bursts and hubs, and keep auditable stores with reports on top.

Every operator is a function from DataFrames to a DataFrame, so batch jobs,
streaming micro-batches and tests share one implementation.
"""

__version__ = "0.1.0"

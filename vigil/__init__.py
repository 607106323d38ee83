"""vigil: Spark-native data work around a tabular binary classifier.

The package covers the whole life of one model on Spark DataFrames: ingesting and
validating a labelled table, cleaning and splitting features, training and scoring
boosted trees, comparing candidate and production versions, logging and summarising
serving traffic, and measuring distribution drift of live inferences against the
training sample. Every operator is a plain ``DataFrame -> DataFrame`` function so
batch jobs, per-version reports and streaming micro-batches share one code path.
"""

__version__ = "0.1.0"

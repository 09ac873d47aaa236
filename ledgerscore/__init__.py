"""Credit-risk analytics on Spark.

Turns a payment log into per-customer behaviour features (recency, frequency,
mean amount and amount volatility), derives stand-in risk labels, encodes
features by weight of evidence, trains and evaluates MLlib classifiers and
scores customers as scorecard points or risk probabilities, in batch or with
Structured Streaming.  Every operator is a function from DataFrame to
DataFrame built on Spark's own expressions.
"""

__version__ = "0.1.0"

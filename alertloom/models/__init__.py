"""Prediction and clustering models trained on historical data.

The number of rules and receivers grows with the data, so the predictive models are tables that
are fitted by aggregation and applied by joins, rather than fixed-size coefficient vectors.
Each job trains on data before a cutoff, scores the data after it, and saves `quality` metrics.
"""

"""Models trained on sales data: customer clustering, segment prediction and store forecasts.

Features are aggregated by Spark and models are fitted on the cluster. Seeds and the partitioning
of training data are fixed, so results are reproducible on any number of executors.
"""

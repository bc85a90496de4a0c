"""Peer search, forecasting and scoring models built from the ledgers.

Work that scales with the data runs in Spark. Only fixed-size results, such as a histogram or five
cluster centroids, are collected from the executors, and training is deterministic.
"""

"""Municipal budget analytics on Apache Spark.

``functions``  column expressions for monetary amounts, periods, chart labels and CSV parsing
``lookups``    the category lookup and the data dictionary
``sources``    reading input tables and publishing results
``operators``  DataFrame-to-DataFrame transformations
``models``     peer, forecasting and scoring models trained on the ledgers
``upkeep``     incremental updates to stored tables
``plans``      batch jobs: read a directory of tables, apply operators, write or return the result
``streaming``  streaming jobs that update a result table as rows arrive
"""

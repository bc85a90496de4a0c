"""DataFrame-to-DataFrame transformations.

A *ledger* is the union of incomes and expenses, as read by ``Inputs.ledger``: ``categ``, ``city``,
``rep_period``, ``fund_typ``, ``code`` and ``fakt_amt``. Its amounts are year to date. A *report*
is a city and month with at least one row for the total fund.

Ledger rows are always reduced with map-side partial aggregation before any window function runs,
so a city's window partition is bounded by its months, categories or codes, not by its row count.
"""

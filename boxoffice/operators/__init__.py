"""Schema-agnostic DataFrame operators.

Each operator takes and returns DataFrames and knows nothing about tickets;
the marketplace jobs in ``boxoffice.plans`` compose them.
"""

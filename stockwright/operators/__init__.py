"""DataFrame transformations over staging tables and marts.

Functions named ``with_...`` add columns and preserve the input rows and other columns, so they can
be chained without extra joins. The SKU and vendor master tables grow with the business, so nothing
is broadcast until Spark or the operator has checked its size.
"""

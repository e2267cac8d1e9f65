"""Skew-resistant windows and joins that stay distributed when one key dominates the data.

Market data is heavily skewed: a single symbol can account for a third of a table. The operators
use these patterns instead of partitioning a window or a join by symbol alone.
"""

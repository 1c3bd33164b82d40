"""DataFrame transformations that do not modify tables or call external services.

Skew-aware and iterative operators run Spark jobs eagerly and may write scratch tables.
"""

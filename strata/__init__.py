"""strata: a layered release warehouse built from Spark DataFrame operators.

Layers: landing snapshots, a Type 2 bronze history, a silver star schema
(film, actor, genre and date dimensions, two bridges, one fact) and gold
views and report datasets, with every load gated by logged quality checks.
"""

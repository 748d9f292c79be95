"""Orchestration of the pipeline stages.

A plan represents one stage applied to one set of inputs. Its attributes are the stage's results, each
built lazily on first access. Plans also decide which results to materialize because multiple steps
read them. ``jobs`` runs the plans and publishes their tables.
"""

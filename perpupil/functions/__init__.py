"""Row-level expression builders. Each takes SQL expression strings and returns one.

A SQL string of any length reaches the JVM in a single Py4J call, while every ``Column`` operator takes many.
With hundreds of conditions in a stage, using strings saves several seconds per query plan.
"""

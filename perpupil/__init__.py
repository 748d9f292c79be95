"""Allocate school district spending to individual students with Apache Spark.

The pipeline has four dependent stages, each of which processes all districts at once:

* ``payroll`` cleans pay lines, matches them to teachers and flags instructional pay;
* ``classes`` weights each seat in a class and allocates teacher pay across the seats;
* ``expenses`` assigns every transaction a spending category and aggregates by category;
* ``students`` allocates each category's spending to the students who benefit from it.

``plans`` orchestrates the stages and runs them as restartable jobs.
"""

"""printstock: order quantities for perishable print products, as Spark jobs.

The package decides how many copies of each title to deliver to each shop on
each weekday (the newsvendor model), backtests those quantities, compares cost
scenarios, plans and evaluates shop pilots, and fits a Bayesian price model.
Every operator is a DataFrame transformation; nothing is collected to the
driver except small, size-checked configuration tables.

Sub-packages:

* ``functions``  - Column expressions (date keys, rounding, unit costs).
* ``sources``    - declared schemas, readers, ingestion and keyed upserts.
* ``operators``  - reusable DataFrame -> DataFrame building blocks.
* ``plans``      - end-to-end jobs, each runnable as ``job(spark, tables_dir)``.
* ``streaming``  - Structured Streaming and incremental maintenance jobs.
"""

__version__ = "0.1.0"

"""Medicare Advantage risk adjustment on Spark.

The package turns enrollment, claims and clinical feeds into CMS-HCC risk
scores (with the ledger of factors behind them), lists suspected conditions
that nobody has billed, tracks whether chronic conditions are documented
again each year, and audits the quality of inputs and value sets.

Layout:

* ``sources``   - declared schemas, readers, published constants and sinks.
* ``functions`` - reusable ``Column`` expressions and join helpers.
* ``operators`` - pure ``DataFrame -> DataFrame`` transformations.
* ``plans``     - jobs that read a table directory and compose operators.
* ``streaming`` - Structured Streaming jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

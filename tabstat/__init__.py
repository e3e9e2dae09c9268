"""tabstat: table wrangling, statistical profiling and regression on Spark.

The package turns raw tables into cleaned tables, profiles, encoded features,
fitted models and their diagnostics.  Every operator takes and returns Spark
DataFrames, so the work stays on the cluster and only aggregate-sized results
(bounds, coefficients, small matrices) ever reach the driver.

Sub-packages:

* ``sources``   - declared table schemas, loaders, CSV round trips and
                  versioned table writes, and tables of all versions of a feed.
* ``functions`` - column-level helpers (missing values, event time, keyed
                  hash split, text parsing).
* ``operators`` - generic operators: frame reshaping, statistics, feature
                  encoding, regression, classification and diagnostics.
* ``plans``     - the domain jobs over payments, identities, prospects,
                  advertising budgets and staff records.
* ``streaming`` - Structured Streaming jobs over the payment feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

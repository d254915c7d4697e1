"""scorewright: credit-risk scorecard building blocks on Spark DataFrames.

The package turns two raw application feeds (the application form and the
credit-bureau pull) into a cleaned modelling base, right-closed feature bins,
weight-of-evidence (WOE) encodings, information-value rankings, fitted MLlib
models, evaluation tables, scorecard points and approval decisions.  Every pass
over the rows runs as a Spark job; only results bounded by the number of
features, bins or grid points ever reach the driver.
"""

__version__ = "0.1.0"

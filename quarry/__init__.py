"""quarry: Spark-native feature engineering and prediction for three workloads.

* forecasting of weekly store department revenue (``quarry.plans.forecast``),
* scoring of funding proposals by their chance to turn out exciting
  (``quarry.plans.propensity``),
* tagging of forum questions (``quarry.plans.tagging``).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, joins, aggregates and windows, so Catalyst and adaptive query
execution plan the physical work.  Learned state (medians, vocabularies,
profiles, models) is split into a *fit* step that returns a table and an
*apply* step that joins it.
"""

__version__ = "0.1.0"

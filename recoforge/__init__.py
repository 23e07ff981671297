"""recoforge: hybrid product-recommendation and catalogue analytics on Spark.

The package turns raw review ratings and raw product metadata into a clean
interaction set and catalogue, trains and evaluates a hybrid recommender
(implicit ALS for ranking, a bias-corrected truncated SVD for rating
prediction, TF-IDF content similarity) and answers catalogue questions, all as
Spark DataFrame jobs.

Layout:
  sources/    reading rating files, metadata lines and stored model bundles
  functions/  column expressions (price, image, text, slug, tokens, ...)
  operators/  reusable DataFrame operators (k-core, biases, top-k, scoring, ...)
  plans/      end-to-end jobs, each a function of (spark, data_dir)
  streaming/  incremental versions of the matrix, catalogue and daily jobs
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDFs defined here are then usable on executors where the package
    is not installed (for example when it is only on the driver's path).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()

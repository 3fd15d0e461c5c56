"""PySpark audits, features and rating models for product catalogs and their reviews.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources``
readers and writers. ``plans`` and ``streaming`` compose them into end-to-end jobs.
"""

__version__ = "0.1.0"

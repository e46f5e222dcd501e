"""Inventory, fulfilment and procurement analytics on Apache Spark.

The package is layered; each layer depends only on the ones listed before it.

- ``functions``: Column expressions, such as OTIF status, forecast errors and safety stock.
- ``sources``: declared schemas, readers, staging and persisted tables.
- ``operators``: DataFrame-in, DataFrame-out transformations.
- ``plans``: read-only queries over a directory of ERP extracts.
- ``jobs``: batch jobs that persist their results.
- ``streaming``: tables updated incrementally as new extract files arrive.
- ``llm``: optional operators that prepare text for language models.
"""

__version__ = "0.1.0"

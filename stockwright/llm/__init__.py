"""Text preprocessing for language model training.

Operators take and return DataFrames; ``queries`` applies each one to a directory of tables.

- Ingestion: ``warc``, ``html_extraction``.
- Classification: ``language_id``, ``toxicity``, ``quality``.
- Scanning: ``secret_scan``, ``decontamination``, ``periodic_runs``.
- Search: ``search``.
- Deduplication: ``line_dedup``, ``near_dedup``, ``fingerprints``.
- Sampling: ``mixing``.

A documents table has an integer ``doc_id`` column and a ``text`` column. Rows that match on both
are the same document. Operators that add columns overwrite existing columns of the same name and
pass all others through. Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import stockwright

# Serialise the code with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(stockwright)

"""Corpus preprocessing for language model training: filtering, deduplication, scoring, tokenization and packing.

The operators take a DataFrame with ``doc_id`` and ``text``. ``queries`` applies each of them to a directory of tables.
Nothing else in the library depends on this package.
"""

from riskweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

"""Text corpus preprocessing for language model training.

* Deduplication: ``exact_dedup``, ``simhash`` and ``line_dedup``.
* Filters: ``language_id``, ``quality_rules``, ``quality_classifier`` and ``personal_data``.
* Training input: ``bpe``, ``packing`` and ``chat_format``.
* ``jobs`` applies each of them to the tables in a data directory.

Document operators read the ``doc_id`` and ``text`` columns. Extra columns never cause name
collisions: reports drop them, and filters pass them through unchanged.
"""

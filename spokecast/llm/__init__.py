"""Text corpus preprocessing for language-model training.

Operators take documents as ``(doc_id, text)``, with integer ids, and pages as ``(page_id, url,
html)``. They read only their documented columns, so other columns may have any name.

Cross-document operators require unique ids. They drop rows with a null ``doc_id`` and deduplicate
by ``doc_id`` (see ``corpus.deduplicate_by_id``).
"""

"""Operators that turn a table of documents into training data for language models.

Every operator reads the columns ``doc_id`` (an integer) and ``text``. Extra columns may have any
name: reports ignore them, and operators that filter or rewrite documents preserve them unchanged.
"""

from skygauge.session import register_module_by_value

# Fitted models are serialized to executors, and their classes also depend on the shared helpers.
register_module_by_value("skygauge")

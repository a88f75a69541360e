"""Operators that turn a text corpus into training data for language models.

Input DataFrames need `doc_id` and `text` columns, plus `lang` and `source` where documented.
"""

from tallyloom.session import register_module_by_value

register_module_by_value(__name__)

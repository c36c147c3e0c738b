"""Operators that turn raw documents into training data for language models.

Each module provides one operator that works on any DataFrame; ``queries`` applies them to a
directory of tables. An output column overwrites any input column with the same name. Other extra
columns never affect an operator, regardless of their names.
"""

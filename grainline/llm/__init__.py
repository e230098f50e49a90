"""Operators for preparing language-model training data from document tables.

Every operator takes DataFrames and returns DataFrames. ``queries`` applies
them to the stored ``documents`` table; nothing else in the library imports
this subpackage.
"""

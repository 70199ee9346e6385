"""Operators that turn crawled pages and documents into training data for language models.

``jobs`` applies them to the tables in a data directory. Nothing else in jobloom imports this
package. Operators that add columns preserve all input rows (including duplicates) and columns,
but overwrite any input column with the same name as an output column.
"""

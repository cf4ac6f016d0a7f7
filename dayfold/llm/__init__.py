"""Operators that turn a DataFrame of documents into training data for language models.

A document is a row with an integer ``doc_id`` and a ``text``. Unless documented otherwise, an operator

- returns every input row, including duplicates, with its original columns plus the output columns;
- overwrites any column that has the same name as an output column, and preserves all others regardless of name;
- treats null text as an empty string, and sorts a null ``doc_id`` last;
- processes each text in full, without truncation;
- returns an empty DataFrame with the usual output schema for empty input.

Most operators evaluate their input more than once, so it must be deterministic.
"""

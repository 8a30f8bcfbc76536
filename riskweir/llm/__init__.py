"""Prepare text corpora for language model training: extract, filter, deduplicate, score and pack.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Unless documented
otherwise, each operator returns every input row with its output columns added. Output columns
overwrite input columns of the same name, and all other columns pass through unchanged. Empty input
produces empty output.
"""

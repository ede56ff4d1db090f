"""Operators that prepare a text corpus for training language models.

They filter, deduplicate, score, tokenise and pack documents. Unless documented otherwise,
each operator:

- reads only the specified id and text columns, which avoids column name collisions;
- returns the id as ``doc_id``, preserving null and duplicate ids;
- treats null text as empty and never truncates long text;
- returns an empty DataFrame for empty input.
"""

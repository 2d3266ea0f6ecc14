"""PII detection and redaction using built-in Spark functions.

High-recall regexes generate overlapping spans (``candidates``). Boosted trees score each span on its format and
context, and calibrated thresholds classify it (``model``). ``redaction`` applies these steps to a corpus.
"""

"""Detect and redact personally identifiable information (PII).

``rules`` detects unambiguous PII. ``candidates`` extracts other possible PII and its features,
``model`` trains a classifier on those candidates, and ``redaction`` applies the rules and the model
to a corpus.
"""

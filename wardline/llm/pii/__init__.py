"""PII detection and redaction using only built-in Spark functions.

``candidates`` extracts candidate spans and their features, ``model`` scores them with boosted trees, ``redaction``
applies both steps to documents, and ``training`` fits the trees and their thresholds.
"""

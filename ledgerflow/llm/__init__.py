"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over any documents
DataFrame; ``queries`` derives fixed reports from them. Nothing outside this
package imports it.
"""

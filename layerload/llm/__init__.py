"""Prepare a text corpus for language model training: filtering, deduplication, mixing, packing and search.

The rest of the library does not depend on this package. Ids are 64-bit integers, and words are delimited by ASCII
whitespace unless an operator specifies otherwise.
"""

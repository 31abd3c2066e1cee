"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and file formats.

Nothing else in the library depends on this package. See its README for the operators and how they scale.
"""

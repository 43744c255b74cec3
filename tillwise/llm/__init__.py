"""Text corpus preprocessing for language model training.

Operators take and return DataFrames and read only the specified columns. Those that return their input rows pass
all other columns through unchanged, except that an output column overwrites an input column of the same name.
Documents are always processed whole, so task memory is bounded by a fixed-size text batch plus the longest document.
"""

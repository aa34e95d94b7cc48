"""Prepare text corpora for language model training.

Unless documented otherwise, operators preserve all input rows and columns and append their output
columns. An input column with the same name as an output column is overwritten; no other name
collisions are possible. Duplicate rows produce duplicate results, and empty input produces empty
output. Texts are never truncated.
"""

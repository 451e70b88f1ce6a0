"""Jobs that turn a raw text corpus into training data.

Each module holds one operator, which takes and returns DataFrames, and a
function of ``(spark, data_dir)`` that applies it to a table of a data folder.
"""

"""Operators that prepare text and vectors as training data for language models.

Each module holds one operator: functions of DataFrames with their parameters, and a
function of ``(spark, folder)`` that applies it to the folder's tables. Text columns may
hold nulls (read as empty), and columns that an operator does not use are ignored.
"""

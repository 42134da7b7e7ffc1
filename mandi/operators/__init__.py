"""Relation-level operators: DataFrame in, DataFrame out."""
